"""Removal of long passages that repeat anywhere in a corpus.

Every run of ``window`` consecutive words is an edge of a word-level De Bruijn
graph. A repeated passage is a path of edges that occur at least twice. The
graph is never built edge by edge: consecutive windows that share their
smallest-hashed ``anchor_words``-word sequence (their anchor) form one path, and equal
windows always have equal anchors, so all copies of a window lie in paths with
the same anchor. That gives three cases, settled by Spark aggregations and
joins on the anchor:

* an anchor that occurs in one place belongs to windows that occur once;
* paths that are equal from end to end are repeated as a whole (a nonbranching
  stretch of the graph, kept as one row however many windows it holds);
* where different paths share an anchor the graph branches; only there are the
  single windows compared, one source copy for each distinct path.

Source coordinates then lead back to the words that the repeated windows cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from groupstats.llm import tables
from groupstats.llm.wordhash import SpanHash, blocks

WINDOW = 35
ANCHOR_WORDS = 8
_SHIFT = 1 << 32


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:]) if reach < width else values


def find_paths(words: np.ndarray, row_words: np.ndarray, window: int, k: int):
    """First and last window of each path, its anchor's hash and whether that anchor recurs in it.

    Positions count the words of the block. A path with a recurring anchor may
    hold equal windows, as a text of one repeated word does.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(words) < window:
        return none, none, none, none, None
    spans = SpanHash(words)
    at = np.arange(len(words) - k + 1)
    order = (spans.of(at, at + k) >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    anchor = (_sliding_min(order, window - k + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row_end = np.repeat(row_words[1:], np.diff(row_words))[:len(anchor)]
    whole = np.flatnonzero(np.arange(len(anchor)) + window <= row_end)
    if not len(whole):
        return none, none, none, none, spans
    anchor = anchor[whole]
    moved = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    value = spans.of(anchor[moved], anchor[moved] + k)
    row = row_end[whole[moved]]
    new = np.flatnonzero(np.r_[True, (value[1:] != value[:-1]) | (row[1:] != row[:-1])])
    recurs = np.diff(np.r_[new, len(moved)]) > 1
    first = moved[new]
    return whole[first], whole[np.r_[first[1:], len(whole)] - 1], value[new], recurs, spans


def _paths(window: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                first, last, anchor, recurs, spans = find_paths(block.hashes(), block.row_words, window, k)
                if not len(first):
                    continue
                row = np.searchsorted(block.row_words, first, side="right") - 1
                take = pa.array(row + block.first_row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key_id").take(take), batch.column("key_text").take(take),
                     pa.array((first - block.row_words[row]).astype(np.int32)),
                     pa.array((last - first + 1).astype(np.int32)),
                     pa.array(anchor.view(np.int64)), pa.array(spans.of(first, last + window).view(np.int64)),
                     pa.array(recurs)],
                    ["key_id", "key_text", "start", "windows", "anchor", "path", "recurs"])
    return run


def _window_hashes(window: int):
    """Each window of the listed paths, with its hash and its position."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column("paths")
            starts_at, values = listed.offsets.to_numpy(), listed.values
            code = values.field("at").to_numpy(zero_copy_only=False)
            lone = values.field("lone").to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                spans = SpanHash(block.hashes())
                a, b = starts_at[block.first_row], starts_at[block.first_row + block.rows]
                row = np.repeat(np.arange(block.rows),
                                np.diff(starts_at[block.first_row:block.first_row + block.rows + 1]))
                begin, count = code[a:b] // _SHIFT, code[a:b] % _SHIFT
                path = np.repeat(np.arange(b - a), count)
                position = np.arange(len(path)) - np.repeat(np.cumsum(count) - count, count) + begin[path]
                at = position + block.row_words[row[path]]
                take = pa.array(row[path] + block.first_row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key_id").take(take), batch.column("key_text").take(take),
                     pa.array(position.astype(np.int64)), pa.array(lone[a:b][path]),
                     pa.array(spans.of(at, at + window).view(np.int64))],
                    ["key_id", "key_text", "start", "lone", "hash"])
    return run


def _without(window: int):
    """Drop the covered words of each text and join the others by one blank."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            covers = batch.column("covers")
            offsets = covers.offsets.to_numpy()
            codes = covers.values.to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                n = len(block.starts)
                depth = np.zeros(n + 1, dtype=np.int64)
                a, b = offsets[block.first_row], offsets[block.first_row + block.rows]
                base = np.repeat(block.row_words[:-1],
                                 np.diff(offsets[block.first_row:block.first_row + block.rows + 1]))
                begin = codes[a:b] // _SHIFT + base
                np.add.at(depth, begin, 1)
                np.add.at(depth, begin + codes[a:b] % _SHIFT + window - 1, -1)
                gone = np.cumsum(depth)[:n] > 0
                removed = np.r_[0, np.cumsum(gone)][block.row_words]
                texts, digests = [], []
                for r in range(block.rows):
                    lo, hi = block.row_words[r], block.row_words[r + 1]
                    words = bytes(block.bytes[block.row_bytes[r]:block.row_bytes[r + 1]]).split()
                    if removed[r + 1] > removed[r]:
                        words = [words[i] for i in np.flatnonzero(~gone[lo:hi])]
                    text = b" ".join(words)
                    texts.append(text)
                    digests.append(hashlib.sha256(text).hexdigest())
                rows = slice(block.first_row, block.first_row + block.rows)
                out = [batch.column(i)[rows] for i in range(batch.num_columns - 4)]
                yield pa.RecordBatch.from_arrays(
                    out + [pa.array(np.diff(block.row_words)), pa.array(np.diff(removed)),
                           pa.array(digests, pa.string()), pa.array(texts, pa.binary()).cast(pa.string())],
                    names=batch.schema.names[:-4] + ["n_words", "n_removed", "kept_sha256", "kept_text"])
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   window: int = WINDOW, anchor_words: int = ANCHOR_WORDS,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Remove every word inside a ``window``-word sequence that occurs more than once.

    Words are runs of characters other than ASCII white space, compared
    unchanged. All copies of a passage go, the first one too, also when both
    copies lie in one text. Windows are judged on the input texts.

    Returns one row for each input row: the id, ``n_words``, ``n_removed``,
    ``kept_sha256`` and ``kept_text`` (the kept words joined by one blank), and
    the columns named in ``keep`` as fields of a struct ``carried``. A null or empty text has no words and gives an
    empty ``kept_text``. Rows with a null or repeated id are handled one by
    one. An empty table gives an empty result; other columns are ignored.
    """
    if not 0 < anchor_words <= window:
        raise ValueError("anchor_words must lie between 1 and window")
    key = tables.row_key(F.col(id_col), F.col(text_col))
    texts = docs.select(*key, F.col(text_col).alias("text"))
    row = "key_id long, key_text long"
    paths = tables.written(
        texts.mapInArrow(_paths(window, anchor_words),
                         f"{row}, start int, windows int, anchor long, path long, recurs boolean"), "repeats")

    # Written apart, so that the joins below can split an anchor or window that is very common.
    shared = tables.written(
        paths.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), F.min("path").alias("low"), F.max("path").alias("high"),
             F.max("recurs").alias("recurs"))
        .where("n > 1 or recurs").select("anchor", F.expr("low != high or recurs").alias("branches")), "repeats")
    repeated = tables.written(paths.join(shared, "anchor"), "repeats")
    code = F.col("start").cast("long") * F.lit(_SHIFT) + F.col("windows")
    straight = repeated.where("not branches").select("key_id", "key_text", code.alias("cover"))

    # One source copy of each distinct path at a branch; a path seen once is its own source.
    branching = repeated.where("branches")
    distinct = branching.groupBy("anchor", "path").agg(
        F.count(F.lit(1)).alias("n"), *(F.first(c).alias(c) for c in ("key_id", "key_text", "start", "windows")))
    copied = (branching.join(distinct.where("n > 1").select("anchor", "path"), ["anchor", "path"], "left_semi")
              .select("key_id", "key_text", code.alias("cover")))
    sources = distinct.groupBy("key_id", "key_text").agg(
        F.collect_list(F.struct(code.alias("at"), (F.col("n") == 1).alias("lone"))).alias("paths"))
    one_text = texts.join(sources, ["key_id", "key_text"]).select("key_id", "key_text", "text", "paths")
    windows = tables.written(
        one_text.mapInArrow(_window_hashes(window), f"{row}, start long, lone boolean, hash long"), "repeats")
    twice = tables.written(
        windows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"), "repeats")
    single = (windows.where("lone").join(twice, "hash", "left_semi")
              .select("key_id", "key_text", (F.col("start") * F.lit(_SHIFT) + 1).alias("cover")))

    covers = (straight.unionByName(copied).unionByName(single)
              .groupBy("key_id", "key_text").agg(F.collect_list("cover").alias("covers")))
    own = [F.col(id_col).alias("own_id")] + ([F.struct(*keep).alias("carried")] if keep else [])
    names = ["own_id"] + ["carried"] * bool(keep)
    joined = docs.select(*own, *key, F.col(text_col).alias("text")).join(covers, ["key_id", "key_text"], "left").select(
        *names, "key_id", "key_text", "text",
        F.coalesce("covers", F.array().cast("array<long>")).alias("covers"))
    schema = joined.select(*names).schema
    for name, kind in (("n_words", "long"), ("n_removed", "long"), ("kept_sha256", "string"), ("kept_text", "string")):
        schema = schema.add(name, kind)
    return joined.mapInArrow(_without(window), schema).withColumnRenamed("own_id", id_col)
