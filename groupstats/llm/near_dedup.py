"""Groups of near-duplicate texts by consistent weighted sampling.

A text is a weighted set of five-word shingles, weighted by frequency in the
text times inverse document frequency. Document frequencies are counted over all
texts in a table of fixed size, in which shingles may share a place. Improved consistent weighted sampling
(Ioffe, 2010) picks the same shingle from two such sets with a probability that
follows their weighted Jaccard similarity. Shingles are first dealt into bins
and one sample is drawn in each, so a shingle is hashed once and not once for
each of the samples (Li et al., 2019); empty bins borrow from others by a fixed
order. Bands of samples bucket the texts, every text of a bucket is compared
with the bucket's centre, and the links that reach the threshold are closed to
groups by connected components. Texts that still share a bucket with another
group are then paired by their rarest shingles, so that a passage in many texts
hardly ever pairs them: two similar texts have one of these in common for
certain, so no similar pair of a bucket is left out. Before all pairs are
compared, each text meets two others for each such shingle, one of them from the
largest group. That joins most of what belongs together and leaves few pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from groupstats.llm import tables
from groupstats.llm.components import connected_components
from groupstats.llm.wordhash import Block, SpanHash, blocks, mix

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COMMON_SHARE = 0.01     # shingles in a smaller share of the documents all weigh the same
COUNTERS = 1 << 20      # places for document frequencies, 4 MB in every task
BINS, BAND_ROWS = 64, 4
PART_TEXTS = 500        # texts with one shingle that are paired with all others of it at once
BLOCK_BYTES = 1 << 18   # text whose shingles a task holds at once
_ID_BITS = np.uint64(44)
_ID_MASK = np.uint64((1 << 44) - 1)


def shingle_counts(block: Block, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, 44-bit shingle id and frequency of each distinct shingle; under ``k`` words, the whole text is one."""
    words = np.diff(block.row_words)
    spans = SpanHash(block.hashes())
    per_row = np.where(words >= k, words - k + 1, np.minimum(words, 1))
    row = np.repeat(np.arange(block.rows), per_row)
    at = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row) + block.row_words[row]
    ids = spans.of(at, np.minimum(at + k, block.row_words[row + 1])) >> (np.uint64(64) - _ID_BITS)
    packed = np.sort(row.astype(np.uint64) << _ID_BITS | ids)
    new = np.flatnonzero(np.r_[True, packed[1:] != packed[:-1]]) if len(packed) else np.zeros(0, np.int64)
    distinct = packed[new]
    return (distinct >> _ID_BITS).astype(np.int64), distinct & _ID_MASK, np.diff(np.r_[new, len(packed)])


class Weights:
    """Inverse document frequencies of shingles.

    A shingle's count also holds those of others in its place: on average the
    shingles of all texts divided by ``COUNTERS``, which matters little beside a
    count that lowers a weight.
    """

    def __init__(self, counts: np.ndarray, texts: int, share: float):
        self.counts = counts.astype(np.int32) if counts.max() < 1 << 31 else counts
        self.texts, self.share = max(texts, 1), share

    @staticmethod
    def place(ids: np.ndarray) -> np.ndarray:
        return (ids & np.uint64(COUNTERS - 1)).astype(np.int64)

    def of(self, ids: np.ndarray) -> np.ndarray:
        counts = self.counts[self.place(ids)].astype(np.int64)
        return np.log1p(np.minimum(self.texts / np.maximum(counts, 1), 1 / self.share))

    def rarest_first(self, ids: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Order the shingles of each row; all texts order theirs alike."""
        return np.lexsort((ids, self.counts[self.place(ids)], row))


def _document_counts(k: int):
    """How many texts of a task hold a shingle of each place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch.column("text"), BLOCK_BYTES):
                np.add.at(counts, Weights.place(shingle_counts(block, k)[1]), 1)
        place = np.flatnonzero(counts)
        for a in range(0, len(place), 1 << 16):
            some = place[a:a + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(counts[some])], ["place", "n"])
    return run


def shingle_weights(texts: DataFrame, k: int = SHINGLE_WORDS, share: float = COMMON_SHARE) -> Weights:
    """Weights from document frequencies over all texts, whatever blocks they are read in."""
    found = (texts.select("text").mapInArrow(_document_counts(k), "place int, n long")
             .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(COUNTERS, dtype=np.int64)
    counts[found["place"].to_numpy()] = found["n"].to_numpy()
    return Weights(counts, texts.count(), share)


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits & np.uint64(0xFFFFFFFF)).astype(np.float64) + 0.5) / 4294967296.0


def signatures(block: Block, k: int, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """A sample from each bin of every row, and which rows have words.

    Every occurrence of a shingle counts as an element of its own. That leaves
    the similarity as it is and spreads a much repeated shingle over the bins.
    """
    row, ids, count = shingle_counts(block, k)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    row, weight = np.repeat(row, count), np.repeat(np.log(weights.of(ids)), count)
    ids = mix(np.repeat(ids, count) ^ nth.astype(np.uint64) << _ID_BITS)
    one, two, three = (mix(ids + np.uint64(seed)) for seed in (1 << 50, 2 << 50, 3 << 50))
    r = -np.log(_uniform(one) * _uniform(one >> np.uint64(32)))
    c = -np.log(_uniform(two) * _uniform(two >> np.uint64(32)))
    beta = _uniform(three)
    step = np.floor(weight / r + beta)
    value = np.log(c) - r * (step - beta) - r
    rank = value.astype(np.float32).view(np.uint32)
    rank = np.where(rank >> 31, ~rank, rank | np.uint32(1 << 31)).astype(np.uint64)
    sample = mix(ids ^ (step.astype(np.int64).view(np.uint64) << np.uint64(45))) >> np.uint64(32)
    full = np.full(block.rows * BINS, np.uint64(2**64 - 1))
    np.minimum.at(full, row * BINS + (three >> np.uint64(58)).astype(np.int64), rank << np.uint64(32) | sample)
    full = full.reshape(block.rows, BINS)
    empty = full == np.uint64(2**64 - 1)
    has_words = ~empty.all(axis=1)
    rows, bins = np.nonzero(empty & has_words[:, None])
    jump = mix(bins.astype(np.uint64) + np.uint64(77))
    first, stride = (jump >> np.uint64(8)).astype(np.int64) % BINS, (jump >> np.uint64(40)).astype(np.int64) % BINS | 1
    out = full.copy()
    for turn in range(BINS):
        if not len(rows):
            break
        source = (first + turn * stride) % BINS
        found = ~empty[rows, source]
        out[rows[found], bins[found]] = full[rows[found], source[found]]
        rows, bins, first, stride = (x[~found] for x in (rows, bins, first, stride))
    return out & np.uint64(0xFFFFFFFF), has_words


def _buckets(k: int, weights: Weights):
    """Buckets of each text: one for each band, and a finer one for each two neighbouring bands."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("text_key").to_numpy()
            for block in blocks(batch.column("text"), BLOCK_BYTES):
                sample, has_words = signatures(block, k, weights)
                band = np.zeros((block.rows, BINS // BAND_ROWS), dtype=np.uint64)
                for i in range(BAND_ROWS):
                    band = mix(band + sample[:, i::BAND_ROWS] + np.uint64(i + 1))
                band = mix(band + np.arange(band.shape[1], dtype=np.uint64))
                band = np.hstack([band, mix(band ^ mix(np.roll(band, 1, axis=1)))])[has_words]
                own = key[block.first_row:block.first_row + block.rows][has_words]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(band.view(np.int64).ravel()), pa.array(np.repeat(own, band.shape[1]))],
                    ["bucket", "text_key"])
    return run


def _rarest(k: int, weights: Weights, similarity: float):
    """The rarest shingles of each text, as many as a text similar to it can't all miss.

    Beside each stand the weight of the text and that of its shingles from this one on.

    All texts order their shingles alike. If two texts share none of those taken
    here, what they share lies in the rest of one of them, and that rest weighs
    less than ``similarity`` of the text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("text_key").to_numpy()
            for block in blocks(batch.column("text"), BLOCK_BYTES):
                row, ids, n = shingle_counts(block, k)
                idf = weights.of(ids)
                order = weights.rarest_first(ids, row)
                ids, weight = ids[order], (n * idf)[order]
                total = np.bincount(row, weight, block.rows)
                before = np.cumsum(weight) - weight - (np.cumsum(total) - total)[row]
                # A little less than the threshold, so that rounding excludes no pair.
                rest = total[row] - before
                taken = rest >= (similarity - 1e-6) * total[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[taken].astype(np.int64)), pa.array(key[block.first_row + row[taken]]),
                     pa.array(total[row[taken]]), pa.array(rest[taken])], ["shingle", "text_key", "weight", "rest"])
    return run


def _similarity(k: int, weights: Weights):
    """Weighted Jaccard similarity of the two texts of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 100):
                batch = whole.slice(first, 100)
                sides = []
                for name in ("text", "other"):
                    parts = [(row + block.first_row, ids, n) for block in blocks(batch.column(name), BLOCK_BYTES)
                             for row, ids, n in [shingle_counts(block, k)]]
                    sides.append([np.concatenate(x) for x in zip(*parts)])
                (row_a, id_a, n_a), (row_b, id_b, n_b) = sides
                pack = lambda row, ids: row.astype(np.uint64) << _ID_BITS | ids
                a, b = pack(row_a, id_a), pack(row_b, id_b)
                _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                total = lambda row, value: np.bincount(row, value, batch.num_rows)
                both = total(row_a[in_a], np.minimum(n_a[in_a], n_b[in_b]) * weights.of(id_a[in_a]))
                all_ = total(row_a, n_a * weights.of(id_a)) + total(row_b, n_b * weights.of(id_b)) - both
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a"), batch.column("b"), pa.array(both / np.maximum(all_, 1e-300))],
                    ["a", "b", "similarity"])
    return run


def _placed(texts: DataFrame, group: DataFrame) -> DataFrame:
    """Texts with their present group."""
    return tables.written(
        texts.join(group.withColumnRenamed("node", "text_key"), "text_key", "left")
        .select(*texts.columns, F.coalesce("component", "text_key").alias("component")), "near")


def _can_be_similar(similarity: float) -> Column:
    """Whether two texts can be similar enough by their weights from a shared shingle on.

    Two texts have nothing in common before the first shingle they share, so
    they share at most what each weighs from there on.
    """
    return (F.least("rest", "one.rest") * (1 + similarity)
            >= (similarity - 1e-6) * (F.col("weight") + F.col("one.weight")))


def _pairs(met: DataFrame, similarity: float) -> DataFrame:
    """Pairs of a text and the text ``one`` beside it that are in different groups and can be similar enough."""
    return tables.written(
        met.where((F.col("component") != F.col("one.component")) & _can_be_similar(similarity))
        .select(F.least("text_key", "one.text_key").alias("a"), F.greatest("text_key", "one.text_key").alias("b"))
        .distinct(), "near")


def _mixed(placed: DataFrame) -> DataFrame:
    """Shingles of several groups, with a text of the largest, one of any group and the number outside the largest.

    Of a group's texts the one with the least weight before the shingle is taken. It
    has few shingles of its own, so that it is similar to more texts than others are.
    """
    text = F.struct("text_key", "weight", "rest", "component")
    first = F.struct(F.col("rest") / F.col("weight"), F.xxhash64("text_key", "shingle"))
    return tables.written(
        placed.groupBy("shingle", "component")
        .agg(F.count(F.lit(1)).alias("n"), F.max_by(text, first).alias("one"))
        .groupBy("shingle").agg(F.max_by("one", F.struct("n", "component")).alias("largest"),
                                F.max_by("one", F.struct(F.expr("one.rest / one.weight"), "component")).alias("any"),
                                (F.sum("n") - F.max("n")).alias("others")).where("others > 0"), "near")


def _new_pairs(rare: DataFrame, group: DataFrame, similarity: float) -> DataFrame:
    """Texts beside two others with the same rare shingle, drawn anew for each shingle."""
    placed = _placed(rare, group)
    return _pairs(placed.join(_mixed(placed), "shingle").withColumn("one", F.explode(F.array("largest", "any"))),
                  similarity)


def _remaining_pairs(rare: DataFrame, group: DataFrame, similarity: float) -> DataFrame:
    """All pairs of texts that share a rare shingle, but no group, and can be similar enough.

    One text of such a pair is outside the largest group with that shingle. These
    texts are dealt into parts, and each part meets all texts with the shingle.
    """
    placed = _placed(rare, group)
    mixed = _mixed(placed).select("shingle", F.col("largest.component").alias("largest"),
                                  F.ceil(F.col("others") / PART_TEXTS).alias("parts"))
    placed = placed.join(mixed, "shingle")
    one = (placed.where("component != largest")
           .select("shingle", F.expr("pmod(xxhash64(text_key), parts)").alias("part"),
                   F.struct("text_key", "weight", "rest", "component").alias("one")))
    every = placed.withColumn("part", F.explode(F.expr("sequence(0L, parts - 1)"))).drop("largest", "parts")
    return _pairs(every.join(one, ["shingle", "part"]), similarity)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Assign every document to a group of near-duplicate texts.

    Returns one row for each input row: the id, ``key_id`` and ``key_text``
    (which name the row by id and content), ``group_id`` (the smallest id in
    the group), ``n_links`` (verified links of its text to different texts) and
    ``keeps`` (true for the row that stands for its group; equal rows with one
    id share the flag).

    Equal texts always share a group. Texts that differ share one if verified
    links of at least ``similarity`` connect them. Null and empty texts and
    texts of white space are alone, each under its own id. Rows with a null id
    take part; a group with no other id has the group id -1. An empty table
    gives an empty result; other columns are ignored.
    """
    text = F.col(text_col)
    key = tables.row_key(F.col(id_col), text)
    filled = F.length(F.translate(F.coalesce(text, F.lit("")), tables.BLANKS, "")) > 0
    rows = docs.select(F.col(id_col).alias("id"), *key, F.xxhash64(text).alias("text_key"), filled.alias("filled"),
                       text.alias("text"))
    texts = rows.where("filled").select("text_key", "key_id", "text")
    weights = shingle_weights(texts, shingle_words)

    members = tables.written(
        texts.mapInArrow(_buckets(shingle_words, weights), "bucket long, text_key long")
        .groupBy("bucket", "text_key").agg(F.count(F.lit(1)).alias("n")), "near")
    # The centre is the text with the most exact copies. Equals are ranked alike in all buckets, so that most
    # buckets of a large group have one centre and its texts are compared once.
    rank = F.least("n", F.lit(1 << 20)) * (1 << 42) + F.pmod(F.xxhash64("text_key"), F.lit(1 << 42))
    centres = tables.written(
        members.groupBy("bucket").agg(F.max_by("text_key", rank).alias("centre"), F.count(F.lit(1)).alias("texts"))
        .where("texts > 1"), "near")
    pairs = tables.written(
        members.join(centres, "bucket").where("text_key != centre")
        .select(F.least("text_key", "centre").alias("a"), F.greatest("text_key", "centre").alias("b")).distinct(),
        "near")

    # One row for each text that has to be compared.
    compared = pairs.select(F.col("a").alias("text_key")).union(pairs.select("b")).distinct()
    source = (rows.where("filled").select("text_key", "key_id").join(compared, "text_key")
              .groupBy("text_key").agg(F.min("key_id").alias("key_id")))
    chosen = tables.written(texts.join(source, ["text_key", "key_id"]).select("text_key", "text"), "near")
    one = chosen.select(F.col("text_key").alias("a"), "text")
    other = chosen.select(F.col("text_key").alias("b"), F.col("text").alias("other"))

    def linked(pairs: DataFrame) -> DataFrame:
        return tables.written(
            pairs.join(one, "a").join(other, "b").select("a", "b", "text", "other")
            .mapInArrow(_similarity(shingle_words, weights), "a long, b long, similarity double")
            .where(F.col("similarity") >= similarity).select("a", "b").distinct(), "near")

    links = linked(pairs)
    group = tables.written(connected_components(links, "near"), "near")
    # Two texts in a bucket were compared already; more can be similar to each other and not to the centre.
    open_ = tables.written(
        members.join(centres.where("texts > 2").select("bucket"), "bucket").select("bucket", "text_key"), "near")
    placed = _placed(open_, group)
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a != b")
    apart = placed.join(mixed, "bucket").select("text_key").distinct()
    rare = tables.written(
        chosen.join(apart, "text_key").mapInArrow(
            _rarest(shingle_words, weights, similarity),
            "shingle long, text_key long, weight double, rest double").dropDuplicates(["shingle", "text_key"]), "near")
    for candidates in (_new_pairs, _remaining_pairs):
        if not (more := linked(candidates(rare, group, similarity))).isEmpty():
            links = links.union(more)
            group = tables.written(connected_components(group.toDF("a", "b").union(more), "near"), "near")
    group = group.withColumnRenamed("node", "text_key")
    degree = (links.select(F.explode(F.array("a", "b")).alias("text_key"))
              .groupBy("text_key").agg(F.count(F.lit(1)).alias("n_links")))
    known = group.join(degree, "text_key", "left")
    placed = tables.written(
        rows.drop("text").join(known, "text_key", "left")
        .withColumn("component", F.when(F.col("filled"), F.coalesce("component", "text_key"))), "near")
    first = tables.written(
        placed.where("filled").groupBy("component").agg(
            F.min("key_id").alias("group_id"), F.min_by("key_text", "key_id").alias("group_text")), "near")
    return placed.join(first, "component", "left").select(
        F.col("id").alias(id_col), "key_id", "key_text",
        F.coalesce("group_id", "key_id").alias("group_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.expr("key_id = group_id and key_text = group_text"), F.lit(True)).alias("keeps"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         similarity: float = SIMILARITY) -> DataFrame:
    """Keep one document of each near-duplicate group, with all its columns.

    Of rows that are equal in id and text one stays; texts without words all stay.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, similarity)
    gone = groups.where("not keeps").select("key_id", "key_text").distinct()
    kept = tables.keyed_rows(docs, id_col, text_col).join(gone, ["key_id", "key_text"], "left_anti")
    twice = (groups.where("keeps").groupBy("key_id", "key_text").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    if not twice.isEmpty():
        once = kept.join(twice, ["key_id", "key_text"], "left_semi")
        empty = F.length(F.translate(F.coalesce(F.col("row")[text_col], F.lit("")), tables.BLANKS, "")) == 0
        kept = (kept.join(twice, ["key_id", "key_text"], "left_anti").unionByName(once.where(empty))
                .unionByName(once.where(~empty).dropDuplicates(["key_id", "key_text"])))
    return kept.select("row.*")
