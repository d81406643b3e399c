"""Multi-word terms of a corpus, ranked by how firmly their words belong together.

Counting every phrase of up to four words would mean to shuffle more rows than
the corpus has words, most of them for phrases that occur once. So the corpus is
read several times:

1. Hashes of single words and word pairs are counted, then those of longer phrases
   whose parts are frequent, up to one word less than the longest. Those that reach
   the least count set bits in a filter of fixed size.
2. Each block of text is turned into a weighted acyclic automaton, grown word by
   word along the sequences that the filter lets pass: a state stands for the
   phrase that leads to it, its weight is the number of places where that phrase
   stands. Spark unites the automata of all blocks by adding the weights of equal
   phrases, and looks the parts of each phrase up in the union.

The filter may let too much pass, never too little, and phrases are counted as
text, so counts are exact. A fuller filter costs time, not correctness; its size
is a parameter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from groupstats.llm import tables
from groupstats.llm.wordhash import Block, SpanHash, mix, string_parts

MAX_WORDS = 4
FILTER_BITS = 26           # a filter of 2**26 bits, 8 MB, goes to every executor
NO_LANGUAGE = "und"
_CHUNK = 1 << 20
_HELD = 1 << 21            # hashes a task gathers before it counts them
_ROWS = 1 << 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_CUT = np.zeros(256, dtype=bool)
_CUT[list(b".,;:!?\n\x0b\x0c\r")] = True
_GAP = _CUT.copy()
_GAP[list(b" \t")] = True


def _chunks(text: np.ndarray) -> Iterator[np.ndarray]:
    """Cut a text at sentence marks or line ends into parts of about ``_CHUNK`` bytes."""
    a = 0
    while a < len(text):
        b = a + _CHUNK
        while b < len(text) and not (ends := np.flatnonzero(_CUT[text[b:b + _CHUNK]])).size:
            b += _CHUNK
        b = b + int(ends[0]) + 1 if b < len(text) else len(text)
        yield text[a:b]
        a = b


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray]]:
    """The texts of each language in a batch, in parts, one line end between two texts."""
    langs = batch.column("lang")
    for lang in pc.unique(langs).to_pylist():
        data, offsets = string_parts(batch.column("text").filter(pc.equal(langs, lang)))
        data = data[offsets[0]:offsets[-1]]
        for part in _chunks(np.insert(data, offsets[1:-1] - offsets[0], ord("\n"))):
            yield lang, part


class _Words:
    """The words of a part of text, and which of them stand in one piece."""

    def __init__(self, part: np.ndarray, lang: str):
        self.bytes = _LOWER[part]
        solid = np.r_[False, ~_GAP[self.bytes], False]
        edges = np.flatnonzero(solid[1:] != solid[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        rows = np.array([0, len(self.bytes)])
        self.hashes = Block(0, self.bytes, rows, self.starts, self.ends, rows).hashes()
        self.piece = np.cumsum(_CUT[self.bytes], dtype=np.int32)[self.starts]
        self.spans = SpanHash(self.hashes)
        self.salt = np.frombuffer(hashlib.blake2b(lang.encode(), digest_size=8).digest(), dtype=np.uint64)[0]

    def open(self, known, longest: int) -> list[np.ndarray]:
        """Where phrases of 1, 2, ... ``longest`` words start that may be frequent.

        ``known`` tells frequent hashes from others; the longest phrases are
        judged by their parts alone.
        """
        at, out = np.arange(len(self.starts)), []
        for n in range(1, longest + 1):
            if n > 1:
                at = at[:-1][np.diff(at) == 1]     # the phrase without its first word is open too
            if n == 2:
                at = at[self.piece[at] == self.piece[at + 1]]
            if n < longest and known is not None:
                at = at[known(self.keys(at, n))]
            out.append(at)
        return out

    def keys(self, at: np.ndarray, n: int) -> np.ndarray:
        """A hash of the language and the ``n`` words from each position."""
        return mix(self.spans.of(at, at + n) ^ self.salt)

    def phrases(self, at: np.ndarray, n: int) -> pa.Array:
        """The ``n`` words from each position, one blank between two of them."""
        words = at[:, None] + np.arange(n)
        sizes = (self.ends[words] - self.starts[words] + 1).ravel()   # with the blank
        begin = np.cumsum(sizes) - sizes
        taken = np.arange(sizes.sum()) - np.repeat(begin - self.starts[words].ravel(), sizes)
        out = self.bytes[np.minimum(taken, len(self.bytes) - 1)]
        out[begin + sizes - 1] = ord(" ")
        last = np.zeros(len(sizes), dtype=bool)
        last[n - 1::n] = True
        keep = np.ones(len(out), dtype=bool)
        keep[(begin + sizes - 1)[last]] = False
        offsets = np.r_[0, np.cumsum(sizes.reshape(-1, n).sum(axis=1) - 1)].astype(np.int32)
        return pa.StringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(out[keep]))


def _known(passing):
    """Whether the filter, a broadcast array of bits, holds each of some hashes."""
    def known(keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64(64 * len(passing.value) - 1)
        return (passing.value[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
    return known


def _count_hashes(passing, longest: int):
    """Counts of the hashes of phrases, added up over some megabytes of text.

    Without a filter all words and word pairs are counted, else the phrases of
    ``longest`` words whose parts pass it.
    """
    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for lang, part in _texts(batch):
                words = _Words(part, lang)
                places = words.open(passing and _known(passing), longest)
                for n, at in enumerate(places, 1):
                    if passing is None or n == longest:
                        held.append(words.keys(at, n))
                        size += len(at)
                if size >= _HELD:
                    yield counted(held)
                    held, size = [], 0
        if size:
            yield counted(held)
    return run


def _filter(frequent: DataFrame, bits: int) -> np.ndarray:
    """A bit for each hash; it takes ``2**bits`` bits, however many hashes there are."""
    place = F.pmod("key", F.lit(1 << bits))
    one = F.expr("shiftleft(1L, cast(place & 63 as int))")
    found = (frequent.select(place.alias("place")).groupBy(F.expr("place div 64").alias("at"))
             .agg(F.bit_or(one).alias("set")).toArrow())
    out = np.zeros(max(1, (1 << bits) // 64), dtype=np.int64)
    out[found["at"].to_numpy()] = found["set"].to_numpy()
    return out.view(np.uint64)


def _automata(passing, longest: int):
    """Weighted states of each part's automaton, as phrases with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, part in _texts(batch):
                words = _Words(part, lang)
                yield _row(lang, 0, pa.array([""]), np.array([len(words.starts)]))
                places = words.open(_known(passing), longest)
                symbol = np.zeros(len(words.starts), dtype=np.int64)
                symbol[places[0]] = np.unique(words.hashes[places[0]], return_inverse=True)[1]
                state = np.zeros(len(words.starts), dtype=np.int64)
                for n, at in enumerate(places, 1):
                    arc = state[at] * len(symbol) + symbol[at + n - 1]    # from the state before, by the next word
                    _, first, state[at], weight = np.unique(
                        arc, return_index=True, return_inverse=True, return_counts=True)
                    for i in range(0, len(first), _ROWS):
                        some = slice(i, i + _ROWS)
                        yield _row(lang, n, words.phrases(at[first[some]], n), weight[some])
    return run


def _row(lang: str, n: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(phrases), pa.string()), pa.array(np.full(len(phrases), n, dtype=np.int32)), phrases,
         pa.array(counts.astype(np.int64))], ["lang", "size", "phrase", "count"])


def _exact(value: str | Column) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(20,0)")


def phrase_counts(docs: DataFrame, min_count: int, text_col: str = "text", lang_col: str = "lang",
                  max_words: int = MAX_WORDS, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Every phrase of up to ``max_words`` words that occurs ``min_count`` times in its language.

    Returns ``lang``, ``size`` (words), ``phrase`` and ``count``. A row of size 0
    holds the number of all words of a language.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    texts = texts.where("text is not null")
    context, bits, passing = docs.sparkSession.sparkContext, None, None
    for longest in range(2, max(3, max_words)):
        hashes = (texts.mapInArrow(_count_hashes(passing, longest), "key long, n long")
                  .groupBy("key").agg(F.sum("n").alias("n")))
        found = _filter(hashes.where(F.col("n") >= min_count), filter_bits)
        bits = found if bits is None else bits | found
        passing = context.broadcast(bits)
    states = texts.mapInArrow(_automata(passing, max_words), "lang string, size int, phrase string, count long")
    return (states.groupBy("lang", "size", "phrase").agg(F.sum("count").alias("count"))
            .where((F.col("count") >= min_count) | (F.col("size") == 0)))


def mine_collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = 30,
                      top: int = 2000, absorbed_percent: int = 80, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The ``top`` phrases of two to four words of each language.

    Texts are lower-cased (A to Z) and cut into pieces at sentence marks and
    line ends; phrases lie within a piece. A phrase with ``a`` places scores
    ``2,000,000 a / (l + r)``, rounded down, where ``l`` and ``r`` count the
    places of its two parts; of all ways to cut it in two the lowest score
    counts, of equal ones that with the shorter first part. A phrase inside a
    longer one that has at least ``absorbed_percent`` of its places is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` is the number of
    words in the language. Equal scores rank by ``a``, then by phrase. A null
    text has no words, a null language is called ``und``. Repeated rows count
    each time, other columns are ignored, and an empty table gives no phrase.
    """
    counts = tables.written(phrase_counts(docs, min_count, text_col, lang_col, filter_bits=filter_bits), "collocations")
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1").withColumn("words", words)
    part = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("count").alias("places"))
    join = lambda first, length: F.array_join(F.slice("words", first, length), " ")
    cuts = (phrases.select("lang", "phrase", "words", "size", "count", F.explode(F.expr("sequence(1, size - 1)")).alias("k"))
            .select("lang", "phrase", "count", "k", join(F.lit(1), F.col("k")).alias("first"),
                    join(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest")))
    cuts = (cuts.join(part.withColumnsRenamed({"part": "first", "places": "l"}), ["lang", "first"])
            .join(part.withColumnsRenamed({"part": "rest", "places": "r"}), ["lang", "rest"])
            .withColumn("twice", (F.lit(2_000_000).cast("decimal(7,0)") * _exact("count")))
            .withColumn("both", _exact("l") + _exact("r"))
            .withColumn("score", F.expr("twice div both")))
    weakest = cuts.groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.first("count").alias("a"))

    inner = F.expr("""flatten(transform(sequence(2, size - 1), n ->
                      transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))""")
    longer = (phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.col("count").alias("outer"))
              .groupBy("lang", "phrase").agg(F.max("outer").alias("outer")))
    absorbed = _exact("outer") * 100 >= _exact("a") * absorbed_percent
    left = (weakest.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within slices, so that one language's phrases aren't all sorted in one task.
    shares = F.pmod(F.hash("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    left = (left.withColumn("share", shares)
            .withColumn("place", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*best)))
            .where(F.col("place") <= top))
    ranked = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(
        F.col("rank") <= top)
    total = counts.where("size = 0").select("lang", F.col("count").alias("n"))
    return (ranked.join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
