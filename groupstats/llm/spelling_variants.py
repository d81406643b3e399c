"""Groups rare words with the frequent word that they are one letter away from.

Two words one edit apart agree before the edit and behind it. Each word is
therefore filed twice, without its second and without its first half, beside the
words that agree in the other one. Files that are still large are split by halves of what
is left, again and again, so that a common beginning or ending never
gathers many words in one task.

Within a file the words are sorted and compared by dynamic programming. Words with a
common beginning are neighbours there, so each row of the edit matrix is worked out once
for the whole range that shares it, only in the band that one edit can reach, and a range
is left as soon as its common beginning is more than one edit off.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from groupstats.llm import tables

MIN_LENGTH = 7
FILE_WORDS = 2000          # larger files are split further
_HELD = 1 << 20            # letters compared at once
_FAR = np.int8(3)


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of each range [first, last), and the range each belongs to."""
    size = last - first
    owner = np.repeat(np.arange(len(size)), size)
    return np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + first[owner], owner


def one_edit_pairs(letters: np.ndarray, size: np.ndarray, file: np.ndarray, short: np.ndarray,
                   to_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words of one file that differ by one inserted, deleted or replaced letter.

    ``letters`` has one row for each word, sorted by file and letters and padded
    with 0; a word of a file has ``short`` letters, or one more. Pairs of two
    shorter words come in both orders, others with the shorter word first. A pair
    whose longer word ends in the extra letter counts where ``to_end`` is set.
    """
    n, width = letters.shape
    starts = np.r_[True, file[1:] != file[:-1]]
    differs = letters[1:] != letters[:-1]
    shared = np.r_[0, np.where(differs.any(axis=1), differs.argmax(axis=1), width)]
    shared[starts] = -1
    padded = np.zeros((n, width + 2), dtype=letters.dtype)
    padded[:, 1:-1] = letters
    query = np.flatnonzero(size == short)
    begin = np.flatnonzero(starts)
    end = np.r_[begin[1:], n]
    own = np.cumsum(starts)[query] - 1
    low, high = begin[own], end[own]
    left, middle, right = (np.full(len(query), v, dtype=np.int8) for v in (3, 0, 1))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for depth in range(1, width + 1):
        heads = np.flatnonzero(shared < depth)      # the first word of each range that shares so many letters
        until = np.r_[heads[1:], n]
        at, owner = _ranges(np.searchsorted(heads, low), np.searchsorted(heads, high))
        word = heads[at]
        full = size[word] >= depth
        word, owner, high = word[full], owner[full], until[at[full]]
        query = query[owner]
        letter = letters[word, depth - 1]
        left, middle, right = left[owner], middle[owner], right[owner]
        before, here = padded[query, depth - 1], padded[query, depth]
        after = padded[query, np.minimum(depth + 1, width + 1)]
        left = np.minimum(left + (letter != before), middle + 1)
        middle = np.minimum(np.minimum(middle + (letter != here), right + 1), left + 1)
        right = np.minimum(right + (letter != after), middle + 1)
        middle = np.where(short[query] < depth, _FAR, middle).astype(np.int8)
        right = np.where(short[query] < depth + 1, _FAR, right).astype(np.int8)
        left = left.astype(np.int8)
        same = (size[word] == depth) & (short[query] == depth) & (middle == 1)
        found.append((query[same], word[same]))
        longer = np.flatnonzero((size[word] == depth) & (short[query] == depth - 1) & (left == 1))
        q, w = query[longer], word[longer]
        inside = (letters[q] != letters[w]).argmax(axis=1) < short[q]
        found.append((q[inside | to_end[q]], w[inside | to_end[q]]))
        near = np.minimum(np.minimum(left, middle), right) <= 1
        query, low, high = query[near], word[near], high[near]
        left, middle, right = left[near], middle[near], right[near]
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, int),) * 2


def _letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of each string, padded with 0, and the number of them."""
    text = np.array(column.to_pylist(), dtype=np.str_)
    wide = text.view(np.uint32).reshape(len(text), -1) if text.dtype.itemsize else np.zeros((len(text), 1), np.uint32)
    return wide, np.char.str_len(text)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent near words of each word within its file, and how many near words it has there."""
    def compared(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        letters, size = _letters(table["rest"])
        file = np.cumsum(np.r_[0, table["file"].to_numpy()[1:] != table["file"].to_numpy()[:-1]])
        a, b = one_edit_pairs(letters, size, file, table["room"].to_numpy(), table["to_end"].to_numpy())
        both = size[a] != size[b]
        word, other = np.r_[a, b[both]], np.r_[b, a[both]]
        n = table["n"].to_numpy()
        order = np.lexsort((-n[other], word))
        word, other = word[order], other[order]
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]]) if len(word) else np.zeros(0, int)
        count = np.diff(np.r_[first, len(word)])
        near = np.zeros(len(word), dtype=np.int64)
        near[first] = count
        best = n[other] == np.repeat(n[other[first]], count)
        names = table["word"]
        return pa.RecordBatch.from_arrays(
            [names.take(pa.array(word[best])).combine_chunks(), pa.array(near[best]),
             names.take(pa.array(other[best])).combine_chunks(), pa.array(n[other[best]])],
            ["word", "n_near", "form", "form_n"])

    held, letters = [], 0
    for batch in batches:
        held.append(batch)
        letters += batch.num_rows * (1 + max(batch.column("room").to_numpy(), default=0))
        if letters < _HELD:
            continue
        table = pa.Table.from_batches(held)
        file = table["file"].to_numpy()
        last = int(np.searchsorted(file, file[-1]))     # the last file may go on in the next batch
        if last:
            yield compared(table.slice(0, last))
        held = table.slice(last).to_batches()
        letters = 0
    if held and sum(b.num_rows for b in held):
        yield compared(pa.Table.from_batches(held))


def _filed(words: DataFrame) -> DataFrame:
    """Name the file of each word: what it shares with the others there.

    A file compares words of ``size`` letters with each other and with words
    of one more; they may differ between letters ``a`` and ``b``.
    """
    extra = F.length("word") - F.col("size")
    head, tail = F.expr("substring(word, 1, a)"), F.substring(F.col("word"), F.col("b") + extra + 1, F.length("word"))
    return (words.withColumn("rest", F.substring(F.col("word"), F.col("a") + 1, F.col("b") - F.col("a") + extra))
            .withColumn("key", F.concat_ws("|", "size", "a", "b", head, tail)))


def near_words(words: DataFrame, file_words: int = FILE_WORDS) -> DataFrame:
    """For each ``word`` with words one edit away: their number and the most frequent one.

    ``words`` has distinct words and their counts ``n``. Returns ``word``,
    ``n_near``, ``form`` and ``form_n``; of equally frequent words the one
    first in code-point order is taken.
    """
    sizes = F.array(F.length("word"), F.length("word") - 1)
    halves = lambda a, b: F.array(F.struct(a.alias("a"), ((a + b) / 2).cast("int").alias("b")),
                                  F.struct(((a + b) / 2).cast("int").alias("a"), b.alias("b")))
    open_ = (words.select("word", "n", F.explode(sizes).alias("size")).where("size > 0")
             .select("*", F.inline(halves(F.lit(0), F.col("size"))))).where("a < b")
    ready = None
    while True:
        filed = _filed(open_)
        large = (filed.groupBy("key").agg(F.count(F.lit(1)).alias("words"), F.max(F.expr("b - a")).alias("room"))
                 .where((F.col("words") > file_words) & (F.col("room") > 1)).select("key"))
        large = tables.written(large, "variants")
        if large.isEmpty():
            ready = filed if ready is None else ready.unionByName(filed)
            break
        small = filed.join(large, "key", "left_anti").select(filed.columns)
        ready = small if ready is None else ready.unionByName(small)
        open_ = tables.written(
            filed.join(large, "key", "left_semi").select("word", "n", "size", F.inline(halves(F.col("a"), F.col("b")))),
            "variants")
    compared = (ready.withColumn("file", F.xxhash64("key")).withColumn("room", F.expr("b - a"))
                .withColumn("to_end", F.expr("b = size")).select("file", "key", "rest", "room", "to_end", "word", "n")
                .repartition("file").sortWithinPartitions("file", "key", "rest")
                .drop("key").mapInArrow(_compare, "word string, n_near long, form string, form_n long"))
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (compared.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")))


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` until a word without a form; returns ``word`` and ``root``.

    Every round doubles the steps taken. Forms must not run in circles, which
    the rising word counts rule out.
    """
    roots = tables.written(forms.select("word", F.col("form").alias("root")), "variants")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = tables.written(roots.join(further, "root", "left"), "variants")
        if joined.where("next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(counted: DataFrame, times: int = 10, file_words: int = FILE_WORDS) -> DataFrame:
    """The usual form of each word of a vocabulary ``word``, ``n``.

    A word's form is the most frequent word one edit away, if that is at least
    ``times`` as frequent; ``root`` is the last form in a chain of them, or the
    word itself. Returns ``word, form, root, n, n_near, form_n`` with one row for each
    word. An empty vocabulary gives no rows; null words are left out.
    """
    words = counted.where("word is not null").select("word", F.col("n").cast("long").alias("n"))
    near = words.join(near_words(words, file_words), "word", "left")
    usual = F.col("form_n") >= F.col("n") * times
    near = tables.written(near.select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n")), "variants")
    roots = last_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 2) -> DataFrame:
    """Count the rows of ``word``; returns ``word`` and ``n`` of those that are long and frequent enough.

    Null words aren't counted.
    """
    return (words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))
