"""A text classifier on averaged subword embeddings.

Words and byte n-grams are hashed to learned vectors; their mean over a whole
text goes through a softmax layer. Vectors and layer are trained together by
stochastic gradient descent in NumPy on a bounded labelled sample. Since the
layer is linear in the mean, the trained model is kept as one number for each
hash bucket, and scoring a text is a vectorised lookup over all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from groupstats.llm.wordhash import Block, blocks

BUCKET_BITS = 16
NGRAMS = (3, 4)
_REPEATED, _CHANGED = 0, 1    # buckets that say whether a word equals the one before it


def _buckets(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each kind of feature: its bucket at every place, and each row's first and last place."""
    data = block.bytes.astype(np.uint32)
    for n in NGRAMS:
        if len(data) >= n:
            code = data[:len(data) - n + 1].copy()
            for i in range(1, n):
                code |= data[i:len(data) - n + 1 + i] << np.uint32(8 * i)
            code = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * n)
            yield (code >> np.uint32(32 - BUCKET_BITS), block.row_bytes[:-1].clip(max=len(code)),
                   np.maximum(block.row_bytes[1:] - n + 1, block.row_bytes[:-1]).clip(max=len(code)))
    words = block.hashes()
    yield (words >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32), block.row_words[:-1], block.row_words[1:]
    same = np.r_[False, words[1:] == words[:-1]] if len(words) else np.zeros(0, bool)
    first = np.minimum(block.row_words[:-1] + 1, block.row_words[1:])
    yield np.where(same, np.uint32(_REPEATED), np.uint32(_CHANGED)), first, block.row_words[1:]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket frequencies of each labelled text: at most one entry for each bucket, however long the text."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            parts = list(_buckets(block))
            buckets, shares = [], []
            for r in range(block.rows):
                found = np.bincount(np.concatenate([p[a[r]:b[r]] for p, a, b in parts]), minlength=1)
                used = np.flatnonzero(found)
                buckets.append(used.astype(np.int32))
                shares.append((found[used] / max(found.sum(), 1)).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label")[block.first_row:block.first_row + block.rows],
                 pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))],
                ["label", "buckets", "shares"])


@dataclass
class TextClassifier:
    """What each bucket adds to the log odds of label 1, and the log odds of a text without features."""

    values: np.ndarray
    bias: float

    def log_odds(self, block: Block) -> np.ndarray:
        total, count = np.zeros(block.rows), np.zeros(block.rows)
        for bucket, first, last in _buckets(block):
            sums = np.r_[0.0, np.cumsum(self.values[bucket], dtype=np.float64)]
            total += sums[last] - sums[first]
            count += last - first
        return total / np.maximum(count, 1) + self.bias

    def score(self, text: Column) -> Column:
        """Probability of label 1 for a text column; null counts as an empty text."""
        model = self

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            odds = [model.log_odds(block) for block in blocks(texts)]
            return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(odds or [np.zeros(0)]), -50, 50))))
        return probability(text)


def train_text_classifier(sample: DataFrame, dimensions: int = 8, epochs: int = 6, rate: float = 40.0,
                          seed: int = 7) -> TextClassifier:
    """Fit the classifier to a bounded sample with columns ``text`` and ``label`` (0 or 1).

    A sample without rows of both classes gives a constant score near the only
    class seen, or 0.5 for an empty sample.
    """
    rows = sample.mapInArrow(_counts, "label int, buckets array<int>, shares array<float>").toArrow()
    label = rows.column("label").to_numpy()
    ones = int(label.sum())
    if ones in (0, len(label)):
        return TextClassifier(np.zeros(1 << BUCKET_BITS, np.float32), 5.0 * ((ones > 0) - (ones < len(label))))
    lists = [rows.column(c).combine_chunks() for c in ("buckets", "shares")]
    offsets, (bucket, share) = lists[0].offsets.to_numpy(), (x.values.to_numpy() for x in lists)
    draw = np.random.default_rng(seed)
    order = np.lexsort((bucket[offsets[:-1].clip(max=len(bucket) - 1)], np.diff(offsets), label))  # whatever order the tasks end in
    vectors = draw.normal(0, 0.1, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    layer, bias = draw.normal(0, 0.1, (dimensions, 2)), np.zeros(2)
    weight = np.array([len(label) / 2 / (len(label) - ones), len(label) / 2 / ones])    # both classes count alike
    steps = epochs * len(order)
    for step in range(steps):
        if step % len(order) == 0:
            order = draw.permutation(order)
        i = order[step % len(order)]
        at = slice(offsets[i], offsets[i + 1])
        mean = share[at] @ vectors[bucket[at]]
        out = mean @ layer + bias
        out = np.exp(out - out.max())
        out /= out.sum()
        out[label[i]] -= 1
        out *= weight[label[i]] * (1 - step / steps)
        back = layer @ out
        layer -= 0.5 * np.outer(mean, out)
        bias -= 0.05 * out
        vectors[bucket[at]] -= rate * share[at][:, None] * back
    gain = layer[:, 1] - layer[:, 0]
    return TextClassifier((vectors @ gain).astype(np.float32), float(bias[1] - bias[0]))
