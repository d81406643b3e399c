"""Bounded samples of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, per_class: int,
                    id_col: str = "doc_id", text_col: str = "text", among: Column | None = None) -> DataFrame:
    """Texts and labels of at most ``per_class`` documents of each class 0 and 1.

    ``among`` restricts the label rows that may be used. Null ids and labels
    are left out, and so are ids that carry both labels. The choice follows a
    hash of the id, so it is the same in every run. The sampled ids are bounded
    by ``2 * per_class`` rows and therefore safe to broadcast.
    """
    usable = labels.where(among) if among is not None else labels
    one = (usable.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
           .where("id is not null and label in (0, 1)")
           .groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("high"))
           .where("label = high").select("id", "label", F.xxhash64("id").alias("draw")))
    chosen = None
    for label in (0, 1):
        part = one.where(F.col("label") == label).orderBy("draw", "id").limit(per_class)
        chosen = part if chosen is None else chosen.union(part)
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .join(F.broadcast(chosen.select("id", "label")), "id").select("text", "label"))


def in_fold(id_col: str, folds: int, fold: int) -> Column:
    """Whether the id's CRC-32, taken of its decimal text, falls in one of ``folds`` folds; a null id never does."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))
