"""Cleans a corpus of documents and encodes it for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
one before it kept. ``run`` writes every stage's result to the shared folder and
reads it back, so a later failure doesn't repeat earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from groupstats.llm.decontamination import drop_contaminated
from groupstats.llm.embedding_classifier import train_text_classifier
from groupstats.llm.labels import labelled_sample
from groupstats.llm.near_dedup import drop_near_duplicates
from groupstats.llm.piece_encoding import PieceVocabulary
from groupstats.llm.queries import QUALITY_SAMPLE
from groupstats.llm.substring_dedup import remove_repeats
from groupstats.llm.tables import read, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier, fitted to the labelled ones, takes for low quality."""
    model = train_text_classifier(labelled_sample(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels"), "quality", QUALITY_SAMPLE))
    return docs.where(model.score(F.col("text")) >= 0.5)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages of 35 words or more that occur elsewhere out of the texts.

    A document without such a passage keeps its text as it is; of the others the
    kept words are joined by blanks. ``n_chars`` follows the text.
    """
    left = remove_repeats(docs, keep=tuple(docs.columns))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("carried.text"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return left.select(*(new.get(c, F.col("carried")[c]).cast(t).alias(c) for c, t in docs.dtypes))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of each document, and whether decoding them gives its text back."""
    vocabulary = PieceVocabulary.load()
    return (docs.select("doc_id", "text", vocabulary.encode(F.col("text")).alias("ids"))
            .select("doc_id", "ids", F.size("ids").alias("n_ids"),
                    vocabulary.decode(F.col("ids")).eqNullSafe(F.col("text")).alias("round_trip")))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passage removal", remove_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "pipeline")
    return docs
