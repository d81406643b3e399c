"""Corpus jobs over a data folder: each applies one operator to its whole table.

Every function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from groupstats.llm.collocations import mine_collocations
from groupstats.llm.decision_list import base_failed, learn_decision_list, with_statistics
from groupstats.llm.decontamination import find_contained_items
from groupstats.llm.embedding_classifier import train_text_classifier
from groupstats.llm.html_text import extract_main_text
from groupstats.llm.labels import in_fold, labelled_sample
from groupstats.llm.license_scan import scan_licenses
from groupstats.llm.near_dedup import near_duplicate_groups
from groupstats.llm.piece_encoding import PieceVocabulary
from groupstats.llm.substring_dedup import remove_repeats
from groupstats.llm.tables import read
from groupstats.llm.toxicity import train_toxicity_model
from groupstats.llm.url_filter import judge_urls

QUALITY_SAMPLE = 1000   # labelled texts of each class that a classifier is fitted to
TOXICITY_SAMPLE = 2000
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
             ("allow", "org", "/fr/")]


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 35-word passages that occur elsewhere."""
    return remove_repeats(read(spark, data_dir, "documents")).drop("kept_text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a quarter of the labelled documents is held out of the training."""
    docs, held_out = read(spark, data_dir, "documents"), in_fold("doc_id", 4, 2)
    model = train_toxicity_model(labelled_sample(
        docs, read(spark, data_dir, "labels"), "toxic", TOXICITY_SAMPLE, among=~held_out).persist())
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document; a third of the labelled documents is held out of the training."""
    docs, held_out = read(spark, data_dir, "documents"), in_fold("doc_id", 3, 1)
    model = train_text_classifier(labelled_sample(
        docs, read(spark, data_dir, "labels"), "quality", QUALITY_SAMPLE, among=~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicate documents that each document belongs to."""
    return near_duplicate_groups(read(spark, data_dir, "documents")).drop("key_id", "key_text")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of each document, and whether decoding them gives its text back."""
    vocabulary = PieceVocabulary.load()
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    encoded = docs.withColumn("ids", vocabulary.encode(F.col("text")))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_ids"),
                          vocabulary.decode(F.col("ids")).eqNullSafe(F.col("text")).alias("round_trip"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of the item that they hold."""
    return find_contained_items(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")).drop(
        "key_id", "key_text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each web page."""
    return extract_main_text(read(spark, data_dir, "pages"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and the verdict of rules learned from labelled ones."""
    docs = read(spark, data_dir, "documents")
    rules = learn_decision_list(labelled_sample(docs, read(spark, data_dir, "labels"), "quality", QUALITY_SAMPLE))
    return (with_statistics(docs.select("doc_id", "text"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    base_failed().alias("base_failed"), (~base_failed() & rules.keeps()).alias("kept")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by rules on its URL and on its aliases."""
    return judge_urls(read(spark, data_dir, "pages"), URL_RULES)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that each document names or quotes."""
    return scan_licenses(read(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The firmest phrases of two to four words in each language."""
    return mine_collocations(read(spark, data_dir, "documents"))
