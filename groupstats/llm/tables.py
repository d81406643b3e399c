"""Shared pieces of the corpus operators: reading tables, row keys, scratch tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from groupstats.session import run_folder, shared_folder

# ASCII white space: blank, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def row_key(id_col: Column, text_col: Column) -> list[Column]:
    """Two non-null columns that name a document row by its id and content.

    Rows with a missing or repeated id stay apart unless their texts are equal
    too, and equal rows get equal results anyway. The key depends on content
    only, so a recomputed partition yields the same keys.
    """
    return [F.coalesce(id_col.cast("long"), F.lit(-1)).alias("key_id"),
            F.xxhash64(id_col.isNull(), text_col).alias("key_text")]


def keyed_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each row as one struct ``row`` beside its key, whatever its columns are called."""
    return docs.select(*row_key(F.col(id_col), F.col(text_col)), F.struct("*").alias("row"))


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared checkpoint folder and read it back.

    Later stages then reread files instead of recomputing the rows when an
    executor is lost. A session that names no shared folder falls back to the
    checkpoint folder of its context, which local runs and tests set.
    """
    spark = df.sparkSession
    shared_folder(spark)
    path = f"{run_folder(spark, job)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def few_rows(df: DataFrame, limit: int) -> bool:
    """Whether ``df`` has at most ``limit`` rows, read without counting further."""
    return df.limit(limit + 1).count() <= limit
