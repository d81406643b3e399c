"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from groupstats.sources.tables import SURVEY_SCHEMA, SURVEY_TABLE


def table_glob(data_dir: str, name: str = SURVEY_TABLE) -> str:
    """A file-stream path that matches one table file of a data folder."""
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def read_files(spark: SparkSession, source: str, schema: StructType = SURVEY_SCHEMA,
               max_files_per_trigger: int | None = None,
               base_path: str | None = None) -> DataFrame:
    """Stream Parquet files from ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(source)


def epoch_writer(path: str):
    """foreachBatch sink writing each batch to ``path/epoch=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")
    return write


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def read_epochs(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """All batches written by :func:`epoch_writer`, with their ``epoch``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(path)


def latest_epoch(df: DataFrame) -> DataFrame:
    """Rows of the highest epoch (the last complete snapshot)."""
    last = df.agg(F.max("epoch").alias("_last"))
    return df.join(F.broadcast(last), F.col("epoch") == F.col("_last")).drop("_last", "epoch")
