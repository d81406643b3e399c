"""Streaming preparation with a quarantine table and a settled size domain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupstats.functions.text import SIZE_LEVELS
from groupstats.operators.roles import bind_frame
from groupstats.plans.prepare import SIZE_SHARE_THRESHOLD, rejection_reason, typed_roles
from groupstats.session import run_folder
from groupstats.streaming.common import read_epochs, read_files, run_to_end, table_glob

KEYS = ["response_id", "revision"]


def _batch_writer(out_dir: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.select(*KEYS, *[c for c in bind_frame(batch).values() if c]).persist()
        typed = typed_roles(batch, passthrough=KEYS)
        kept = (typed.where(F.col("salary_in_usd") > 0)
                     .withColumn("log_salary", F.log("salary_in_usd")))
        kept.write.mode("overwrite").parquet(f"{out_dir}/prepared/epoch={epoch_id}")
        (batch.select(*KEYS, F.col("salary_in_usd").alias("salary_text"),
                      rejection_reason(F.col("salary_in_usd")).alias("reason"))
              .where(F.col("reason").isNotNull())
              .write.mode("overwrite").parquet(f"{out_dir}/rejected/epoch={epoch_id}"))
        batch.unpersist()
    return write


def prepare_stream(spark: SparkSession, source: str, out_dir: str,
                   max_files_per_trigger: int | None = None,
                   base_path: str | None = None) -> DataFrame:
    """Prepare rows as they arrive; rejected rows go to the quarantine table.

    Kept rows are stored with their size label as read. The size domain
    depends on every row read so far, so it is settled when the prepared
    table is read: one aggregate over the stored sizes decides whether
    labels outside S, M, L become null. After the whole table has streamed
    through, the result equals the batch preparation.
    """
    raw = read_files(spark, source, max_files_per_trigger=max_files_per_trigger,
                     base_path=base_path)
    query = (raw.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
                .foreachBatch(_batch_writer(out_dir))
                .trigger(availableNow=True).start())
    run_to_end(query)
    return prepared_view(spark, out_dir)


def prepared_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """The prepared table with the size domain settled over all rows so far."""
    stored = read_epochs(spark, f"{out_dir}/prepared").drop("epoch")
    row = stored.agg(F.count("company_size").alias("n"),
                     F.count(F.when(F.col("company_size").isin(SIZE_LEVELS), 1)).alias("fit")).first()
    applied = bool(row["n"]) and row["fit"] / row["n"] > SIZE_SHARE_THRESHOLD
    size = F.col("company_size")
    if applied:
        size = F.when(size.isin(SIZE_LEVELS), size)
    return stored.select(*KEYS, "country", "salary_in_usd", "remote_status", "experience_level",
                         size.alias("company_size"), "log_salary")


def quarantine_view(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_epochs(spark, f"{out_dir}/rejected").drop("epoch")


def stream_prepare_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_stream(spark, table_glob(data_dir),
                          run_folder(spark, "stream_prepare_observations"), base_path=data_dir)
