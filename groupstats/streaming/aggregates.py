"""Streaming counts and cell moments kept current as rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupstats.functions.text import experience_level, null_if_missing, parse_number, remote_status
from groupstats.session import run_folder
from groupstats.streaming.common import (epoch_writer, latest_epoch, read_epochs, read_files,
                                         run_to_end, table_glob)


def prepared_stream(raw: DataFrame) -> DataFrame:
    """Row-local preparation: the salary filter, banding and decoding.

    None of it needs other rows, so it runs unchanged on a stream.
    """
    return (raw.select(null_if_missing(F.col("employee_residence")).alias("country"),
                       parse_number(F.col("salary_in_usd")).alias("salary_in_usd"),
                       remote_status(F.col("remote_ratio")).alias("remote_status"),
                       experience_level(F.col("experience_level")).alias("experience_level"))
               .where(F.col("salary_in_usd") > 0))


def _run_snapshot_aggregate(spark: SparkSession, source: str, out_dir: str, build,
                            max_files_per_trigger: int | None, base_path: str | None) -> DataFrame:
    raw = read_files(spark, source, max_files_per_trigger=max_files_per_trigger,
                     base_path=base_path)
    agg = build(prepared_stream(raw))
    query = (agg.writeStream.outputMode("complete")
                .option("checkpointLocation", f"{out_dir}/checkpoint")
                .foreachBatch(epoch_writer(f"{out_dir}/snapshots"))
                .trigger(availableNow=True)
                .start())
    run_to_end(query)
    return latest_epoch(read_epochs(spark, f"{out_dir}/snapshots"))


def remote_distribution_stream(spark: SparkSession, source: str, out_dir: str,
                               max_files_per_trigger: int | None = None,
                               base_path: str | None = None) -> DataFrame:
    """Country x remote status counts, updated after each micro-batch.

    The aggregation state (one row per pair) lives in the checkpoint, so a
    restart resumes without double counting. Returns the latest snapshot.
    """
    def build(rows: DataFrame) -> DataFrame:
        return (rows.where(F.col("country").isNotNull() & F.col("remote_status").isNotNull())
                    .groupBy("country", "remote_status").agg(F.count(F.lit(1)).alias("n")))
    out = _run_snapshot_aggregate(spark, source, out_dir, build, max_files_per_trigger, base_path)
    return out.select("country", "remote_status", "n")


def cell_moments_stream(spark: SparkSession, source: str, out_dir: str,
                        max_files_per_trigger: int | None = None,
                        base_path: str | None = None) -> DataFrame:
    """n, mean and sd of salary per experience x status cell, kept current.

    Spark's streaming aggregation keeps (n, mean, M2) per cell in the state
    store and merges batches with the stable pairwise update, so the result
    does not depend on how the stream is cut into batches.
    """
    def build(rows: DataFrame) -> DataFrame:
        return (rows.where(F.col("experience_level").isNotNull() & F.col("remote_status").isNotNull())
                    .groupBy("experience_level", "remote_status")
                    .agg(F.count(F.lit(1)).alias("n"), F.avg("salary_in_usd").alias("mean_salary"),
                         F.stddev_samp("salary_in_usd").alias("std_salary")))
    out = _run_snapshot_aggregate(spark, source, out_dir, build, max_files_per_trigger, base_path)
    return out.select("experience_level", "remote_status", "n", "mean_salary",
                      F.when(F.col("n") >= 2, F.col("std_salary")).alias("std_salary"))


def stream_remote_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return remote_distribution_stream(spark, table_glob(data_dir),
                                      run_folder(spark, "stream_remote_distribution"),
                                      base_path=data_dir)


def stream_cell_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_moments_stream(spark, table_glob(data_dir),
                               run_folder(spark, "stream_cell_moments"), base_path=data_dir)
