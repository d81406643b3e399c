"""Daily submissions by event time with late arrivals kept apart, and the
current answer per response maintained as an upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from groupstats.plans.prepare import latest_rows
from groupstats.session import run_folder
from groupstats.streaming.common import (epoch_writer, read_epochs, read_files, run_to_end,
                                         table_glob)
from groupstats.sources.tables import PARTNER_SCHEMA, PARTNER_TABLE, SURVEY_SCHEMA

LATE_AFTER_DAYS = 30
SETTLED = "submit_day date, n_on_time long, open_from date, epoch int"


def _day(ts) -> F.Column:
    """UTC calendar day of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def is_late(event: str = "submitted_at", arrival: str = "ingested_at") -> F.Column:
    return F.col(arrival) > F.col(event) + F.expr(f"INTERVAL {LATE_AFTER_DAYS} DAYS")


def daily_late_split(spark: SparkSession, source: str, out_dir: str,
                     max_files_per_trigger: int | None = None,
                     base_path: str | None = None) -> DataFrame:
    """Daily counts by event time; late rows are stored apart, not dropped.

    Each batch writes the keys of its on-time rows with their day, and its late
    rows to a table of late arrivals; reading them back collapses copies. Once
    the arrivals are 30 days past a day, its keys are counted for good and not
    read again. A file that comes after that has its days counted anew, so no
    row is lost whatever order the files arrive in. Both queries keep checkpoints
    and write batches idempotently, so a restart neither loses nor doubles rows.
    """
    raw = read_files(spark, source, max_files_per_trigger=max_files_per_trigger,
                     base_path=base_path)
    on_time = raw.where(F.col("submitted_at").isNotNull() & ~F.coalesce(is_late(), F.lit(False))).select(
        _day(F.col("submitted_at")).alias("submit_day"), "response_id", "revision",
        _day(F.col("ingested_at")).alias("arrival_day"))
    write_keys, write_days = epoch_writer(f"{out_dir}/on_time_keys"), epoch_writer(f"{out_dir}/settled_days")

    def count_batch(batch: DataFrame, epoch: int) -> None:
        # Sorted files let later reads skip the days that they don't ask for.
        write_keys(batch.distinct().sort("submit_day", "response_id"), epoch)
        write_days(_settled_days(spark, out_dir, epoch), epoch)
    q1 = (on_time.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint_on_time")
                 .foreachBatch(count_batch).trigger(availableNow=True).start())
    late = raw.where(is_late()).select("response_id", "revision", "submitted_at", "ingested_at")
    q2 = (late.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint_late")
              .foreachBatch(epoch_writer(f"{out_dir}/late_arrivals"))
              .trigger(availableNow=True).start())
    run_to_end(q1)
    run_to_end(q2)
    return daily_view(spark, out_dir)


def _on_time_keys(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_epochs(spark, f"{out_dir}/on_time_keys",
                       "submit_day date, response_id long, revision int, arrival_day date, epoch int")


def _count_days(keys: DataFrame) -> DataFrame:
    return (keys.select("submit_day", "response_id", "revision").distinct()
                .groupBy("submit_day").agg(F.count(F.lit(1)).alias("n_on_time")))


def _settled_days(spark: SparkSession, out_dir: str, epoch: int) -> DataFrame:
    """Counts of the days that a batch closes or adds rows to after their close.

    ``open_from`` is the first day that on-time rows can still arrive for. It
    stands in every row, and in one row without a day.
    """
    keys = _on_time_keys(spark, out_dir).where(F.col("epoch") <= epoch)
    oldest, newest = keys.where(F.col("epoch") == epoch).agg(
        F.min("submit_day"), F.date_sub(F.max("arrival_day"), LATE_AFTER_DAYS)).first()
    before = None
    if epoch > 0:
        before = (read_epochs(spark, f"{out_dir}/settled_days", SETTLED).where(F.col("epoch") < epoch)
                  .agg(F.max("open_from")).first()[0])
    since = min((day for day in (oldest, before) if day), default=None)
    open_from = F.lit(max((day for day in (newest, before) if day), default=None)).cast("date")
    closed = _count_days(keys.where((F.col("submit_day") >= F.lit(since).cast("date"))
                                    & (F.col("submit_day") < open_from)))
    marker = spark.range(1).select(F.lit(None).cast("date").alias("submit_day"),
                                   F.lit(None).cast("long").alias("n_on_time"))
    return closed.union(marker).withColumn("open_from", open_from)


def daily_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct on-time rows for each day joined with the distinct late ones."""
    settled = read_epochs(spark, f"{out_dir}/settled_days", SETTLED)
    open_from = settled.agg(F.max("open_from")).first()[0]
    keys = _on_time_keys(spark, out_dir)
    if open_from is not None:
        keys = keys.where(F.col("submit_day") >= F.lit(open_from))
    on_time = (settled.where("submit_day is not null").groupBy("submit_day")
                      .agg(F.max_by("n_on_time", "epoch").alias("n_on_time")).union(_count_days(keys)))
    late_rows = read_epochs(spark, f"{out_dir}/late_arrivals",
                            "response_id long, revision int, submitted_at timestamp, "
                            "ingested_at timestamp, epoch int")
    late = (late_rows.dropDuplicates(["response_id", "revision"])
                     .groupBy(_day(F.col("submitted_at")).alias("submit_day"))
                     .agg(F.count(F.lit(1)).alias("n_late")))
    both = on_time.join(late, on="submit_day", how="full")
    n_on = F.coalesce(F.col("n_on_time"), F.lit(0)).cast("long")
    n_late = F.coalesce(F.col("n_late"), F.lit(0)).cast("long")
    return both.select("submit_day", n_on.alias("n_on_time"), n_late.alias("n_late"),
                       (n_on + n_late).alias("n_total"))


def daily_submissions_late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_late_split(spark, table_glob(data_dir),
                            run_folder(spark, "daily_submissions_late_split"), base_path=data_dir)


def latest_responses_stream(spark: SparkSession, source: str, out_dir: str,
                            key: str = "response_id", version: str = "revision",
                            max_files_per_trigger: int | None = None,
                            base_path: str | None = None,
                            schema: StructType = SURVEY_SCHEMA) -> DataFrame:
    """Upsert each arriving batch into a table keyed by ``key``.

    A batch writes the highest version that it holds of each key; reading takes
    the highest version over all batches, so arrival order does not matter. A
    replayed batch rewrites its own rows from the same input, so restarts
    neither lose nor double rows.
    """
    raw = read_files(spark, source, schema, max_files_per_trigger=max_files_per_trigger,
                     base_path=base_path)
    write = epoch_writer(f"{out_dir}/latest")
    query = (raw.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
                .foreachBatch(lambda batch, epoch: write(latest_rows(batch, key, version), epoch))
                .trigger(availableNow=True).start())
    run_to_end(query)
    stored = read_epochs(spark, f"{out_dir}/latest",
                         StructType(schema.fields + [StructField("epoch", IntegerType())]))
    return latest_rows(stored.select(*raw.columns), key, version)


def latest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_responses_stream(spark, table_glob(data_dir),
                                   run_folder(spark, "latest_responses"), base_path=data_dir)


def partner_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per partner record, with redelivered copies collapsed."""
    return latest_responses_stream(spark, table_glob(data_dir, PARTNER_TABLE),
                                   run_folder(spark, "partner_latest_records"), key="record_ref",
                                   version="received_at", base_path=data_dir, schema=PARTNER_SCHEMA)
