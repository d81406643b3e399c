"""Streaming jobs: batch cutting and restarts do not change the result."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, spark_rows
from groupstats.plans import distribution, prepare
from groupstats.plans.interaction import cell_stats
from groupstats.streaming import aggregates, arrivals, prepare_stream


@pytest.fixture(scope="module")
def arrival_files(spark, data_root):
    """The smallest survey table cut into four files in arrival order."""
    folder = tempfile.mkdtemp(prefix="arrivals-")
    raw = spark.read.parquet(f"{data_root}/sf0.001/survey_responses.parquet")
    rows = raw.orderBy("ingested_at", "response_id", "revision").collect()
    step = len(rows) // 4 + 1
    paths = []
    for i in range(4):
        part = spark.createDataFrame(rows[i * step:(i + 1) * step], raw.schema)
        path = f"{folder}/staged/part{i}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return folder, paths, raw


def feed(folder, paths, upto):
    live = f"{folder}/live"
    os.makedirs(live, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        target = f"{live}/part{i}.parquet"
        if not os.path.exists(target):
            src = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
            os.link(f"{p}/{src}", target)
    return live


def test_stream_counts_resume(spark, arrival_files):
    folder, paths, raw = arrival_files
    out = tempfile.mkdtemp(prefix="dist-")
    live = feed(folder, paths, 2)
    aggregates.remote_distribution_stream(spark, live, out, max_files_per_trigger=1)
    live = feed(folder, paths, 4)
    result = aggregates.remote_distribution_stream(spark, live, out, max_files_per_trigger=1)
    again = aggregates.remote_distribution_stream(spark, live, out, max_files_per_trigger=1)
    expected = distribution.status_counts(prepare.prepare(raw, ["response_id", "revision"]))
    assert_same_rows(spark_rows(result), spark_rows(expected))
    assert_same_rows(spark_rows(again), spark_rows(expected))


def test_stream_cell_moments_match_batch(spark, arrival_files):
    folder, paths, raw = arrival_files
    live = feed(folder, paths, 4)
    out = tempfile.mkdtemp(prefix="cells-")
    result = aggregates.cell_moments_stream(spark, live, out, max_files_per_trigger=1)
    batch = cell_stats(prepare.prepare(raw, ["response_id", "revision"]))
    expected = batch.select("experience_level", "remote_status", "n", "mean_salary", "std_salary")
    assert_same_rows(spark_rows(result), spark_rows(expected), rel=1e-9)


def test_stream_prepare_and_quarantine(spark, arrival_files):
    folder, paths, raw = arrival_files
    out = tempfile.mkdtemp(prefix="prep-")
    prepare_stream.prepare_stream(spark, feed(folder, paths, 1), out, max_files_per_trigger=1)
    result = prepare_stream.prepare_stream(spark, feed(folder, paths, 4), out, max_files_per_trigger=1)
    expected = prepare.prepare(raw, ["response_id", "revision"])
    assert_same_rows(spark_rows(result), spark_rows(expected))
    quarantine = prepare_stream.quarantine_view(spark, out)
    assert quarantine.count() + result.count() == raw.count()


def test_latest_responses_upsert(spark, arrival_files):
    _, paths, raw = arrival_files
    folder, out = tempfile.mkdtemp(prefix="latest-feed-"), tempfile.mkdtemp(prefix="latest-")
    # Newest files first, so that old revisions arrive after newer ones.
    for upto in (2, 4, 4):
        result = arrivals.latest_responses_stream(spark, feed(folder, paths[::-1], upto), out,
                                                  max_files_per_trigger=1)
    assert_same_rows(spark_rows(result), spark_rows(prepare.latest_rows(raw)))


def test_daily_late_split_resume(spark, arrival_files, data_root):
    folder, paths, raw = arrival_files
    out = tempfile.mkdtemp(prefix="daily-")
    arrivals.daily_late_split(spark, feed(folder, paths, 3), out, max_files_per_trigger=1)
    result = arrivals.daily_late_split(spark, feed(folder, paths, 4), out, max_files_per_trigger=1)
    total = sum(r["n_total"] for r in result.collect())
    assert total == raw.dropDuplicates(["response_id", "revision"]).count()
    batch = arrivals.daily_late_split(spark, f"{data_root}/sf0.001/survey_responses[.]parquet",
                                      tempfile.mkdtemp(prefix="daily-batch-"),
                                      base_path=f"{data_root}/sf0.001")
    assert_same_rows(spark_rows(result), spark_rows(batch))


def test_daily_counts_keep_rows_of_files_that_arrive_late(spark, arrival_files):
    _, paths, raw = arrival_files
    folder = tempfile.mkdtemp(prefix="newest-first-")
    out = tempfile.mkdtemp(prefix="newest-first-out-")
    for upto in (1, 2, 3, 4):
        result = arrivals.daily_late_split(spark, feed(folder, paths[::-1], upto), out)
    distinct = raw.where("submitted_at is not null").dropDuplicates(["response_id", "revision"])
    late = F.col("ingested_at") > F.col("submitted_at") + F.expr("INTERVAL 30 DAYS")
    want = distinct.groupBy(F.to_date("submitted_at").alias("submit_day")).agg(
        F.count_if(~late).alias("n_on_time"), F.count_if(late).alias("n_late"), F.count("*").alias("n_total"))
    assert_same_rows(spark_rows(result), spark_rows(want))
    settled = spark.read.parquet(f"{out}/settled_days")
    assert settled.where("submit_day >= open_from").count() == 0 < settled.where("submit_day is not null").count()
