"""How remote work is distributed across countries and years.

Counts of prepared observations per country and remote status, their row
percents, the supported countries, the wide report with counts and
percents, the stacked-bar geometry, and yearly shares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groupstats.functions.text import REMOTE_LEVELS
from groupstats.operators.describe import group_counts, order_number, share_of_group, top_k
from groupstats.plans.prepare import prepare
from groupstats.sources.csv import read_text_lines, write_report
from groupstats.sources.tables import read_survey

STATUS_NAMES = ["on_site", "hybrid", "remote"]
REPORT_HEADERS = {"on_site": "On-site", "hybrid": "Hybrid", "remote": "Remote"}


def _observations(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    return prepare(read_survey(spark, data_dir), passthrough=extra or [], with_size=False)


def status_counts(obs: DataFrame) -> DataFrame:
    return group_counts(obs, ["country", "remote_status"])


def country_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per observed (country, remote status) pair."""
    return status_counts(_observations(spark, data_dir))


def country_status_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts with the country total and row percent."""
    return share_of_group(status_counts(_observations(spark, data_dir)), ["country"])


def country_totals(obs: DataFrame) -> DataFrame:
    return group_counts(obs.where(F.col("remote_status").isNotNull()), ["country"], "total")


def supported_countries(spark: SparkSession, data_dir: str, min_n: int = 50,
                        top_n: int = 20) -> DataFrame:
    """Countries with at least ``min_n`` rows, largest first, top ``top_n``."""
    totals = country_totals(_observations(spark, data_dir))
    return top_k(totals, "country", "total", top_n, min_n=min_n).select("country", "total", "rank")


def distribution(obs: DataFrame, min_n: int = 50, top_n: int = 20) -> DataFrame:
    """Wide report: per supported country the three status counts and percents.

    One aggregation produces every count (absent statuses are 0); the
    support filter and top-N follow on the small per-country table.
    """
    rows = obs.where(F.col("country").isNotNull() & F.col("remote_status").isNotNull())
    aggs = [F.count(F.when(F.col("remote_status") == lv, 1)).alias(name)
            for lv, name in zip(REMOTE_LEVELS, STATUS_NAMES)]
    wide = rows.groupBy("country").agg(*aggs, F.count(F.lit(1)).alias("total"))
    kept = top_k(wide, "country", "total", top_n, min_n=min_n, rank="_rank")
    pct = [(100.0 * F.col(n) / F.col("total")).alias(f"pct_{n}") for n in STATUS_NAMES]
    order = order_number([F.col("remote").desc(), F.col("hybrid").desc(),
                          F.col("on_site").desc(), F.col("country").asc()], "row_order")
    return kept.select("country", *STATUS_NAMES, "total", *pct, order)


def distribution_report(spark: SparkSession, data_dir: str, min_n: int = 50,
                        top_n: int = 20) -> DataFrame:
    """Remote, hybrid and on-site counts and percents for the largest countries."""
    return distribution(_observations(spark, data_dir), min_n, top_n)


def write_distribution(report: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the counts table and the two-decimal percent table, overwriting."""
    counts_path = f"{out_dir}/remote_distribution_by_country_counts.csv"
    pct_path = f"{out_dir}/remote_distribution_by_country_pct.csv"
    write_report(report.select("country", *STATUS_NAMES, "row_order"), counts_path,
                 order_by=["row_order"], headers=REPORT_HEADERS, hidden=("row_order",))
    pct = report.select("country", *[F.col(f"pct_{n}").alias(n) for n in STATUS_NAMES], "row_order")
    write_report(pct, pct_path, order_by=["row_order"], decimals=2, headers=REPORT_HEADERS, hidden=("row_order",))
    return {"counts": counts_path, "pct": pct_path}


def export_percent_table(report: DataFrame, path: str) -> DataFrame:
    """Write the percent table as a headed two-decimal CSV and read it back.

    Returns one row per data line: ``line`` (1-based, the report's row
    order) and the fields as text.
    """
    pct = report.select("country", *[F.col(f"pct_{n}").alias(n) for n in STATUS_NAMES], "row_order")
    write_report(pct, path, order_by=["row_order"], decimals=2, headers=REPORT_HEADERS, hidden=("row_order",))
    back = read_text_lines(report.sparkSession, path)
    # One small file is read by one task in file order.
    numbered = back.withColumn("_pos", F.monotonically_increasing_id())
    return numbered.select(order_number([F.col("_pos")], "line"), "country",
                           F.col("On-site").alias("on_site"), F.col("Hybrid").alias("hybrid"),
                           F.col("Remote").alias("remote"))


def csv_result_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distribution percent table written as CSV, read back as text."""
    from groupstats.session import run_folder
    folder = out_dir or run_folder(spark, "csv_result_export")
    return export_percent_table(distribution_report(spark, data_dir),
                                f"{folder}/remote_distribution_by_country_pct.csv")


def share_stack(report: DataFrame) -> DataFrame:
    """Start and stop of each status in a 100% bar per reported country."""
    on, hy, re_ = (F.col(f"pct_{n}") for n in STATUS_NAMES)
    parts = F.array(
        F.struct(F.lit("On-site").alias("remote_status"), on.alias("pct"), F.lit(0.0).alias("start")),
        F.struct(F.lit("Hybrid").alias("remote_status"), hy.alias("pct"), on.alias("start")),
        F.struct(F.lit("Remote").alias("remote_status"), re_.alias("pct"), (on + hy).alias("start")))
    return (report.select("country", F.inline(parts))
                  .withColumn("stop", F.col("start") + F.col("pct")))


def remote_share_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    return share_stack(distribution_report(spark, data_dir))


def yearly_shares(obs: DataFrame) -> DataFrame:
    """Status shares per work year; absent statuses appear with n = 0."""
    rows = obs.where(F.col("work_year").isNotNull() & F.col("remote_status").isNotNull())
    aggs = [F.count(F.when(F.col("remote_status") == lv, 1)).alias(name)
            for lv, name in zip(REMOTE_LEVELS, STATUS_NAMES)]
    wide = rows.groupBy("work_year").agg(*aggs, F.count(F.lit(1)).alias("total"))
    parts = F.array(*[F.struct(F.lit(lv).alias("remote_status"), F.col(name).alias("n"))
                      for lv, name in zip(REMOTE_LEVELS, STATUS_NAMES)])
    return (wide.select("work_year", "total", F.inline(parts))
                .select("work_year", "remote_status", "n", "total",
                        (100.0 * F.col("n") / F.col("total")).alias("pct")))


def yearly_remote_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_shares(_observations(spark, data_dir, extra=["work_year"]))
