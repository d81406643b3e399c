"""What changed between the revisions of an answer, and salaries summed up day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from groupstats.functions.text import parse_number
from groupstats.plans.prepare import latest_rows, prepare
from groupstats.session import run_folder
from groupstats.sources.tables import read_survey

SKETCH_SIZE = 1000      # a rank is off by some 0.3% of the rows at most


def utc_day(moment) -> F.Column:
    """UTC calendar day of a timestamp, independent of the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))


def changes(raw: DataFrame, key: str = "response_id", version: str = "revision",
            ignored: tuple[str, ...] = ("submitted_at", "ingested_at")) -> DataFrame:
    """One row for each column that differs between a revision and the one before it.

    Rows equal in key and version count once, and revisions may leave out numbers.
    A null differs from every value but null. ``usd_ratio`` tells by which factor
    a dollar salary changed, where both are positive numbers. Answers of one
    revision are found by their keys alone, so their other columns aren't moved.
    """
    columns = [c for c in raw.columns if c not in (key, version, *ignored)]
    several = raw.groupBy(key).agg(F.min(version).alias("low"), F.max(version).alias("high")).where("low < high")
    rows = (raw.join(several.select(key), key, "left_semi").dropDuplicates([key, version])
            .select(key, version, F.struct(*(F.col(c).cast("string").alias(c) for c in columns)).alias("new")))
    before = Window.partitionBy(key).orderBy(version)
    pairs = rows.select("*", F.lag(version).over(before).alias("_earlier"), F.lag("new").over(before).alias("old"))
    answers = F.array(*(F.struct(F.lit(c).alias("changed_column"), F.col("old")[c].alias("old_value"),
                                 F.col("new")[c].alias("new_value")) for c in columns))
    changed = (pairs.where("_earlier is not null")
               .select(key, version, F.col("_earlier").alias(f"previous_{version}"), F.inline(answers))
               .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))
    old, new = (parse_number(F.col(c)) for c in ("old_value", "new_value"))
    ratio = F.when((F.col("changed_column") == "salary_in_usd") & (old > 0) & (new > 0), new / old)
    return changed.select(key, version, "changed_column", f"previous_{version}", "old_value", "new_value",
                          ratio.alias("usd_ratio"))


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What people correct in their answers, and by how much."""
    return changes(read_survey(spark, data_dir))


def write_daily_sketches(current: DataFrame, path: str, size: int = SKETCH_SIZE) -> None:
    """Write one small salary summary per country and UTC day of submission.

    ``current`` holds one row per answer; those without a valid salary or country are left out.
    """
    (prepare(current, passthrough=["submitted_at"], with_size=False).where("country is not null")
     .groupBy("country", utc_day(F.col("submitted_at")).alias("day"))
     .agg(F.count(F.lit(1)).alias("n"), F.expr(f"kll_sketch_agg_double(salary_in_usd, {size})").alias("sketch"))
     .write.parquet(path))


def period_quartiles(sketches: DataFrame, period: F.Column, name: str) -> DataFrame:
    """Row counts and approximate quartiles of each country and ``period``, an expression of ``day``."""
    merged = sketches.groupBy("country", period.alias(name)).agg(
        F.sum("n").alias("n"), F.expr("kll_merge_agg_double(sketch)").alias("sketch"))
    at = lambda q: F.expr(f"kll_sketch_get_quantile_double(sketch, {q}D)")
    return merged.select("country", name, "n", at(0.25).alias("q1"), at(0.5).alias("median"), at(0.75).alias("q3"))


def daily_salary_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly salary quartiles per country, read off the written daily summaries alone."""
    path = f"{run_folder(spark, 'daily_salary_sketches')}/sketches"
    write_daily_sketches(latest_rows(read_survey(spark, data_dir)), path)
    return period_quartiles(spark.read.parquet(path), F.trunc("day", "quarter"), "quarter_start")
