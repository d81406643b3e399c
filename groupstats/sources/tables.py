"""Declared schemas and readers of the study's raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType, DoubleType)

SURVEY_TABLE = "survey_responses"
PARTNER_TABLE = "partner_submissions"
PVALUE_TABLE = "pvalue_families"

SURVEY_SCHEMA = StructType([
    StructField("response_id", LongType()),
    StructField("revision", IntegerType()),
    StructField("submitted_at", TimestampType()),
    StructField("ingested_at", TimestampType()),
    StructField("work_year", IntegerType()),
    StructField("experience_level", StringType()),
    StructField("employment_type", StringType()),
    StructField("job_title", StringType()),
    StructField("salary", StringType()),
    StructField("salary_currency", StringType()),
    StructField("salary_in_usd", StringType()),
    StructField("employee_residence", StringType()),
    StructField("remote_ratio", StringType()),
    StructField("company_location", StringType()),
    StructField("company_size", StringType()),
    StructField("respondent_note", StringType()),
])

PARTNER_SCHEMA = StructType([
    StructField("record_ref", LongType()),
    StructField("received_at", TimestampType()),
    StructField("Salary_USD", StringType()),
    StructField("salary", StringType()),
    StructField("remoteRatio", StringType()),
    StructField("company_country", StringType()),
    StructField("seniority", StringType()),
    StructField("companySize", StringType()),
    StructField("job_title", StringType()),
])

PVALUE_SCHEMA = StructType([
    StructField("family_id", LongType()),
    StructField("test_label", StringType()),
    StructField("p_value", DoubleType()),
    StructField("reported_at", TimestampType()),
])

SCHEMAS = {SURVEY_TABLE: SURVEY_SCHEMA, PARTNER_TABLE: PARTNER_SCHEMA,
           PVALUE_TABLE: PVALUE_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder, with the columns that it has.

    Columns with a declared type are read as that type; others pass as stored.
    A column that the file lacks stays absent, so that roles bind to real
    columns and a missing one is reported.
    """
    path = table_path(data_dir, name)
    found = spark.read.parquet(path)
    declared = {f.name: f for f in SCHEMAS.get(name, StructType())}
    if not declared:
        return found
    return spark.read.schema(StructType([declared.get(f.name, f) for f in found.schema])).parquet(path)


def read_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SURVEY_TABLE)


def read_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PARTNER_TABLE)


def read_pvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PVALUE_TABLE)
