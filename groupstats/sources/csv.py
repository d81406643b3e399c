"""CSV scan and CSV report sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from groupstats.functions.formatting import fixed_decimals
from groupstats.functions.text import MISSING_TOKENS

# Options that make a CSV round trip exact: text keeps its white space,
# quotes are doubled, null is an empty field and empty text a quoted one,
# times carry microseconds in UTC.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
}


def read_csv_export(spark: SparkSession, path: str, schema: StructType,
                    tokens: list[str] = MISSING_TOKENS) -> DataFrame:
    """Read headed CSV files with a declared schema; tokens become null.

    No inference pass runs over the data: the schema names every column and
    type. Text equal to a missing token (exactly, with case) becomes null;
    other text is kept with its white space and case.
    """
    df = (spark.read.options(**CSV_OPTIONS)
          .option("mode", "FAILFAST")
          .schema(schema)
          .csv(path))
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(~c.isin(tokens), c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Write a result as headed CSV at full precision, overwriting.

    Result tables are aggregates; ``single_file`` puts each in one part
    file, in the order of ``df``.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def format_columns(df: DataFrame, decimals: int, columns: list[str] | None = None) -> DataFrame:
    """Turn floating columns into fixed-decimal text; other columns pass."""
    floating = {f.name for f in df.schema.fields
                if f.dataType.typeName() in ("double", "float")}
    chosen = floating if columns is None else set(columns) & floating
    return df.select(*[fixed_decimals(c, decimals).alias(c) if c in chosen else F.col(c)
                       for c in df.columns])


def write_report(df: DataFrame, path: str, order_by: list | None = None,
                 decimals: int | None = None, headers: dict[str, str] | None = None,
                 hidden: tuple[str, ...] = ()) -> None:
    """Write a report table: optional fixed decimals, renamed headers, row order.

    Nulls sort last. ``hidden`` columns may order the rows but aren't written.
    """
    out = df
    if order_by:
        # Sorted inside the one partition that is written, which keeps the order.
        out = out.repartition(1).sortWithinPartitions(
            *(F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by))
    out = out.drop(*hidden)
    if decimals is not None:
        out = format_columns(out, decimals)
    if headers:
        out = out.withColumnsRenamed(headers)
    write_csv(out, path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read back a written CSV as text: every column a string, header kept."""
    return (spark.read.options(**CSV_OPTIONS)
            .option("inferSchema", "false")
            .csv(path))
