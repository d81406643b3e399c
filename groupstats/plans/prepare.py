"""Preparing raw survey rows into clean, typed observations.

Raw tables arrive as exported text. Preparation binds the study's roles to
source columns by alias, keeps rows whose salary is a positive number,
bands the remote ratio, decodes seniority codes, settles the company-size
domain and adds the log salary. Companion jobs quarantine rejected rows,
profile missing values and show how every raw code decodes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, StringType, StructField, StructType)

from groupstats.functions.text import (MISSING_TOKENS, SIZE_LEVELS, decode_experience,
                                       experience_level, null_if_missing, parse_number,
                                       remote_status)
from groupstats.operators.roles import ROLE_ALIASES, REQUIRED_ROLES, bind_frame, bind_roles
from groupstats.sources.tables import (PARTNER_TABLE, SURVEY_TABLE, read_partner,
                                       read_survey)

OBSERVATION_COLUMNS = ["country", "salary_in_usd", "remote_status", "experience_level",
                       "company_size", "log_salary"]
SIZE_SHARE_THRESHOLD = 0.8


def typed_roles(raw: DataFrame, passthrough: list[str] | None = None,
                tokens: list[str] = MISSING_TOKENS) -> DataFrame:
    """Bind roles and type them, before any row is dropped.

    Adds ``salary_in_usd`` (number or null), ``remote_status``,
    ``experience_level``, ``country`` and the raw ``company_size`` (missing
    tokens nulled), keeping ``passthrough`` columns first. A source column that
    is called like one of the prepared ones keeps its values as ``source_<name>``.
    """
    roles = bind_frame(raw)
    passthrough = list(passthrough if passthrough is not None
                       else [c for c in raw.columns if c not in roles.values()])
    size_col = roles["company_size"]
    size = (null_if_missing(F.col(size_col), tokens) if size_col
            else F.lit(None).cast("string"))
    return raw.select(
        *[F.col(c).alias(name) for c, name in zip(passthrough, _own_names(passthrough))],
        null_if_missing(F.col(roles["country"]), tokens).alias("country"),
        parse_number(F.col(roles["salary_in_usd"]), tokens=tokens).alias("salary_in_usd"),
        remote_status(F.col(roles["remote_ratio"])).alias("remote_status"),
        experience_level(F.col(roles["experience_level"]), tokens).alias("experience_level"),
        size.alias("company_size"),
    )


def _own_names(columns: list[str]) -> list[str]:
    """Names for source columns that differ from those of the prepared ones, in any case."""
    taken = {c.lower() for c in (*columns, *OBSERVATION_COLUMNS)}
    names = []
    for name in columns:
        if name.lower() in OBSERVATION_COLUMNS:
            name = f"source_{name}"
            while name.lower() in taken:
                name = f"source_{name}"
            taken.add(name.lower())
        names.append(name)
    return names


def size_domain(typed: DataFrame, threshold: float = SIZE_SHARE_THRESHOLD) -> dict:
    """Share of non-missing sizes that are S, M or L among kept rows.

    One aggregated row reaches the driver; the decision is whether the share
    is strictly above ``threshold``.
    """
    kept = typed.where(F.col("salary_in_usd") > 0)
    row = kept.agg(F.count("company_size").alias("n_sizes"),
                   F.count(F.when(F.col("company_size").isin(SIZE_LEVELS), 1)).alias("n_fit")
                   ).first()
    return _domain_decision(int(row["n_sizes"]), int(row["n_fit"]), threshold)


def size_domain_of_groups(groups: DataFrame, n: str = "n",
                          threshold: float = SIZE_SHARE_THRESHOLD) -> dict:
    """:func:`size_domain` from kept rows already counted per raw size label."""
    size = F.col("company_size")
    row = groups.agg(F.sum(F.when(size.isNotNull(), F.col(n))).alias("n_sizes"),
                     F.sum(F.when(size.isin(SIZE_LEVELS), F.col(n))).alias("n_fit")).first()
    return _domain_decision(int(row["n_sizes"] or 0), int(row["n_fit"] or 0), threshold)


def _domain_decision(n_sizes: int, n_fit: int, threshold: float) -> dict:
    share = n_fit / n_sizes if n_sizes else None
    return {"n_sizes": n_sizes, "n_fit": n_fit, "share_fit": share,
            "domain_applied": share is not None and share > threshold}


def settled_size(domain_applied: bool) -> Column:
    """The company size after the domain decision (labels outside S, M, L
    become null when the domain applies)."""
    size = F.col("company_size")
    return F.when(size.isin(SIZE_LEVELS), size) if domain_applied else size


def settle_observations(typed: DataFrame, domain_applied: bool) -> DataFrame:
    """Drop invalid salaries, apply the size domain, add the log salary."""
    size = settled_size(domain_applied)
    other = [c for c in typed.columns if c not in OBSERVATION_COLUMNS]
    return (typed.where(F.col("salary_in_usd") > 0)
                 .select(*other, "country", "salary_in_usd", "remote_status",
                         "experience_level", size.alias("company_size"),
                         F.log(F.col("salary_in_usd")).alias("log_salary")))


def prepare(raw: DataFrame, passthrough: list[str] | None = None,
            tokens: list[str] = MISSING_TOKENS, with_size: bool = True) -> DataFrame:
    """Raw rows to clean observations (roles bound by alias).

    Columns: ``passthrough`` (by default every unbound source column),
    then country, salary_in_usd, remote_status, experience_level,
    company_size and log_salary. Fails naming any missing required role.
    Which sizes count depends on all kept rows, which takes a scan of its own;
    callers that don't need the size leave it out with ``with_size=False``.
    """
    typed = typed_roles(raw, passthrough, tokens)
    if not with_size:
        return settle_observations(typed, False).drop("company_size")
    return settle_observations(typed, size_domain(typed)["domain_applied"])


def prepare_exports(exports: dict[int, DataFrame], path: str) -> DataFrame:
    """Exports whose column names differ, prepared and written as one table.

    Roles bind to each export's own columns and each settles its own size
    domain. ``export`` holds the key of the row's export; other source columns
    pass through and are null where an export lacks them. An export without a
    required role fails, naming the export, the role and its aliases.
    """
    parts = []
    for key, raw in exports.items():
        try:
            part = prepare(raw)
        except ValueError as problem:
            raise ValueError(f"export {key}: {problem}") from problem
        parts.append(part.select(F.lit(key).alias("export"), *part.columns))
    table = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def rejection_reason(salary_text, tokens: list[str] = MISSING_TOKENS):
    """Why a salary text fails preparation, or null if it passes."""
    c = F.col(salary_text) if isinstance(salary_text, str) else salary_text
    value = parse_number(c, tokens=tokens)
    return (F.when(c.isNull() | c.isin(tokens), F.lit("missing"))
             .when(value.isNull(), F.lit("not_a_number"))
             .when(value <= 0, F.lit("not_positive")))


def rejected_rows(raw: DataFrame, keys: list[str], tokens: list[str] = MISSING_TOKENS) -> DataFrame:
    """Rows preparation drops, with ``salary_text`` as stored and a reason."""
    salary_col = bind_frame(raw)["salary_in_usd"]
    reason = rejection_reason(F.col(salary_col), tokens)
    return (raw.select(*keys, F.col(salary_col).alias("salary_text"),
                       reason.alias("reason"))
               .where(F.col("reason").isNotNull()))


def raw_study(raw: DataFrame, tokens: list[str] = MISSING_TOKENS,
              extra: list[str] | None = None) -> DataFrame:
    """The uncleaned table as the hypothesis study reads it.

    Missing tokens become null (so the label NA is null), salary and ratio
    become numbers (zero and negatives stay), labels keep case and spaces.
    """
    return raw.select(
        "response_id", "revision",
        parse_number(F.col("salary_in_usd"), tokens=tokens).alias("salary"),
        parse_number(F.col("remote_ratio"), tokens=tokens).alias("ratio"),
        null_if_missing(F.col("employee_residence"), tokens).alias("employee_residence"),
        null_if_missing(F.col("company_location"), tokens).alias("company_location"),
        null_if_missing(F.col("company_size"), tokens).alias("company_size"),
        *[F.col(c) for c in (extra or [])],
    )


# ---------------------------------------------------------------------------
# Jobs over a data folder.

def raw_study_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncleaned survey rows with numeric salary and ratio."""
    return raw_study(read_survey(spark, data_dir))


def prepare_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean survey observations keyed by response_id and revision."""
    return prepare(read_survey(spark, data_dir), passthrough=["response_id", "revision"])


def prepare_partner_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partner feed prepared into the same observation form."""
    return prepare(read_partner(spark, data_dir), passthrough=["record_ref"])


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows whose salary is not a positive number, with the reason."""
    return rejected_rows(read_survey(spark, data_dir), ["response_id", "revision"])


def combined(survey_obs: DataFrame, partner_obs: DataFrame) -> DataFrame:
    """Stack both feeds' observations with a source label."""
    cols = OBSERVATION_COLUMNS
    return (survey_obs.select(F.lit("survey").alias("source"),
                              F.col("response_id").alias("record_key"), *cols)
            .unionByName(partner_obs.select(F.lit("partner").alias("source"),
                                            F.col("record_ref").alias("record_key"), *cols)))


def combined_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey and partner observations in one table, each with its source."""
    return combined(prepare_observations(spark, data_dir),
                    prepare_partner_submissions(spark, data_dir))


def size_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: how many kept sizes fit S, M, L and whether the domain applies."""
    rows = []
    for name, raw in ((SURVEY_TABLE, read_survey(spark, data_dir)),
                      (PARTNER_TABLE, read_partner(spark, data_dir))):
        typed = typed_roles(raw, passthrough=[])
        kept = typed.where(F.col("salary_in_usd") > 0)
        rows.append(kept.agg(
            F.lit(name).alias("source_table"),
            F.count("company_size").alias("n_sizes"),
            F.count(F.when(F.col("company_size").isin(SIZE_LEVELS), 1)).alias("n_fit")))
    out = rows[0].unionByName(rows[1])
    share = F.try_divide(F.col("n_fit").cast("double"), F.col("n_sizes").cast("double"))
    return out.select("source_table", "n_sizes", "n_fit", share.alias("share_fit"),
                      F.coalesce(share > SIZE_SHARE_THRESHOLD, F.lit(False)).alias("domain_applied"))


def experience_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw seniority text with its count and decodings."""
    raw = read_survey(spark, data_dir)
    c = F.col("experience_level")
    return (raw.where(c.isNotNull()).groupBy(c.alias("raw_value"))
               .agg(F.count(F.lit(1)).alias("n_rows"))
               .select("raw_value", "n_rows",
                       decode_experience(F.col("raw_value")).alias("decoded"),
                       experience_level(F.col("raw_value")).alias("level")))


def remote_status_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw remote-ratio text with its count and band."""
    raw = read_survey(spark, data_dir)
    c = F.col("remote_ratio")
    return (raw.where(c.isNotNull()).groupBy(c.alias("raw_value"))
               .agg(F.count(F.lit(1)).alias("n_rows"))
               .select("raw_value", "n_rows", remote_status(F.col("raw_value")).alias("status")))


def missing_profile(raw: DataFrame, tokens: list[str] = MISSING_TOKENS) -> DataFrame:
    """Per column: row count, nulls and missing tokens, in one scan."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    text_types = ("string",)
    for f in raw.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"null__{f.name}"))
        if f.dataType.typeName() in text_types:
            token = F.count(F.when(c.isin(tokens), 1))
        elif f.dataType.typeName() in ("double", "float"):
            token = F.count(F.when(F.isnan(c), 1))
        else:
            token = F.lit(0).cast("long")
        aggs.append(token.alias(f"token__{f.name}"))
    wide = raw.agg(*aggs)
    pieces = [F.struct(F.lit(f.name).alias("column_name"),
                       F.col(f"null__{f.name}").alias("n_null"),
                       F.col(f"token__{f.name}").alias("n_token"))
              for f in raw.schema.fields]
    return (wide.select("n_rows", F.explode(F.array(*pieces)).alias("p"))
                .select(F.col("p.column_name").alias("column_name"), "n_rows",
                        F.col("p.n_null").alias("n_null"), F.col("p.n_token").alias("n_token")))


def column_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls and missing tokens per raw survey column."""
    return missing_profile(read_survey(spark, data_dir))


RESOLVE_SCHEMA = StructType([
    StructField("source_table", StringType()), StructField("role", StringType()),
    StructField("source_column", StringType()), StructField("required", BooleanType()),
])


def resolve_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which source column each role binds to, per raw table (schemas only)."""
    rows = []
    for name, raw in ((SURVEY_TABLE, read_survey(spark, data_dir)),
                      (PARTNER_TABLE, read_partner(spark, data_dir))):
        for b in bind_roles(raw.columns, ROLE_ALIASES, REQUIRED_ROLES):
            rows.append((name, b.role, b.source_column, b.required))
    return spark.createDataFrame(rows, RESOLVE_SCHEMA)


def latest_rows(raw: DataFrame, key: str = "response_id", version: str = "revision") -> DataFrame:
    """One row per key: the row with the highest version, all columns as stored.

    Whole rows can only be aggregated in sorted order. Rows are dealt out by
    the key first, so they are sorted once and not again before the shuffle.
    A missing version counts as the lowest.
    """
    best = F.max_by(F.struct(*[F.col(c) for c in raw.columns]), F.struct(version))
    return raw.repartition(F.col(key)).groupBy(key).agg(best.alias("_row")).select("_row.*")


def latest_responses_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current answer per response computed in one batch pass."""
    return latest_rows(read_survey(spark, data_dir))

