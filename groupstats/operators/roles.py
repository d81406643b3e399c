"""Bind study roles to source columns by alias."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# Study roles and the column names that may carry them, in priority order.
ROLE_ALIASES = {
    "salary_in_usd": ["salary_in_usd", "Salary_USD", "salaryUSD", "salary"],
    "remote_ratio": ["remote_ratio", "remoteRatio", "remote", "remote_percent"],
    "country": ["employee_residence", "company_location", "company_country"],
    "experience_level": ["experience_level", "experienceLevel", "seniority"],
    "company_size": ["company_size", "companySize"],
}
REQUIRED_ROLES = ["salary_in_usd", "remote_ratio", "country", "experience_level"]


@dataclass(frozen=True)
class RoleBinding:
    role: str
    source_column: str | None
    required: bool


def bind_roles(columns: list[str], aliases: dict[str, list[str]] = ROLE_ALIASES,
               required: list[str] = REQUIRED_ROLES) -> list[RoleBinding]:
    """Bind every role to a column; fail naming the roles that are missing.

    Only column names are inspected, so no Spark job runs.
    """
    bindings = []
    for role, names in aliases.items():
        source = next((name for name in names if name in columns), None)
        bindings.append(RoleBinding(role, source, role in required))
    missing = [b.role for b in bindings if b.required and b.source_column is None]
    if missing:
        detail = "; ".join(f"{r} (any of {', '.join(aliases[r])})" for r in missing)
        raise ValueError(f"missing required columns for roles: {detail}; "
                         f"found columns: {', '.join(columns)}")
    return bindings


def bind_frame(df: DataFrame, aliases: dict[str, list[str]] = ROLE_ALIASES,
               required: list[str] = REQUIRED_ROLES) -> dict[str, str | None]:
    """Role -> bound column name for a DataFrame."""
    return {b.role: b.source_column for b in bind_roles(df.columns, aliases, required)}
