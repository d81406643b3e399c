"""groupstats: compare groups in large tables with Spark.

The library turns raw survey-style tables into clean observations and runs
group comparisons on them: distributions and pivots, Welch tests, chi-square,
ANOVA, Tukey-Kramer, false-discovery control, exact and approximate
quantiles, and a least-squares fit with HC3 robust errors and adjusted means.
Every statistic is computed from distributed aggregates, so observation rows
stay in Spark and only small per-group tables reach the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
