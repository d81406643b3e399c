"""Least squares on categorical factors from cell moments, with HC3 errors.

Every predictor is categorical, so all rows of one factor cell share a
design row x. The fit needs only the cell count n, mean m and centred sum of
squares ss of the response:

    B = pinv(sum n x x')        coef = B sum n m x        h = x' B x
    V = B [sum x x' (ss + n (m - x' coef)^2) / (1 - h)^2] B

which is exactly the row-level HC3 estimator. One factor, such as the country,
may have very many levels. No row has two of them, so their block of X'X is
diagonal and is eliminated: each level's cells are centred on the level's mean,
only the few other terms are solved for on the driver, and the levels'
coefficients and variances follow in one row each. Where the data leave a
combination of terms undetermined, the solution is projected on the directions
they do determine, which gives the pseudo-inverse. Cells with leverage 1 (within
1e-10) contribute nothing to the middle sum and are reported.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from groupstats.functions import distributions as dist
from groupstats.session import cut_lineage

log = logging.getLogger(__name__)

LEVERAGE_TOL = 1e-10
RANK_TOL = 1e-11            # of terms scaled to length 1
_SPREAD = 16                # rows that the cells of a base level are dealt to
BROADCAST_ROWS = 100_000    # lookup rows hold a few labels and numbers: some 20 MB
Z_975 = 1.959963984540054


@dataclass
class Design:
    """Terms of the model y ~ C(a) * C(b) + C(c) + C(d) with treatment coding
    (with ``interact`` false: y ~ C(a) + C(b) + ..., main effects only).

    ``factors`` lists (column, levels) for the two interacting factors first,
    then the additive ones; the first level of each is the base. Terms are
    the intercept, each factor's non-base levels in order, then the
    interaction with the first factor varying fastest. ``own`` names an
    additive factor of many levels, which the fit then keeps in Spark.
    """
    factors: list[tuple[str, list[str]]]
    names: list[str] = field(default_factory=list)
    offsets: list[int] = field(default_factory=list)
    inter_offset: int = 0
    interact: bool = True
    own: str | None = None

    def __post_init__(self):
        names, offsets = ["Intercept"], []
        for colname, levels in self.factors:
            offsets.append(len(names))
            names += [f"C({colname})[T.{lv}]" for lv in levels[1:]]
        self.inter_offset = len(names)
        if self.interact:
            (ca, la), (cb, lb) = self.factors[0], self.factors[1]
            for vb in lb[1:]:
                for va in la[1:]:
                    names.append(f"C({ca})[T.{va}]:C({cb})[T.{vb}]")
        self.names = names
        self.offsets = offsets

    @property
    def p(self) -> int:
        return len(self.names)

    def interaction_positions(self) -> list[int]:
        return list(range(self.inter_offset, self.p))

    def own_levels(self) -> list[str]:
        return next((levels for name, levels in self.factors if name == self.own), [])

    def rest(self) -> Design:
        """The same model without the factor ``own``."""
        return Design([f for f in self.factors if f[0] != self.own], interact=self.interact)

    def rest_positions(self) -> np.ndarray:
        """Where the terms of :meth:`rest` stand among all terms."""
        start = next((o for o, f in zip(self.offsets, self.factors) if f[0] == self.own), 0)
        at = np.arange(self.p)
        return at[(at < start) | (at >= start + max(0, len(self.own_levels()) - 1))]

    def keys(self) -> list[str]:
        return [c for c, _ in self.factors]


@dataclass
class FittedModel:
    """Coefficients and their covariance, split in two.

    ``few`` and ``few_cov`` cover the terms of ``design.rest()``. The terms of
    the factor ``design.own`` are rows of ``levels``, one per level but the
    base: coefficient, variance, and covariance with the few terms (``link``).
    No row of data has two levels, so predictions need nothing else.
    """
    design: Design
    few: np.ndarray
    few_cov: np.ndarray
    rank: int
    n_obs: int
    n_cells: int
    leverage_one_rows: int
    levels: DataFrame | None = None

    def _level_rows(self) -> list:
        return self.levels.orderBy("position").collect() if self.levels is not None else []

    @cached_property
    def coef(self) -> np.ndarray:
        """All coefficients in the order of ``design.names``."""
        out = np.zeros(self.design.p)
        out[self.design.rest_positions()] = self.few
        for r in self._level_rows():
            out[r.position] = r.coef
        return out

    @cached_property
    def cov(self) -> np.ndarray:
        """The whole covariance matrix, for designs of few terms."""
        rest, rows = self.design.rest_positions(), self._level_rows()
        out = np.zeros((self.design.p, self.design.p))
        out[np.ix_(rest, rest)] = self.few_cov
        if rows:
            at = [r.position for r in rows]
            link, mean = np.array([r.link for r in rows]), np.array([r.mean for r in rows])
            block = -(link @ mean.T + mean @ link.T + mean @ self.few_cov @ mean.T)
            np.fill_diagonal(block, [r.var for r in rows])
            out[np.ix_(at, at)] = block
            out[np.ix_(at, rest)] = link
            out[np.ix_(rest, at)] = link.T
        return out

    def few_rows(self) -> list[tuple]:
        """Position, name, coefficient, error, z and p of the terms outside ``design.own``."""
        return [(int(i), self.design.names[i], float(b), *_tests(float(b), float(v)))
                for i, b, v in zip(self.design.rest_positions(), self.few, np.diag(self.few_cov))]


def _tests(coef: float, var: float) -> tuple[float, float | None, float | None]:
    """Standard error, z value and two-sided normal p-value; the latter null without an error."""
    se = math.sqrt(max(var, 0.0))
    z = coef / se if se > 0 else None
    return se, z, math.erfc(abs(z) / math.sqrt(2.0)) if z is not None else None


COEF_SCHEMA = StructType([
    StructField("position", IntegerType()), StructField("term", StringType()),
    StructField("coef", DoubleType()), StructField("se", DoubleType()),
    StructField("z_value", DoubleType()), StructField("p_value", DoubleType()),
])


def cell_moments(rows: DataFrame, keys: list[str], y: str, by: list[str] | None = None) -> DataFrame:
    """Reduce fit rows to one row per factor cell: n, mean and ss of y."""
    by = list(by or [])
    return (rows.groupBy(*by, *keys)
                .agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("m"),
                     F.coalesce(F.var_samp(y) * (F.count(F.lit(1)) - 1), F.lit(0.0)).alias("ss")))


def small(df: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a lookup table of few rows; a longer one is joined as Spark sees fit."""
    return F.broadcast(df) if n_rows <= BROADCAST_ROWS else df


def _with_active_by(cells: DataFrame, by: str, by_type: str, designs: dict) -> DataFrame:
    """Add each cell's active term indexes under its stratum's design.

    A small table (stratum, level, term index, 1-based level position) per
    factor is joined on the stratum and the factor value, and the
    interaction index is formed from the two positions, so the plan does
    not grow with the number of strata.
    """
    spark = cells.sparkSession
    first = next(iter(designs.values()))
    out = cells
    for k, (colname, _) in enumerate(first.factors):
        rows = []
        for st, design in designs.items():
            levels = design.factors[k][1]
            start = design.offsets[k]
            rows += [(st, lv, (start + i - 1) if i > 0 else None, i + 1)
                     for i, lv in enumerate(levels)]
        table = spark.createDataFrame(rows, f"{by} {by_type}, {colname} string, _t{k} int, _p{k} int")
        out = out.join(small(table, len(rows)), on=[by, colname], how="left")
    parts = [F.lit(0)] + [F.col(f"_t{k}") for k in range(len(first.factors))]
    helper = [f"_t{k}" for k in range(len(first.factors))] + [f"_p{k}" for k in range(len(first.factors))]
    if first.interact:
        rows = [(st, d.inter_offset, len(d.factors[0][1]) - 1) for st, d in designs.items()]
        shape = spark.createDataFrame(rows, f"{by} {by_type}, _io int, _wa int")
        out = out.join(small(shape, len(rows)), on=[by], how="left")
        pa, pb = F.col("_p0"), F.col("_p1")
        parts.append(F.when((pa > 1) & (pb > 1),
                            F.col("_io") + (pb - 2) * F.col("_wa") + (pa - 2)))
        helper += ["_io", "_wa"]
    active = F.filter(F.array(*[c.cast("int") for c in parts]), lambda x: x.isNotNull())
    return out.withColumn("_active", active).drop(*helper)


def _by_level(cells: DataFrame, designs: dict, by: str, by_type: str) -> DataFrame:
    """One row per stratum and level of the own factor, with its cells.

    A level has as many cells as the other factors have combinations. Cells of
    the base level have no term of their own and are dealt out instead.
    """
    first = next(iter(designs.values()))
    cells = _with_active_by(cells, by, by_type, {s: d.rest() for s, d in designs.items()})
    level = F.lit(None).cast("string")
    if first.own:
        base = [(s, d.own_levels()[0]) for s, d in designs.items()]
        table = small(cells.sparkSession.createDataFrame(base, f"{by} {by_type}, _base string"), len(base))
        cells, level = cells.join(table, by), F.when(F.col(first.own) != F.col("_base"), F.col(first.own))
    cells = cells.withColumn("_level", level)
    spread = F.when(F.col("_level").isNull(), F.pmod(F.hash(*first.keys()), F.lit(_SPREAD)))
    return (cells.groupBy(F.col(by).alias("_stratum"), "_level", spread.alias("_spread"))
            .agg(F.collect_list(F.struct("_active", "n", "m", "ss")).alias("cells")).drop("_spread"))


@dataclass
class _Part:
    """The cells of some levels of one stratum as arrays, a row of 0 and 1 per cell for the few terms."""
    levels: pa.Array
    level: np.ndarray       # of each cell
    x: np.ndarray
    n: np.ndarray
    m: np.ndarray
    ss: np.ndarray

    def __post_init__(self):
        self.own = self.levels.is_valid().to_numpy(zero_copy_only=False).astype(float)
        self.rows = self.sums(self.n)
        self.mean = self.sums(self.n[:, None] * self.x) / self.rows[:, None] * self.own[:, None]
        self.y = self.sums(self.n * self.m) / self.rows * self.own
        self.off = self.x - self.mean[self.level]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sums of cell values for each level."""
        out = np.zeros((len(self.levels),) + values.shape[1:])
        np.add.at(out, self.level, values)
        return out


def _parts(batch: pa.RecordBatch, terms: dict) -> Iterator[tuple[object, _Part]]:
    """The strata of a batch of level rows."""
    batch = batch.sort_by("_stratum")
    strata = batch.column("_stratum").to_pylist()
    begin = [i for i, s in enumerate(strata) if i == 0 or s != strata[i - 1]]
    for a, b in zip(begin, begin[1:] + [len(strata)]):
        rows = batch.slice(a, b - a)
        cells = rows.column("cells")
        size, inner = np.diff(cells.offsets.to_numpy()), cells.flatten()
        active = inner.field("_active")
        each = np.diff(active.offsets.to_numpy())
        x = np.zeros((len(each), terms[strata[a]]))
        x[np.repeat(np.arange(len(each)), each), active.flatten().to_numpy()] = 1.0
        n, m, ss = (inner.field(c).to_numpy(zero_copy_only=False).astype(float) for c in ("n", "m", "ss"))
        yield strata[a], _Part(rows.column("_level"), np.repeat(np.arange(b - a), size), x, n, m, ss)


@dataclass
class _Solved:
    """The few terms of a stratum, once the levels are eliminated."""
    inverse: np.ndarray     # of their products within levels
    few: np.ndarray
    free: np.ndarray        # directions that the rows leave undetermined
    rank: int


def _solve(within: np.ndarray, total: np.ndarray, xy: np.ndarray) -> _Solved:
    """Solve the reduced equations; terms are scaled, so that rare ones count as much as common ones."""
    scale = 1.0 / np.sqrt(np.where(total > 0, total, 1.0))
    values, vectors = np.linalg.eigh(within * np.outer(scale, scale))
    kept = values > RANK_TOL
    inverse = (vectors[:, kept] / values[kept]) @ vectors[:, kept].T * np.outer(scale, scale)
    return _Solved(inverse, inverse @ xy, scale[:, None] * vectors[:, ~kept], int(kept.sum()))


def _added(table: DataFrame) -> dict:
    """The arrays ``sums`` of all rows added up for each stratum."""
    out: dict = {}
    for stratum, values in table.select("_stratum", "sums").collect():
        out[stratum] = out.get(stratum, 0.0) + np.array(values)
    return out


def _cut(values: np.ndarray, *shapes: tuple) -> list[np.ndarray]:
    """Take arrays of these shapes off a flat one."""
    ends = np.cumsum([int(np.prod(s)) for s in shapes])
    return [part.reshape(s) for part, s in zip(np.split(values, ends), shapes)]


def _products(terms: dict):
    """Per stratum: products of the centred few terms with each other and with the response."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sums = [], []
            for stratum, c in _parts(batch, terms):
                weighted = c.off * c.n[:, None]
                names.append(stratum)
                sums.append(np.concatenate([(weighted.T @ c.off).ravel(), c.n @ c.x, weighted.T @ (c.m - c.y[c.level])]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, batch.schema.field("_stratum").type), pa.array(sums, pa.list_(pa.float64()))],
                ["_stratum", "sums"])
    return run


def _level_effects(terms: dict, solved: dict, tol: float):
    """A row per level with its coefficient and variance parts, and a row of sums per stratum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = batch.schema.field("_stratum").type
            for stratum, c in _parts(batch, terms):
                s = solved[stratum]
                lever = (c.own / c.rows)[c.level] + np.einsum("ij,jk,ik->i", c.off, s.inverse, c.off)
                # A mean that the fit meets up to rounding has no residual.
                left = c.m - c.y[c.level] - c.off @ s.few
                left[np.abs(left) <= 1e-12 * np.maximum(np.abs(c.m), 1.0)] = 0.0
                one = np.abs(1.0 - lever) < tol
                weight = np.where(one, 0.0, (c.ss + c.n * left ** 2) / np.where(one, 1.0, 1.0 - lever) ** 2)
                own = c.own > 0
                mean, rows = c.mean[own], c.rows[own]
                coef = c.y[own] - mean @ s.few
                var = c.sums(weight)[own] / rows ** 2
                link = c.sums(weight[:, None] * c.off)[own] @ s.inverse / rows[:, None]
                sums = np.concatenate([
                    ((c.off * weight[:, None]).T @ c.off).ravel(), (mean.T @ mean).ravel(),
                    ((mean * var[:, None]).T @ mean).ravel(), -(mean.T @ link).ravel(), -(mean.T @ coef),
                    [c.n.sum(), len(c.n), c.n[one].sum(), own.sum()]])
                lists = pa.list_(pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([stratum] * (len(coef) + 1), kind),
                     pa.array(c.levels.filter(pa.array(own)).to_pylist() + [None], pa.string()),
                     pa.array([*coef, None], pa.float64()), pa.array([*var, None], pa.float64()),
                     pa.array([*link, None], lists), pa.array([*mean, None], lists),
                     pa.array([None] * len(coef) + [sums], lists)],
                    ["_stratum", "level", "coef", "var", "link", "mean", "sums"])
    return run


@dataclass
class _Projection:
    """Takes a solution to the directions that the rows determine, which makes it the one of least length."""
    shift: np.ndarray
    keep: np.ndarray
    free: np.ndarray
    cov: np.ndarray

    def levels(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = lambda name: batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1)
            mean, link = flat("mean"), flat("link")
            own = batch.column("var").to_numpy()
            coef = batch.column("coef").to_numpy() + mean @ self.shift
            link = link @ self.keep.T + own[:, None] * (mean @ self.free)
            inner = np.einsum("ij,jk,ik->i", mean, self.cov, mean)
            var = own - 2 * (link * mean).sum(axis=1) + inner
            size = own + 2 * (np.abs(link) * mean).sum(axis=1) + np.einsum("ij,jk,ik->i", mean, np.abs(self.cov), mean)
            var[np.abs(var) <= 1e-13 * size] = 0.0
            tests = [_tests(float(b), float(v)) for b, v in zip(coef, var)]
            lists = pa.list_(pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("level"), pa.array(coef), *(pa.array([t[i] for t in tests], pa.float64()) for i in range(3)),
                 pa.array(var), pa.array(list(link - mean @ self.cov), lists), pa.array(list(mean), lists)],
                ["level", "coef", "se", "z_value", "p_value", "var", "link", "mean"])


def _project(s: _Solved, middle, squares, spread, cross, back) -> tuple[np.ndarray, _Projection]:
    """Coefficients and covariance of the few terms in the full model.

    A variance that is zero but for rounding becomes zero, with its covariances: a
    term that only rows of leverage 1 inform has no variance left, and the sum then
    keeps a remainder far below the size of its summands.
    """
    q = len(s.few)
    free = np.zeros((q, q))
    if s.free.shape[1]:
        free = s.free @ np.linalg.inv(s.free.T @ (np.eye(q) + squares) @ s.free) @ s.free.T
    keep = np.eye(q) - free @ (np.eye(q) + squares)
    shift = free @ (s.few + back)
    first = keep @ s.inverse @ middle @ s.inverse @ keep.T
    mixed = free @ cross @ keep.T
    cov = first + free @ spread @ free - mixed - mixed.T
    size = np.einsum("ij,jk,ik->i", np.abs(keep @ s.inverse), np.abs(middle), np.abs(keep @ s.inverse))
    none = np.abs(np.diag(cov)) <= 1e-13 * size
    cov[none, :] = 0.0
    cov[:, none] = 0.0
    return s.few - shift, _Projection(shift, keep, free, cov)


LEVEL_SCHEMA = ("level string, coef double, se double, z_value double, p_value double, var double, "
                "link array<double>, mean array<double>")


def fit_cells_by(cells: DataFrame, designs: dict, by: str,
                 tol: float = LEVERAGE_TOL) -> dict:
    """Fit one model per stratum of ``by`` (a column of ``cells``), each with
    its own design, in two passes over the cells of all strata.

    ``designs`` maps each stratum value to its :class:`Design` (all with the
    same factor columns). Only sums over the terms outside ``Design.own`` reach
    the driver. Returns stratum value -> :class:`FittedModel`.
    """
    by_type = cells.schema[by].dataType.simpleString()
    terms = {s: d.rest().p for s, d in designs.items()}
    own = next(iter(designs.values())).own
    levels = cut_lineage(_by_level(cells.where(F.col(by).isin(list(designs))), designs, by, by_type))
    solved = {s: _solve(*_cut(v, (terms[s], terms[s]), (terms[s],), (terms[s],))) for s, v in
              _added(levels.mapInArrow(_products(terms), f"_stratum {by_type}, sums array<double>")).items()}
    effects = cut_lineage(levels.mapInArrow(
        _level_effects(terms, solved, tol), f"_stratum {by_type}, level string, coef double, var double, "
                                            "link array<double>, mean array<double>, sums array<double>"))
    models = {}
    for s, sums in _added(effects.where("sums is not null")).items():
        design, q = designs[s], terms[s]
        *parts, counts = _cut(sums, (q, q), (q, q), (q, q), (q, q), (q,), (4,))
        few, projection = _project(solved[s], *parts)
        n_obs, n_cells, lev1, found = (int(v) for v in counts)
        table = None
        if own:
            known = list(enumerate(design.own_levels()[1:], design.offsets[design.keys().index(own)]))
            position = cells.sparkSession.createDataFrame(known, "position int, level string")
            table = (effects.where(F.col("level").isNotNull() & F.col("_stratum").eqNullSafe(F.lit(s)))
                     .drop("_stratum", "sums").mapInArrow(projection.levels, LEVEL_SCHEMA)
                     .join(small(position, len(known)), "level"))
        models[s] = FittedModel(design, few, projection.cov, found + solved[s].rank, n_obs, n_cells, lev1, table)
        if models[s].rank < design.p:
            log.warning("design for %s=%s is rank deficient: rank %d of %d terms", by, s, models[s].rank, design.p)
        if lev1:
            log.warning("%d rows with leverage 1 (%s=%s) were left out of the HC3 sum; "
                        "errors that depend on them are understated", lev1, by, s)
    return models


def fit_cells(cells: DataFrame, design: Design, tol: float = LEVERAGE_TOL) -> FittedModel:
    """Fit the model from cell moments (see the module notes)."""
    return fit_cells_by(cells.withColumn("_stratum", F.lit(0)), {0: design}, "_stratum", tol)[0]


def coefficients(spark: SparkSession, model: FittedModel) -> DataFrame:
    """One row per term: coefficient, HC3 error, z value and normal p-value."""
    few = spark.createDataFrame(model.few_rows(), COEF_SCHEMA)
    if model.levels is None:
        return few
    term = F.concat(F.lit(f"C({model.design.own})[T."), "level", F.lit("]"))
    return few.unionByName(model.levels.select("position", term.alias("term"), "coef", "se", "z_value", "p_value"))


def wald_interactions(spark: SparkSession, model: FittedModel) -> DataFrame:
    """Joint chi-square test that every interaction coefficient is zero."""
    idx = model.design.interaction_positions()
    schema = "stat double, df double, p_value double"
    if not idx:
        return spark.createDataFrame([(None, None, None)], schema)
    among = np.isin(model.design.rest_positions(), idx)
    values, vectors = np.linalg.eigh(model.few_cov[np.ix_(among, among)])
    kept = values > 1e-12 * max(values.max(), 0.0)      # the same directions count in both
    stat = float((((model.few[among] @ vectors[:, kept]) ** 2) / values[kept]).sum())
    dof = int(kept.sum())
    p = float(dist.chi2_sf(np.array([stat]), np.array([float(dof)]))[0]) if dof > 0 else None
    return spark.createDataFrame([(stat, float(dof), p)], schema)


def _with_active(df: DataFrame, design: Design) -> DataFrame:
    """Add each row's active term indexes under one design."""
    return _with_active_by(df.withColumn("_one_fit", F.lit(0)), "_one_fit", "int", {0: design}).drop("_one_fit")


def _fitted(few: np.ndarray, cov: np.ndarray):
    """Fitted value and variance of rows, from their active few terms and the links of their level."""
    @F.pandas_udf("pred double, var double")
    def fitted(active: pd.Series, link: pd.Series) -> pd.DataFrame:
        x = np.zeros((len(active), len(few)))
        x[np.repeat(np.arange(len(active)), active.map(len)), np.concatenate([*active, []]).astype(int)] = 1.0
        shared = np.array([0.0 if k is None else 2 * (k @ row) for k, row in zip(link, x)])
        return pd.DataFrame({"pred": x @ few, "var": np.einsum("ij,jk,ik->i", x, cov, x) + shared})
    return fitted


def predict(df: DataFrame, model: FittedModel, keys: list[str], z: float = Z_975) -> DataFrame:
    """Fitted mean and its interval for rows of factor combinations.

    ``keys`` are the factor columns of ``df``. Adds pred, pred_se, pred_lo and
    pred_hi. The coefficients of the own factor's levels are joined; a level that
    the fit hasn't seen counts as the base.
    """
    rows = _with_active(df, model.design.rest())
    if model.levels is None:
        own = [F.lit(0.0), F.lit(0.0), F.lit(None).cast("array<double>")]
    else:
        own = [F.coalesce("_coef", F.lit(0.0)), F.coalesce("_var", F.lit(0.0)), F.col("_link")]
        levels = model.levels.select(F.col("level").alias(model.design.own), F.col("coef").alias("_coef"),
                                     F.col("var").alias("_var"), F.col("link").alias("_link"))
        rows = rows.join(small(levels, model.design.p), model.design.own, "left")
    fit = _fitted(model.few, model.few_cov)(F.col("_active"), own[2])
    return (rows.withColumn("_fit", fit)
            .select(*df.columns, (F.col("_fit.pred") + own[0]).alias("pred"),
                    F.sqrt(F.greatest(F.col("_fit.var") + own[1], F.lit(0.0))).alias("pred_se"))
            .withColumn("pred_lo", F.col("pred") - z * F.col("pred_se"))
            .withColumn("pred_hi", F.col("pred") + z * F.col("pred_se")))


def term_activity(cells: DataFrame, design: Design, spark: SparkSession) -> DataFrame:
    """Per term: how many fit rows activate it (0 for unobserved levels)."""
    counts = (_with_active(cells, design)
                   .select("n", F.explode("_active").alias("position"))
                   .groupBy("position").agg(F.sum("n").alias("n_active")))
    terms = spark.createDataFrame(list(enumerate(design.names)), "position int, term string")
    return (terms.join(counts, on="position", how="left")
                 .select("position", "term",
                         F.coalesce(F.col("n_active"), F.lit(0)).cast(LongType()).alias("n_active")))
