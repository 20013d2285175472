"""Column scaling with statistics fitted once and applied as literals.

``standard`` maps x to (x - mean) / population std; ``minmax`` maps x to (x - min) / (max - min). Missing values (NULL
and NaN) are ignored when fitting and stay NULL; nothing is clipped, so values beyond the fitted range map outside
[0, 1]. A constant column gets scale 1, so it maps to 0 rather than failing. This differs from MLlib's scalers, which
use the sample deviation and map a constant column to 0.5.

Fitting is a single global aggregate: every task aggregates its rows and one tiny final merge yields a few numbers
per column, which the driver keeps. Applying the statistics is a projection with literals and needs no join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.values import numeric_columns

METHODS = ("standard", "minmax")


def _value(c: str):
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


@dataclass(frozen=True)
class ColumnStats:
    n: int
    center: float | None
    scale: float | None


@dataclass(frozen=True)
class FittedScaler:
    """Statistics of one fit: per column, the centre and scale of ``(x - center) / scale``."""

    method: str
    stats: dict[str, ColumnStats] = field(default_factory=dict)

    def _columns(self, df: DataFrame, columns: Sequence[str] | None) -> list[str]:
        cols = list(columns) if columns is not None else [c for c in self.stats if c in df.columns]
        missing = [c for c in cols if c not in self.stats]
        if missing:
            raise ValueError(f"scaler was not fitted on {missing}")
        return cols

    def transform(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Replace each fitted column by its scaled DOUBLE value."""
        cols = self._columns(df, columns)
        exprs = {}
        for c in cols:
            s = self.stats[c]
            exprs[c] = (_value(c) - F.lit(s.center)) / F.lit(s.scale)
        return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])

    def inverse_transform(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Map scaled values back to original units."""
        cols = self._columns(df, columns)
        exprs = {}
        for c in cols:
            s = self.stats[c]
            exprs[c] = _value(c) * F.lit(s.scale) + F.lit(s.center)
        return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])

    @classmethod
    def from_frame(cls, table: DataFrame, method: str) -> FittedScaler:
        """The scaler of ``method`` from a table that ``to_frame`` made, perhaps in another session."""
        rows = table.where(F.col("method") == method).collect()
        return cls(method, {r["column_name"]: ColumnStats(r["n"], r["center"], r["scale"]) for r in rows})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The statistics as a table: method, column_name, n, center, scale."""
        rows = [(self.method, c, s.n, s.center, s.scale) for c, s in self.stats.items()]
        return spark.createDataFrame(
            rows, "method STRING, column_name STRING, n BIGINT, center DOUBLE, scale DOUBLE")


def fit_scalers(df: DataFrame, methods: Sequence[str], columns: Sequence[str] | None = None) -> list[FittedScaler]:
    """Fit several scalers over the same columns with one aggregation job."""
    for m in methods:
        if m not in METHODS:
            raise ValueError(f"unknown scaler {m!r}; expected one of {METHODS}")
    cols = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for i, c in enumerate(cols):
        v = _value(c)
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"mean{i}"), F.stddev_pop(v).alias(f"std{i}"),
                 F.min(v).alias(f"min{i}"), F.max(v).alias(f"max{i}")]
    row = df.agg(*aggs).first() if aggs else None
    fitted = []
    for m in methods:
        stats = {}
        for i, c in enumerate(cols):
            n, mean, std, lo, hi = row[f"n{i}"], row[f"mean{i}"], row[f"std{i}"], row[f"min{i}"], row[f"max{i}"]
            constant = lo is not None and lo == hi
            if m == "standard":
                center, scale = (lo, 1.0) if constant else (mean, std or 1.0)
            else:
                center, scale = lo, (1.0 if constant else (None if hi is None else hi - lo))
            stats[c] = ColumnStats(int(n), center, scale)
        fitted.append(FittedScaler(m, stats))
    return fitted


def fit_scaler(df: DataFrame, method: str = "standard", columns: Sequence[str] | None = None) -> FittedScaler:
    """Fit one scaler; ``columns=None`` means every numeric column."""
    return fit_scalers(df, [method], columns)[0]
