"""Min-max scaling of the price-derived features.

Fitting is one aggregate; the fitted bounds are a tiny table (one row per
feature) that can be persisted and read back. Applying them is plain column
arithmetic with the bounds as literals: ``(x - min) / (max - min)``, or 0
for a constant column, never clipped. Weekday and month stay unscaled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.stats import column_ranges
from tickwise.schemas import SCALED_COLUMNS


def fit_min_max(df: DataFrame, cols: list[str] = SCALED_COLUMNS) -> DataFrame:
    """Bounds table ``(feature, min, max)`` over all rows of ``df``."""
    return column_ranges(df, cols, key="feature")


def bounds_dict(bounds: DataFrame) -> dict[str, tuple[float, float]]:
    """Read a bounds table (a few rows) into ``{feature: (min, max)}``."""
    return {r["feature"]: (r["min"], r["max"]) for r in bounds.collect()}


def apply_min_max(df: DataFrame, bounds: DataFrame | dict) -> DataFrame:
    """Scale each bounded column in place; other columns are unchanged.

    Volume becomes a double. A row scaled once must not be scaled again.
    """
    b = bounds_dict(bounds) if isinstance(bounds, DataFrame) else bounds
    cols = {}
    for c, (mn, mx) in b.items():
        x = F.col(c).cast("double")
        if mn is None or mx is None or mx == mn:
            cols[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            cols[c] = (x - F.lit(mn)) / F.lit(mx - mn)
    return df.withColumns(cols)


def save_bounds(bounds: DataFrame, path: str) -> None:
    bounds.coalesce(1).write.mode("errorifexists").parquet(path)


def load_bounds(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("feature string, min double, max double").parquet(path)
