"""How far two tables' distributions of the same columns are apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.ordering import running_totals


def distribution_distances(one: DataFrame, other: DataFrame, cols: list[str]) -> DataFrame:
    """``(feature, n_one, n_other, distance)``: the largest difference between two columns' cumulative shares.

    The distance is 0 for equal distributions and 1 where their ranges do
    not overlap; it is null if either table is empty. Equal values are counted before
    they move, and their counts are added up across range partitions, so no
    task holds a whole column. Columns hold no nulls.
    """
    sides = []
    for df, ones, others in ((one, 1, 0), (other, 0, 1)):
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols])
        sides.append(df.select(F.inline(pairs)).withColumns({"a": F.lit(ones), "b": F.lit(others)}))
    counts = sides[0].unionByName(sides[1]).groupBy("feature", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    n_one, n_other = one.count(), other.count()
    apart = F.abs(F.col("a") / F.lit(n_one or None) - F.col("b") / F.lit(n_other or None))
    found = running_totals(counts, ["feature"], ["value"], ["a", "b"]).groupBy("feature").agg(F.max(apart).alias("distance"))
    features = one.sparkSession.createDataFrame([(c, n_one, n_other) for c in cols], "feature string, n_one long, n_other long")
    return features.join(found, "feature", "left")
