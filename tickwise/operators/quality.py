"""Audits and cleaning of typed bars.

Cleaning rules, applied in order (a row is kept only if it passes all of them):

1. ``incomplete``   a null in any column (unparsable dates and NaN are null)
2. ``duplicate``    an extra copy of a complete row (one copy stays)
3. ``non_positive`` after truncating volume to whole shares, a price or the
                    volume is not above 0
4. ``low_above_high``
5. ``open_outside`` open outside ``[low, high]``
6. ``close_outside`` close outside ``[low, high]``

All audits, the clean table, the quarantine and the funnel are derived from
one *graded* table: the distinct rows with their number of copies and the
first rule each fails. Building it is a single aggregation whose map-side partial counts
collapse repeated rows before the shuffle, so even a very large group of
identical rows costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions import columns as C
from tickwise.operators.ordering import expand_copies
from tickwise.schemas import BAR_COLUMNS, PRICE_COLUMNS, VALUE_COLUMNS

REJECT_REASONS = ["incomplete", "duplicate", "non_positive", "low_above_high",
                  "open_outside", "close_outside"]

FUNNEL_STEPS = ["loaded", "complete", "deduplicated", "positive", "ordered",
                "open_in_range", "close_in_range"]


def _complete() -> Column:
    return C.all_not_null(BAR_COLUMNS)


def _positive() -> Column:
    # A volume too large to count in whole shares is no volume.
    cond = F.coalesce(C.whole_volume("volume") > 0, F.lit(False))
    for c in PRICE_COLUMNS:
        cond = cond & (F.col(c) > 0)
    return cond


def _ordered() -> Column:
    return F.col("low") <= F.col("high")


def _in_range(c: str) -> Column:
    return F.col(c).between(F.col("low"), F.col("high"))


def grade_bars(bars: DataFrame) -> DataFrame:
    """Distinct rows of ``bars`` with ``copies`` and ``failed_rule``.

    ``failed_rule`` is the first rule the row itself fails, ignoring
    duplicates, or null when the row is kept. ``volume_whole`` is the truncated volume.
    """
    grouped = bars.groupBy(*BAR_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    failed_rule = (F.when(~_complete(), F.lit("incomplete"))
               .when(~_positive(), F.lit("non_positive"))
               .when(~_ordered(), F.lit("low_above_high"))
               .when(~_in_range("open"), F.lit("open_outside"))
               .when(~_in_range("close"), F.lit("close_outside")))
    return grouped.select(*BAR_COLUMNS, "copies", failed_rule.alias("failed_rule"),
                          C.whole_volume("volume").alias("volume_whole"))


def clean_from_graded(graded: DataFrame) -> DataFrame:
    """Kept rows, one per distinct complete row, volume as whole shares."""
    return graded.filter(F.col("failed_rule").isNull()).select(
        "ticker", "date", *PRICE_COLUMNS, F.col("volume_whole").alias("volume"))


def clean_bars(bars: DataFrame) -> DataFrame:
    """Apply all cleaning rules; two different bars of one day both stay."""
    return clean_from_graded(grade_bars(bars))


def rejected_from_graded(graded: DataFrame) -> DataFrame:
    """One row per removed input row with the first rule it fails.

    Incomplete rows are rejected copy by copy; of each group of equal
    complete rows all copies but one are ``duplicate`` and the remaining copy
    carries the rule it fails, if any. Values are shown as loaded.
    """
    incomplete = graded.filter(F.col("failed_rule") == "incomplete")
    complete = graded.filter(F.col("failed_rule").isNull() | (F.col("failed_rule") != "incomplete"))
    dupes = (complete.filter(F.col("copies") > 1)
             .select(*BAR_COLUMNS, (F.col("copies") - 1).alias("copies"),
                     F.lit("duplicate").alias("reason")))
    singles = (complete.filter(F.col("failed_rule").isNotNull())
               .select(*BAR_COLUMNS, F.lit(1).cast("long").alias("copies"),
                       F.col("failed_rule").alias("reason")))
    whole = incomplete.select(*BAR_COLUMNS, "copies", F.col("failed_rule").alias("reason"))
    return expand_copies(whole.unionByName(dupes).unionByName(singles), "copies").drop("copies")


def rejected_bars(bars: DataFrame) -> DataFrame:
    return rejected_from_graded(grade_bars(bars))


def deduplicate(bars: DataFrame) -> DataFrame:
    """Distinct complete rows over all eight columns (no other rule applied)."""
    return bars.filter(_complete()).dropDuplicates(BAR_COLUMNS)


def profile(bars: DataFrame) -> DataFrame:
    """Row count and exact distinct tickers."""
    return bars.agg(F.count(F.lit(1)).alias("rows"),
                    F.count_distinct("ticker").alias("tickers"))


def approx_profile(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Row count and a HyperLogLog++ estimate of distinct tickers.

    One pass and constant memory per task; ``rsd`` is the relative standard
    deviation of the estimate.
    """
    return bars.agg(F.count(F.lit(1)).alias("rows"),
                    F.approx_count_distinct("ticker", rsd).alias("tickers_approx"))


def column_types(df: DataFrame) -> DataFrame:
    """Column names and Spark types of a table, in column order (read from
    the schema; no data is scanned)."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column string, type string")


def ticker_quality(graded: DataFrame) -> DataFrame:
    """Per ticker: rows loaded, rows kept, and rows removed by each rule.

    Counts come from the graded table, so repeated rows count per copy; the
    kept and removed counts add up to the loaded rows.
    """
    v, n = F.col("failed_rule"), F.col("copies")
    complete = v.isNull() | (v != "incomplete")
    aggs = [F.sum(n).alias("loaded"), F.count_if(v.isNull()).alias("kept"),
            F.sum(F.when(v == "incomplete", n).otherwise(F.lit(0))).alias("incomplete"),
            F.sum(F.when(complete, n - 1).otherwise(F.lit(0))).alias("duplicate")]
    aggs += [F.count_if(v == r).alias(r) for r in REJECT_REASONS[2:]]
    out = graded.groupBy("ticker").agg(*aggs)
    return out.select("ticker", *[F.col(c).cast("long").alias(c) for c in out.columns if c != "ticker"])


def _long_table(row: DataFrame, names: list[str], key: str, value: str) -> DataFrame:
    """Reshape a one-row aggregate into ``(key, value)`` rows, in ``names`` order."""
    return row.unpivot([], names, key, value)


def null_counts(bars: DataFrame) -> DataFrame:
    """Nulls per column, all eight columns present, in one scan."""
    agg = bars.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in BAR_COLUMNS])
    return _long_table(agg, BAR_COLUMNS, "column", "nulls")


def duplicate_count_from_graded(graded: DataFrame) -> DataFrame:
    complete = graded.filter(F.col("failed_rule").isNull() | (F.col("failed_rule") != "incomplete"))
    return complete.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("long").alias("duplicates"))


def duplicate_count(bars: DataFrame) -> DataFrame:
    """Complete rows that repeat an earlier row: k equal rows add k - 1."""
    return duplicate_count_from_graded(grade_bars(bars))


def fractional_count(bars: DataFrame) -> DataFrame:
    """Volumes with a fractional part among deduplicated rows."""
    return deduplicate(bars).agg(F.count_if(C.has_fraction("volume")).alias("fractional"))


def non_positive_counts(bars: DataFrame) -> DataFrame:
    """Values at or below 0 per price column and truncated volume."""
    d = deduplicate(bars).withColumn("volume", C.whole_volume("volume"))
    agg = d.agg(*[F.count_if(F.col(c) <= 0).alias(c) for c in VALUE_COLUMNS])
    return _long_table(agg, VALUE_COLUMNS, "column", "n")


def range_violations(bars: DataFrame) -> DataFrame:
    """Low above high among positive rows; open and close outside the range
    among positive rows with low <= high (a row may count for both)."""
    d = deduplicate(bars).filter(_positive())
    ordered = _ordered()
    agg = d.agg(F.count_if(~ordered).alias("low_above_high"),
                F.count_if(ordered & ~_in_range("open")).alias("open_outside"),
                F.count_if(ordered & ~_in_range("close")).alias("close_outside"))
    return _long_table(agg, ["low_above_high", "open_outside", "close_outside"], "rule", "n")


def funnel_counts(graded: DataFrame) -> DataFrame:
    """Rows left after each cleaning step, from the graded table (one scan)."""
    v = F.col("failed_rule")
    n = F.col("copies")
    complete = v.isNull() | (v != "incomplete")

    def left_after(failed: list[str]) -> Column:
        return F.sum(F.when(complete & (v.isNull() | ~v.isin(*failed)), F.lit(1)).otherwise(F.lit(0)))

    agg = graded.agg(
        F.sum(n).alias("loaded"),
        F.sum(F.when(complete, n).otherwise(F.lit(0))).alias("complete"),
        left_after([]).alias("deduplicated"),
        left_after(REJECT_REASONS[2:3]).alias("positive"),
        left_after(REJECT_REASONS[2:4]).alias("ordered"),
        left_after(REJECT_REASONS[2:5]).alias("open_in_range"),
        left_after(REJECT_REASONS[2:6]).alias("close_in_range"),
    )
    agg = agg.select(*[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in FUNNEL_STEPS])
    steps = _long_table(agg, FUNNEL_STEPS, "step", "rows")
    order = F.array_position(F.array(*[F.lit(s) for s in FUNNEL_STEPS]), F.col("step"))
    return steps.select(order.cast("int").alias("step_no"), "step", "rows")


def audit_summary(graded: DataFrame) -> DataFrame:
    """Every audit count of the loaded bars in one row, from one scan of the
    graded table: nulls per column, duplicates, fractional volumes,
    non-positive values per column, range violations and the funnel."""
    v, n = F.col("failed_rule"), F.col("copies")
    complete = v.isNull() | (v != "incomplete")
    positive = complete & _positive()
    ordered = positive & _ordered()
    whole = C.whole_volume("volume")
    aggs = [F.sum(F.when(F.col(c).isNull(), n).otherwise(F.lit(0))).alias(f"nulls_{c}") for c in BAR_COLUMNS]
    aggs += [F.sum(F.when(complete, n - 1).otherwise(F.lit(0))).alias("duplicates"),
             F.count_if(complete & C.has_fraction("volume")).alias("fractional")]
    aggs += [F.count_if(complete & (F.col(c) <= 0)).alias(f"non_positive_{c}") for c in PRICE_COLUMNS]
    aggs += [F.count_if(complete & (whole <= 0)).alias("non_positive_volume"),
             F.count_if(positive & ~_ordered()).alias("low_above_high"),
             F.count_if(ordered & ~_in_range("open")).alias("open_outside"),
             F.count_if(ordered & ~_in_range("close")).alias("close_outside"),
             F.sum(n).alias("rows_loaded"),
             F.sum(F.when(complete, n).otherwise(F.lit(0))).alias("rows_complete"),
             F.count_if(complete).alias("rows_deduplicated"),
             F.count_if(positive).alias("rows_positive"),
             F.count_if(ordered).alias("rows_ordered"),
             F.count_if(ordered & _in_range("open")).alias("rows_open_in_range"),
             F.count_if(v.isNull()).alias("rows_close_in_range")]
    return graded.agg(*aggs)

