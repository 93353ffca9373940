"""Jobs over the landed bar files: selection, loading, audits and cleaning,
labels and features.

Each job takes the session and the folder of landed tables and returns a
DataFrame; jobs whose purpose is to persist something (typed bars, the
quarantine) write below the shared folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import features as FE
from tickwise.operators import quality as Q
from tickwise.plans import tables
from tickwise.session import fresh_dir
from tickwise.sources import bars as B
from tickwise.sources import files as FS

LANDING_FOLDER = FS.DEFAULT_FOLDER
LARGEST_FILES = 100


def list_bar_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main ``*.csv`` files directly in the landing folder, with byte sizes."""
    return FS.main_bar_files(tables.bar_listing(spark, tables_dir), LANDING_FOLDER)


def largest_bar_files(spark: SparkSession, tables_dir: str, n: int = LARGEST_FILES) -> DataFrame:
    """The n largest main files (a proxy for the longest histories)."""
    return FS.largest_files(list_bar_files(spark, tables_dir), n)


def typed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed bars of every main file (lazy; nothing persisted)."""
    return B.land_bars(tables.landed_bar_rows(spark, tables_dir), LANDING_FOLDER)


def land_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed bar rows with a declared schema, type them, persist
    the typed bars table and return it as read back."""
    out = fresh_dir(spark, "typed-bars")
    B.write_table(typed_bars(spark, tables_dir), out)
    return spark.read.parquet(out)


def load_largest_bar_files(spark: SparkSession, tables_dir: str, n: int = LARGEST_FILES) -> DataFrame:
    """Typed bars of the n largest main files only."""
    chosen = largest_bar_files(spark, tables_dir, n).select("path")
    rows = B.bars_of_files(tables.landed_bar_rows(spark, tables_dir), chosen)
    return B.land_bars(rows, LANDING_FOLDER)


def bars_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.profile(typed_bars(spark, tables_dir))


def approx_bars_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.approx_profile(typed_bars(spark, tables_dir))


def bars_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.null_counts(typed_bars(spark, tables_dir))


def bars_duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_count(typed_bars(spark, tables_dir))


def deduplicate_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.deduplicate(typed_bars(spark, tables_dir))


def fractional_volume_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.fractional_count(typed_bars(spark, tables_dir))


def non_positive_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.non_positive_counts(typed_bars(spark, tables_dir))


def range_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.range_violations(typed_bars(spark, tables_dir))


def clean_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.clean_bars(typed_bars(spark, tables_dir))


def rejected_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every removed bar with the first rule it fails, written to a
    quarantine table and returned as read back."""
    out = fresh_dir(spark, "bar-quarantine")
    B.write_table(Q.rejected_bars(typed_bars(spark, tables_dir)), out)
    return spark.read.parquet(out)


def ticker_size_bound(bars: DataFrame) -> int:
    """Rows of the largest ticker before cleaning (reads only the ticker)."""
    return FE.largest_group(bars.select("ticker"))


def label_next_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = typed_bars(spark, tables_dir)
    return FE.label_next_day(Q.clean_bars(bars), largest=ticker_size_bound(bars))


def features_of(bars: DataFrame) -> DataFrame:
    """Clean, label and featurise typed bars."""
    return FE.build_features(Q.clean_bars(bars), largest=ticker_size_bound(bars))


def build_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features_of(typed_bars(spark, tables_dir))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left after each cleaning step, then after feature building."""
    bars = typed_bars(spark, tables_dir)
    graded = Q.grade_bars(bars)
    steps = Q.funnel_counts(graded)
    feats = FE.build_features(Q.clean_from_graded(graded), largest=ticker_size_bound(bars))
    last = feats.agg(F.lit(len(Q.FUNNEL_STEPS) + 1).cast("int").alias("step_no"),
                     F.lit("features").alias("step"),
                     F.count(F.lit(1)).cast("long").alias("rows"))
    return steps.unionByName(last)


def ticker_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ticker, the loaded rows, the rows kept by cleaning and the rows
    removed by each rule, to find badly landed files."""
    return Q.ticker_quality(Q.grade_bars(typed_bars(spark, tables_dir)))

