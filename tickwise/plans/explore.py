"""Exploration jobs over clean bars and unscaled feature rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import features as FE
from tickwise.operators import quality as Q
from tickwise.operators import stats as S
from tickwise.plans.bars import build_features, ticker_size_bound, typed_bars
from tickwise.schemas import FEATURE_COLUMNS, LABEL_COLUMN, VALUE_COLUMNS
from tickwise.session import fresh_dir

HISTOGRAM_BINS = 150
IQR_FACTOR = 1.5


def iqr_outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and outliers beyond 1.5 IQR per price column and volume.

    The clean values are read in several passes, so they are stored once.
    """
    path = fresh_dir(spark, "clean-values")
    Q.clean_bars(typed_bars(spark, tables_dir)).select(*VALUE_COLUMNS).write.parquet(path)
    clean = spark.read.parquet(path)
    return S.iqr_outliers(clean, VALUE_COLUMNS, S.exact_quartiles(clean, VALUE_COLUMNS), IQR_FACTOR)


def approx_iqr_outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outlier report with sketched quartiles, for very large inputs."""
    clean = Q.clean_bars(typed_bars(spark, tables_dir))
    return S.iqr_outliers(clean, VALUE_COLUMNS, S.approx_quartiles(clean, VALUE_COLUMNS), IQR_FACTOR)


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label split over all labelled clean bars (before warm-up rows go)."""
    bars = typed_bars(spark, tables_dir)
    labelled = FE.label_next_day(Q.clean_bars(bars), largest=ticker_size_bound(bars))
    return S.class_balance(labelled, LABEL_COLUMN)


def feature_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.class_balance(build_features(spark, tables_dir), LABEL_COLUMN)


def adj_close_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.histogram(build_features(spark, tables_dir), "adj_close", HISTOGRAM_BINS)


def volume_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.histogram(build_features(spark, tables_dir), "volume", HISTOGRAM_BINS)


def records_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.records_per_year(build_features(spark, tables_dir))


def feature_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.correlation_matrix(build_features(spark, tables_dir), [*FEATURE_COLUMNS, LABEL_COLUMN])


def target_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.target_correlations(feature_correlation_matrix(spark, tables_dir), LABEL_COLUMN)


def longest_history_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = build_features(spark, tables_dir)
    return S.longest_history(feats).select("ticker", "date", "adj_close", "volume")


def first_ticker(df: DataFrame) -> str | None:
    """The smallest ticker in binary string order (one value read back)."""
    row = df.agg(F.min("ticker")).first()
    return row[0] if row else None


def ticker_series(spark: SparkSession, tables_dir: str, ticker: str | None = None) -> DataFrame:
    """One ticker's unscaled price and volume history in date order.

    Without ``ticker`` the first ticker in sorted order is shown, as a
    ticker picker would preselect it.
    """
    feats = build_features(spark, tables_dir)
    if ticker is None:
        ticker = first_ticker(feats)
    return S.series_of(feats, "ticker", ticker, ["date", "adj_close", "volume"], ["date"])
