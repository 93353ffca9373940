"""Scaling jobs and the end-to-end preparation of the feature table.

``prepare`` runs the whole first stage: choose the largest bar files, load
them with a declared schema, report the audits and the cleaning funnel,
build the features, fit and persist the scaling bounds, scale, and write
the feature table as headed CSV for the training and publishing stages.
The unscaled features are written once to the run folder and read back, so
fitting and applying the bounds (and later jobs) do not recompute the
cleaning and window plan.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.operators import features as FE
from tickwise.operators import quality as Q
from tickwise.operators import scaling as SC
from tickwise.operators import split as SP
from tickwise.operators import stats as S
from tickwise.plans import bars as PB
from tickwise.session import fresh_dir

log = logging.getLogger("tickwise")

TRAINING_START = "2010-01-01"


@dataclass
class PreparedFeatures:
    """Outputs of the preparation stage."""
    features: DataFrame          # scaled feature rows
    unscaled: DataFrame
    bounds: DataFrame
    csv_path: str
    bounds_path: str


def write_feature_csv(features: DataFrame, path: str) -> None:
    """Headed CSV with the wire column names and ``Date`` as ``YYYY-MM-DD``."""
    cols = [F.col(c).alias(schemas.FEATURE_WIRE_NAMES[c]) for c in schemas.FEATURE_ROW_COLUMNS]
    (features.select(*cols).write.mode("errorifexists")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("header", "true").option("dateFormat", "yyyy-MM-dd").csv(path))


def read_feature_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the headed feature CSV back with a declared schema."""
    from tickwise.functions import columns as C
    raw = spark.read.schema(schemas.FEATURE_CSV).option("header", "true").csv(path)
    cols = []
    for f in schemas.SCALED_FEATURE_ROW.fields:
        c = F.col(f"`{schemas.FEATURE_WIRE_NAMES[f.name]}`")
        cols.append((C.parse_wire_date(c) if f.name == "date" else c).alias(f.name))
    return raw.select(*cols)


def prepare(spark: SparkSession, tables_dir: str, n_files: int = PB.LARGEST_FILES,
            report: bool = True) -> PreparedFeatures:
    run = fresh_dir(spark, "prepared")
    bars = PB.load_largest_bar_files(spark, tables_dir, n_files)
    # The graded rows feed the audit report, the size check and the
    # features; keep them rather than repeat the cleaning shuffle (lost
    # blocks are recomputed from the scan).
    graded = Q.grade_bars(bars).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if report:
            for name, count in Q.audit_summary(graded).first().asDict().items():
                log.info("%s: %s", name, count)
        largest = FE.largest_group(graded.groupBy("ticker").agg(F.sum("copies").alias("n")), "ticker",
                                   weight="n")
        unscaled_path = f"{run}/features"
        FE.build_features(Q.clean_from_graded(graded), largest=largest).write.parquet(unscaled_path)
    finally:
        graded.unpersist()
    unscaled = spark.read.parquet(unscaled_path)
    if report:
        log.info("rows_features: %s", unscaled.count())
    bounds_path = f"{run}/scaler"
    SC.save_bounds(SC.fit_min_max(unscaled), bounds_path)
    bounds = SC.load_bounds(spark, bounds_path)
    scaled = SC.apply_min_max(unscaled, bounds)
    csv_path = f"{run}/dataset_csv"
    write_feature_csv(scaled, csv_path)
    return PreparedFeatures(scaled, unscaled, bounds, csv_path, bounds_path)


def prepare_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare(spark, tables_dir).features


def feature_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feature_csv(spark, prepare(spark, tables_dir, report=False).csv_path)


def feature_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats = prepare(spark, tables_dir, report=False).features
    return feats.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ticker").alias("tickers"),
                     F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def fit_scaler_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SC.fit_min_max(PB.build_features(spark, tables_dir))


def scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All feature rows, scaled with bounds fitted on all of them.

    The unscaled rows feed both the fit and the scaling, so they are
    written once below the shared folder and read back.
    """
    path = fresh_dir(spark, "features")
    PB.build_features(spark, tables_dir).write.parquet(path)
    unscaled = spark.read.parquet(path)
    return SC.apply_min_max(unscaled, SC.fit_min_max(unscaled))


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scaled_features(spark, tables_dir)


def scaled_column_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.column_ranges(scaled_features(spark, tables_dir), schemas.SCALED_COLUMNS)


def save_and_load_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persist the fitted bounds and return them from a fresh read."""
    path = fresh_dir(spark, "scaler")
    SC.save_bounds(fit_scaler_bounds(spark, tables_dir), path)
    return SC.load_bounds(spark, path)


def training_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.since(scaled_features(spark, tables_dir), TRAINING_START)


def chronological_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = SP.chronological_split(training_window(spark, tables_dir))
    return split.select("ticker", "date", "adj_close", "volume", "target", "split")


def split_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.split_summary(SP.chronological_split(training_window(spark, tables_dir)))
