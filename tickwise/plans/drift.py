"""Comparison of the features in use with those the model was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.drift import distribution_distances
from tickwise.plans import messages, prepare
from tickwise.schemas import FEATURE_COLUMNS
from tickwise.session import fresh_dir


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each feature of the scorable messages is from the prepared feature table."""
    stored = []
    for name, rows in (("table", prepare.prepare(spark, tables_dir, report=False).features),
                       ("messages", messages.valid_scoring_messages(spark, tables_dir))):
        path = fresh_dir(spark, f"drift-{name}")
        rows.select(*FEATURE_COLUMNS).write.parquet(path)
        stored.append(spark.read.parquet(path))
    return distribution_distances(*stored, FEATURE_COLUMNS).withColumnsRenamed({"n_one": "table_rows", "n_other": "message_rows"})
