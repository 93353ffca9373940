"""Forecasts from the artifacts of an earlier training run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import features as FE
from tickwise.operators import model as ML
from tickwise.operators import quality as Q
from tickwise.operators import scaling as SC
from tickwise.plans import bars as PB
from tickwise.plans import training as PT


def forecast(bars: DataFrame, model_path: str, bounds_path: str) -> DataFrame:
    """Each ticker's next-day direction from its latest features, also for tickers that the model never saw.

    ``bars`` are typed bars. ``date`` and ``adj_close`` are those of the ticker's last feature row, unscaled;
    the model sees the features scaled with the saved bounds, unclipped.
    """
    latest = FE.latest_features(Q.clean_bars(bars), largest=PB.ticker_size_bound(bars)).drop("target")
    scaled = SC.apply_min_max(latest.withColumn("price", F.col("adj_close")), SC.load_bounds(bars.sparkSession, bounds_path))
    return ML.with_signal(ML.score(ML.load_model(model_path), scaled)).select(
        "ticker", "date", F.col("price").alias("adj_close"), "prediction", "signal", "probability")


def forecast_next_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on the largest files, then forecast every ticker with the saved model and bounds."""
    trained = PT.train(spark, tables_dir)
    return forecast(PB.typed_bars(spark, tables_dir), trained.model_path, trained.bounds_path)
