"""Access to a folder of landed tables, one Parquet table per name.

The folder holds the landing-folder listing (``bar_files``), the rows of
every landed bar file (``daily_bars``) and two message logs landed as tables
(``quote_messages``, ``signal_messages``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise import schemas
from tickwise.sources.topics import spread


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def bar_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.FILE_LISTING).parquet(table_path(tables_dir, "bar_files"))


def landed_bar_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.RAW_BAR).parquet(table_path(tables_dir, "daily_bars"))


def quote_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw topic, spread over the cores before its JSON is parsed."""
    return spread(spark.read.schema(schemas.TOPIC).parquet(table_path(tables_dir, "quote_messages")))


def signal_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predictions topic, spread over the cores before its JSON is parsed."""
    return spread(spark.read.schema(schemas.TOPIC).parquet(table_path(tables_dir, "signal_messages")))
