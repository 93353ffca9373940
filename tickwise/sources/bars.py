"""Typed bars from landed rows of daily-bar files.

Landed rows carry the source file path, the date as written and the six
numbers of a CSV row. ``land_bars`` keeps rows of main files only, takes the
ticker from the file name, parses dates strictly and turns NaN into null.
Nothing is dropped or repaired here; cleaning is a separate step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions import columns as C
from tickwise.sources.files import DEFAULT_FOLDER


def read_landed_rows(spark: SparkSession, path: str) -> DataFrame:
    """The landed-rows table (one row per CSV data row, with its file path)."""
    return spark.read.schema(schemas.RAW_BAR).parquet(path)


def land_bars(rows: DataFrame, folder: str = DEFAULT_FOLDER, suffix: str = ".csv") -> DataFrame:
    """Typed bars ``(ticker, date, open, high, low, close, adj_close, volume)``.

    Rows of files outside ``folder`` (such as archive copies) or with another
    suffix are excluded; repeats are kept.
    """
    return (rows.filter(C.is_main_file("file_path", folder, suffix))
            .select(C.ticker_from_path("file_path", folder, suffix).alias("ticker"),
                    C.parse_bar_date("date").alias("date"),
                    *[C.nan_to_null(c).alias(c) for c in schemas.VALUE_COLUMNS]))


def bars_of_files(rows: DataFrame, paths: DataFrame) -> DataFrame:
    """Landed rows restricted to the files listed in ``paths`` (column ``path``).

    ``paths`` is a bounded selection (such as the n largest files), so it is
    broadcast and the landed rows are never shuffled for this filter.
    """
    chosen = F.broadcast(paths.select(F.col("path").alias("file_path")).distinct())
    return rows.join(chosen, "file_path", "left_semi")


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Persist a table as Parquet (used for the typed bars and quarantines)."""
    df.write.mode(mode).parquet(path)
