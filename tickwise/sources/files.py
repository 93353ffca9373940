"""Daily-bar files: folder listings, file selection and the CSV scan.

A landing folder holds one headed CSV per ticker (``<TICKER>.csv``); the
ticker exists only in the file name. The folder also collects clutter
(backups, upper-case copies, read-me files, an archive sub-folder), so every
reader selects *main files* first: files directly in the folder whose name
ends in exactly ``.csv``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import schemas
from tickwise.functions import columns as C

DEFAULT_FOLDER = "/landing/daily"


def list_files(spark: SparkSession, folder: str, glob: str = "*.csv",
               recursive: bool = False) -> DataFrame:
    """Inventory of a folder as ``(path, size_bytes, modified_at)``.

    Uses the binary-file source but selects only metadata columns, so file
    contents are never read. Paths are returned decoded and without a URI
    scheme.
    """
    reader = (spark.read.format("binaryFile")
              .option("pathGlobFilter", glob)
              .option("recursiveFileLookup", str(recursive).lower()))
    return (reader.load(folder)
            .select(C.normalise_file_path("path").alias("path"),
                    F.col("length").alias("size_bytes"),
                    F.col("modificationTime").alias("modified_at")))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack bar frames by column name, keeping repeats; a column missing
    from one frame reads as null there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def main_bar_files(listing: DataFrame, folder: str = DEFAULT_FOLDER,
                   suffix: str = ".csv") -> DataFrame:
    """Main files of a listing: directly in ``folder`` and ending in ``suffix``.

    Header-only files are kept (they simply contribute no rows).
    """
    return (listing.filter(C.is_main_file("path", folder, suffix))
            .select("path", "size_bytes"))


def largest_files(files: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` largest files as a proxy for the longest price histories.

    Ties go to the smaller path. ``rank`` counts from 1 and ``size_kb`` is
    the size in whole KiB. The ordering is a bounded top-k, so only ``n``
    rows per partition ever leave the scan.
    """
    top = files.orderBy(F.desc("size_bytes"), F.asc("path")).limit(n)
    w = Window.orderBy(F.desc("size_bytes"), F.asc("path"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "path",
        "size_bytes",
        F.floor(F.col("size_bytes") / 1024).cast("long").alias("size_kb"),
    )


def _landed(raw: DataFrame) -> DataFrame:
    """Rows of a headed scan in the landed shape; a column that the header lacks is null."""
    types = dict(zip(schemas.BAR_CSV_NAMES, schemas.BAR_CSV))
    return raw.select(C.normalise_file_path(F.col("_metadata.file_path")).alias("file_path"),
                      *[F.col(n).alias(f.name) for n, f in types.items() if n in raw.columns])


def _scan(spark: SparkSession, paths: list[str], names: Sequence[str]) -> DataFrame:
    """A headed scan of files whose header is ``names``, in that order; another header is an error."""
    types = dict(zip(schemas.BAR_CSV_NAMES, schemas.BAR_CSV))
    named = T.StructType([T.StructField(n, types[n].dataType if n in types else T.StringType()) for n in names])
    return (spark.read.schema(named)
            .option("enforceSchema", "false")
            .option("header", "true")
            .option("mode", "PERMISSIVE")
            .option("nanValue", "NaN")
            .csv(paths))


def read_bar_csv(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Scan headed daily-bar CSV files with a declared schema.

    Returns the landed-row shape ``(file_path, date, open, high, low, close,
    adj_close, volume)`` with ``date`` still text; ``tickwise.sources.bars``
    types it. A file whose header has other names, or another order, is an
    error; ``read_mixed_bar_csv`` reads those.
    """
    return _landed(_scan(spark, [paths] if isinstance(paths, str) else list(paths), schemas.BAR_CSV_NAMES))


def file_headers(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """``(file, header)``: the first line of every file that has one."""
    at = F.monotonically_increasing_id()  # ascends within a file's first block
    lines = (spark.read.option("pathGlobFilter", glob).text(folder)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
             .filter("start = 0").withColumn("at", at))
    return lines.groupBy("file").agg(F.min_by("value", "at").alias("header"))


def read_mixed_bar_csv(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Landed rows of a folder of bar files, each read by its own header.

    Headers may list their columns in any order, lack some, which are then
    null, or have others, which are ignored. Files are grouped by header:
    one scan each, stacked by column name. The driver holds the names of the files, as for any scan.
    """
    decoded = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    groups = (file_headers(spark, folder, glob).groupBy("header").agg(F.collect_list(decoded).alias("files"))
              .orderBy("header").collect())
    empty = spark.createDataFrame([], schemas.RAW_BAR)
    return union_all([empty, *(_landed(_scan(spark, g["files"], [n.strip('"') for n in g["header"].split(",")])) for g in groups)])
