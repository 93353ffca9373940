"""Message topics: a Kafka transport and a folder-of-files transport.

Both carry ``(offset, published_at, value)`` rows (plus ``key`` where a
producer sets one). Kafka is the production transport; its Spark connector
must be on the classpath. The file transport stores a topic as a folder of
Parquet *segments*, each a file with a contiguous, sorted offset range. The
file stream source picks up files in modification order, which publishing
sets, so reading a segment per micro-batch replays the log in offset order.
"""

from __future__ import annotations

import math
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas

DEFAULT_SEGMENT_ROWS = 1 << 20


def publish_log(df: DataFrame, topic_dir: str, rows_per_segment: int = DEFAULT_SEGMENT_ROWS,
                order: str = "offset") -> int:
    """Append a whole log to the topic in ``order``, in segments of about ``rows_per_segment`` rows.

    One job range-partitions the log and writes every segment side by side
    into a staging folder that readers skip. The segments then move into the
    topic one after another, stamped a whole second apart and later than all
    earlier ones, so a stream takes them up in log order also where storage
    keeps only whole seconds. Returns the number of segments.
    """
    spark = df.sparkSession
    count = max(1, math.ceil(df.count() / rows_per_segment))
    staging = f"{topic_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    df.repartitionByRange(count, order).sortWithinPartitions(order).write.parquet(staging)
    path = spark._jvm.org.apache.hadoop.fs.Path
    folder = path(topic_dir)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    latest = max((f.getModificationTime() for f in files.listStatus(folder) if f.isFile()), default=0)
    stamp = max(latest, int(time.time() * 1000)) // 1000 * 1000
    # Spark numbers the files by partition: part-00000-..., part-00001-...
    names = sorted((f.getPath().getName() for f in files.listStatus(path(staging))
                    if f.getPath().getName().startswith("part-")), key=lambda name: int(name.split("-")[1]))
    for name in names:
        stamp += 1000
        files.setTimes(path(f"{staging}/{name}"), stamp, -1)
        if not files.rename(path(f"{staging}/{name}"), path(f"{topic_dir}/{name}")):
            raise OSError(f"segment {name} could not be moved into {topic_dir}")
    return len(names)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the session has cores.

    A log landed as one large file (or row group) is read by a single task;
    spreading its rows round-robin lets the JSON parsing that follows use
    every core. A scan that already splits is returned unchanged, so on a
    cluster reading many files this adds nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_topic(spark: SparkSession, topic_dir: str, schema=schemas.TOPIC) -> DataFrame:
    """The whole topic as a batch table."""
    return spark.read.schema(schema).parquet(topic_dir)


def stream_topic(spark: SparkSession, topic_dir: str, schema=schemas.TOPIC,
                 segments_per_batch: int = 1) -> DataFrame:
    """The topic as a stream from the earliest segment, a bounded number of
    segments per micro-batch."""
    stream = (spark.readStream.schema(schema)
              .option("maxFilesPerTrigger", segments_per_batch)
              .parquet(topic_dir))
    # A segment is one file, read by one task; spread few of them before parsing
    # (message order within a batch is restored by the consumers).
    cores = spark.sparkContext.defaultParallelism
    return stream if segments_per_batch >= cores else stream.repartition(cores)


def stream_kafka(spark: SparkSession, servers: str, topic: str,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic as a stream from the earliest offset, as
    ``(key, offset, published_at, value)`` strings."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(
        F.col("key").cast("string").alias("key"),
        F.col("offset"),
        F.col("timestamp").alias("published_at"),
        F.col("value").cast("string").alias("value"))


def write_kafka(df: DataFrame, servers: str, topic: str, order: str | None = None) -> None:
    """Publish ``(key, value)`` rows to Kafka in one batch write.

    Kafka keeps order per partition and partitions by key, so with ``order``
    the rows of each key are written by one task in that order (keys are
    spread over tasks; a key's messages are never split across writers).
    """
    if order is not None:
        df = df.repartition("key").sortWithinPartitions("key", order)
    (df.select(F.col("key").cast("string"), F.col("value").cast("string"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
