"""Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


# Files per micro-batch unless a caller says otherwise: a large backlog is then
# worked off in bounded batches instead of one batch over everything.
DEFAULT_MAX_FILES_PER_TRIGGER = 10_000


def parquet_stream(
    spark: SparkSession, path: str, schema: StructType | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New Parquet files under ``path`` as a stream.

    The schema is taken from a batch read of ``path`` unless given.  When
    ``path`` is a single file, its folder is watched with a file-name
    filter, since a file stream needs a folder.
    """
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger or DEFAULT_MAX_FILES_PER_TRIGGER)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or ".")


def avro_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Avro container files under the folder ``path`` as a stream with a declared schema."""
    from staylens.sources.files import AVRO_FORMATS

    last_error: Exception | None = None
    for fmt in AVRO_FORMATS:
        reader = spark.readStream.format(fmt).schema(schema)
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger or DEFAULT_MAX_FILES_PER_TRIGGER)
        try:
            return reader.load(path)
        except Exception as err:
            last_error = err
    raise RuntimeError("no Avro stream reader available") from last_error


def from_kafka_layout(raw: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source in the topic record layout the plans read.

    ``key`` and ``value`` become text, the record timestamp becomes
    ``rowtime``; ``partition`` and ``offset`` are kept.  NULL values
    (tombstones) stay NULL.
    """
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("rowtime"),
    )


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A Kafka topic as a stream in the topic record layout (needs Spark's Kafka connector on the cluster).

    Topics are read from the earliest offset by default, so a new
    pipeline first works off the history; ``max_offsets_per_trigger``
    bounds a micro-batch.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return from_kafka_layout(reader.load())
