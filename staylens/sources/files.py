"""File readers and writers: delimited text, Parquet trees, Avro and named tables."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from staylens.sources.catalog import create_schema
from staylens.workspace import exists, file_system, is_complete, run_name, subfolders

DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# The schema that holds the named tables of this library's jobs, so that no table of another owner is replaced.
TABLE_SCHEMA = "staylens"

# In a folder whose dataset is replaced as a whole: whose it is, and where its versions are. Plain readers skip both names.
OWNER_MARK, VERSIONS = "_staylens", "_versions"

AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def read_csv_declared(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = True,
    null_value: str = "null",
    sep: str = ",",
) -> DataFrame:
    """Read delimited text with a declared schema (no inference pass over the data).

    PERMISSIVE mode keeps every line: a field that does not parse as its
    declared type, or equals ``null_value``, becomes NULL. Doubles have to be
    written as decimal numbers; the parser alone would also take ``12d``.
    """
    declared = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    as_text = StructType([StructField(f.name, StringType() if f.dataType == DoubleType() else f.dataType) for f in declared])
    text = (
        spark.read.schema(as_text)
        .option("header", header)
        .option("sep", sep)
        .option("nullValue", null_value)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    numbers = {f.name: F.when(text[f.name].rlike(DECIMAL_TEXT), text[f.name].try_cast("double")) for f in declared if f.dataType == DoubleType()}
    return text.withColumns(numbers)


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read delimited text with a header line and inferred column types."""
    return spark.read.option("header", True).option("sep", sep).option("inferSchema", True).csv(path)


def read_parquet_tree(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder tree; ``key=value`` folder names become typed columns."""
    return spark.read.option("recursiveFileLookup", False).parquet(path)


def read_avro(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read Avro container files, by the short format name or the file-format class."""
    last_error: Exception | None = None
    for fmt in AVRO_FORMATS:
        try:
            reader = spark.read.format(fmt)
            if schema is not None:
                reader = reader.schema(schema)
            return reader.load(path)
        except Exception as err:
            last_error = err
    raise RuntimeError("no Avro reader available") from last_error


def avro_schema(schema: StructType) -> str:
    """Avro record schema of a flat Spark schema; only fields that may be NULL may be null there."""
    names = {"bigint": "long", "int": "int", "double": "double", "string": "string", "boolean": "boolean"}
    kinds = [names[field.dataType.simpleString()] for field in schema]
    fields = [{"name": field.name, "type": [kind, "null"] if field.nullable else kind} for field, kind in zip(schema, kinds, strict=True)]
    return json.dumps({"type": "record", "name": "record", "fields": fields})


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists", schema: StructType | None = None, partition_by: Sequence[str] = ()) -> None:
    """Write Avro container files, by the short format name or the file-format class.

    ``schema`` declares the written fields, all but those of ``partition_by``; a NULL in a required one fails the job.
    """
    last_error: Exception | None = None
    for fmt in AVRO_FORMATS:
        writer = df.write.mode(mode).format(fmt).partitionBy(*partition_by)
        if schema is not None:
            writer = writer.option("avroSchema", avro_schema(schema))
        try:
            writer.save(path)
            return
        except Exception as err:
            last_error = err
    raise RuntimeError("no Avro writer available") from last_error


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Persist as Parquet; by default fail when the target already exists."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def save_table(df: DataFrame, name: str, path: str | None = None, mode: str = "overwrite", fmt: str = "parquet", schema: str = TABLE_SCHEMA) -> DataFrame:
    """Save ``df`` as table ``name`` of ``schema`` (made if missing) and return the table as now stored.

    With ``path`` the table's files live there (an external table on shared
    storage); otherwise in the session's warehouse folder.  Reading the
    table back cuts the lineage: later steps start from the written files.
    """
    create_schema(df.sparkSession, schema)
    writer = df.write.mode(mode).format(fmt)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(f"{schema}.{name}")
    return df.sparkSession.table(f"{schema}.{name}")


def replace_path(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the dataset at ``path`` with ``df`` and return it read back from storage.

    The folder keeps complete versions side by side, and ``read_replaced``
    reads the newest finished one. Readers therefore see the old rows until
    all new ones are there, and ``df`` may itself come from the version that
    it replaces. A marker shows that the folder belongs to this library; any
    other folder or file at ``path`` is refused. Older versions are left to
    whoever looks after the storage.
    """
    spark = df.sparkSession
    if not exists(spark, f"{path}/{OWNER_MARK}"):
        if exists(spark, path):
            raise ValueError(f"refusing to replace {path}: it holds data of another owner")
        fs, marker = file_system(spark, f"{path}/{OWNER_MARK}")
        fs.create(marker).close()
    df.write.format(fmt).save(f"{path}/{VERSIONS}/{run_name()}")
    return read_replaced(spark, path, fmt)


def read_replaced(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete version of a dataset kept by ``replace_path``."""
    for version in reversed(subfolders(spark, f"{path}/{VERSIONS}")):
        if is_complete(spark, f"{path}/{VERSIONS}/{version}"):
            return spark.read.format(fmt).load(f"{path}/{VERSIONS}/{version}")
    raise FileNotFoundError(f"no complete version under {path}")
