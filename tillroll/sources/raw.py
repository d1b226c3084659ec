"""Readers of the raw extracts, always with declared text schemas.

Extracts land as Parquet files named ``<table>_raw.parquet`` in one folder, as
customer CSV files, or in a source database read over JDBC.  Schemas are never
inferred: every business column is read as text and typed by the cleaners.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import CLEAN_ORDER, RAW_COLUMNS, raw_schema


def raw_path(raw_dir: str, table: str) -> str:
    return f"{raw_dir.rstrip('/')}/{table}_raw.parquet"


def read_raw(spark: SparkSession, raw_dir: str, table: str) -> DataFrame:
    """One raw extract from Parquet, with its declared schema."""
    schema = raw_schema(table)
    df = spark.read.parquet(raw_path(raw_dir, table))
    # Select and cast by name, so extra or reordered columns in the file do not matter
    # and the landing time arrives as a timestamp whatever its stored flavour.
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def input_fingerprint(spark: SparkSession, raw_dir: str) -> str:
    """Digest of the extracts' file names, sizes and modification times; the files aren't opened."""
    files = spark.read.format("binaryFile").load([raw_path(raw_dir, t) for t in CLEAN_ORDER])
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, size, total = files.agg(F.count("*"), F.sum("length"), F.sum(each)).first()
    return hashlib.sha256(f"{count}:{size}:{total}".encode()).hexdigest()[:16]


def read_all_raw(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """All seven raw extracts of one load."""
    return {t: read_raw(spark, raw_dir, t) for t in CLEAN_ORDER}


def read_csv_extract(
    spark: SparkSession, path: str, table: str, *, row_number_column: str | None = None
) -> DataFrame:
    """A customer CSV file, or a folder of them, with the table's declared text columns.

    Every file starts with a header line.  An unquoted empty field is NULL and a
    quoted empty field is ''; quoted values may hold commas, line breaks and
    doubled quotes.  A record with too few or too many fields stops the read.
    The row order is taken from ``row_number_column`` when the files carry one.
    Otherwise it is that of the records, files in name order.
    """
    columns = list(RAW_COLUMNS[table])
    fields = [T.StructField(c, T.StringType(), True) for c in columns]
    if row_number_column:
        fields.append(T.StructField(row_number_column, T.StringType(), True))
    df = (
        spark.read.schema(T.StructType(fields))
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    if row_number_column:
        return df.select(*columns, F.col(row_number_column).try_cast("bigint").alias("src_row"))
    # One task reads a whole file, so the low 33 bits of the generated ids follow its records.
    files = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("_file"))
    files = files.withColumn("_number", F.row_number().over(Window.orderBy("_file")).cast("bigint"))
    rows = df.select(
        *columns, F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_id")
    )
    position = F.shiftleft("_number", 33) + F.col("_id").bitwiseAND(F.lit(2**33 - 1))
    return rows.join(files, "_file").select(*columns, position.alias("src_row"))


def read_jdbc_extract(
    spark: SparkSession,
    url: str,
    source_table: str,
    table: str,
    *,
    order_column: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 1,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
) -> DataFrame:
    """A source database table read over JDBC in parallel ranges of ``order_column``.

    ``order_column`` must be an integer column giving the extract order; it
    becomes ``src_row``.  Business columns are cast to text.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", source_table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if num_partitions > 1 and lower_bound is not None and upper_bound is not None:
        reader = (
            reader.option("partitionColumn", order_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    schema = raw_schema(table)
    out = [F.col(c).cast("string").alias(c) for c in RAW_COLUMNS[table]]
    if "loaded_at" in schema.fieldNames():
        out.append(F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"))
    out.append(F.col(order_column).cast("bigint").alias("src_row"))
    return df.select(*out)
