"""Raw export scans, stored tables and report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column that carries the unnamed row-index column some export tools write first.
INDEX_COLUMN = "_index"


def read_typed_csv(spark: SparkSession, paths: str | list[str], schema: T.StructType,
                   index_column: bool = False, date_format: str = "yyyy-MM-dd",
                   sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Headed CSV exports read with declared column types, in the schema's column order.

    Exports written from a data frame often begin with an unnamed row-index
    column; with ``index_column`` it is read and dropped. Values that do not
    parse as their declared type become null. Files are split and read in
    parallel like any other scan.
    """
    fields = ([T.StructField(INDEX_COLUMN, T.StringType())] if index_column else []) + list(schema.fields)
    df = (spark.read.schema(T.StructType(fields)).option("header", True).option("sep", sep)
          .option("encoding", encoding).option("dateFormat", date_format).option("mode", "PERMISSIVE")
          .csv(paths))
    return df.drop(INDEX_COLUMN) if index_column else df


def scan_with_lineage(spark: SparkSession, paths: str | list[str], fmt: str = "parquet",
                      schema: T.StructType | None = None, column: str = "source_file",
                      period_pattern: str | None = None, **options: str) -> DataFrame:
    """Scan every file matching ``paths`` and tag each row with where it came from.

    The tag is the file's full path, or with ``period_pattern`` (a regular
    expression with one group) the part of the path the group captures, such
    as the month in ``stock-history-2023-01``; no match gives null. The path
    comes from the scan's own file metadata, so the tag costs no extra pass.
    """
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load(paths)
    path = F.col("_metadata.file_path")
    tag = path if period_pattern is None else F.nullif(F.regexp_extract(path, period_pattern, 1), F.lit(""))
    return df.withColumn(column, tag)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Store a typed dataset as Parquet, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_report(df: DataFrame, path: str) -> None:
    """Write a headed, comma-separated text file set for spreadsheet users."""
    df.write.mode("overwrite").option("header", True).csv(path)
