"""Idempotent micro-batch sink shared by the ingestion streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colophon.sources.tables import SCHEMAS, declared

BATCH_COLUMN = "batch"
# The keys of stored rows, by delivered file. Folders with such names are no part of the stored table.
KEYS = "_keys"
DELIVERY = "_delivery"


def deliveries(spark: SparkSession, source_dir: str, schema, files_per_batch: int | None) -> DataFrame:
    """Parquet files delivered to ``source_dir`` as a stream that says only which file each row is in (``_delivery``).

    Every action on a micro-batch reads all columns of its stream again, so
    the rows themselves are left to :func:`delivered_rows`.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir).select(F.col("_metadata.file_path").alias(DELIVERY))


def delivered_rows(batch: DataFrame, table: str) -> DataFrame:
    """The rows of a micro-batch's files; fails if a file lacks a declared column or has it in another type.

    Files read together share one schema, which would fill a missing column
    with nulls, so each file of the batch is asked for its own.
    """
    spark = batch.sparkSession
    files = [r[0] for r in batch.select(DELIVERY).distinct().collect()]
    for file in files:
        declared(spark.read.parquet(file), table)
    if not files:
        return spark.createDataFrame([], SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).option("recursiveFileLookup", "true").parquet(*files)


def _known_keys(spark: SparkSession, sink_dir: str, files: list[str], batch_id: int) -> DataFrame | None:
    """Keys that earlier micro-batches stored for these delivered files; other files are not even listed."""
    base = f"{sink_dir}/{KEYS}"
    try:
        keys = spark.read.option("basePath", base).parquet(f"{base}/file={{{','.join(files)}}}/{BATCH_COLUMN}=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return keys.where(F.col(BATCH_COLUMN) < batch_id)


def idempotent_batch_writer(sink_dir: str, transform: Callable[[DataFrame], DataFrame], key: list[str] | None = None):
    """``foreachBatch`` function writing each micro-batch to its own ``batch=<id>`` folder.

    A micro-batch that is replayed after a failure (same id, same input files
    per the checkpoint's file log) overwrites exactly its own folder, so the
    sink never loses or doubles rows. With a ``key``, rows whose key an earlier
    micro-batch has stored are left out. The key's first column must name the
    delivered file, before and after ``transform``: stored keys are kept by file, so a batch reads those of
    its own files only, however large the store has grown.
    """
    sink = sink_dir.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, spark = transform(batch), batch.sparkSession
        folder = f"{sink}/{BATCH_COLUMN}={batch_id}"
        if key:
            file = F.md5(F.coalesce(F.col(key[0]), F.lit("")).cast("binary"))
            # One row of each file tells its name; the others need not be transformed for it.
            files = [r[0] for r in transform(batch.dropDuplicates(key[:1])).select(file).distinct().collect()]
            known = _known_keys(spark, sink, files, batch_id) if files else None
            if known is not None:
                rows = rows.join(known.select(key), key, "left_anti").select(rows.columns)
        rows.write.mode("overwrite").parquet(folder)
        if key:
            keys = spark.read.schema(rows.schema).parquet(folder).select(*key, file.alias("file"), F.lit(batch_id).alias(BATCH_COLUMN))
            (keys.hint("rebalance", "file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("file", BATCH_COLUMN).parquet(f"{sink}/{KEYS}"))
    return write


def read_sink(spark: SparkSession, sink_dir: str, schema) -> DataFrame:
    """All rows written so far, without the batch partition column."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(sink_dir)
