"""Parse newly delivered stock-report files as a stream, each whole file once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from colophon.sources.stock_report import MOVEMENT_COLUMNS, QUANTITY_COLUMNS, parse_stock_report
from colophon.sources.tables import SCHEMAS
from colophon.streaming.sinks import deliveries, delivered_rows, idempotent_batch_writer, read_sink


def movement_schema() -> T.StructType:
    types = {"source_file": T.StringType(), "row_no": T.LongType(), "product": T.StringType(),
             "movement_date": T.DateType(), "invoice_no": T.StringType(),
             "customer_name": T.StringType(), "operation": T.StringType()}
    types.update({c: T.LongType() for c in QUANTITY_COLUMNS})
    return T.StructType([T.StructField(c, types[c], True) for c in MOVEMENT_COLUMNS])


def start_report_ingest(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream delivered report files (one Parquet file per report) into parsed movement lines.

    A report file always lands whole in one micro-batch, so the product
    header above each movement line is in the same batch.
    """
    stream = deliveries(spark, source_dir, SCHEMAS["stock_report"], files_per_batch)
    store = idempotent_batch_writer(sink_dir, parse_stock_report)
    writer = (stream.writeStream.foreachBatch(lambda batch, batch_id: store(delivered_rows(batch, "stock_report"), batch_id))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_report_store(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_sink(spark, sink_dir, movement_schema())
