"""Append newly delivered monthly ERP export files to the movement store, each line once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from colophon.functions import invoice_number, strip
from colophon.sources.tables import SCHEMAS
from colophon.streaming.sinks import deliveries, delivered_rows, idempotent_batch_writer, read_sink

ERP_COLUMNS = ["invoice_no", "issue_date", "doc_no", "company", "customer_name", "operation", "isbn",
               "erp_name", "quantity", "unit_price", "amount", "freight", "fiscal_code", "order_ref",
               "state", "city", "seller", "source_file", "row_no"]


def normalize_erp_lines(lines: DataFrame) -> DataFrame:
    """Each (source_file, row_no) once; invoice number as an integer, fiscal code without
    its dot ('5.102' -> '5102'), other strings trimmed.

    This settles copies within one micro-batch; the sink leaves out lines that
    an earlier one has stored.
    """
    distinct = lines.dropDuplicates(["source_file", "row_no"])
    cols = []
    for f in SCHEMAS["erp_lines"].fields:
        if f.name == "invoice_no":
            cols.append(invoice_number("invoice_no").alias("invoice_no"))
        elif f.name == "fiscal_code":
            cols.append(F.replace(strip("fiscal_code"), F.lit("."), F.lit("")).alias("fiscal_code"))
        elif isinstance(f.dataType, T.StringType):
            cols.append(strip(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return distinct.select(*cols).select(*ERP_COLUMNS)


def start_erp_ingest(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                     files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Stream delivered Parquet export files from ``source_dir`` into ``sink_dir``.

    The checkpoint records which files each micro-batch took, so a restart
    resumes with the next delivery and replays an unfinished batch exactly.
    A file without one of the declared columns stops the stream.
    """
    stream = deliveries(spark, source_dir, SCHEMAS["erp_lines"], files_per_batch)
    store = idempotent_batch_writer(sink_dir, normalize_erp_lines, ["source_file", "row_no"])
    writer = (stream.writeStream.foreachBatch(lambda batch, batch_id: store(delivered_rows(batch, "erp_lines"), batch_id))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_erp_store(spark: SparkSession, sink_dir: str) -> DataFrame:
    schema = T.StructType([f for f in normalize_schema()])
    return read_sink(spark, sink_dir, schema)


def normalize_schema() -> list[T.StructField]:
    fields = {f.name: f for f in SCHEMAS["erp_lines"].fields}
    fields["invoice_no"] = T.StructField("invoice_no", T.LongType(), True)
    return [fields[c] for c in ERP_COLUMNS]
