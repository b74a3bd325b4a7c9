import datetime as dt
import tempfile

from pyspark.sql import functions as F

from colophon.sources.files import read_table, write_report, write_table
from colophon.sources.tables import read_source


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def test_stored_table_and_report_round_trip(spark, sf0001):
    out = tempfile.mkdtemp(prefix="colophon-test-")
    products = read_source(spark, sf0001, "products")
    write_table(products, f"{out}/products")
    assert _rows(read_table(spark, f"{out}/products")) == _rows(products)
    write_report(products.select("isbn", "title"), f"{out}/report")
    back = spark.read.option("header", True).csv(f"{out}/report")
    assert back.columns == ["isbn", "title"] and back.count() == products.count()


def test_typed_csv_drops_the_index_column_and_keeps_declared_types(spark):
    from pyspark.sql import types as T
    from colophon.sources.files import read_typed_csv
    out = tempfile.mkdtemp(prefix="colophon-test-")
    # Made-up export with a leading unnamed index column and one bad number.
    with open(f"{out}/runs.csv", "w", encoding="utf-8") as f:
        f.write(",isbn,quantity,run_date\n0,978 ,1000,2023-03-01\n1,979,x,2023-04-02\n")
    schema = T.StructType([T.StructField("isbn", T.StringType()), T.StructField("quantity", T.LongType()),
                           T.StructField("run_date", T.DateType())])
    df = read_typed_csv(spark, f"{out}/runs.csv", schema, index_column=True)
    assert df.schema == schema
    assert sorted(map(tuple, df.collect())) == [("978 ", 1000, dt.date(2023, 3, 1)), ("979", None, dt.date(2023, 4, 2))]


def test_scan_with_lineage_tags_rows_with_their_file_or_period(spark):
    from colophon.sources.files import scan_with_lineage
    out = tempfile.mkdtemp(prefix="colophon-test-")
    for name, n in (("stock-history-2023-01", 2), ("stock-history-2023-02", 3), ("stock-history-07", 1)):
        spark.range(n).coalesce(1).write.parquet(f"{out}/site00/{name}")
    tagged = scan_with_lineage(spark, f"{out}/site00/*", period_pattern=r"stock-history-(\d{4}-\d{2})/")
    counts = {r[0]: r[1] for r in tagged.groupBy("source_file").count().collect()}
    assert counts == {"2023-01": 2, "2023-02": 3, None: 1}
    paths = scan_with_lineage(spark, f"{out}/site00/stock-history-07").select("source_file").collect()
    assert len(paths) == 1 and "site00/stock-history-07/" in paths[0][0]


def test_renamed_or_retyped_column_fails(spark, sf0001):
    import pytest
    out = tempfile.mkdtemp(prefix="colophon-test-")
    runs = read_source(spark, sf0001, "print_runs")
    runs.withColumnRenamed("cost", "price").write.parquet(f"{out}/renamed/print_runs.parquet")
    runs.withColumn("quantity", F.col("quantity").cast("string")).write.parquet(f"{out}/retyped/print_runs.parquet")
    for folder, column in (("renamed", "cost"), ("retyped", "quantity")):
        with pytest.raises(ValueError, match=column):
            read_source(spark, f"{out}/{folder}", "print_runs")


def test_line_delivered_again_in_a_later_batch_is_stored_once(spark, sf0001):
    from colophon.streaming.erp_exports import normalize_erp_lines
    from colophon.streaming.sinks import idempotent_batch_writer, read_sink
    out = tempfile.mkdtemp(prefix="colophon-test-")
    lines = read_source(spark, sf0001, "erp_lines").limit(40).cache()
    write = idempotent_batch_writer(out, normalize_erp_lines, ["source_file", "row_no"])
    want = _rows(normalize_erp_lines(lines))
    for batch, rows in ((0, lines.limit(25)), (1, lines), (1, lines)):  # the last is a replay
        write(rows, batch)
    assert _rows(read_sink(spark, out, normalize_erp_lines(lines).schema)) == want


def test_a_batch_reads_the_keys_of_its_own_files_only(spark, sf0001):
    from colophon.streaming.erp_exports import normalize_erp_lines
    from colophon.streaming.sinks import _known_keys, idempotent_batch_writer
    out = tempfile.mkdtemp(prefix="colophon-test-")
    lines = read_source(spark, sf0001, "erp_lines").limit(400).cache()
    months = sorted(r[0] for r in lines.select("source_file").distinct().collect())[:3]
    write = idempotent_batch_writer(out, normalize_erp_lines, ["source_file", "row_no"])
    for batch, month in enumerate(months):
        write(lines.where(F.col("source_file") == month), batch)
    file = spark.range(1).select(F.md5(F.lit(months[1]).cast("binary"))).first()[0]
    keys = _known_keys(spark, out, [file, "0" * 32], 9)
    assert {r.source_file for r in keys.collect()} == {months[1]}
    assert all(f"file={file}" in path for path in keys.inputFiles())
    assert _known_keys(spark, out, ["0" * 32], 9) is None


def test_delivery_without_a_declared_column_stops_the_stream(spark, sf0001):
    import pytest
    from pyspark.errors import StreamingQueryException
    from colophon.streaming.erp_exports import start_erp_ingest
    out = tempfile.mkdtemp(prefix="colophon-test-")
    read_source(spark, sf0001, "erp_lines").limit(9).drop("amount").write.parquet(f"{out}/in")
    with pytest.raises(StreamingQueryException, match="amount"):
        start_erp_ingest(spark, f"{out}/in", f"{out}/store", f"{out}/checkpoint").awaitTermination()


def test_a_micro_batch_carries_the_names_of_its_files_only(spark, sf0001):
    from colophon.sources.tables import SCHEMAS
    from colophon.streaming.sinks import deliveries, delivered_rows
    out = tempfile.mkdtemp(prefix="colophon-test-")
    lines = read_source(spark, sf0001, "erp_lines").limit(50).cache()
    lines.repartition(3).write.parquet(f"{out}/in/month=2")
    # Columns that the stream held would be read again by every action on the batch.
    assert deliveries(spark, f"{out}/in", SCHEMAS["erp_lines"], None).columns == ["_delivery"]
    batch = spark.read.parquet(f"{out}/in").select(F.col("_metadata.file_path").alias("_delivery"))
    assert _rows(delivered_rows(batch, "erp_lines")) == _rows(lines)
    assert delivered_rows(batch.limit(0), "erp_lines").count() == 0
