"""All stages in a row."""

import corpus_pipeline


def test_pipeline_packs_what_is_left(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    packed = corpus_pipeline.run(spark, sf0001)
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 0 < len(kept) < docs.count() and kept <= {r.doc_id for r in docs.select("doc_id").collect()}


def test_every_stage_takes_odd_rows_and_none(spark, tmp_path):
    prose = "The committee met on Monday and agreed to publish the report before the end of the month."
    rows = [(None, prose, None, None, None), (1, None, "en", "a", None), (1, prose, "en", "a", 0), (1, prose, "en", "a", 0), (2, "", "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, "")
        assert out.count() > 0 and stage(spark, docs.limit(0), "").count() == 0
        if stage is not corpus_pipeline.packing:
            assert out.columns == docs.columns
