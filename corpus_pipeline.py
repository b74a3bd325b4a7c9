"""Turn a table of documents into packed training sequences.

Each stage takes ``(spark, docs, base_dir)``. All but the last return the columns of ``documents``; each
works on what the stage before it kept, written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from colophon.llm.line_templates import drop_recurring_lines
from colophon.llm.packing import pack_table
from colophon.llm.quality import keep_good_documents
from colophon.llm.simhash import keep_one_of_each
from colophon.llm.storage import stored
from colophon.llm.suffix_dedup import remove_repeated_passages


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that fail, and failing lines of the others."""
    return keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop lines whose template recurs, except in the first document that has it."""
    return drop_recurring_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near-copies."""
    return keep_one_of_each(docs)


def passage_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return remove_repeated_passages(docs)


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_table(docs)


STAGES = [("quality rules", quality_rules), ("line dedup", line_dedup), ("near dedup", near_dedup),
          ("passage dedup", passage_dedup), ("packing", packing)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table of ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir))
    return STAGES[-1][1](spark, docs, base_dir)
