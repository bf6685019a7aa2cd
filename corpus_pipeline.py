"""From raw documents to a mixed training set, in five stages.

Each stage takes ``(spark, docs, tables_dir)``, works on all documents that
the one before it kept, and returns a DataFrame. Between stages the documents
are written as Parquet and read again, so a lost executor costs one stage at
most. All stages but the last return the columns of ``documents``.

A row without an id, or with one that others have too, is a document like any
other in every stage. Null and empty texts pass all stages; of fully repeated
rows with words one stays. An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens.llm import cotraining, decontaminate, mixing, near_dup, secret_scan
from bomlens.llm.frames import free_name, with_row_key
from bomlens.llm.queries import table
from bomlens.staging import materialize


#: Similarity from which a training set holds two documents for copies.
NEAR_COPY_PERCENT = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return cotraining.keep_good(docs, table(spark, tables_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    columns, row, kept = docs.columns, free_name(docs, "row"), free_name(docs, "kept_row")
    docs = with_row_key(docs, row)
    groups = near_dup.near_duplicates(docs.select(docs[row].alias("doc_id"), "text"), NEAR_COPY_PERCENT)
    firsts = groups.where("kept").select(F.col("doc_id").alias(kept))
    return docs.join(firsts, docs[row] == firsts[kept], "left_semi").select(*columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut benchmark passages out; drop documents that are mostly benchmark."""
    return decontaminate.remove_contamination(docs, table(spark, tables_dir, "benchmark"))


def remove_live_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Blank out the secrets that look live."""
    return secret_scan.remove_live_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their target weights, shuffled over shards."""
    return mixing.mixed(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret scan", remove_live_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a table folder."""
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
