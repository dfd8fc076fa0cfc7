"""From raw documents to packed training sequences.

Every stage takes (spark, documents, folder of tables), keeps or changes documents and returns the
documents' own columns; the last one returns where each document lies in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.benchmark_leaks import with_leaks
from vitrine.llm.near_duplicates import near_duplicates
from vitrine.llm.packing import pack_documents
from vitrine.llm.quality import judge_quality, trusted_documents
from vitrine.llm.surrogates import replace_personal_data
from vitrine.llm.tokens import tokenizer_file
from vitrine.session import new_run_dir
from vitrine.tables import table_path


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    trusted = trusted_documents(spark.read.parquet(table_path(tables, "labels")))
    return judge_quality(docs, trusted).where("kept").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    dropped = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark item or a paraphrase of one."""
    marked = with_leaks(docs, spark.read.parquet(table_path(tables, "benchmark")), column="_leaks")
    return marked.where(F.size("_leaks") == 0).select(docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    replaced = replace_personal_data(docs, count="_replaced_count")
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents into sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer_file(), capacity=2048, end_id=0)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", replace_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table, storing each stage's result for the next."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, tables)
        if i < len(STAGES) - 1:
            docs.write.parquet(f"{folder}/{i}")
            docs = spark.read.parquet(f"{folder}/{i}")
    return docs
