"""From raw documents to token ids, in stages that are each written and read again.

Each stage takes (spark, documents, tables folder) and works on all that its
predecessor kept. `run` applies them to a folder's `documents` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.llm import (
    benchmark_matches, jobs, language_codes, line_frequency, merge_automaton, shingle_join,
)
from pacekit.session import new_work_dir
from pacekit.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop lines that many texts of a source share, and documents that fail the quality rules."""
    return line_frequency.clean_documents(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def language_id(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or two languages fit equally."""
    model = language_codes.learn_languages(docs)
    found = language_codes.predict_language(model, docs, F.col("text"))
    return docs.filter((found["language"] != language_codes.UNDETERMINED) & ~found["ambiguous"])


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return shingle_join.one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    items = spark.read.parquet(table_path(tables, "benchmark"))
    return benchmark_matches.remove_contaminated(docs, items)


def tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded): token ids, and the text that they decode to."""
    round_trip = merge_automaton.round_trip(spark, merge_automaton.tokenizer_file(jobs.TOKENIZER))
    return (docs.select("doc_id", round_trip(F.col("text")).alias("t"))
            .select("doc_id", F.size("t.ids").cast("bigint").alias("n_tokens"), "t.ids", "t.decoded"))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("BPE encoding and decoding", tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages on the folder's documents; returns the last one's result."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
