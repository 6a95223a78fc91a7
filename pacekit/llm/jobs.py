"""Corpus jobs: each runs one operator over a folder's tables and returns its full result."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pacekit.llm import (
    benchmark_matches, context_mixing, credential_links, language_codes, line_frequency, main_text,
    merge_automaton, merkle_manifest, packing, perspectives, shingle_join, source_divergence,
)
from pacekit.sources.tables import table_path

SHARDS = 40
TOKENIZER = "word_bpe_49k.json"


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def id_fold(id_column: str = "doc_id") -> Column:
    """One of five folds by the checksum of the id as text; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5, F.lit(0))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text measures of every document, and whether the quality rules keep it."""
    return line_frequency.judge_documents(_read(spark, tables, "documents"), "doc_id")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    documents = _read(spark, tables, "documents").select("doc_id", "text")
    n_words, spans = benchmark_matches.match_columns(_read(spark, tables, "benchmark"), F.col("text"))
    found = documents.select("doc_id", n_words.alias("n_words"), spans.alias("spans"))
    items = benchmark_matches.matched_items(F.col("spans"))
    return found.select(
        "doc_id", "n_words", benchmark_matches.covered_words(F.col("spans")).alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"), _sha256(F.array_join(items, ",")).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "spans")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from four of five folds."""
    documents = _read(spark, tables, "documents")
    model = language_codes.learn_languages(documents.filter(id_fold() != 0))
    found = documents.select("doc_id", language_codes.predict_language(
        model, documents, F.col("text")).alias("found"))
    return found.select("doc_id", (id_fold() == 0).alias("held_out"),
                        F.col("found.language").alias("lang_pred"), "found.score", "found.ambiguous")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in one of SHARDS shards of nearly equal bytes."""
    packed = packing.shard_documents(_read(spark, tables, "documents"), SHARDS)
    return packed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    round_trip = merge_automaton.round_trip(spark, merge_automaton.tokenizer_file(TOKENIZER))
    documents = _read(spark, tables, "documents")
    encoded = documents.select("doc_id", round_trip(F.col("text")).alias("t"))
    return encoded.select("doc_id", F.size("t.ids").cast("bigint").alias("n_tokens"),
                          _sha256(merge_automaton.decimal_ids(F.col("t.ids"))).alias("ids_sha256"),
                          _sha256(F.col("t.decoded")).alias("decoded_sha256"))


def chat_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation rendered once for each of its participants."""
    return perspectives.rotate_perspectives(_read(spark, tables, "conversations"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    pages = _read(spark, tables, "pages").select("page_id", "url", "html")
    extract = main_text.extractor(main_text.learn_page_weights(pages))
    return (pages.select("page_id", "url", extract(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return shingle_join.near_duplicates(_read(spark, tables, "documents"))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The language model's score of every document, learned from four of five folds."""
    documents = _read(spark, tables, "documents")
    scored = context_mixing.score_texts(documents, training=id_fold() != 1)
    return scored.withColumn("held_out", id_fold() == 1)


def document_credentials(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document, and weaker parts of credentials that stand together."""
    return credential_links.report_credentials(_read(spark, tables, "documents"))


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """The hash-tree proof of every document, tried on texts of which a third are changed.

    The changed documents have their letters A-Z in lower case; a document verifies when
    its proof leads from its leaf to the root of the unchanged corpus.
    """
    documents = _read(spark, tables, "documents")

    def leaf(text: Column) -> Column:
        return merkle_manifest.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars")], text)

    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    proofs = merkle_manifest.prove_documents(
        documents, leaf(F.col("text")), extra={"changed": F.when(chosen, leaf(lowered))})
    root = merkle_manifest.folded(F.coalesce("changed", "leaf"), F.col("proof"))
    return (proofs.select("doc_id", "leaf", "subroot", "root",
                          merkle_manifest.proof_digest(F.col("proof")).alias("proof_sha256"), root.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def source_divergences(spark: SparkSession, tables: str) -> DataFrame:
    """How far each source's word use is from its language's, and from each other source's."""
    return source_divergence.audit_sources(_read(spark, tables, "documents"))
