"""The training-data operators applied to whole tables of a data folder.

Each job takes (spark, tables_dir), reads ``<table>.parquet`` there and returns
a row per document, chat or vector with counts and digests of the operator's
output, small enough to compare two runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.llm.decontamination import find_leaks
from boletim.llm.language_id import count_ngrams, fit_languages, identify, mark_rejected
from boletim.llm.packing import pack_documents
from boletim.llm.phrases import mine_phrases
from boletim.llm.quality_rules import STATISTICS, RuleModel, fit_rules, with_statistics
from boletim.llm.repeated_passages import remove_repeats
from boletim.llm.secrets_scan import GUESSED, KINDS, find_secrets
from boletim.llm.sharding import shuffle_into_shards
from boletim.llm.token_counts import count_tokens
from boletim.llm.similarity_join import similar_groups
from boletim.llm.tokenizer_files import default_folder
from boletim.llm.vector_duplicates import vector_groups
from boletim.session import cut_lineage

SHARDS = 40
CONTEXT_TOKENS = 1024
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into windows of 4096 tokens: one row per piece."""
    path = os.path.join(default_folder(), "word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), path, END_OF_DOCUMENT)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    path = os.path.join(default_folder(), "byte_bpe_50k.json")
    counts = count_tokens(read_table(spark, tables_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents shuffled into 40 shards whose row counts differ by one at most."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 16
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", size.alias("size"))
    return shuffle_into_shards(documents, SHARDS, "size").select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models never learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def quality_model(spark: SparkSession, tables_dir: str, measured: DataFrame) -> RuleModel:
    """Rules learned from ``labels.quality`` of the documents not held out."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality").distinct()
    return fit_rules(measured.where(~held_out(3, 1)).select("doc_id", *STATISTICS).join(labels, "doc_id"), "quality")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document from rules on its text's statistics."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    measured = cut_lineage(with_statistics(documents).drop("text"))
    score = quality_model(spark, tables_dir, measured).score()
    return measured.select("doc_id", held_out(3, 1).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the documents not held out."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    models = fit_languages(cut_lineage(count_ngrams(documents.where(~held_out(4, 2)))))
    found = cut_lineage(identify(documents, models).withColumn("held_out", held_out(4, 2)))
    return mark_rejected(found, ~F.col("held_out")).select(
        "doc_id", "held_out", F.col("language").alias("lang_pred"), "score", "rejected"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and its share found."""
    documents, items = (read_table(spark, tables_dir, t) for t in ("documents", "benchmark"))
    return find_leaks(documents, items).select("doc_id", "item_id", "share")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are 85 percent alike."""
    return similar_groups(read_table(spark, tables_dir, "documents"), n=4, least=85).drop("row_code", "group_code")


def repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document left after removing 50-word repeats, as a digest."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of equal label with a cosine of 0.98 or more."""
    return vector_groups(read_table(spark, tables_dir, "embeddings"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))

    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [number(kind) for kind in KINDS if kind != GUESSED]
    base = places(F.filter("secrets", lambda s: s["kind"] != GUESSED))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), places(F.col("secrets")).alias("spans"))
