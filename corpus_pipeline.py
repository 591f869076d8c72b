"""From raw documents to packed training windows, in five stages.

Each stage takes the documents that the stage before it kept and returns
documents with the same columns; the last returns packed pieces. Every result
is written to the shared checkpoint folder and read back, so a failed stage can
be run again from the one before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.llm.decontamination import remove_leaks
from boletim.llm.groups import limit_batches
from boletim.llm.jobs import END_OF_DOCUMENT, quality_model, read_table
from boletim.llm.packing import pack_documents
from boletim.llm.quality_rules import MAX_LABELLED, with_statistics
from boletim.llm.repeated_passages import remove_repeats
from boletim.llm.similarity_join import first_of_groups
from boletim.llm.tokenizer_files import default_folder
from boletim.session import new_work_dir, shuffles_freed


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules do not reject.

    The rules learn from at most ``MAX_LABELLED`` labelled documents, so only
    those are measured before. Other columns may have any name."""
    limit_batches(spark)
    labelled = read_table(spark, sf_dir, "labels").where(F.col("quality").isNotNull()).select("doc_id").distinct()
    n = labelled.count()
    chosen = F.broadcast(labelled.sample(MAX_LABELLED / n, 7) if n > MAX_LABELLED else labelled)
    measured = with_statistics(docs.select("doc_id", "text").join(chosen, "doc_id", "left_semi")).drop("text")
    score = quality_model(spark, sf_dir, measured).score()
    names = [f"_{i}" for i in range(len(docs.columns))]
    scored = with_statistics(docs.toDF(*names), names[docs.columns.index("text")])
    return scored.where(score >= 0.5).select(*names).toDF(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with 80 percent of their 5-word shingles in common."""
    limit_batches(spark)
    return first_of_groups(docs, n=5, least=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier one holds."""
    limit_batches(spark)
    cut = F.col("n_removed") > 0
    return remove_repeats(docs).withColumns({
        "text": F.when(cut, F.col("kept_text")).otherwise(F.col("text")),
        "n_chars": F.when(cut, F.length("kept_text").cast("bigint")).otherwise(F.col("n_chars")),
    }).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    limit_batches(spark)
    return remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, placed in windows of 4096 tokens."""
    limit_batches(spark)
    return pack_documents(docs, os.path.join(default_folder(), "word_bpe_49k.json"), END_OF_DOCUMENT)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to the ``documents`` of a folder."""
    folder, docs = new_work_dir(spark, "corpus"), read_table(spark, sf_dir, "documents")
    with shuffles_freed(spark):
        for i, (_, stage) in enumerate(STAGES):
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
            docs = spark.read.parquet(f"{folder}/{i}")
    return docs
