"""From raw documents to packed training sequences.

Each stage reads what the one before it kept. Stages up to the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import corpus, decontamination, packing, quality, simhash, suffix_dedup
from clinicflow.session import output_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return simhash.keep_one_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that one with a smaller id has; a document with nothing left goes."""
    cleaned = suffix_dedup.remove_repeats(docs)
    whole = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") == 0, whole).otherwise(suffix_dedup.as_text(F.col("kept")))
    columns = {c: F.col(f"row.`{c}`") for c in docs.columns if c not in ("doc_id", "text")}
    columns |= {"doc_id": F.col("doc_id"), "text": F.col("_text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.length("_text").cast(dict(docs.dtypes)["n_chars"])
    kept = cleaned.withColumn("_text", text).filter((F.col("n_removed") == 0) | (F.trim("_text") != ""))
    return kept.select(*[columns[c].alias(c) for c in docs.columns])


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark passage."""
    return decontamination.drop_contaminated(docs, corpus.read(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents with their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark passages", benchmark_passages),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each stage's result is written to a folder of this run."""
    docs = corpus.read(spark, sf_dir, "documents")
    folder = output_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
