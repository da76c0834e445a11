"""Token totals by source, language and tokenizer, kept current by small signed changes.

A batch of changes adds documents, takes documents away or revises their counts. It is summed first and stored as a
few signed rows in a folder of its own, so no earlier total is rewritten, and a batch that is sent again changes
nothing. Totals are the sums over all stored batches.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import corpus
from clinicflow.llm.tokens import encoder, tokenizer_file
from clinicflow.session import output_dir

GROUPS = ["source", "lang", "tokenizer"]
AMOUNTS = ["documents", "tokens"]


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``source``, ``lang``, ``tokenizer`` (the file's name) and ``tokens`` of each row; no tokens for a null text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            sizes = pa.array([len(ids) // 4 for ids in encode(batch["text"].to_pylist())], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["source"], batch["lang"], sizes], ["source", "lang", "tokens"])

    texts = docs.select("source", "lang", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counted = texts.mapInArrow(count, "source string, lang string, tokens long")
    return counted.withColumn("tokenizer", F.lit(os.path.basename(tokenizer)))


def signed(counted: DataFrame, sign: int) -> DataFrame:
    """Changes that add (1) or take away (-1) counted documents."""
    return counted.select(*GROUPS, F.lit(sign).alias("documents"), (sign * F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the counts of documents by new ones."""
    return signed(before, -1).unionByName(signed(after, 1))


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*GROUPS).agg(*[F.sum(a).cast("long").alias(a) for a in AMOUNTS])


def commit(ledger: str, batch: str, changes: DataFrame) -> bool:
    """Store a batch of changes under its name; false if it was stored before. A batch whose writing broke off is
    written again from the start."""
    spark = changes.sparkSession
    folder = os.path.join(ledger, f"batch={batch}")
    done = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    if done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        return False
    _summed(changes).write.mode("overwrite").parquet(folder)
    return True


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all batches of a ledger; a group whose documents
    have all gone is left out. A missing source or language is a group of its own."""
    stored = "source string, lang string, tokenizer string, documents long, tokens long"
    return _summed(spark.read.schema(stored).parquet(ledger)).filter("documents != 0 or tokens != 0")


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of a ledger whose first batch is the whole documents table."""
    ledger = output_dir(spark, "token_counts")
    commit(ledger, "documents", signed(count_tokens(corpus.read(spark, folder, "documents"), tokenizer_file()), 1))
    return totals(spark, ledger)
