"""Uniform random shards of exact size.

Rows are dealt into partitions by a hash. How many rows each partition sends to each shard is drawn from the
distribution that a uniform shuffle of all rows would give (a hypergeometric matrix whose margins are the partition
sizes and the shard sizes). Each partition then orders its rows at random and cuts them by its row of the matrix, the
rows move to their shards, and are ordered at random again there. The result is a uniform shuffle, although no task
ever holds a whole shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm import corpus

ROWS_PER_PARTITION = 50_000
LEAST_PARTITIONS = 512


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition sends to each shard; shard sizes differ by one at most."""
    total = sum(partition_rows)
    left = np.array([total // shards + (j < total % shards) for j in range(shards)], dtype=np.int64)
    random = np.random.default_rng(seed)
    matrix = np.zeros((len(partition_rows), shards), dtype=np.int64)
    for i, rows in enumerate(partition_rows):
        matrix[i] = random.multivariate_hypergeometric(left, rows, method="marginals")
        left -= matrix[i]
    return matrix


def _number(hashed: Column, parts: int) -> Column:
    return F.pmod(hashed, F.lit(parts)).cast("int")


def _sent(rows: DataFrame, matrix: DataFrame, partitions: int, seed: int, ties: list[Column]) -> DataFrame:
    """Local permutation: add ``shard`` and ``_draw``, the random number that orders rows within a shard."""
    local = Window.partitionBy("_part").orderBy("_key", *ties)
    ranked = rows.withColumn("_part", _number(F.xxhash64(F.lit(seed), "_key"), partitions)).withColumn(
        "_rank", F.row_number().over(local)
    )
    return (
        ranked.join(matrix, "_part")
        .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_rank"))))
        .withColumn("_draw", F.xxhash64(F.lit(seed + 1), "_key", "_rank"))
        .drop("_part", "_rank", "_ends")
    )


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 20, key: str = "doc_id") -> DataFrame:
    """All rows of ``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the shard, gapless from 0).

    Returns ``row`` (a struct of the columns of ``docs``, so that no name can clash), ``shard`` and ``slot``. Shard
    sizes differ by one row at most. The same rows and seed give the same shards, in whatever order the rows come; a
    task that runs again repeats its draw. Rows with the same ``key``, null included, start in one partition, and
    rows equal in all columns are interchangeable. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    keyed = packed.withColumn("_key", F.xxhash64(F.lit(seed), F.col("row")[key]))
    keys = keyed.select("_key")
    partitions = max(LEAST_PARTITIONS, keys.count() // ROWS_PER_PARTITION)
    sizes = keys.groupBy(_number(F.xxhash64(F.lit(seed), "_key"), partitions).alias("part")).count().collect()
    by_part = {r["part"]: r["count"] for r in sizes}
    ends = communication_matrix([by_part.get(i, 0) for i in range(partitions)], shards, seed).cumsum(axis=1)
    matrix = spark.createDataFrame(
        [(i, row[:-1].tolist()) for i, row in enumerate(ends)], "_part int, _ends array<bigint>"
    )

    # A shard is numbered in blocks, so that its second permutation is shared by many tasks.
    blocks = max(1, partitions // shards)
    block = _number(F.col("_draw"), blocks).alias("_block")
    starts = (
        _sent(keys, matrix, partitions, seed, [])
        .groupBy("shard", block)
        .count()
        .withColumn("_start", F.sum("count").over(Window.partitionBy("shard").orderBy("_block")) - F.col("count"))
        .drop("count")
    )
    whole = _sent(keyed, matrix, partitions, seed, [F.xxhash64("row")]).withColumn("_block", block)
    within = Window.partitionBy("shard", "_block").orderBy("_draw")
    return (
        whole.withColumn("_place", F.row_number().over(within))
        .join(starts, ["shard", "_block"])
        .select("row", "shard", (F.col("_start") + F.col("_place") - 1).alias("slot"))
    )


def run_shuffle_into_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in eight shuffled shards of equal row counts, each with its size and text checksum."""
    docs = corpus.read(spark, folder, "documents").select("doc_id", "text")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return shuffle_into_shards(docs).select(
        "row.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
