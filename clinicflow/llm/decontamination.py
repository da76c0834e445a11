"""Finding benchmark passages in training documents, also where some of their words were replaced.

A fixed mask reads five of eight neighbouring words and ignores the others. Two texts that agree in at least 11 of 13
aligned words agree at some place in all words that the mask reads, so joining the hashes of masked words finds every
such overlap. Around each hit the aligned words are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import corpus

#: Positions that each mask reads.
MASKS = ((0, 1, 3, 6, 7),)
SPAN = 8
#: An overlap is this many aligned words (a shorter item: all its words), of which this share is equal.
WINDOW = 13
SIMILARITY = 0.8
#: Above this many hashes the benchmark's side is shuffled instead of being sent to every task.
BROADCAST_HASHES = 100_000


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words in lower case, without punctuation."""
    spelled = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(spelled, ""), lambda w: F.xxhash64(w))


def _seeds(words: Column) -> Column:
    """Hashes of the masked words at every position, one mask after the other."""

    def masked(ws: Column, mask: tuple[int, ...]) -> Column:
        return F.transform(
            F.slice(ws, 1, F.greatest(F.size(ws) - SPAN + 1, F.lit(0))),
            lambda _, i: F.xxhash64(F.lit(MASKS.index(mask)), *[F.get(ws, i + k) for k in mask]),
        )

    return F.transform(F.array(words), lambda ws: F.concat(*[masked(ws, mask) for mask in MASKS]))[0]


def _placed(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``words``, ``at`` and ``seed`` of every masked position."""
    seeds = texts.select(key, "words", F.posexplode(_seeds(F.col("words"))).alias("at", "seed"))
    return seeds.withColumn("at", F.col("at") % (F.size("words") - SPAN + 1))


def _most_equal(ours: Column, theirs: Column, window: Column) -> Column:
    """The most equal words in any ``window`` neighbouring aligned words."""
    equal = F.zip_with(ours, theirs, lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))
    return F.transform(
        F.array(equal),
        lambda e: F.array_max(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.size(e) - window + 1, F.lit(1))),
                lambda at: F.aggregate(F.slice(e, at, window), F.lit(0), lambda total, x: total + x),
            )
        ),
    )[0]


def overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``equal_words`` of each document that contains a passage of a benchmark item.

    ``equal_words`` is the most that agree in a window of ``WINDOW`` aligned words; at least ``SIMILARITY`` of them
    must. Case and punctuation do not count. Texts under ``SPAN`` words, nulls included, match nothing. Repeated rows
    give one result; rows without an id are reported under a null id.
    """
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("words"))
    seeds = _placed(items, "item_id").select(
        "seed",
        "item_id",
        F.least("at", F.lit(WINDOW)).alias("lead"),
        F.slice("words", F.greatest(F.col("at") - WINDOW, F.lit(0)) + 1, F.lit(2 * WINDOW + SPAN)).alias("item_near"),
        F.least(F.size("words"), F.lit(WINDOW)).alias("window"),
    )
    if seeds.count() <= BROADCAST_HASHES:
        seeds = F.broadcast(seeds)
    hits = _placed(docs.select("doc_id", word_hashes(F.col("text")).alias("words")), "doc_id").join(seeds, "seed")
    # The same number of words before the hit is taken on both sides, so that the words after it are aligned too.
    lead = F.least("lead", "at")
    ours = F.slice("words", F.col("at") - lead + 1, F.lit(2 * WINDOW + SPAN))
    theirs = F.slice("item_near", F.col("lead") - lead + 1, F.lit(2 * WINDOW + SPAN))
    near = hits.select("doc_id", "item_id", "window", _most_equal(ours, theirs, F.col("window")).alias("equal_words"))
    return (
        near.filter(F.col("equal_words") >= SIMILARITY * F.col("window"))
        .groupBy("doc_id", "item_id")
        .agg(F.max("equal_words").alias("equal_words"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark passage; rows without an id stay."""
    leaked = overlaps(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark passage, with the item and how many aligned words agree."""
    return overlaps(corpus.read(spark, folder, "documents"), corpus.read(spark, folder, "benchmark"))
