"""Language of a text from the n-grams that each language is known to contain.

One Bloom filter per language would need a lookup in each. Here the filters are bit-sliced: a position holds one bit
per language, so ANDing an n-gram's positions gives the set of all languages that contain it. A text goes to the
language that contains the largest share of its n-grams, after taking off the hits that the filter's own false
positives explain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import corpus

N = 4
HASHES = 3
FILTER_BITS = 21
#: The filters learn from about this many labelled documents of each language.
SAMPLE_DOCUMENTS = 3_000
#: A language's n-grams that are at least this share of all its n-grams are kept.
LEAST_SHARE = 2e-5
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def ngrams(text: str) -> np.ndarray:
    """Hashes of the letter n-grams of a text in lower case; other characters separate words. None without letters."""
    codes = np.frombuffer(f"  {text.lower()}  ".encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.empty(0, np.uint64)
    codes = np.where(letter, codes, 32).astype(np.uint64)
    hashed = codes[: -N + 1].copy()
    for i in range(1, N):
        hashed = hashed * np.uint64(0x1F123BB5A3C6D7) + codes[i : len(codes) - N + 1 + i]
    worded = np.lib.stride_tricks.sliding_window_view(letter, N).any(axis=1)
    return hashed[worded] * np.uint64(0x9E3779B97F4A7C15)


def _positions(hashed: np.ndarray) -> Iterator[np.ndarray]:
    for _ in range(HASHES):
        yield (hashed >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
        hashed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class LanguageFilters:
    """Bit-sliced Bloom filters of any number of languages."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = sorted(grams)
        self.slices = np.zeros((-(-len(grams) // 8), 1 << FILTER_BITS), np.uint8)
        for i, language in enumerate(self.languages):
            for at in _positions(grams[language]):
                self.slices[i // 8, at] |= np.uint8(1 << i % 8)
        bits = [(self.slices[i // 8] >> np.uint8(i % 8)) & 1 for i in range(len(grams))]
        self.false_share = np.array([b.mean() ** HASHES for b in bits])

    def hits(self, hashed: np.ndarray) -> np.ndarray:
        """How many of the n-grams each language contains."""
        found = []
        for row in self.slices:
            masks = np.bitwise_and.reduce([row[at] for at in _positions(hashed)])
            counts = np.bincount(masks, minlength=256)
            found += [counts[(np.arange(256) >> bit) & 1 == 1].sum() for bit in range(8)]
        return np.array(found[: len(self.languages)])

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score; ``und`` and 0 for a text without letters. Ties go to the first language by name."""
        hashed = ngrams(text or "")
        if not len(hashed) or not self.languages:
            return UNKNOWN, 0.0
        share = np.clip((self.hits(hashed) / len(hashed) - self.false_share) / (1 - self.false_share), 1e-9, 1)
        best = int(share.argmax())
        return self.languages[best], float(share[best] / (share[best] + np.delete(share, best).max(initial=0)))


def learn(labelled: DataFrame) -> LanguageFilters:
    """Filters from rows with ``doc_id``, ``text`` and a non-null ``lang``. Of a language with many rows, a sample of
    about ``SAMPLE_DOCUMENTS``, chosen by a hash of the id, is used."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                grams, seen = np.unique(np.concatenate([ngrams(t) for t in texts]), return_counts=True)
                yield pd.DataFrame({"lang": language, "gram": grams.view(np.int64), "seen": seen})

    labelled = labelled.filter("lang is not null and text is not null")
    rows = labelled.groupBy("lang").count().withColumnRenamed("count", "_rows")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(rows, "lang").filter(draw * F.col("_rows") < SAMPLE_DOCUMENTS).select("lang", "text")
    counts = sample.mapInPandas(count, "lang string, gram long, seen long").groupBy("lang", "gram").agg(
        F.sum("seen").alias("seen")
    )
    all_grams = counts.groupBy("lang").agg(F.sum("seen").alias("all"))
    common = counts.join(all_grams, "lang").filter(F.col("seen") >= LEAST_SHARE * F.col("all")).toPandas()
    return LanguageFilters({k: g["gram"].to_numpy().view(np.uint64) for k, g in common.groupby("lang")})


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([shared.value.predict(t) for t in batch["text"]], columns=["lang_pred", "score"])
            yield found.assign(doc_id=batch["doc_id"])[["doc_id", "lang_pred", "score"]]

    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return texts.mapInPandas(predict, "doc_id string, lang_pred string, score double").withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    docs = corpus.read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = corpus.remainder(F.col("doc_id"), 5) == 0
    return identify(docs, learn(docs.filter(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
