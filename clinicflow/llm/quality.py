"""Quality rules that stop at the first one a document breaks.

Each rule is a condition on the text. A bounded sample tells how long a rule takes and how many documents it rejects;
rules that reject most for their cost come first, and a document that breaks one is spared the rest. The order changes
the work only, never which documents stay.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import corpus

SAMPLE_ROWS = 2_000
WINDOW_WORDS = 5
SYMBOLS = "[#*$%&|<>]"


def n_words(words: Column) -> Column:
    return F.size(words).cast("long")


def word_chars(words: Column) -> Column:
    """Code points in words."""
    return F.length(F.array_join(words, "")).cast("long")


def n_symbols(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOLS)).cast("long")


def _full_lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.transform(F.array(_full_lines(text)), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return lines[0].cast("long")


def n_repeat_words(words: Column) -> Column:
    """Words that lie in a window of five words found twice or more in the text, its first occurrence included."""
    last = WINDOW_WORDS - 1

    def windows(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - last, F.lit(0)))
        return F.transform(starts, lambda h, i: F.xxhash64(h, *[hashes[i + k] for k in range(1, WINDOW_WORDS)]))

    def covered(found: Column) -> Column:
        # Sorted by hash, a repeated window lies beside its equal.
        placed = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _with(
            placed,
            lambda rows: F.filter(
                F.transform(
                    rows,
                    lambda row, i: F.when(
                        ((i > 0) & (F.get(rows, i - 1)["h"] == row["h"])) | (F.get(rows, i + 1)["h"] == row["h"]),
                        row["i"],
                    ),
                ),
                lambda start: start.isNotNull(),
            ),
        )
        # Each repeated window adds the words up to the next one, five at most.
        return _with(
            F.array_sort(repeated),
            lambda starts: F.aggregate(
                F.transform(
                    starts,
                    lambda s, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(starts, i + 1) - s, F.lit(WINDOW_WORDS))),
                ),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    def count(found: Column) -> Column:
        return F.when(F.size(F.array_distinct(found)) == F.size(found), F.lit(0)).otherwise(covered(found))

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return _with(_with(hashed, windows), count).cast("long")


def _repeated_neighbours(words: Column) -> Column:
    """Words equal to the word before."""
    return _with(words, lambda ws: F.size(F.filter(ws, lambda w, i: (i > 0) & (F.get(ws, i - 1) == w))))


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once although ``use`` names it several times."""
    return F.transform(F.array(value), use)[0]


def base_failed(words: Column, repeated: Column) -> Column:
    """Under ten words, or over a fifth of the words in repeated windows."""
    return (words < 10) | (100 * repeated > 20 * words)


def measures(text: Column, words: Column) -> dict[str, Column]:
    """The counts that rules are stated in."""
    return {
        "n_words": n_words(words),
        "word_chars": word_chars(words),
        "n_symbols": n_symbols(text),
        "n_dup_lines": n_dup_lines(text),
        "n_repeat_words": n_repeat_words(words),
    }


def rules(text: Column, words: Column, counts: dict[str, Column] | None = None) -> dict[str, Column]:
    """Conditions that reject a text. Prose of any language passes; what falls is junk such as symbol runs, pages of
    one repeated line or text without word breaks. ``counts`` are columns that already hold the :func:`measures`."""
    m = counts or measures(text, words)
    return {
        "few words": m["n_words"] < 10,
        "repeated passages": 100 * m["n_repeat_words"] > 20 * m["n_words"],
        "many symbols": m["n_symbols"] > 0.1 * m["n_words"],
        "repeated lines": m["n_dup_lines"] > 0.5 * F.size(_full_lines(text)),
        "short words": m["word_chars"] < 2 * m["n_words"],
        "long words": m["word_chars"] > 20 * m["n_words"],
        "repeated words": 10 * _repeated_neighbours(words) > 3 * m["n_words"],
    }


def by_rejection_per_cost(split: DataFrame) -> list[str]:
    """Names of the rules, those that reject most for their run time on a sample first."""
    rows = split.count()
    sample = split.sample(min(1.0, SAMPLE_ROWS / max(rows, 1)), seed=9).cache()
    sample.count()
    worth = {}
    for name, rejects in rules(F.col("text"), F.col("_words")).items():
        began = time.perf_counter()
        share = sample.agg(F.avg(F.coalesce(rejects, F.lit(False)).cast("int"))).first()[0] or 0.0
        worth[name] = share / (time.perf_counter() - began)
    sample.unpersist()
    return sorted(worth, key=worth.get, reverse=True)


def _split(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_words", corpus.words(F.col("text")))


def verdict(docs: DataFrame, counts: dict[str, Column] | None = None) -> Column:
    """True for a ``text`` (with its ``_words``) that breaks no rule. A null or blank text has too few words."""
    order = by_rejection_per_cost(_split(docs.select("text")))
    checks = rules(F.col("text"), F.col("_words"), counts)
    cascade = F
    for name in order:
        cascade = cascade.when(checks[name], F.lit(False))
    return cascade.otherwise(F.lit(True))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text breaks no rule, with their columns as they are. Repeated rows all stay or all
    go; an empty table stays empty."""
    return _split(docs).filter(verdict(docs)).select(*[F.col(f"`{c}`") for c in docs.columns])


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it stays."""
    docs = corpus.read(spark, folder, "documents").select("doc_id", "text")
    counts = measures(F.col("text"), F.col("_words"))
    failed = base_failed(F.col("n_words"), F.col("n_repeat_words"))
    kept = F.when(failed, F.lit(False)).otherwise(verdict(docs, {name: F.col(name) for name in counts}))
    return _split(docs).withColumns(counts).select("doc_id", *counts, failed.alias("base_failed"), kept.alias("kept"))
