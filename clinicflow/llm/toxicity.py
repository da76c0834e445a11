"""Toxicity score of a text from a weighted lexicon.

The lexicon is learned from labelled documents: terms that many toxic and few other documents use, weighted by their
log-odds. All terms are found in one pass by an Aho-Corasick automaton, after folding look-alike letters and digits,
so that a disguised term counts like the plain one. A term inside an exception phrase, one that harmless documents
use, does not count. The sum of weights is normalised by length and mapped to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import corpus

#: Look-alikes in order, and the letter that stands for each: digits and signs, then Cyrillic and Greek letters.
LOOK_ALIKES = "013457@$l" + "асеорхуіѕјԁһ" + "αεικορτυχ"
LETTERS = "oieastasi" + "aceopxyisjdh" + "aeikoptux"

TOXIC_SHARE = 0.006  # least share of toxic texts that use a term, so that rarer languages have terms too
LEAST_TEXTS = 3
ODDS = 20.0  # least ratio between a term's shares of toxic and of other documents
PHRASE_SHARE = 0.001  # least share of harmless documents that use an exception phrase
LABELLED_ROWS = 100_000  # about as many labelled documents at most teach the lexicon
EDGE = r"[^\p{L}\p{N}]+"


def fold(text: str) -> str:
    return text.lower().translate(str.maketrans(LOOK_ALIKES, LETTERS))


def _folded_words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(F.lower(text), LOOK_ALIKES, LETTERS), EDGE), "")


@dataclass
class Lexicon:
    """Folded terms with weights, folded exception phrases, and the intercept and slope of the score."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    intercept: float = -4.0
    slope: float = 4.0

    def __post_init__(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            self.automaton.add_word(phrase, (len(phrase), 0.0))
        if self.weights:
            self.automaton.make_automaton()

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k != "automaton"}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        self.__post_init__()

    def density(self, text: str | None) -> float:
        """Sum of the weights of whole-word terms outside exception phrases, over the logarithm of the length."""
        if not text or not self.weights:
            return 0.0
        folded = fold(text)
        found = []
        for end, (length, weight) in self.automaton.iter(folded):
            start = end - length + 1
            if not folded[start - 1 : start].isalnum() and not folded[end + 1 : end + 2].isalnum():
                found.append((start, end, weight))
        free = [(start, end) for start, end, weight in found if not weight]
        total = sum(w for a, b, w in found if w and not any(start <= a and b <= end for start, end in free))
        return total / math.log(math.e + len(folded) / 1000)

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.intercept + self.slope * self.density(text)))))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a ridge-penalised logistic regression, by Newton's steps."""
    rows, penalty, beta = np.column_stack([np.ones_like(x), x]), np.diag([0.01, 0.01]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (y - p) - penalty @ beta
        beta = beta + np.clip(np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty, slope), -2, 2)
    return float(beta[0]), float(beta[1])


def learn(labelled: DataFrame) -> Lexicon:
    """A lexicon from rows with ``text`` and ``toxic`` (0 or 1). Copies of a toxic text count once, so that a text with
    many copies does not keep out the terms of others. Rows without a text or a label teach nothing. Without toxic rows the lexicon is empty and every score is low."""
    rows = labelled.filter("text is not null and toxic is not null").select("text", "toxic")
    different = F.count_distinct(F.when(F.col("toxic") == 1, F.col("text")))
    sizes = {r["toxic"]: r for r in rows.groupBy("toxic").agg(F.count("*").alias("rows"), different.alias("texts")).collect()}
    toxic = sizes[1]["texts"] if 1 in sizes else 0
    clean = sizes[0]["rows"] if 0 in sizes else 0
    if not toxic:
        return Lexicon({})
    words = _folded_words(F.col("text"))
    least = max(LEAST_TEXTS, TOXIC_SHARE * toxic)
    used = rows.filter("toxic = 1").distinct().select(F.explode(F.array_distinct(words)).alias("term")).groupBy("term").count()
    in_toxic = {r["term"]: r["count"] for r in used.filter(F.col("count") >= least).collect()}
    found = F.array_intersect(words, F.array(*[F.lit(t) for t in in_toxic])) if in_toxic else F.array()
    used = rows.filter("toxic = 0").select(F.explode(found).alias("term")).groupBy("term").count()
    in_clean = {r["term"]: r["count"] for r in used.collect()}
    odds = {t: ((n + 0.5) / (toxic + 1)) / ((in_clean.get(t, 0) + 0.5) / (clean + 1)) for t, n in in_toxic.items()}
    weights = {t: math.log(x) for t, x in odds.items() if x >= ODDS}
    lexicon = Lexicon(weights, _exceptions(rows, list(weights), clean))
    known = _scored(rows.select("toxic", "text"), "toxic", lexicon.density).toPandas()
    intercept, slope = _logistic(known["score"].to_numpy(), known["toxic"].to_numpy(float))
    return Lexicon(weights, lexicon.exceptions, intercept, slope)


def _exceptions(rows: DataFrame, terms: list[str], clean: int) -> list[str]:
    """Pairs of a term and a neighbouring word that are common in harmless documents and absent from toxic ones."""
    if not terms:
        return []
    pairs = F.transform(
        F.array(_folded_words(F.col("text"))),
        lambda ws: F.filter(
            F.transform(ws, lambda w, i: F.struct(w.alias("a"), F.get(ws, i + 1).alias("b"))),
            lambda p: p["b"].isNotNull() & (p["a"].isin(terms) | p["b"].isin(terms)),
        ),
    )[0]
    seen = rows.select("toxic", F.explode(F.array_distinct(pairs)).alias("p")).groupBy("p.a", "p.b")
    counts = seen.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    common = counts.filter((F.col("toxic") == 0) & (F.col("clean") >= max(2, PHRASE_SHARE * clean)))
    return [f"{r['a']} {r['b']}" for r in common.collect()]


def _scored(docs: DataFrame, key: str, measure) -> DataFrame:
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({key: batch[key], "score": [measure(t) for t in batch["text"]]})

    kind = dict(docs.dtypes)[key]
    return docs.select(key, "text").mapInPandas(apply, f"`{key}` {kind}, score double")


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a null or empty text scores as one without any term."""
    keyed = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    return _scored(keyed, "doc_id", lexicon.score).withColumn("doc_id", F.col("doc_id").cast("long"))


def some_labels(labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """``labels`` whole if they are at most ``rows``, else a part below that, chosen by a hash of ``doc_id``: it is small
    enough to be sent to every task, so no text moves to find its label."""
    parts = -(-labels.count() // rows)
    return labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(max(1, parts))) == 0)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labelled documents is held out from learning."""
    docs = corpus.read(spark, folder, "documents").select("doc_id", "text")
    labels = corpus.read(spark, folder, "labels").select("doc_id", "toxic")
    held_out = corpus.remainder(F.col("doc_id"), 3) == 1
    taught = F.broadcast(some_labels(labels.filter(~held_out)))
    # Learning reads these rows several times.
    labelled = docs.join(taught, "doc_id").select("text", "toxic").persist(StorageLevel.DISK_ONLY)
    lexicon = learn(labelled)
    labelled.unpersist()
    return score(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
