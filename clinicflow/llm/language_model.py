"""Scoring texts with a word bigram model smoothed by deleted interpolation.

The probability of a word is a mixture of its share after the word before, its share overall and a small constant for
words never seen. How much each estimate counts depends on how often the word before was seen; these weights are
learned by expectation-maximisation on a fifth of the training documents, with their counts in the others. Word and
word-pair counts cover all training documents: shards ask for the counts of the words and pairs that occur in them, so
neither the model nor the texts are ever in one place.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import corpus
from clinicflow.llm.shards import distinct, from_planes, in_shards, mix, range_starts, table, to_planes
from clinicflow.session import output_dir, release_shuffles

END = xxhash.xxh64_intdigest(b"\n")  # no word contains a line break
#: Contexts are grouped by the power of two of their count, up to this many groups.
BUCKETS = 16
WEIGHTS_SHARE = 5  # one training document of so many is set aside to learn the weights
#: Tokens with about the same estimates are counted together: so many steps for each doubling.
STEPS = 16
NEVER = -(2**15)  # step of an estimate of zero
#: Shares of the pair estimate, the word estimate and the constant before anything is learned.
FIRST_WEIGHTS = (0.3, 0.6, 0.1)

ASKED = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32())] + [(name, pa.binary()) for name in ("keys", "counts", "aside")]
)
#: ``aside`` is the part of the counts that comes from documents set aside; ``rest_`` is without them.
ANSWERED = pa.schema(
    [("shard", pa.int32()), ("part", pa.int32()), ("counts", pa.binary()), ("aside", pa.binary())]
    + [(name, pa.int64()) for name in ("types", "trained", "rest_types", "rest_trained")]
)


def tokens(texts: list[bytes], known: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words of all texts, an end after each text, and the number of tokens of each."""
    hashed, sizes = [], []
    for text in texts:
        words = text.lower().split()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh64_intdigest(word)
        hashed += [known[w] for w in words]
        hashed.append(END)
        sizes.append(len(words) + 1)
    return np.array(hashed, np.uint64), np.array(sizes, np.int64)


def pairs(words: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The token before each token (the end, for a text's first) and the hash of both."""
    before = np.roll(words, 1)
    before[np.cumsum(sizes) - sizes] = END
    return before, mix(mix(before) + words)


def bucket(counts: np.ndarray) -> np.ndarray:
    """Group of a context that was seen so often; 0 for a new one."""
    return np.minimum(np.frexp(counts.astype(float))[1], BUCKETS - 1)


def learn_weights(estimates: np.ndarray, group: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Mixture weights for each bucket that make held-out tokens likeliest. ``estimates`` has a row for each kind of
    token, of which there are ``seen``: its pair estimate, word estimate and constant, up to a common factor."""
    weights = np.tile(FIRST_WEIGHTS, (BUCKETS, 1))
    weights[0, 0] = 0  # a new context says nothing
    weights[0] /= weights[0].sum()
    first = weights.copy()
    for _ in range(40):
        share = weights[group] * estimates
        share *= (seen / share.sum(axis=1))[:, None]
        for i in np.unique(group):
            # One observation of the first weights keeps the constant's weight above zero.
            inside = group == i
            weights[i] = (share[inside].sum(axis=0) + first[i]) / (seen[inside].sum() + 1)
    return weights


def _steps(ratio: np.ndarray) -> np.ndarray:
    return np.where(ratio > 0, np.rint(STEPS * np.log2(np.maximum(ratio, 1e-300))), NEVER).astype(np.int32)


def _estimates(shard: pa.Table, answered: pa.Table, rest: bool) -> tuple[np.ndarray, ...]:
    """Of each token of a shard: its count, the count of the one before, and the pair, word and constant estimates; then
    the number of tokens of each text, of distinct words and of trained words. ``rest`` leaves out what was set aside."""
    words, sizes = tokens(shard["text"].to_pylist(), {})
    answers = answered.sort_by("part").to_pylist()
    types, trained = (sum(a["rest_" * rest + n] for a in answers if a["part"] % 2 == 0) for n in ("types", "trained"))

    def seen(kind: int, column: str) -> np.ndarray:
        return np.concatenate([from_planes(a[column], np.int64) for a in answers if a["part"] % 2 == kind])

    of = [seen(kind, "counts") - (seen(kind, "aside") if rest else 0) for kind in (0, 1)]
    of_word, of_pair = of[0][distinct(mix(words))[1]], of[1][distinct(pairs(words, sizes)[1])[1]]
    starts = np.cumsum(sizes) - sizes
    context = np.roll(of_word, 1)
    context[starts] = of_word[starts[0] + sizes[0] - 1]  # a text begins after an end
    return of_word, context, of_pair / np.maximum(context, 1), of_word / max(trained, 1), 1 / (types + 1), sizes, types, trained


def held_out_weights(sharded: DataFrame, answered: DataFrame) -> np.ndarray:
    """Weights from all documents set aside. Their tokens are counted by bucket and rounded estimates where they are, so
    that only these counts, whose number is bounded, come together."""

    def count(shard: pa.Table, answers: pa.Table) -> pa.Table:
        aside = shard["aside"].to_numpy() if shard.num_rows else np.zeros(0, bool)
        if not aside.any():
            return _KINDS.empty_table()
        _, context, pair, word, constant, sizes, _, trained = _estimates(shard, answers, rest=True)
        if not trained:
            return _KINDS.empty_table()
        own = np.repeat(aside, sizes)
        kinds = np.column_stack([bucket(context[own]), _steps(pair[own] / constant), _steps(word[own] / constant)])
        key = (kinds.astype(np.int64) + 2**16) @ np.array([1 << 40, 1 << 20, 1])
        _, one, seen = np.unique(key, return_index=True, return_counts=True)
        return pa.Table.from_arrays([*(pa.array(c, pa.int32()) for c in kinds[one].T), pa.array(seen)], schema=_KINDS)

    counted = sharded.groupBy("shard").cogroup(answered.groupBy("shard"))
    kinds = counted.applyInArrow(count, "bucket int, pair int, word int, seen long").groupBy("bucket", "pair", "word")
    found = kinds.agg(F.sum("seen").alias("seen")).toPandas()
    steps = found[["pair", "word"]].to_numpy(float)
    ratios = np.where(steps == NEVER, 0, np.exp2(steps / STEPS))
    estimates = np.column_stack([ratios, np.ones(len(found))])
    return learn_weights(estimates, found["bucket"].to_numpy(int), found["seen"].to_numpy(float))


def score(docs: DataFrame, training: Column) -> DataFrame:
    """Scores of every row of ``docs`` under a model of the rows for which ``training`` is true.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (additively smoothed single words) and ``score``, both as log10 probabilities of the whole text. A
    null text is empty and scored by its end alone. Repeated rows count each time.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    draw = F.pmod(F.xxhash64("doc_id", F.lit("weights")), F.lit(WEIGHTS_SHARE))
    sharded, shards = in_shards(texts.withColumn("aside", F.col("training") & (draw == 0)))
    # What is set aside has the first shards for itself, so that learning the weights moves no other text.
    apart = 1 + shards // WEIGHTS_SHARE
    others = max(1, shards - apart)
    dealt = F.xxhash64("doc_id", "text")
    shard = F.when(F.col("aside"), F.pmod(dealt, F.lit(apart))).otherwise(F.pmod(dealt, F.lit(others)) + apart)
    sharded, shards = sharded.withColumn("shard", shard.cast("int")), apart + others

    def ask(shard: pa.Table) -> pa.Table:
        words, sizes = tokens(shard["text"].to_pylist(), {})
        training, aside = (np.repeat(shard[c].to_numpy(), sizes) for c in ("training", "aside"))
        name, sent = shard["shard"][0].as_py(), []
        for kind, keys in enumerate((mix(words), pairs(words, sizes)[1])):
            asked, which = distinct(keys)
            seen = [np.bincount(which, weights=w, minlength=len(asked)).astype(np.uint32) for w in (training, aside)]
            starts = range_starts(asked, shards)
            for part in np.flatnonzero(np.diff(starts)).tolist():
                cut = slice(starts[part], starts[part + 1])
                sent.append((2 * part + kind, name, to_planes(asked[cut]), *(to_planes(n[cut]) for n in seen)))
        return table(ASKED, sent)

    def answer(asked: pa.Table) -> pa.Table:
        each = [from_planes(k, np.uint64) for k in asked["keys"].to_pylist()]
        which = pd.factorize(np.concatenate(each))[0]
        ends, sums, parts = np.cumsum([len(k) for k in each])[:-1], [], []
        for column in ("counts", "aside"):
            counts = np.concatenate([from_planes(c, np.uint32) for c in asked[column].to_pylist()])
            sums.append(np.bincount(which, weights=counts).astype(np.int64))
            parts.append(map(to_planes, np.split(sums[-1][which], ends)))
        part, own = asked["part"][0].as_py(), dict(zip(asked["shard"].to_pylist(), zip(*parts, strict=True), strict=True))
        numbers = [int(n) for total in (sums[0], sums[0] - sums[1]) for n in ((total > 0).sum(), total.sum())]
        # Every shard needs the number of words, also from ranges in which it has none.
        to = own if part % 2 else range(shards)
        return table(ANSWERED, [(s, part, *own.get(s, (b"", b"")), *numbers) for s in to])

    def finish(shard: pa.Table, answered: pa.Table) -> pa.Table:
        if not shard.num_rows:
            return _EMPTY
        of_word, context, pair, word, constant, sizes, types, trained = _estimates(shard, answered, rest=False)
        starts = np.cumsum(sizes) - sizes
        mixed = weights[bucket(context)]
        model = mixed[:, 0] * pair + mixed[:, 1] * word + mixed[:, 2] * constant
        base = (of_word + 0.5) / (trained + 0.5 * (types + 1))
        return pa.table(
            {
                "doc_id": shard["doc_id"],
                "n_tokens": sizes,
                "n_known": np.add.reduceat((of_word > 0).astype(np.int64), starts),
                "train_tokens": np.full(len(sizes), trained, np.int64),
                "base_score": np.add.reduceat(np.log10(base), starts),
                "score": np.add.reduceat(np.log10(model), starts),
            }
        )

    by_shard = sharded.groupBy("shard")
    asked = by_shard.applyInArrow(ask, "part int, shard int, keys binary, counts binary, aside binary")
    answers = "shard int, part int, counts binary, aside binary, types long, trained long, rest_types long, rest_trained long"
    # The answers are read twice: to learn the weights and to score with them.
    path = output_dir(docs.sparkSession, "language_model")
    asked.groupBy("part").applyInArrow(answer, answers).write.option("compression", "zstd").parquet(path)
    answered = docs.sparkSession.read.schema(answers).parquet(path)
    release_shuffles(docs.sparkSession)  # of the questions, which are several times as large as the answers
    weights = held_out_weights(sharded.where("aside"), answered.where(F.col("shard") < apart))
    release_shuffles(docs.sparkSession)
    result = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return by_shard.cogroup(answered.groupBy("shard")).applyInArrow(finish, result)


_KINDS = pa.schema([(name, pa.int32()) for name in ("bucket", "pair", "word")] + [("seen", pa.int64())])
_EMPTY = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "n_tokens", "n_known", "train_tokens")]
    + [(name, pa.float64()) for name in ("base_score", "score")]
).empty_table()


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of four fifths of them, beside a simpler one's."""
    held_out = corpus.remainder(F.col("doc_id"), 5) == 1
    scored = score(corpus.read(spark, folder, "documents").select("doc_id", "text"), ~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
