"""Corpus jobs against plain Python versions of what they compute, on small made-up texts with odd rows."""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from clinicflow.llm import (
    decontamination,
    language_id,
    language_model,
    packing,
    quality,
    sharding,
    simhash,
    suffix_dedup,
    token_counts,
    tokens,
    toxicity,
)
from clinicflow.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, shard int, row string"


@pytest.fixture(scope="module")
def texts():
    """Texts of random words: some repeat whole, some share a passage, and one is far longer than the others."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abdeinorst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    made = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))) for _ in range(60)]
    made += [made[3], made[3], made[5] + ".", f"x {passage} y", f"{passage}\n\n{made[7]}", "é" * 70, "é" * 70]
    made += [None, None, "", " \n", "a", " ".join(rng.choices(vocabulary, k=9000)), "ab " * 400]
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "xx", None if i % 3 else "web", 0, 7, "r") for i, t in enumerate(texts)]
    rows += [(None, texts[3], None, None, None, None, None), rows[4], rows[4]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def pairs_of(docs):
    return [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]


def test_shards_hold_every_row_once_in_equal_sizes(docs, empty):
    rows = sharding.shuffle_into_shards(docs, shards=5).collect()
    assert sorted(map(repr, (r.row for r in rows))) == sorted(map(repr, docs.collect()))
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = sharding.shuffle_into_shards(docs.repartition(7), shards=5).collect()
    assert sorted(map(repr, rows)) == sorted(map(repr, again))
    assert sharding.shuffle_into_shards(empty).count() == 0


def test_communication_matrix_keeps_its_margins():
    matrix = sharding.communication_matrix([5, 0, 17, 1], 4, seed=1)
    assert matrix.sum(axis=1).tolist() == [5, 0, 17, 1] and sorted(matrix.sum(axis=0)) == [5, 6, 6, 6]


def test_token_ledger_applies_each_batch_once(spark, docs, tmp_path):
    path, ledger = tokens.tokenizer_file(), str(tmp_path / "ledger")
    counted = token_counts.count_tokens(docs, path)
    assert token_counts.commit(ledger, "first", token_counts.signed(counted, 1))
    before = token_counts.totals(spark, ledger).collect()
    assert not token_counts.commit(ledger, "first", token_counts.signed(counted, 1))
    assert token_counts.totals(spark, ledger).collect() == before
    assert sum(r.documents for r in before) == docs.count()
    longer = token_counts.count_tokens(docs.selectExpr("source", "lang", "concat(text, ' one') as text"), path)
    token_counts.commit(ledger, "second", token_counts.revised(counted, longer))
    with_text = docs.filter("text is not null").count()
    assert sum(r.tokens for r in token_counts.totals(spark, ledger).collect()) == sum(r.tokens for r in before) + with_text
    token_counts.commit(ledger, "third", token_counts.signed(longer, -1))
    assert token_counts.totals(spark, ledger).count() == 0


def test_remembered_chunks_give_the_tokenizers_own_ids():
    encoder = tokens.encoder(tokens.tokenizer_file())
    odd = ["<|ENDOFTEXT|> A", "÷ a÷b é÷ ß. ÿ,a x.,\x1cb", "Don't stop... 12,5% of É́TÉ's\tcafé,\nok. a.b. x,", "", "…  <|endoftext|>, ΣΑΣ.  nb sp .", "a." * 50]
    want = [e.ids for e in encoder.tokenizer.encode_batch(odd, add_special_tokens=False)]
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode([t.encode() for t in odd])] == want


def test_packing_fills_sequences_without_gaps(docs, empty):
    path = tokens.tokenizer_file()
    rows = packing.pack_documents(docs, path, capacity=256).collect()
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for placed in sequences.values():
        ends = [0, *(a + n for a, n in sorted(placed))]
        assert [a for a, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 256 + 1
    own = collections.defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (str(r.doc_id), r.piece)):
        own[r.doc_id] += bytes(r.ids) if r.doc_id != 4 else b""
    for doc_id, text in pairs_of(docs):
        if doc_id != 4:
            assert own[doc_id] == tokens.encoder(path).encode([text])[0] + b"\1\0\0\0"
    assert packing.pack_documents(empty, path).count() == 0


def test_fullest_sequence_closes_first():
    fit = packing.BestFit(10, 2)
    assert [fit.place(n) for n in (4, 7, 3, 8, 6)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 4)]
    fit = packing.BestFit(10, 1)
    assert [fit.place(n)[0] for n in (6, 7, 4, 3)] == [0, 1, 2, 2]


def test_quality_counts_and_cascade(spark, docs, empty):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        at = collections.defaultdict(list)
        for i in range(len(words) - 4):
            at[tuple(words[i : i + 5])].append(i)
        repeated = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(5)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)

    more = ["a b c d e f a b c d e", "x\n\nx\nx ", "# $ <> é", " a \u0085b"]
    frame = docs.select("text").union(spark.createDataFrame([(t,) for t in more], "text string"))
    split = frame.selectExpr("text", "text as kept_text")
    split = quality._split(split)
    counts = quality.measures(split["text"], split["_words"])
    for r in split.select("kept_text", *[c.alias(n) for n, c in counts.items()]).collect():
        assert tuple(r)[1:] == plain(r.kept_text), r
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    left = {r.doc_id for r in kept.collect()}
    assert {10, 11, 12} & left and not {67, 68, 69, 70, 71, 73} & left
    assert quality.keep_good(empty).count() == 0


def test_near_duplicates_match_a_comparison_of_all_pairs(spark, docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    ids = [(r.doc_id, r.fingerprint & (2**64 - 1)) for r in rows]

    def plain(text):
        words = text.lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    assert sorted(map(repr, ids)) == sorted(repr((i, plain(t))) for i, t in pairs_of(docs))
    label = {f: min(i for i, g in ids if g == f and i is not None) for _, f in ids}
    for _ in label:
        for f in label:
            label[f] = min(label[g] for g in label if (f ^ g).bit_count() <= 3)
    assert all(r.component_id == label[r.fingerprint & (2**64 - 1)] for r in rows)
    assert simhash.keep_one_of_each_group(docs).columns == docs.columns
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4, 5])
def test_every_link_within_the_distance_is_found_once_at_least(spark, distance):
    rng = random.Random(distance)
    near = {0, 2**64 - 1}
    for _ in range(12):
        base = rng.getrandbits(64)
        near |= {base ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(4))}) for _ in range(8)}
    prints = sorted(near)
    signed = [(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)]
    found = simhash.links(spark.createDataFrame(signed, "node long, fingerprint long"), distance).collect()
    want = {(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if (a ^ b).bit_count() <= distance}
    assert {(max(r), min(r)) for r in found} == want


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(90, 70), (80, 90), (5, 5), (70, 90)]
    found = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {80: 70, 90: 70}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_bytes_go_from_later_documents_only(spark, docs, empty):
    rows = pairs_of(docs)
    key = {None: math.inf}
    first = {}
    for i, t in rows:
        for p in range(len(t) - 49):
            first[t[p : p + 50]] = min(first.get(t[p : p + 50], math.inf), key.get(i, i))
    want = []
    for i, t in rows:
        gone = bytearray(len(t))
        for p in range(len(t) - 49):
            if first[t[p : p + 50]] < key.get(i, i):
                gone[p : p + 50] = b"\1" * 50
        left = bytes(c for c, g in zip(t, gone, strict=True) if not g)
        want.append((i, len(t), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(left).hexdigest()))
    cleaned = suffix_dedup.remove_repeats(docs, size=40 << 20).collect()  # a dozen shards
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in cleaned]
    assert sorted(map(repr, got)) == sorted(map(repr, want)) and any(w[2] for w in want)
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_replacement_characters_of_a_text_stay(spark):
    # Made-up damaged texts. The last one repeats the first one's passage from the second byte of an "é" on.
    passage = "".join(chr(97 + i * i % 23) for i in range(60))
    texts = ["caf\ufffd \1b \1", "", f"\u00e9{passage}", f"a\ufffd\1b\1a \u0129{passage}\ufffd"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(corpus_pipeline.repeated_passages(spark, docs, "").collect())
    assert found == dict(enumerate([*texts[:3], "a\ufffd\1b\1a \ufffd"]))


def test_benchmark_passages_are_found_with_replaced_words(spark, empty):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    item = [word() for _ in range(30)]
    changed = item[:13]
    changed[4], changed[9] = "other", "words"
    cases = {
        1: [word() for _ in range(50)] + item,
        2: [word()] + changed + [word() for _ in range(20)],
        3: [word() for _ in range(20)] + item[10:18] + [word() for _ in range(20)],
        4: [w.upper() + "," for w in item],
        5: [word() for _ in range(80)],
    }
    docs = spark.createDataFrame([*((i, " ".join(w)) for i, w in cases.items()), (6, None), (None, "")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = decontamination.overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.equal_words) for r in found} == {(1, 1, 13), (2, 1, 11), (4, 1, 13)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {3, 5, 6, None}
    assert decontamination.overlaps(empty, benchmark).count() == 0


def test_language_of_held_out_documents(spark, sf_dir, empty):
    rows = [r for r in language_id.run_language_id(spark, sf_dir).collect() if r.held_out]
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang").collect()}
    assert np.mean([r.lang_pred == known[r.doc_id] for r in rows]) > 0.97
    filters = language_id.LanguageFilters({str(i): language_id.ngrams(chr(97 + i) * 9) for i in range(20)})
    assert [filters.predict(t)[0] for t in ("ccc", "SSSS!", None, "", "12 !")] == ["2", "18", "und", "und", "und"]
    nothing = language_id.learn(empty)
    assert nothing.predict("text") == ("und", 0.0) and language_id.identify(empty, nothing).count() == 0


def test_toxicity_of_disguised_terms_and_phrases(spark, sf_dir, empty):
    lexicon = toxicity.Lexicon({toxicity.fold("loser"): 5.0}, [toxicity.fold("loser tree")])
    # Made-up insults and a technical term, to test disguises and exceptions.
    low = lexicon.score("a tournament")
    assert all(lexicon.score(t) > 0.7 for t in ("you LOSER!", "a l0s3r", "1oѕer."))
    assert all(lexicon.score(t) == low for t in ("a loser tree sorts", "closers", "", None))
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    held_out = [r for r in toxicity.run_toxicity(spark, sf_dir).collect() if r.held_out and r.doc_id in labels]
    assert np.mean([r.predicted == labels[r.doc_id] for r in held_out]) > 0.93
    assert toxicity.learn(empty.selectExpr("text", "n_chars as toxic")).score("any") < 0.1


def test_copies_of_a_toxic_text_leave_the_terms_of_others(spark):
    # Made-up insults: one text with a thousand copies, and a term that five other texts use.
    rows = [("you grumbo", 1)] * 1000 + [(f"du zwackel {i}", 1) for i in range(5)] + [(f"du und you {i}", 0) for i in range(90)]
    assert toxicity.fold("zwackel") in toxicity.learn(spark.createDataFrame(rows, "text string, toxic int")).weights


def test_language_model_beats_single_words(spark, sf_dir, docs, empty):
    rows = language_model.run_language_model(spark, sf_dir).collect()
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    scored = language_model.score(docs, docs["doc_id"] < 50).collect()
    trained = [t.lower().split() + [b"\n"] for i, t in pairs_of(docs) if i is not None and i < 50]
    counts = collections.Counter(w for t in trained for w in t)
    total, types = sum(counts.values()), len(counts)
    want = []
    for i, text in pairs_of(docs):
        words = text.lower().split() + [b"\n"]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (types + 1))) for w in words)
        want.append((i, len(words), sum(counts[w] > 0 for w in words), total, round(base, 6)))
    got = [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in scored]
    assert sorted(map(repr, got)) == sorted(map(repr, want)) and all(r.score < 0 for r in scored)
    assert language_model.score(empty, empty["doc_id"] < 5).count() == 0


def test_mixture_weights_are_learned_from_few_documents(spark):
    # Each word tells the next one, so pairs must count for more than they do before anything is learned.
    rows = [(i, " ".join(f"w{(i + k) % 50}" for k in range(60))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = language_model.score(docs, docs["doc_id"] < 50).filter("doc_id >= 50").collect()
    assert sum(r.score for r in scored) / sum(r.n_tokens for r in scored) > -0.1


def test_weights_are_learned_without_moving_other_texts(spark, monkeypatch):
    moved, learn = [], language_model.held_out_weights

    def learned(sharded, answered):
        moved.append((sharded.where("not aside").count(), sharded.count(), answered.select("shard").distinct().count()))
        return learn(sharded, answered)

    monkeypatch.setattr(language_model, "held_out_weights", learned)
    docs = spark.range(200).selectExpr("id as doc_id", "concat('word ', id % 7, ' and ', id % 3) as text")
    assert language_model.score(docs, F.col("doc_id") % 5 != 1).count() == 200
    (others, aside, shards), = moved
    assert others == 0 < aside < 60 and shards == 1
