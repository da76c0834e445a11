"""Dataset manifest, embedding near-duplicates and tokenizer alignment against plain versions, on small made-up rows."""

import collections
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinicflow.llm import alignment, embedding_dedup, manifest, tokens

#: The names of the last columns clash with ones that the operators use themselves.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree string, place int, share int, leaf int"
VECTORS = "vec_id long, embedding array<float>, label string, node int, kind string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_above(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i : i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def steps(levels, place):
    found = []
    for level in levels[:-1]:
        run = place - place % 3
        found.append(("".join(level[run:place]), "".join(level[place + 1 : run + 3])))
        place //= 3
    return found


@pytest.fixture(scope="module")
def many_rows(spark):
    """One source with most rows, so that its tree has several tiers, others of 0 to 4 rows, and repeated ids."""
    sources = ["big"] * 6700 + ["é", "z", "z", "", None, None, None, None, "big", "big"]
    rows = [(i, f"text {i}\n" if i % 7 else None, "xx", s, i, "t", 1, 2, 3) for i, s in enumerate(sources)]
    rows += [rows[5], rows[5], (5, "other", None, "big", None, None, None, None, None), (None, "", None, "big", 0, "", 0, 0, 0)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_manifest_matches_plain_trees(many_rows):
    def row_digest(row):
        values = [None if v is None else str(v).encode() for v in (row.doc_id, row.source, row.lang, row.n_chars, row.text)]
        return hashlib.sha256(b"".join(b"-" if v is None else b"%d:%b" % (len(v), v) for v in values)).hexdigest()

    trees = collections.defaultdict(list)
    for row in many_rows.collect():
        trees[row.source].append(((row.doc_id is not None, row.doc_id), row_digest(row)))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    for name in names:
        trees[name] = sorted(trees[name])
    levels = {name: levels_above([leaf for _, leaf in trees[name]]) for name in names}
    top = levels_above([levels[name][-1][0] for name in names])
    want = []
    for i, name in enumerate(names):
        for place, ((_, doc_id), leaf) in enumerate(trees[name]):
            proof = steps(levels[name], place) + steps(top, i)
            want.append((doc_id, leaf, levels[name][-1][0], top[-1][0], proof))
    found = manifest.manifest(many_rows).withColumn("folded", manifest.fold(F.col("leaf"), F.col("proof"))).collect()
    got = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found]
    assert sorted(map(repr, got)) == sorted(map(repr, want))
    assert all(r.folded == r.root for r in found)


def test_manifest_of_few_rows_and_changed_texts(spark, many_rows):
    one = many_rows.filter("source = 'é'")
    row = manifest.manifest(one, changed=manifest.row_digest(text=F.lit("changed"))).collect()[0]
    assert row.leaf == row.subroot == row.root and row.proof == [] and row.changed != row.leaf
    assert manifest.manifest(many_rows.filter("false")).count() == 0


@pytest.mark.parametrize("count", [1, 2, 3, 4, 28, 80, 81])
def test_log_positions_follow_from_subtree_sizes(spark, count):
    leaves = [bytes([i]) * 32 for i in range(count)]
    levels = sum(count > 3**i for i in range(manifest.LEVELS))
    log = manifest.append_log(leaves, levels)
    plain = levels_above([leaf.hex() for leaf in leaves])
    assert len(plain) == levels + 1 and len(log) == 32 * sum(map(len, plain))
    places = [(level, i) for level, nodes in enumerate(plain) for i in range(len(nodes))]
    columns = [
        manifest._position(F.lit(i * 3**level), level, F.lit(count)).alias(f"p{n}") for n, (level, i) in enumerate(places)
    ]
    at = spark.range(1).select(*columns).first()
    assert [log[32 * p : 32 * p + 32].hex() for p in at] == [plain[level][i] for level, i in places]


@pytest.fixture(scope="module")
def vectors(spark):
    """Random directions with near and exact copies of some, chains of near copies, and unusable rows."""
    rng = np.random.default_rng(3)
    made = [rng.normal(size=6) for _ in range(150)]
    made += [made[i % 9] + rng.normal(size=6) * 0.08 for i in range(120)] + [made[1]] * 40 + [made[2] * 3]
    chain = [np.array([np.cos(a), np.sin(a), 0, 0, 0, 0]) for a in np.arange(0, 2, 0.15)]
    rows = [(i, v.astype(np.float32).tolist(), "ab"[i % 5 == 0], 1, "k") for i, v in enumerate([*chain, *made])]
    odd = [None, [], [0.0] * 6, [float("nan")] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("inf")] * 6, [1.0], [2.0], [1e-30] * 6, [3e30] * 6]
    rows += [(1000 + i, v, "a", 1, "k") for i, v in enumerate(odd)] + [(2000, [1.0] * 6, None, 1, "k"), (2001, [1.0] * 6, None, 1, "k")]
    return rows + [(None, rows[20][1], rows[20][2], 1, "k"), rows[30]]


@pytest.mark.parametrize(("cell", "block"), [(4096, 2048), (20, 16)])
def test_vector_groups_match_a_comparison_of_all_pairs(spark, vectors, monkeypatch, cell, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    frame = spark.createDataFrame(vectors, VECTORS).repartition(4)
    usable = [v and all(x is not None and np.isfinite(x) for x in v) and any(v) and label for _, v, label, *_ in vectors]

    def linked(i, j):
        a, b = (np.array(vectors[k][1], np.float32).astype(float) for k in (i, j))
        return len(a) == len(b) and a / np.linalg.norm(a) @ (b / np.linalg.norm(b)) >= 0.98

    near = {i: [j for j in range(len(vectors)) if usable[i] and usable[j] and vectors[i][2] == vectors[j][2] and linked(i, j)] for i in range(len(vectors))}
    label = {i: float("inf") if row[0] is None else row[0] for i, row in enumerate(vectors)}
    for _ in label:
        label = {i: min([label[i], *(label[j] for j in near[i])]) for i in label}
    want = [(row[0], max(0, len(near[i]) - 1), label[i]) for i, row in enumerate(vectors)]
    got = embedding_dedup.near_vectors(frame, cell=cell).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert max(w[1] for w in want) > 40


def test_no_vectors(spark):
    assert embedding_dedup.near_vectors(spark.createDataFrame([], VECTORS)).count() == 0
    unusable = spark.createDataFrame([(1, None, "a", 1, "k"), (2, [0.0], "a", 1, "k")], VECTORS)
    assert sorted(embedding_dedup.near_vectors(unusable).collect()) == [(1, 0, 1), (2, 0, 2)]


def test_cells_lose_no_partner():
    rng = np.random.default_rng(8)
    rows = rng.normal(size=(400, 5))
    rows = np.concatenate([rows, rows + 0.1 * rng.normal(size=rows.shape)])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    centres = embedding_dedup.spherical_kmeans(rows, 12)
    row, cell, home = embedding_dedup.cells_of(rows, centres, 0.98)
    members = {(r, c): h for r, c, h in zip(row.tolist(), cell.tolist(), home.tolist(), strict=True)}
    pairs = np.argwhere(np.triu(rows @ rows.T >= 0.98, 1)).tolist()
    met = [[c for c in range(12) if (i, c) in members and (j, c) in members and (members[i, c] or members[j, c])] for i, j in pairs]
    assert pairs and all(len(cells) == 1 for cells in met)


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(4)
    words = ["".join(rng.choice("abdeinorst") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(40)]
    made += [made[2], "é ü 漢字 \U0001f600\n\n\ttab  two", "<|endoftext|> <s> <0x41>", "▁ is read as a space", "x", " ", "\0a"]
    return [*made, None, "", " ".join(rng.choices(words, k=6000)), "ab" * 4000, " \n" * 60_000 + "x"]


def test_alignment_matches_the_owner_of_every_byte(spark, prose, tmp_path):
    files = tokens.tokenizer_file("byte_bpe_50k.json"), tokens.tokenizer_file("piece_bpe_32k.model")
    pair = alignment.TokenPair(*files)
    rows = [(i, t, "x", "y", 1, "t", 1, 2, 3) for i, t in enumerate(prose)]
    docs = spark.createDataFrame([*rows, rows[0], (None, "no id", *rows[0][2:])], DOCS).repartition(3)
    want, counts, links = {}, collections.Counter(), {}
    for i, text in [(r.doc_id, r.text) for r in docs.collect()]:
        a = pair.a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pair.b.encode(text) if text else []
        owners = [[k for k, t in enumerate(ids) for _ in table[t]] for ids, table in ((a, pair.a_bytes), (b, pair.b_bytes))]
        if any(b"".join(table[t] for t in ids) != f" {text}".encode() for ids, table in ((a, pair.a_bytes), (b, pair.b_bytes))):
            a, b, owners = [], [], [[], []]
        steps_ = sorted(set(zip(*owners, strict=True)))
        groups, first = [], 0
        for n in range(len(steps_)):
            if n + 1 == len(steps_) or (steps_[n + 1][0] > steps_[n][0] and steps_[n + 1][1] > steps_[n][1]):
                held = steps_[first : n + 1]
                sides = [",".join(str(ids[k]) for k in sorted({s[side] for s in held})) for side, ids in ((0, a), (1, b))]
                groups.append("|".join(sides))
                first = n + 1
        links[i] = [(a[p], b[q]) for p, q in steps_]
        counts.update(links[i])
        want[i] = (len(a), len(b), len(groups), len(steps_), ";".join(groups))
    most = collections.Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    path = str(tmp_path / "aligned")
    alignment.align(docs, *files).write.parquet(path)
    found = alignment.correspondence(spark.read.parquet(path), len(pair.b_bytes)).collect()
    assert len(found) == docs.count()
    for r in found:
        best, total = sum(counts[k] == most[k[1]] for k in links[r.doc_id]), sum(counts[k] for k in links[r.doc_id])
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) == (*want[r.doc_id], best, total)
    assert want[prose.index("▁ is read as a space")][0] == 0 and want[42][0] > 0


def test_alignment_of_no_documents(spark, tmp_path):
    path = str(tmp_path / "aligned")
    alignment.align(spark.createDataFrame([], DOCS)).write.parquet(path)
    assert alignment.correspondence(spark.read.parquet(path), 10).count() == 0
