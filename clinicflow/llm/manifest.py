"""A Merkle manifest of a dataset: one digest that vouches for every row, and a short proof for each row.

Each source has a tree with three children to a node over its rows' digests in order of ``doc_id``; the sources' roots
have a tree of their own. A tree is stored as an append log in postorder: a node is written as soon as its last child
is, so nothing written ever changes. Aligned builders each write the part of the log above 81 consecutive nodes, which
is contiguous; the roots of these parts are the nodes of the next tier. A subtree's size follows from its place, and so
does each node's position in the log: proofs read their siblings there without searching.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm import corpus
from clinicflow.session import shared_dir

LEVELS = 4  # of a builder's part of the log
SPAN = 3**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST = 32


def row_digest(**values: Column) -> Column:
    """Digest of a row's :data:`FIELDS`: each as its length in bytes, a colon and the value, or a hyphen if null.
    ``values`` replace fields, for instance to ask what a changed text would give."""

    def entry(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[entry(values.get(f, F.col(f))) for f in FIELDS]).cast("binary"), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with ``place`` (from 0) in their ``tree`` by ``order``, and the tree's ``size``. However many nodes a
    tree has, they are spread over all tasks."""
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = ranged.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33))
    ranged = ranged.checkpoint()
    runs = ranged.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ranged.join(runs, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def append_log(digests: list[bytes], levels: int) -> bytes:
    """The nodes above ``digests``, themselves included, in the order in which they become complete."""
    log, open_runs = [], [[] for _ in range(levels + 1)]

    def write(level: int, digest: bytes) -> None:
        log.append(digest)
        open_runs[level].append(digest)
        if len(open_runs[level]) == 3:
            close(level)

    def close(level: int) -> None:
        if level < levels:
            run, open_runs[level] = open_runs[level], []
            write(level + 1, sha256("".join(d.hex() for d in run).encode()).digest())

    for digest in digests:
        write(0, digest)
    for level in range(levels):
        if open_runs[level]:
            close(level)
    return b"".join(log)


def _parts(nodes: DataFrame) -> DataFrame:
    """The log above each 81 consecutive ``nodes`` of a tree: ``tree``, ``place`` (of the part), ``size`` (nodes of the
    whole tier), ``count`` (nodes below this part), ``levels`` and ``log``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            below, levels = batch["below"].to_pylist(), batch["levels"].to_pylist()
            logs = [append_log([n["digest"] for n in b], height) for b, height in zip(below, levels, strict=True)]
            kept = batch.select(["tree", "place", "size", "levels"])
            columns = [*kept.columns, pa.array([len(b) for b in below], pa.int64()), pa.array(logs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [*kept.schema.names, "count", "log"])

    blocks = nodes.groupBy("tree", F.floor(F.col("place") / SPAN).alias("part"), "size").agg(
        F.sort_array(F.collect_list(F.struct("place", "digest"))).alias("below")
    )
    height = reduce(Column.__add__, [(F.col("size") > 3**i).cast("int") for i in range(LEVELS)])
    kinds = "tree string, place long, size long, levels int, count long, log binary"
    return blocks.withColumnRenamed("part", "place").withColumn("levels", height).mapInArrow(build, kinds)


def _position(first: Column, level: int, count: Column) -> Column:
    """Place in a part's log of the node of ``level`` whose subtree begins at leaf ``first``: what was complete before
    the subtree began, then the subtree, whose root comes last."""
    complete = reduce(Column.__add__, [F.floor(first / 3**i) for i in range(LEVELS)])
    below = F.least(F.lit(3**level), count - first)
    return complete + reduce(Column.__add__, [F.ceil(below / 3**i) for i in range(level + 1)]) - 1


def _siblings(place: Column, part: Column) -> Column:
    """The steps from the node at ``place`` up to the root of its ``part``: ``before`` and ``after`` are the digests
    that surround the node, or its ancestor, in its run."""

    def step(level: int) -> Column:
        own = F.floor(place / 3**level)

        def digest(i: int) -> Column:
            first = (own - own % 3 + i) * 3**level
            at = (_position(first, level, part["count"]) * DIGEST + 1).cast("int")
            found = F.lower(F.hex(F.substring(part["log"], at, F.lit(DIGEST))))
            return F.when(first < part["count"], found).otherwise("")

        before = F.concat(*[F.when(own % 3 > i, digest(i)).otherwise("") for i in (0, 1)])
        after = F.concat(*[F.when(own % 3 < i, digest(i)).otherwise("") for i in (1, 2)])
        return F.struct(before.alias("before"), after.alias("after"))

    return F.slice(F.array(*[step(level) for level in range(LEVELS)]), F.lit(1), part["levels"])


def _top_digest() -> Column:
    return F.substring("log", -DIGEST, DIGEST)


def grow(nodes: DataFrame) -> list[DataFrame]:
    """The log of every tree of ``nodes`` (``tree``, ``place``, ``size``, ``digest``), tier by tier. Each tier is
    written to the shared checkpoint folder."""
    tiers = []
    while True:
        tiers.append(_parts(nodes).checkpoint())
        higher = tiers[-1].filter(F.col("size") > SPAN)
        if not higher.take(1):
            return tiers
        nodes = higher.select("tree", "place", F.ceil(F.col("size") / SPAN).alias("size"), _top_digest().alias("digest"))


def _climb(nodes: DataFrame, parts: DataFrame) -> DataFrame:
    """``nodes`` with their ``proof``, continued by that of the part above them, and its ``root``."""
    part = F.struct("count", "levels", "log").alias("_part")
    above = parts.select("tree", F.col("place").alias("_place"), part, F.col("proof").alias("_above"), "root")
    joined = nodes.withColumn("_place", F.floor(F.col("place") / SPAN)).join(above, ["tree", "_place"])
    proof = F.concat(_siblings(F.col("place") % SPAN, F.col("_part")), "_above")
    return joined.withColumn("proof", proof).drop("_place", "_part", "_above")


def prove(nodes: DataFrame, tiers: list[DataFrame]) -> DataFrame:
    """``nodes`` with their ``proof`` up to the ``root`` of their tree."""
    no_steps = F.expr("cast(array() as array<struct<before: string, after: string>>)")
    proved = None
    for tier in reversed(tiers):
        tops = tier.filter(F.col("size") <= SPAN).withColumns({"proof": no_steps, "root": F.lower(F.hex(_top_digest()))})
        proved = tops.unionByName(_climb(tier.filter(F.col("size") > SPAN), proved)) if proved else tops
    return _climb(nodes, proved)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its proof lead to; the row is vouched for if this is the known root."""
    return F.aggregate(proof, digest, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]).cast("binary"), 256))


def manifest(docs: DataFrame, **more: Column) -> DataFrame:
    """``doc_id``, ``leaf`` (the row's digest), ``subroot`` (of its source), ``root`` and ``proof`` of every row, and
    the columns named in ``more``.

    Digests are hexadecimal text. ``proof`` leads from the leaf to the root: a step holds the digests ``before`` and
    ``after`` the row's own in its run, both empty where a run has one node. Missing fields have an entry of their own
    in the digest. Rows without a source form one tree, first among the sources; rows without an id come first in
    theirs, and rows with equal ids follow each other by digest. Columns other than :data:`FIELDS` don't count. An
    empty table has no root.
    """
    shared_dir(docs.sparkSession)
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),  # sorts as the source does, null first
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(row_digest()).alias("digest"),
        F.struct(F.lit(0).alias("_"), *[c.alias(n) for n, c in more.items()]).alias("more"),
    )
    leaves = _numbered(leaves, ["doc_id", "digest"])
    tiers = grow(leaves)
    tops = [t.filter(F.col("size") <= SPAN).select(F.col("tree").alias("name"), _top_digest().alias("digest")) for t in tiers]
    subroots = _numbered(reduce(DataFrame.unionAll, tops).withColumn("tree", F.lit("")), ["name"])
    sources = prove(subroots, grow(subroots)).select(
        F.col("name").alias("tree"), "digest", F.col("proof").alias("rest"), F.col("root").alias("whole")
    )
    rows = prove(leaves, tiers).withColumnRenamed("digest", "leaf").join(sources, "tree")
    return rows.select(
        "doc_id",
        F.lower(F.hex("leaf")).alias("leaf"),
        F.lower(F.hex("digest")).alias("subroot"),
        F.col("whole").alias("root"),
        F.concat("proof", "rest").alias("proof"),
        *[F.col("more")[n].alias(n) for n in more],
    )


def run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digest, roots and proof of every document, and whether the proof still holds after half of the documents lost
    their line breaks, as a careless export would do."""
    damaged = F.when(corpus.remainder(F.col("doc_id"), 2) == 0, F.regexp_replace("text", "\n", "")).otherwise(F.col("text"))
    rows = manifest(corpus.read(spark, folder, "documents"), stored=row_digest(text=damaged))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    rows = rows.withColumn("folded_root", fold(F.col("stored"), F.col("proof")))
    return rows.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
