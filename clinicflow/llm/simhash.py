"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits, and the groups they form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import corpus
from clinicflow.llm.components import components
from clinicflow.session import shared_dir

SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """Bit i is one if over half of the shingles' hashes have it set; repeated shingles count each time."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    count = max(1, len(words) - shingle + 1)
    spans = zip(starts[:count].tolist(), (ends[len(words) - count :] - 1).tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
    # Unpacked bits are added eight to a machine word; 255 rows at a time cannot overflow a byte.
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
    sums = np.add.reduceat(bits, np.arange(0, count, 255), axis=0).view(np.uint8).reshape(-1, 64).sum(axis=0)
    return int(np.packbits(2 * sums.astype(np.int64) > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a long with the 64 bits) of every row; a null text is empty and gives zero."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"]
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    return texts.mapInArrow(apply, "doc_id long, fingerprint long")


#: One bit in each pair of bits, as a signed long.
_LOW_BITS = 0x5555555555555555


def _segment_counts(fingerprint: Column) -> Column:
    """The number of set bits in each of the 32 two-bit segments, each count in the segment's own two bits."""
    upper, low = F.shiftrightunsigned(fingerprint, 1), F.lit(_LOW_BITS)
    both, one = fingerprint.bitwiseAND(upper).bitwiseAND(low), fingerprint.bitwiseXOR(upper).bitwiseAND(low)
    return F.shiftleft(both, 1).bitwiseOR(one)


def links(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs (``a``, ``b``) of ``node`` whose ``fingerprint`` differ in 1 to ``distance`` bits. Expects each
    fingerprint once.

    Fingerprints are embedded as their segments' bit counts; the Manhattan distance of two embeddings is never above
    the number of differing bits. The coordinates are split into blocks, so many that in one of them near fingerprints
    are at most 1 apart. Each fingerprint therefore lies in the cell of its own block counts and also looks into the
    cells one step up in a coordinate; the other direction is found from the other side. What meets in a cell is
    compared bit by bit.
    """
    blocks = max(2, distance // 2 + 1)  # a block and a step up in it fit a signed long
    edges = [32 * i // blocks for i in range(blocks + 1)]
    counts = _segment_counts(F.col("fingerprint"))
    cells = distinct.select(
        "node",
        "fingerprint",
        F.posexplode(
            F.array(
                *[
                    F.shiftrightunsigned(counts, 2 * lo).bitwiseAND(F.lit((1 << min(2 * (hi - lo), 63)) - 1))
                    for lo, hi in zip(edges, edges[1:])
                ]
            )
        ).alias("block", "cell"),
    )
    widths = F.array(*[F.lit(hi - lo) for lo, hi in zip(edges, edges[1:])])
    steps = F.sequence(F.lit(0), 2 * F.get(widths, F.col("block")) - 2, F.lit(2))
    up = F.transform(
        F.filter(steps, lambda i: F.call_function("shiftright", F.col("cell"), i).bitwiseAND(F.lit(3)) < 2),
        lambda i: F.col("cell") + F.call_function("shiftleft", F.lit(1).cast("long"), i),
    )
    looking = cells.select(
        F.col("node").alias("a"),
        F.col("fingerprint").alias("_fingerprint"),
        "block",
        F.col("cell").alias("_own"),
        F.explode(F.concat(F.array("cell"), up)).alias("cell"),
    )
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("_fingerprint"))) <= distance
    once = (F.col("cell") != F.col("_own")) | (F.col("a") < F.col("node"))
    met = looking.join(cells, ["block", "cell"]).filter(near & once)
    return met.select("a", F.col("node").alias("b"))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (the smallest ``doc_id`` reachable over links) of every row.

    Texts are compared in lower case by shingles of ``shingle`` words. Equal fingerprints are one node of the graph, so
    copies cost one row each and are never paired. All texts without a word share the fingerprint zero. Rows without
    a ``doc_id`` are linked like others but name no group; a group of such rows alone has a null ``component_id``.
    """
    shared_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    groups = components(links(nodes.filter("node is not null"), distance))
    named = nodes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` without the documents that are near duplicates of one with a smaller ``doc_id``. Rows without an id
    stay, and so do all rows that repeat the id of a document that stays."""
    dropped = near_duplicates(docs, shingle, distance).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(corpus.read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
