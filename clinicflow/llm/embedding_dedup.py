"""Near duplicates among embedding vectors: pairs of high cosine similarity, the groups they form, one kept of each.

Spherical k-means on a sample deals the vectors into cells. A vector also visits each lower cell whose border is near
enough for a partner to lie behind it, so no pair is lost however the cells fall. Within a cell, blocks of vectors are
compared by matrix products; a block yields each vector's number of links and one link to its group, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import corpus
from clinicflow.llm.components import components
from clinicflow.session import shared_dir

COSINE = 0.98
SAMPLE = 10_000  # about as many vectors teach the cells
CELL = 4096  # vectors of the largest label for each cell
CELLS = (8, 1024)  # least and greatest number of cells
BLOCK = 2048  # vectors compared with as many others at a time
TILE = 256
BINS = 1 << 17  # most bins; beyond, bins are cut into more blocks


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Lists of equal length as rows of length one, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small values would not fit
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spherical_kmeans(rows: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Centres of length one, in turn moved to the mean direction of the rows nearest to them. A centre without rows
    stays where it is."""
    centres = rows[np.linspace(0, len(rows) - 1, min(cells, len(rows))).astype(int)]
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def cells_of(rows: np.ndarray, centres: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of rows, a cell for each, and whether it is the row's own, the cell of the nearest centre. The others are
    the lower cells that the row visits.

    Rows with at least that cosine are at most ``reach`` apart. If a row's partner lies in another cell, the border
    between the two centres is therefore within that distance of the row.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-6
    near = rows @ centres.T
    own = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T)) + 1e-6
    visited = near.max(axis=1, keepdims=True) - near <= reach * apart[own]
    row, cell = np.nonzero(visited & (np.arange(len(centres)) <= own[:, None]))
    return row, cell, cell == own[row]


def _in_cells(nodes: DataFrame, centres: np.ndarray, cosine: float) -> DataFrame:
    """``nodes`` once for each cell where they are at ``home`` or visit."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                row, cell, home = cells_of(unit_rows(batch["vector"]), centres, cosine)
                dealt = batch.take(pa.array(row))
                columns = [*dealt.columns, pa.array(cell, pa.int32()), pa.array(home)]
                yield pa.RecordBatch.from_arrays(columns, [*dealt.schema.names, "cell", "home"])

    kinds = ", ".join(f"{name} {kind}" for name, kind in nodes.dtypes)
    return nodes.mapInArrow(deal, f"{kinds}, cell int, home boolean")


def groups_within(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's group, for a symmetric matrix of links."""
    first = np.full(len(linked), -1)
    for start in np.flatnonzero(linked.any(axis=1)):
        reached = np.array([start]) if first[start] < 0 else np.array([], int)
        while len(reached):
            first[reached] = start
            reached = np.flatnonzero(linked[reached].any(axis=0) & (first < 0))
    return first


def _compare(block: pa.Table, cosine: float) -> pa.Table:
    """Each linked vector's number of links in this block and the first member of its group there."""
    block = block.combine_chunks().sort_by("node")
    node, copies, home = (block[name].to_numpy() for name in ("node", "copies", "home"))
    rows = unit_rows(block["vector"].combine_chunks())
    kind = block["kind"].combine_chunks().dictionary_encode().indices.to_numpy()
    cell, side = block["cell"].to_numpy(), block["side"].to_numpy()
    crossing = len(block) and block["low"][0] != block["high"][0]
    linked = np.zeros((len(rows), len(rows)), bool)
    for begin in range(0, len(rows), TILE):
        part = slice(begin, begin + TILE)
        tile = rows[part] @ rows[begin:].T >= cosine
        tile &= (kind[part, None] == kind[begin:]) & (cell[part, None] == cell[begin:])
        tile &= home[part, None] | home[begin:]
        if crossing:
            tile &= side[part, None] != side[begin:]
        linked[part, begin:] = tile
    linked = np.triu(linked, 1)
    linked |= linked.T
    found = np.flatnonzero(linked.any(axis=1))
    first = node[groups_within(linked)[found]]
    return pa.table({"node": node[found], "links": linked[found] @ copies, "other": first})


def _links(nodes: DataFrame, cosine: float, cell: int) -> DataFrame:
    """For ``nodes`` and each block that compares them, ``links`` (linked vectors) and ``other``, a node of the same
    group; nodes without links have no row."""
    per_kind = nodes.groupBy("kind").agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width"))
    total, largest, width = per_kind.agg(F.sum("n"), F.max("n"), F.max("width")).first()
    if not total:
        return nodes.select("node", F.col("copies").alias("links"), F.col("node").alias("other"))
    zeros = F.array_repeat(F.lit(0).cast("float"), F.lit(width) - F.size("vector"))
    nodes = nodes.select("node", "copies", "kind", F.concat("vector", zeros).alias("vector"))
    sample = nodes.filter(F.pmod(F.xxhash64("node"), F.lit(max(1, total // SAMPLE))) == 0).select("vector").toArrow()
    cells = min(max(CELLS[0], largest // cell), CELLS[1])
    centres = spherical_kmeans(unit_rows(sample["vector"].combine_chunks()), cells)
    bins = min(1 + total // BLOCK, BINS)
    dealt = _in_cells(nodes, centres, cosine).withColumn("bin", F.pmod(F.xxhash64("kind", "cell"), F.lit(bins)))
    blocks = dealt.groupBy("bin").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    sided = dealt.join(F.broadcast(blocks), "bin").withColumn("side", F.pmod(F.xxhash64("node", "bin"), F.col("blocks")))
    met = sided.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("met"))
    met = met.select("*", F.least("side", "met").alias("low"), F.greatest("side", "met").alias("high"))
    return met.groupBy("bin", "low", "high").applyInArrow(
        lambda block: _compare(block, cosine), "node long, links long, other long"
    )


def _finite(number: Column) -> Column:
    return number.isNotNull() & ~F.isnan(number) & (F.abs(number) < float("inf"))


def near_vectors(vectors: DataFrame, cosine: float = COSINE, cell: int = CELL) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors linked with it) and ``component_id`` (the smallest ``vec_id`` reachable
    over links) of every row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors are linked if they have the same label and at least that cosine, computed in double precision. Equal
    vectors are one node of the graph, so copies are never paired. Vectors without a label, null or empty ones, ones of
    zeros only and ones with a missing or infinite component are linked with nothing, and so are vectors of different
    length. A row without an id counts like any other but names no group. Rows that repeat an id count one by one.
    """
    shared_dir(vectors.sparkSession)
    number = dict(vectors.dtypes)["embedding"] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if number else "array<double>")
    usable = F.col("label").isNotNull() & F.forall(vector, _finite) & F.exists(vector, lambda x: x != 0)
    kind = F.when(usable, F.concat_ws(" ", F.size(vector), F.col("label").cast("string")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), kind.alias("kind"), vector.alias("vector"))
    nodes = rows.filter("kind is not null").groupBy("kind", "vector")
    nodes = nodes.agg(F.count("*").alias("copies"), F.min("vec_id").alias("least"))
    nodes = nodes.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    found = _links(nodes, cosine, cell).checkpoint()
    groups = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(counts, "node", "left").join(groups, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(ids, "component").select(
        "kind", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "component_id"
    )
    alone = rows.filter("kind is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = rows.join(named, ["kind", "vector"]).select("vec_id", F.col("links").alias("n_links"), "component_id")
    return linked.unionAll(alone)


def run_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding, and whether it is the one of its group to keep."""
    found = near_vectors(corpus.read(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
