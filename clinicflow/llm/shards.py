"""Asking the whole corpus about keys found in a part of it.

Documents are dealt into shards of a few megabytes. A shard sends its distinct keys, sorted and cut into ranges, as a
few binary rows; whoever holds a range sees the keys of all shards and answers each one. So a question about billions
of keys costs a few bytes for each instead of a row, and a frequent key counts once for each shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm import corpus

BYTES_PER_SHARD = 4 << 20


def in_shards(docs: DataFrame, size: int | None = None) -> tuple[DataFrame, int]:
    """``docs`` with ``shard``, dealt by a hash of ``doc_id`` and ``text``, and the number of shards."""
    count = 1 + (corpus.text_bytes(docs) if size is None else size) // BYTES_PER_SHARD
    return docs.withColumn("shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(count)).cast("int")), count


def mix(keys: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of unsigned 64-bit integers, so that any keys spread evenly over the ranges."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def order_of(keys: np.ndarray) -> np.ndarray:
    """Places of unsigned 64-bit keys in ascending order. Sorting the keys' upper bits with the place in the lower bits
    is several times faster than sorting places by key; the few that this leaves out of order are sorted after."""
    width = np.uint64(len(keys).bit_length())
    placed = np.sort((keys >> width << width) | np.arange(len(keys), dtype=np.uint64))
    order = (placed & ((np.uint64(1) << width) - np.uint64(1))).astype(np.int64)
    near = keys[order]
    return order if (near[1:] >= near[:-1]).all() else order[np.argsort(near, kind="stable")]


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in ascending order, and each key's place among them."""
    codes, found = pd.factorize(keys)
    order = order_of(found)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return found[order], place[codes]


def range_starts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range begins in sorted keys, and their end."""
    edges = np.array([(i << 64) // ranges for i in range(ranges)], np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def to_planes(values: np.ndarray) -> bytes:
    """Bytes of an array, all first bytes before all second ones: sorted or small numbers then compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    wide = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(wide, -1).T).view(kind).reshape(-1)


def table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) or [[]] * len(schema)
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
