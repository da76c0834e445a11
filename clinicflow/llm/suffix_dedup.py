"""Removing text that repeats across documents, byte by byte.

A byte goes if it lies in a string of 50 bytes that also starts in a document with a smaller id. Sorting all suffixes
of a corpus in one place is impossible, so each is sorted beside those it can equal. The least hash of the short
strings inside a 50-byte window is the same wherever the window occurs; neighbouring windows mostly share it and form
a segment. Shards first ask which of these hashes occur in several documents, then send only the segments that have
one, each distinct segment once, to the place that the hash names. There a suffix array over all arriving segments
brings equal windows together, their common prefixes tell where equality ends, and every window gets the smallest
document id that contains it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import corpus
from clinicflow.llm.shards import distinct, from_planes, in_shards, mix, range_starts, table, to_planes

LENGTH = 50
GRAM = 16  # length of the strings whose hashes name a window
CHUNK = 1 << 16  # bytes handled at once, so that their arrays stay in the processor's cache
ASKED_BITS = np.uint64(0xFFFFFFFFFFFF0000)  # of a hash; if two agree in these, more is sent, and compared in full
NO_ID = np.iinfo(np.int64).max

ASKED = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("keys", pa.binary()), ("several", pa.binary())])
SHARED = pa.schema([("shard", pa.int32()), ("keys", pa.binary())])
SENT = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32())]
    + [(name, pa.binary()) for name in ("segments", "windows", "first", "text")]
)
FOUND = pa.schema([("shard", pa.int32()), ("segments", pa.binary()), ("windows", pa.binary()), ("first", pa.binary())])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'int' if f.type == pa.int32() else 'binary'}" for f in schema)


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one little-endian integer; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(text)]).view("<u8").ravel()


class Segments:
    """The segments of some texts laid end to end: arrays of ``start`` and ``windows`` (how many windows), ``key`` (the
    hash their windows share), ``identity`` (equal for equal segments) and ``doc`` (index of the text)."""

    def __init__(self, texts: list[bytes]):
        parts, begin, size = [], 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= CHUNK or i == len(texts) - 1:
                parts.append(self._cut(texts[begin : i + 1], begin, sum(map(len, texts[:begin])) if begin else 0))
                begin, size = i + 1, 0
        columns = zip(*parts, strict=True) if parts else [[np.empty(0, np.int64)]] * 5
        self.start, self.windows, self.key, self.identity, self.doc = map(np.concatenate, columns)

    @staticmethod
    def _cut(texts: list[bytes], first_doc: int, offset: int) -> tuple[np.ndarray, ...]:
        sizes = np.array([len(t) for t in texts])
        windows = np.maximum(sizes - LENGTH + 1, 0)
        if not windows.any():
            return np.empty(0, np.int64), np.empty(0, np.int64), *[np.empty(0, np.uint64)] * 2, np.empty(0, np.int64)
        words = _words(np.frombuffer(b"".join(texts), np.uint8))
        grams = words[:-8] * np.uint64(0x9E3779B97F4A7C15)
        grams += words[8:]
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        grams ^= grams >> np.uint64(32)
        grams *= np.uint64(0x94D049BB133111EB)
        least = grams
        reach = 1
        while 2 * reach <= LENGTH - GRAM + 1:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        least = np.minimum(least[: len(least) - (LENGTH - GRAM + 1 - reach)], least[LENGTH - GRAM + 1 - reach :])
        doc = np.repeat(np.arange(len(texts)), windows)
        at = np.arange(len(doc)) - np.repeat(np.cumsum(windows) - windows, windows)
        at += np.repeat(np.cumsum(sizes) - sizes, windows)
        least = least[at]
        head = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])]))
        # Only texts that repeat within a few bytes have longer runs; those are cut.
        run = np.diff(np.append(head, len(at)))
        extra = (run - 1) // 32
        start = np.repeat(head, extra + 1)
        start += 32 * (np.arange(len(start)) - np.repeat(np.cumsum(extra + 1) - extra - 1, extra + 1))
        run = np.diff(np.append(start, len(at)))

        def whole(i: np.ndarray) -> np.ndarray:
            """A hash of the window at each of the positions."""
            hashed = grams[i]
            for step in (16, 32, 34):
                hashed = mix(hashed + grams[i + step])
            return hashed

        identity = mix(whole(at[start]) + mix(whole(at[start + run - 1]) + run.astype(np.uint64)))
        return at[start] + offset, run, mix(least[start]), identity, doc[start] + first_doc


def _argsort(keys: np.ndarray, bits: int) -> np.ndarray:
    """Order of keys of so many ``bits``. Sorting keys with their places in the low bits is several times faster than
    sorting places by key, if both fit."""
    width = len(keys).bit_length()
    if bits + width > 64:
        return np.argsort(keys)
    placed = np.sort((keys.astype(np.uint64) << np.uint64(width)) | np.arange(len(keys), dtype=np.uint64))
    return (placed & np.uint64((1 << width) - 1)).astype(np.int64)


def suffix_order(text: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of ``text`` sorted by what follows up to the next of ``ends``, where a byte 255 closes a segment.

    Positions are sorted by their first five bytes. Then a position's rank and the rank further on sort by twice as
    many bytes, and so on; only groups that are still equal are sorted again. An end counts as a character of its own,
    larger than all others and different for each segment, so that no two positions stay equal.
    """
    first = _words(text).byteswap()
    for left in range(8):  # what follows the end does not count
        first[ends - left] |= np.uint64((1 << (64 - 8 * left)) - 1)
    first >>= np.uint64(24)
    place = np.arange(len(text))
    order = _argsort(first, 40)
    sorted_first = first[order]
    new = np.concatenate([[True], sorted_first[1:] != sorted_first[:-1]])
    rank = np.empty(len(text), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, place, 0))
    segment = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
    known, bits = 5, (len(text) + len(ends)).bit_length()
    open_places = np.flatnonzero(~(new & np.append(new[1:], True)))
    while len(open_places):
        here = order[open_places]
        further, own = here + known, segment[here]
        key = (rank[here] << bits) + np.where(
            further <= ends[own], rank[np.minimum(further, len(text) - 1)], len(text) + own
        )
        sort = _argsort(key, 2 * bits)
        here, key = here[sort], key[sort]
        order[open_places] = here
        head = np.concatenate([[True], key[1:] != key[:-1]])
        rank[here] = np.maximum.accumulate(np.where(head, open_places, 0))
        open_places = open_places[~(head & np.append(head[1:], True))]
        known *= 2
    return order


def common_prefixes(text: np.ndarray, at: np.ndarray, other: np.ndarray, most: int) -> np.ndarray:
    """Bytes that the suffixes at ``at`` (ascending) share with those at ``other``, the ones before them in sorted
    order; ``most`` at the most.

    If a suffix shares n bytes with the one before it, the suffix one byte further shares at least n - 1 with the one
    before that. So only every eighth position is compared from its start.
    """
    words = _words(np.concatenate([text, np.zeros(most + 8, np.uint8)]))
    shared = np.zeros(len(at), np.int64)
    follows = np.concatenate([[False], at[1:] == at[:-1] + 1])
    for phase in range(8):
        now = np.arange(phase, len(at), 8)
        if phase:
            shared[now] = np.where(follows[now], np.maximum(shared[now - 1] - 1, 0), 0)
        now = now[other[now] != at[now]]  # the first of all has none before it
        while len(now):
            differ = words[at[now] + shared[now]] ^ words[other[now] + shared[now]]
            low = differ & (~differ + np.uint64(1))
            shared[now] += np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) // 8)
            now = now[(differ == 0) & (shared[now] < most)]
    return np.minimum(shared, most)


def first_holders(text: np.ndarray, ends: np.ndarray, holder: np.ndarray) -> np.ndarray:
    """For each window of ``LENGTH`` bytes inside a segment, in text order, the smallest ``holder`` (one for each
    segment) of any equal window."""
    order = suffix_order(text, ends)
    before = np.empty(len(text), np.int64)
    before[order] = np.concatenate([order[:1], order[:-1]])
    starts = np.concatenate([[0], ends[:-1] + 1])
    count = np.maximum(ends - starts - LENGTH + 1, 0)
    at = np.repeat(starts, count) + _spread(count)
    index = np.full(len(text), -1, np.int64)
    index[at] = np.arange(len(at))
    shared = common_prefixes(text, at, before[at], LENGTH)
    order = index[order]
    order = order[order >= 0]
    group = np.flatnonzero(shared[order] < LENGTH)
    least = np.minimum.reduceat(np.repeat(holder, count)[order], group)
    result = np.empty(len(at), np.int64)
    result[order] = np.repeat(least, np.diff(np.append(group, len(at))))
    return result


def _ids(docs: pa.Table) -> np.ndarray:
    return docs["doc_id"].fill_null(NO_ID).to_numpy()


def _spread(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... for each of the lengths, one after the other."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _cut_by_range(keys: np.ndarray, ranges: int):
    starts = range_starts(keys, ranges)
    for part in np.flatnonzero(np.diff(starts)).tolist():
        yield part, slice(starts[part], starts[part + 1])


def remove_repeats(docs: DataFrame, size: int | None = None) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text`` and any others) without the bytes that a smaller ``doc_id`` has.

    Returns ``row`` (a struct of the other columns), ``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans``. A null text is empty. Rows with equal ids take nothing from each other; a row without an
    id comes after all others. Texts under 50 bytes stay as they are.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.struct(*others, F.lit(0).alias("_")).alias("row"),
    )
    sharded, shards = in_shards(rows, size)
    ranges = 2 * shards

    def ask(shard: pa.Table) -> pa.Table:
        found, ids = Segments(shard["text"].to_pylist()), _ids(shard)
        asked = found.key & ASKED_BITS
        order = np.lexsort((ids[found.doc], asked))
        keys, holder = asked[order], ids[found.doc[order]]
        head = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, int)
        last = np.append(head[1:], len(keys))[: len(head)] - 1
        several, keys = holder[head] != holder[last], keys[head]
        name = shard["shard"][0].as_py()
        cuts = _cut_by_range(keys, ranges)
        return table(ASKED, [(p, name, to_planes(keys[s]), np.packbits(several[s]).tobytes()) for p, s in cuts])

    def answer(asked: pa.Table) -> pa.Table:
        each = [from_planes(k, np.uint64) for k in asked["keys"].to_pylist()]
        several = [np.unpackbits(np.frombuffer(b, np.uint8)) for b in asked["several"].to_pylist()]
        keys, which = distinct(np.concatenate(each))
        shared = np.bincount(which) > 1
        for own, flags in zip(each, several, strict=True):
            shared[np.searchsorted(keys, own[flags[: len(own)] == 1])] = True
        names = asked["shard"].to_pylist()
        known = [own[shared[np.searchsorted(keys, own)]] for own in each]
        return table(SHARED, [(name, to_planes(k)) for name, k in zip(names, known, strict=True) if len(k)])

    def send(shard: pa.Table, shared: pa.Table) -> pa.Table:
        if not shard.num_rows or not shared.num_rows:
            return table(SENT, [])
        texts, ids = shard["text"].to_pylist(), _ids(shard)
        found = Segments(texts)
        known = np.concatenate([from_planes(k, np.uint64) for k in shared["keys"].to_pylist()])
        kept = np.flatnonzero(np.isin(found.key & ASKED_BITS, known))
        # Of equal segments one is sent, with the smallest id.
        order = kept[np.lexsort((ids[found.doc[kept]], found.identity[kept], found.key[kept]))]
        one = order[np.concatenate([[True], found.identity[order][1:] != found.identity[order][:-1]])]
        text, name = np.frombuffer(b"".join(texts), np.uint8), shard["shard"][0].as_py()
        sent, packed = [], zstandard.ZstdCompressor(level=1)
        for part, cut in _cut_by_range(found.key[one], ranges):
            own = one[cut]
            lengths = found.windows[own] + LENGTH  # with the end
            content = text[np.minimum(np.repeat(found.start[own], lengths) + _spread(lengths), len(text) - 1)]
            content[np.cumsum(lengths) - 1] = 255
            columns = found.identity[own], found.windows[own].astype(np.uint8), ids[found.doc[own]]
            sent.append((part, name, *map(to_planes, columns), packed.compress(content.tobytes())))
        return table(SENT, sent)

    def compare(sent: pa.Table) -> pa.Table:
        identity = [from_planes(s, np.uint64) for s in sent["segments"].to_pylist()]
        windows = np.concatenate([from_planes(w, np.uint8) for w in sent["windows"].to_pylist()]).astype(np.int64)
        first = np.concatenate([from_planes(f, np.int64) for f in sent["first"].to_pylist()])
        # Segments that several shards sent are sorted once, for the smallest id.
        keys, which = distinct(np.concatenate(identity))
        one, smallest = np.empty(len(keys), np.int64), np.full(len(keys), NO_ID)
        one[which] = np.arange(len(which))
        np.minimum.at(smallest, which, first)
        unpacked = zstandard.ZstdDecompressor()
        text = np.frombuffer(b"".join(map(unpacked.decompress, sent["text"].to_pylist())), np.uint8)
        lengths = windows + LENGTH
        begin = (np.cumsum(lengths) - lengths)[one]
        text = text[np.repeat(begin, lengths[one]) + _spread(lengths[one])]
        least = first_holders(text, np.cumsum(lengths[one]) - 1, smallest)
        begin = (np.cumsum(windows[one]) - windows[one])[which]
        answers, at, packed = [], 0, zstandard.ZstdCompressor(level=1)
        for own in identity:
            count = windows[at : at + len(own)]
            holders = least[np.repeat(begin[at : at + len(own)], count) + _spread(count)]
            answers.append(packed.compress(to_planes(np.diff(holders, prepend=0))))  # neighbours mostly have the same
            at += len(own)
        columns = [sent[c].to_pylist() for c in ("shard", "segments", "windows")]
        return table(FOUND, list(zip(*columns, answers, strict=True)))

    def remove(shard: pa.Table, found: pa.Table) -> pa.Table:
        texts, ids = shard["text"].to_pylist(), _ids(shard)
        sizes = np.array([len(t) for t in texts], np.int64)
        covered = np.zeros(sizes.sum() + 1, np.int32)
        if found.num_rows:
            own = Segments(texts)
            identity = np.concatenate([from_planes(s, np.uint64) for s in found["segments"].to_pylist()])
            windows = np.concatenate([from_planes(w, np.uint8) for w in found["windows"].to_pylist()]).astype(np.int64)
            packed = map(zstandard.ZstdDecompressor().decompress, found["first"].to_pylist())
            least = np.concatenate([np.cumsum(from_planes(f, np.int64)) for f in packed])
            order = np.argsort(identity)
            place = np.minimum(np.searchsorted(identity[order], own.identity), len(order) - 1)
            known = np.flatnonzero(identity[order[place]] == own.identity)
            answer, count = order[place[known]], own.windows[known]
            at = np.repeat(own.start[known], count) + _spread(count)
            holder = least[np.repeat((np.cumsum(windows) - windows)[answer], count) + _spread(count)]
            at = at[holder < np.repeat(ids[own.doc[known]], count)]
            np.add.at(covered, at, 1)
            np.add.at(covered, at + LENGTH, -1)
        gone = np.cumsum(covered[:-1]) > 0
        text, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(sizes)
        kept, removed, spans = [], [], []
        for start, end in zip(ends - sizes, ends, strict=True):
            away = gone[start:end]
            kept.append(text[start:end][~away].tobytes())
            removed.append(int(away.sum()))
            spans.append(int(away[:1].sum() + (away[1:] & ~away[:-1]).sum()))
        columns = {"kept": pa.array(kept, pa.binary()), "n_bytes": pa.array(sizes)}
        columns |= {"n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())}
        row = shard["row"].cast(pa.struct([f.with_nullable(True) for f in shard["row"].type.fields]))
        return pa.table({"row": row, "doc_id": shard["doc_id"], **columns})

    by_shard = sharded.groupBy("shard")
    shared = by_shard.applyInArrow(ask, _ddl(ASKED)).groupBy("part").applyInArrow(answer, _ddl(SHARED))
    sent = by_shard.cogroup(shared.groupBy("shard")).applyInArrow(send, _ddl(SENT))
    found = sent.groupBy("part").applyInArrow(compare, _ddl(FOUND))
    row = dict(rows.dtypes)["row"]
    result = f"row {row}, doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    return by_shard.cogroup(found.groupBy("shard")).applyInArrow(remove, result)


def as_text(kept: Column) -> Column:
    """Remaining bytes as text, without characters that a cut went through. Replacement characters that the text had
    before stay: they are written in another way while the new ones are taken out."""
    text = kept.cast("string")
    for plain, marked in (("\1", "\1a"), ("\ufffd", "\1b")):
        text = F.replace(text, F.lit(plain), F.lit(marked))
    text = F.translate(F.make_valid_utf8(text), "\ufffd", "")
    for plain, marked in (("\ufffd", "\1b"), ("\1", "\1a")):
        text = F.replace(text, F.lit(marked), F.lit(plain))
    return text


def run_remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a checksum of what is left."""
    cleaned = remove_repeats(corpus.read(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
