"""Aligning the tokens that two tokenizers give the same text.

Both token sequences of a text cover the same bytes. A merge walks along them and links every pair of tokens that share
a byte; where two tokens end together, the text is cut into groups. All texts of a batch are merged in lockstep: one
state vector holds each text's two pointers, and every step moves all of them, writes their links and cuts, and drops
the texts that are finished. A long text takes several places of the vector, so that it does not walk on alone.

How often two token ids are linked in the whole corpus tells which ids correspond. Documents are counted in shares of a
few megabytes, so a pair of ids is one row for each share that has it, however frequent it is.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from clinicflow.llm import corpus
from clinicflow.llm.tokens import byte_letters, tokenizer_file
from clinicflow.session import output_dir

LANE = 2048  # bytes that one place of the state vector merges
AT_ONCE = 1 << 20  # bytes of text encoded and merged at a time
LONG = 100_000  # characters; a run of white space of many times that length is too much for the quicker encoder
SHARE = 16 << 20  # bytes of text whose pairs of ids are counted together


#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TokenPair:
    """A byte-level tokenizer A, which sees a text after a space, and a piece tokenizer B, which adds the space.

    A's ids must ascend in the order of its merges. Its vocabulary then serves as a table of ranks too, and an encoder
    for such tables, several times quicker, gives the same ids.
    """

    def __init__(self, a_file: str, b_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
        self.a.encode_special_tokens = True
        letters = byte_letters()
        vocabulary = sorted(self.a.get_vocab().items(), key=lambda entry: entry[1])
        self.a_bytes = [bytes(letters[c] for c in token) for token, _ in vocabulary]
        special = self.a.get_added_tokens_decoder()
        ranks = {token: i for i, token in enumerate(self.a_bytes) if i not in special}
        self.ranked = tiktoken.Encoding("ranked", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces
        ]
        self.a_sizes = np.array([len(t) for t in self.a_bytes])
        self.b_sizes = np.array([len(t) for t in self.b_bytes])
        # Each id as text, followed by a comma, the bar between A and B, or the semicolon between groups.
        self.a_texts = [f"{i}{end}" for i in range(len(self.a_bytes)) for end in ",|"]
        self.b_texts = [f"{i}{end}" for i in range(len(self.b_bytes)) for end in ",;"]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Token ids of every text; none where the tokens of A or of B don't give back a space and the text."""
        a = [
            self.ranked.encode_ordinary(f" {t}") if len(t) < LONG else self.a.encode(f" {t}", add_special_tokens=False).ids
            for t in texts
        ]
        b = self.b.encode(texts, num_threads=1)
        for i, text in enumerate(texts):
            whole = f" {text}".encode()
            same = text and all(
                b"".join(map(table.__getitem__, ids)) == whole for table, ids in ((self.a_bytes, a[i]), (self.b_bytes, b[i]))
            )
            if not same:
                a[i], b[i] = [], []
        return a, b


@cache
def token_pair(a_file: str, b_file: str) -> TokenPair:
    return TokenPair(a_file, b_file)


def merge(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links and cuts of token sequences laid end to end, as places of A and B tokens in order.

    ``a_ends`` and ``b_ends`` are the offsets where tokens end, and ``starts`` those where texts begin. Each step
    handles one link of every unfinished lane.
    """
    last = a_ends[-1] if len(a_ends) else 0
    inner = a_ends[np.searchsorted(a_ends, np.arange(LANE, last, LANE))]
    starts = np.unique(np.concatenate([starts, inner]))
    starts = starts[starts < last]
    stops = np.append(starts[1:], last)[: len(starts)]
    a, b = np.searchsorted(a_ends, starts, side="right"), np.searchsorted(b_ends, starts, side="right")
    links, cuts = [(a[:0], b[:0])], [(a[:0], b[:0])]
    while len(a):
        a_end, b_end = a_ends[a], b_ends[b]
        links.append((a, b))
        together = a_end == b_end
        cuts.append((a[together], b[together]))
        unfinished = np.minimum(a_end, b_end) < stops
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        if not unfinished.all():
            a, b, stops = a[unfinished], b[unfinished], stops[unfinished]
    found = []
    for pairs in (links, cuts):
        a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
        order = np.argsort(a + b, kind="stable")
        found += [a[order], b[order]]
    return tuple(found)


def _aligned(pair: TokenPair, texts: list[str]) -> list[tuple]:
    """``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``links`` of every text."""
    a_lists, b_lists = pair.encode(texts)
    a_ids, b_ids = (np.array([i for ids in lists for i in ids], np.int64) for lists in (a_lists, b_lists))
    a_ends, b_ends = np.cumsum(pair.a_sizes[a_ids]), np.cumsum(pair.b_sizes[b_ids])
    a_first, b_first = (np.cumsum([0, *map(len, lists)]) for lists in (a_lists, b_lists))
    starts = np.append(0, a_ends)[a_first[:-1]]
    link_a, link_b, cut_a, cut_b = merge(a_ends, b_ends, starts)
    # A group's tokens stand together, first A's and then B's: a token comes after all of its own side and all groups
    # before, and after the A tokens of its group if it is of B.
    a_group, b_group = np.searchsorted(cut_a, np.arange(len(a_ids))), np.searchsorted(cut_b, np.arange(len(b_ids)))
    words = np.empty(len(a_ids) + len(b_ids), object)
    b_before = np.append(0, cut_b + 1)
    ends = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    ends[0][cut_a], ends[1][cut_b] = 1, 1
    words[np.arange(len(a_ids)) + b_before[a_group]] = [pair.a_texts[i] for i in (2 * a_ids + ends[0]).tolist()]
    words[np.arange(len(b_ids)) + cut_a[b_group] + 1] = [pair.b_texts[i] for i in (2 * b_ids + ends[1]).tolist()]
    words, codes = words.tolist(), (a_ids[link_a] * len(pair.b_bytes) + b_ids[link_b]).astype(np.uint32)
    link_first, cut_first = np.searchsorted(link_a, a_first), np.searchsorted(cut_a, a_first)
    rows = []
    for i in range(len(texts)):
        a, b = slice(a_first[i], a_first[i + 1]), slice(b_first[i], b_first[i + 1])
        groups = "".join(words[a.start + b.start : a.stop + b.stop])[:-1]
        links = codes[link_first[i] : link_first[i + 1]]
        rows.append((a.stop - a.start, b.stop - b.start, cut_first[i + 1] - cut_first[i], len(links), groups, links.tobytes()))
    return rows


def align(docs: DataFrame, a_file: str | None = None, b_file: str | None = None) -> DataFrame:
    """``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups``, ``links`` and ``share`` of every
    row of ``docs`` (``doc_id``, ``text``).

    ``groups`` has the ids of A and of B between common cuts, as in ``a1,a2|b1;a3|b2,b3``. ``links`` are the linked
    pairs of ids in order, each as an unsigned 32-bit number: A's id times B's number of ids, plus B's id. ``share``
    numbers parts of the corpus. A text that is null or empty, or that a tokenizer does not give back as it was, has no
    tokens: its counts are zero and the others empty. Rows with the same or no ``doc_id`` are aligned one by one.
    """
    files = a_file or tokenizer_file("byte_bpe_50k.json"), b_file or tokenizer_file("piece_bpe_32k.model")
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "share"]
    kinds = [pa.int64()] * 5 + [pa.string(), pa.binary(), pa.int64()]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, read = token_pair(*files), 0
        for batch in batches:
            sizes = np.cumsum(batch["size"].to_numpy())
            for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(sizes // AT_ONCE)) + 1):
                if len(part):
                    rows = batch.slice(part[0], len(part))
                    share = (TaskContext.get().partitionId() << 32) + read // SHARE
                    found = _aligned(pair, rows["text"].to_pylist())
                    read += int(sizes[part[-1]] - (sizes[part[0] - 1] if part[0] else 0))
                    columns = [rows["doc_id"], *zip(*found, strict=True), [share] * len(part)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).alias("size"))
    return texts.mapInArrow(
        apply, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, share long"
    )


def _pairs_by_share(aligned: DataFrame) -> DataFrame:
    """``share``, ``pair`` and how many links of these documents hold it; a share may have several rows for a pair."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares, links = batch["share"].to_numpy(), batch["links"].to_pylist()
            for share in np.unique(shares):
                held = b"".join(links[i] for i in np.flatnonzero(shares == share))
                pairs, n = np.unique(np.frombuffer(held, np.uint32), return_counts=True)
                columns = [pa.array(np.full(len(n), share)), pa.array(pairs.astype(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["share", "pair", "n"])

    return aligned.select("share", "links").mapInArrow(count, "share long, pair long, n long")


def correspondence(aligned: DataFrame, b_ids: int) -> DataFrame:
    """How well each document's links agree with the whole corpus: ``aligned`` with ``n_best``, the links whose pair is
    the most frequent one of its B id, ties included, and ``count_sum``, the frequencies of all its links. Expects the
    ``links`` and ``share`` of :func:`align` from a written table, as they are read twice."""

    def rate(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        pairs = pairs.sort_by("pair")
        known, n, best = (pairs[name].to_numpy() for name in ("pair", "count", "best"))
        best_links, sums = [], []
        for links in docs["links"].to_pylist():
            at = np.searchsorted(known, np.frombuffer(links, np.uint32))
            best_links.append(int(best[at].sum()))
            sums.append(int(n[at].sum()))
        kept = docs.drop_columns(["links", "share"])
        return kept.append_column("n_best", pa.array(best_links, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))

    by_share = _pairs_by_share(aligned)
    counts = by_share.groupBy("pair").agg(F.sum("n").alias("count"))
    most = counts.groupBy((F.col("pair") % b_ids).alias("b")).agg(F.max("count").alias("most"))  # a row for each id of B
    counts = counts.join(F.broadcast(most), F.col("pair") % b_ids == F.col("b"))
    counts = counts.select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = by_share.select("share", "pair").join(counts, "pair")
    kinds = ", ".join(f"`{n}` {k}" for n, k in aligned.dtypes if n not in ("links", "share"))
    both = aligned.groupBy("share").cogroup(answers.groupBy("share"))
    return both.applyInArrow(rate, f"{kinds}, n_best long, count_sum long")


def run_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, groups and links of every document under two public tokenizers, with a digest of its groups."""
    a_file, b_file = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    groups = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    path = output_dir(spark, "alignment")
    aligned = align(corpus.read(spark, folder, "documents"), a_file, b_file)
    aligned.withColumn("groups_sha256", groups).drop("groups").write.parquet(path)
    rated = correspondence(spark.read.parquet(path), SentencePieceProcessor(model_file=b_file).get_piece_size())
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
