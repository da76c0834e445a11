"""Token ids of whole texts with a public tokenizer file.

Tokenizers whose pieces never span white space give a text the ids of its blank-separated chunks, one after the other.
Nearly all chunks are words of small Latin letters, some with a final comma or full stop. They go through an encoder for
tables of ranks, about ten times as quick, many texts at a time. It knows no ends of words, so each byte of a word is
written as one of two characters, and the last byte as the other one. The tokenizer itself encodes the remaining chunks,
each once: a worker remembers them, and when its memory is full, it forgets those that it has not met since the memory
was last full.
"""

from __future__ import annotations

import os
from array import array
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

REMEMBERED = 1 << 17  # chunks remembered since the memory was last full, and as many from before
AT_ONCE = 1 << 20  # bytes of text encoded at a time
ENCODED_AT_ONCE = 1 << 13  # new chunks given to the tokenizer at a time; its results are large

#: Bytes of the small letters of Latin-1, then the marks that may end a word.
LETTERS = bytes([*range(0x61, 0x7B), *range(0x9F, 0xC0), 0xC3])
MARKS = b".,"
BLANK, LETTER, MARK, OTHER = range(4)
KIND = np.full(256, OTHER, np.uint8)
for _bytes, _kind in ((b" \t\n\r\x0b\f", BLANK), (LETTERS, LETTER), (MARKS, MARK)):
    KIND[list(_bytes)] = _kind
#: The character that stands for a byte inside a word, and for one at its end.
INNER, LAST = np.zeros(256, np.uint8), np.zeros(256, np.uint8)
INNER[list(LETTERS)] = np.arange(len(LETTERS))
LAST[list(LETTERS + MARKS)] = len(LETTERS) + np.arange(len(LETTERS + MARKS))
WORD = rf"[\x00-\x{len(LETTERS) - 1:02x}]*[\x{len(LETTERS):02x}-\x7f]"


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable bytes for themselves, the others in order
    for the letters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ChunkEncoder:
    """Encodes texts given as UTF-8 bytes into ids given as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        letters, ranks = byte_letters(), {}
        self.is_last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        for token, i in self.tokenizer.get_vocab().items():
            own = np.array([letters.get(c, 0) for c in token.removesuffix("</w>")], int)
            self.is_last[i] = token.endswith("</w>")
            if (KIND[own] == LETTER).all() or (self.is_last[i] and len(own) == 1 and KIND[own[0]] == MARK):
                ends = LAST[own[-1:]] if self.is_last[i] else INNER[own[-1:]]
                ranks[bytes([*INNER[own[:-1]], *ends])] = i
        self.words = tiktoken.Encoding("words", pat_str=WORD, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[bytes, bytes] = {}
        self.before: dict[bytes, bytes] = {}

    def _ids_of(self, chunks: list[bytes]) -> list[bytes]:
        new = set(chunks).difference(self.known)
        if new and len(self.known) + len(new) > REMEMBERED:
            self.known, self.before = {}, self.known
            new = set(chunks)
        for chunk in new.intersection(self.before):
            self.known[chunk] = self.before[chunk]
        new = list(new.difference(self.known))
        for begin in range(0, len(new), ENCODED_AT_ONCE):
            part = new[begin : begin + ENCODED_AT_ONCE]
            encoded = self.tokenizer.encode_batch_fast([c.decode(errors="replace") for c in part], add_special_tokens=False)
            self.known.update((chunk, array("I", found.ids).tobytes()) for chunk, found in zip(part, encoded, strict=True))
        return [self.known[c] for c in chunks]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        encoded, begin, size = [], 0, 0
        for i, text in enumerate(texts, 1):
            size += len(text)
            if size >= AT_ONCE or i == len(texts):
                encoded += self._encode(texts[begin:i])
                begin, size = i, 0
        return encoded

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        # Special tokens count only as they are written; in texts that may hold one, the tokenizer itself ignores case.
        data = b"".join([(t if b"<|" in t else t.lower()) + b"\n" for t in texts])
        own = np.frombuffer(data, np.uint8)
        kind = KIND[own]
        before, after = np.roll(kind, 1), np.roll(kind, -1)  # the last byte is blank
        before[:1] = BLANK
        starts = np.flatnonzero((kind != BLANK) & (before == BLANK))
        ends = np.flatnonzero((kind != BLANK) & (after == BLANK)) + 1
        other = (kind == OTHER) | ((kind == MARK) & ((before != LETTER) | (after != BLANK)))
        other[1:] |= (own[1:] == 0xB7) & (own[:-1] == 0xC3)  # the division sign
        chunk = np.unique(np.searchsorted(starts, np.flatnonzero(other), side="right") - 1)
        inside = np.zeros(len(own) + 1, np.int8)
        inside[starts[chunk]] += 1
        inside[ends[chunk]] -= 1
        word = (kind != BLANK) & (np.cumsum(inside[:-1], dtype=np.int8) == 0)
        last = word & ((after == BLANK) | (after == MARK))
        ids = self.words.encode_to_numpy(np.where(last, LAST[own], INNER[own])[word].tobytes().decode())
        ids = ids.astype("<u4")
        # How many ids come before a place in the data: those up to the end of the last word before it.
        upto, word_ends = np.append(0, np.flatnonzero(self.is_last[ids]) + 1) * 4, np.flatnonzero(last)
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        text_ids = upto[np.searchsorted(word_ends, text_ends)].tolist()
        chunk_ids = upto[np.searchsorted(word_ends, starts[chunk])].tolist()
        per_text = np.searchsorted(starts[chunk], text_ends).tolist()
        others = self._ids_of([data[a:b] for a, b in zip(starts[chunk].tolist(), ends[chunk].tolist(), strict=True)])
        found, encoded, at, k = ids.tobytes(), [], 0, 0
        for end, chunks in zip(text_ids, per_text, strict=True):
            pieces = []
            for k in range(k, chunks):
                pieces += found[at : chunk_ids[k]], others[k]
                at = chunk_ids[k]
            encoded.append(b"".join([*pieces, found[at:end]]))
            at, k = end, chunks
        return encoded


@cache
def encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for a file; tasks that run in one worker share what it remembers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(path)
