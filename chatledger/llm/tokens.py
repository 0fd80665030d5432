"""Tokenising whole corpora by tokenising each distinct word once.

The tokenizers used here never merge across a word's start, so a text's tokens
are its words' tokens in order. A worker keeps the tokens of the words it has
met; most words of a text are then a table lookup.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np

from chatledger.llm.textbytes import Texts, byte_hashes

# Words whose tokens one worker keeps; beyond that it starts afresh.
CACHED_WORDS = 500_000

# The split pattern of the byte-level vocabularies.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

Encoder = Callable[[Sequence[str]], Sequence[Sequence[int]]]


class TokenCache:
    """Tokens of words by name: sorted names that point into one token array."""

    def __init__(self, encode: Encoder, added: Sequence[str] = ()):
        self.encode, self.added = encode, added
        self.clear()

    def clear(self) -> None:
        self.names = np.zeros(0, np.uint64)
        self.slots = np.zeros(0, np.int64)
        self.starts = np.zeros(1, np.int64)
        self.tokens = np.zeros(0, np.int32)

    def add(self, names: np.ndarray, strings: list[str]) -> None:
        """Tokenise new words; ``names`` are sorted and not yet known."""
        encoded = self.encode(strings)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter(chain.from_iterable(encoded), np.int32, int(lengths.sum()))
        slots = np.arange(len(names)) + len(self.starts) - 1
        at = np.searchsorted(self.names, names)
        self.names, self.slots = np.insert(self.names, at, names), np.insert(self.slots, at, slots)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.tokens = np.concatenate([self.tokens, flat])

    def lookup(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of the given byte ranges in order, and the token count of each range."""
        if len(starts) == 0:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        distinct, sample, back = np.unique(
            byte_hashes(texts.data).ranges(starts, ends), return_index=True, return_inverse=True
        )
        if len(self.names) > CACHED_WORDS:
            self.clear()
        at = np.minimum(np.searchsorted(self.names, distinct), max(len(self.names) - 1, 0))
        new = self.names[at] != distinct if len(self.names) else np.ones(len(distinct), bool)
        if new.any():
            raw = texts.data.tobytes()
            pick = sample[new]
            self.add(distinct[new], [raw[a:b].decode() for a, b in zip(starts[pick].tolist(), ends[pick].tolist())])
        slot = self.slots[np.searchsorted(self.names, distinct)][back]
        first, count = self.starts[slot], self.starts[slot + 1] - self.starts[slot]
        before = np.cumsum(count) - count
        index = np.arange(int(count.sum())) + np.repeat(first - before, count)
        return self.tokens[index], count


def byte_characters() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=4)
def byte_level_cache(path: str) -> TokenCache:
    """Cache over a byte-level BPE vocabulary file (tokenizers' JSON format).

    In such a vocabulary a token's id is also its merge rank, so the merges run
    in tiktoken, which gives the same ids as the tokenizers library in a
    fraction of its time. The file's added tokens keep their ids where a text
    spells them out, as in that library.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    letters = byte_characters()
    ranks = {bytes(letters[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def encode(words: Sequence[str]) -> list[list[int]]:
        return [encoding.encode(w, allowed_special="all") if any(t in w for t in special) else encoding.encode_ordinary(w) for w in words]

    return TokenCache(encode, tuple(special))


@lru_cache(maxsize=4)
def piece_cache(path: str) -> tuple[TokenCache, np.ndarray]:
    """Cache over a SentencePiece model, and which of its ids stand for single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    is_byte = np.array([model.is_byte(i) or model.is_unknown(i) for i in range(model.get_piece_size())])
    return TokenCache(lambda words: model.encode(words, num_threads=1)), is_byte


def _odd_spaces(data: np.ndarray) -> np.ndarray:
    """Positions of white space other than space and the controls 9 to 13."""
    found = [np.flatnonzero((data >= 0x1C) & (data <= 0x1F))]
    for lead, tails in ((0xC2, (b"\x85", b"\xa0")), (0xE1, (b"\x9a\x80",)), (0xE2, None), (0xE3, (b"\x80\x80",))):
        at = np.flatnonzero(data == lead)
        if tails is None:  # general punctuation holds many spaces; all of that block counts
            at = at[(at + 1 < len(data))]
            found.append(at[(data[at + 1] == 0x80) | (data[at + 1] == 0x81)])
            continue
        for tail in tails:
            ok = at[at + len(tail) < len(data)]
            for i, byte in enumerate(tail):
                ok = ok[data[ok + 1 + i] == byte]
            found.append(ok)
    return np.concatenate(found)


def _spelled_out(texts: Texts, added: Sequence[str]) -> np.ndarray:
    """Positions where a text spells out one of the added tokens."""
    raw = texts.data.tobytes()
    return np.array([m.start() for token in added for m in re.finditer(re.escape(token.encode()), raw)], np.int64)


def byte_level_pieces(texts: Texts, added: Sequence[str] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges that byte-level BPE tokenises apart from each other.

    A word takes one space before it; what remains of the white space stands
    alone, its last character apart when a word follows directly. Documents
    with white space outside ASCII or with one of the ``added`` tokens stay
    whole. Returns starts, ends and the
    first range of each document (one entry more than documents).
    """
    starts, ends, first = texts.words()
    data, edges = texts.data, texts.offsets
    doc = np.repeat(np.arange(texts.count), np.diff(first))
    before = np.concatenate([[0], ends[:-1]]) if len(starts) else starts
    before = np.maximum(before, edges[doc]) if len(starts) else before
    gap = starts > before
    joined = np.zeros(len(starts), bool)
    joined[gap] = data[starts[gap] - 1] == 0x20
    cut = starts - gap  # where the last character before the word begins
    rest = gap & (cut > before)
    alone = gap & ~joined
    last = np.where(np.diff(first) > 0, ends[np.maximum(first[1:] - 1, 0)], edges[:-1]) if len(starts) else edges[:-1]
    tail = last < edges[1:]
    a = np.concatenate([starts - joined, before[rest], cut[alone], last[tail]])
    b = np.concatenate([ends, cut[rest], starts[alone], edges[1:][tail]])
    odd = np.concatenate([_odd_spaces(data), _spelled_out(texts, added)])
    if len(odd):
        whole = np.unique(np.searchsorted(edges, odd, "right") - 1)
        keep = ~np.isin(np.searchsorted(edges, a, "right") - 1, whole)
        a, b = np.concatenate([a[keep], edges[whole]]), np.concatenate([b[keep], edges[whole + 1]])
    order = np.argsort(a, kind="stable")
    a, b = a[order], b[order]
    return a, b, np.searchsorted(a, edges)
