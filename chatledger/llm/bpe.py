"""Byte-pair encoding as a stream: tokens leave as soon as no later character can change them.

A merge list applies its rules in order of rank, so a character read later can
only undo tokens near the end of what was read. How near follows from the merge
list: a change moves left by one token at a time, each time through a rule of a
later rank whose right side begins with the token just lost. The longest such
chain is the lookahead of the merge list. The encoder keeps a window of that
length plus a block, emits what lies before the lookahead and goes on, so its
memory doesn't grow with the word.

Decoding turns token ids into bytes block by block, and an incremental UTF-8
decoder holds back a character until its last byte is there.

Both give what the tokenizers library gives for the same vocabulary file.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from chatledger.llm.staging import extended, prepare_session, with_text_columns
from chatledger.llm.textbytes import Texts
from chatledger.llm.tokens import BYTE_LEVEL_PATTERN, TokenCache, byte_characters, byte_level_pieces

# Longer stretches of text are encoded where they stand and not remembered.
REMEMBERED_BYTES = 64
REMEMBERED_WORDS = 200_000

# Letters that no composition or context changes, so that plain string methods treat them as the library does.
LATIN = re.compile("[ -~\u00a1-\u024f]*")

# Token ids turned into text at once.
DECODED_BLOCK = 65_536


class MergeList:
    """The rules of a byte-pair vocabulary: which two tokens merge, at which rank, into which."""

    def __init__(self, vocabulary: dict[str, int], merges: Iterable[tuple[str, str]], word_end: str = ""):
        merges = list(merges)
        self.size = max(vocabulary.values()) + 1
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges])
        self.order = np.argsort(pairs)
        self.pairs = pairs[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in merges])
        self.lookahead = _lookahead(merges, word_end)
        # A block as long as the longest token always frees at least one token.
        self.block = max(self.lookahead, *(len(a + b) for a, b in merges))

    def _ranks(self, tokens: np.ndarray, window: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Rank of the rule for each token at ``at`` and the next of its window; the number of rules if none."""
        after = np.minimum(at + 1, len(tokens) - 1)
        wanted = tokens[at] * self.size + tokens[after]
        place = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        applies = (self.pairs[place] == wanted) & (after > at) & (window[at] == window[after])
        return np.where(applies, self.order[place], len(self.pairs))

    def merge(self, tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply all rules inside windows of the given lengths.

        Returns the tokens left, how many of the given ones each covers, and its
        window. In each step, every window merges the pair of its lowest rank,
        from left to right.
        """
        window, spans = np.repeat(np.arange(len(lengths)), lengths), np.ones(len(tokens), np.int64)
        ranks = self._ranks(tokens, window, np.arange(len(tokens)))
        finished = []
        while len(tokens):
            first = np.flatnonzero(np.diff(window, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, first), np.diff(first, append=len(tokens)))
            tokens, at = tokens.copy(), np.flatnonzero((ranks == best) & (ranks < len(self.pairs)))
            # Of neighbouring places, as in a run of one letter, every second one merges.
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            tokens[at] = self.merged[ranks[at]]
            spans[at] += spans[at + 1]
            keep = best < len(self.pairs)
            finished.append((tokens[~keep], spans[~keep], window[~keep]))
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            tokens, spans, window, ranks, at = tokens[keep], spans[keep], window[keep], ranks[keep], place[at]
            changed = np.concatenate([at, at[at > 0] - 1])
            ranks[changed] = self._ranks(tokens, window, changed)
        if not finished:
            return tokens, spans, window
        tokens, spans, window = (np.concatenate(part) for part in zip(*finished))
        order = np.argsort(window, kind="stable")
        return tokens[order], spans[order], window[order]

    def stream(self, symbols: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tokens of many words, each read through a window of bounded length.

        Yields stable tokens with the numbers of their words. A word longer than
        the window comes in several parts; those of one word are in order.
        """
        word = np.flatnonzero(lengths)
        begin, end = (np.cumsum(lengths) - lengths)[word], np.cumsum(lengths)[word]
        while len(word):
            size = np.minimum(end - begin, self.lookahead + self.block)
            at = np.arange(int(size.sum())) + np.repeat(begin - np.cumsum(size) + size, size)
            tokens, spans, window = self.merge(symbols[at], size)
            read = np.cumsum(spans) - (np.cumsum(size) - size)[window]
            last = begin + size == end  # nothing follows that could change a token
            stable = last[window] | (read <= self.block)
            yield tokens[stable], word[window[stable]]
            begin = begin + np.bincount(window[stable], spans[stable], len(word)).astype(np.int64)
            word, begin, end = word[~last], begin[~last], end[~last]


def _lookahead(merges: list[tuple[str, str]], word_end: str) -> int:
    """How many of the last symbols read may still end up in other tokens.

    ``reach`` holds, for each token, how far left a change can have come once it
    took this token away. A rule whose right side begins with that token carries
    the change on by the length of its left side.
    """
    reach: dict[str, int] = {}
    made: dict[str, str] = {}  # the left half of each merged token
    for a, b in merges:
        token = a + b
        if token in made or any(part not in made and len(part.removesuffix(word_end)) > 1 for part in (a, b)):
            raise ValueError(f"rule {a!r} + {b!r} doesn't build on the rules before it")
        farthest, first = reach.get(b, 0), b
        while first in made:
            first = made[first]
            farthest = max(farthest, reach.get(first, 0))
        reach[a] = max(reach.get(a, 0), farthest + len(a))
        made[token] = a
    return max(reach.values(), default=0)


class Vocabulary:
    """A byte-pair vocabulary file in the tokenizers library's JSON format.

    Normalisation and splitting into words follow the file. Latin text takes a
    short path; the library's own normaliser and splitter treat the rest.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.ids: dict[str, int] = model["vocab"]
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        self.merges = MergeList(self.ids, pairs, self.word_end)
        self.added = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.at_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")" if self.added else "(?!)()")
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        self.lowers = '"Lowercase"' in json.dumps(content["normalizer"])
        splits = [s["pattern"]["Regex"] for s in content["pre_tokenizer"].get("pretokenizers", []) if s["type"] == "Split"]
        self.pattern = regex.compile(splits[0] if splits else BYTE_LEVEL_PATTERN)
        self.byte_level = content["decoder"] is not None and content["decoder"]["type"] == "ByteLevel"
        letters = byte_characters()
        self.as_bytes = {ord(c): b for c, b in letters.items()}
        self.symbol, self.last_symbol = np.zeros((2, 256), np.int64)
        for character, byte in letters.items():
            self.symbol[byte], self.last_symbol[byte] = self.ids[character], self.ids[character + self.word_end]
        self.known: dict[bytes, list[int]] = {}
        self.cache = TokenCache(self.encode_texts)

    def words(self, text: str) -> list[bytes]:
        """The parts of a text that are encoded apart."""
        if LATIN.fullmatch(text):
            return [word.encode() for word in self.pattern.findall(text.lower() if self.lowers else text)]
        if self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        return [word.translate(self.as_bytes).encode("latin-1") for word, _ in self.splitter.pre_tokenize_str(text)]

    def encode_words(self, words: Sequence[bytes]) -> list[list[int]]:
        """Token ids of each of some words, which aren't empty."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols, last = self.symbol[data], np.cumsum(lengths) - 1
        symbols[last] = self.last_symbol[data[last]]
        found: list[list[int]] = [[] for _ in words]
        for tokens, word in self.merges.stream(symbols, lengths):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            ids = tokens.tolist()
            for i, a, b in zip(word[first].tolist(), first.tolist(), [*first[1:].tolist(), len(ids)]):
                found[i] += ids[a:b]
        return found

    def encode_texts(self, texts: Sequence[str]) -> list[list[int]]:
        """Token ids of each text. Short words are remembered."""
        parts: list[list[bytes | str]] = []
        for text in texts:
            if self.at_added.search(text) is None:
                parts.append(self.words(text))
            else:
                split = (([part] if part in self.added else self.words(part)) for part in self.at_added.split(text) if part)
                parts.append([*chain.from_iterable(split)])
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = [word for word in dict.fromkeys(chain.from_iterable(parts)) if word not in self.known and word not in self.added]
        found = dict(zip(new, self.encode_words(new)))
        self.known |= {word: ids for word, ids in found.items() if len(word) <= REMEMBERED_BYTES}
        found |= {token: [i] for token, i in self.added.items()}
        known = self.known
        return [[i for word in words for i in (known.get(word) or found[word])] for words in parts]

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in order, and where each text's tokens begin (with a last end).

        What stands between white space is encoded once per worker as long as
        it is short and remembered.
        """
        starts, ends, first = texts.words() if self.word_end else byte_level_pieces(texts, tuple(self.added))
        long = np.flatnonzero(ends - starts > REMEMBERED_BYTES)
        short = np.delete(np.arange(len(starts)), long)
        tokens, short_counts = self.cache.lookup(texts, starts[short], ends[short])
        counts = np.zeros(len(starts), np.int64)
        counts[short] = short_counts
        if len(long):
            streamed = self.encode_texts([bytes(texts.data[starts[i] : ends[i]]).decode() for i in long.tolist()])
            places = np.repeat(np.cumsum(counts)[long], [len(s) for s in streamed])
            tokens = np.insert(tokens, places, np.fromiter(chain.from_iterable(streamed), np.int32))
            counts[long] = [len(s) for s in streamed]
        return tokens, np.concatenate([[0], np.cumsum(counts)])[first]

    @property
    def pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens in order of id, and where each begins (with a last end).

        Files without a decoder write tokens as they are, one space before each.
        """
        letters = byte_characters()
        names = {i: t for t, i in (self.ids | self.added).items()}

        def written(token: str) -> bytes:
            if not self.byte_level:
                return f" {token}".encode()
            return bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()

        texts = [written(names[i]) if i in names else b"" for i in range(max(names) + 1)]
        return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])])


@lru_cache(maxsize=4)
def vocabulary_of(path: str) -> Vocabulary:
    """The vocabulary of a file, read once per worker."""
    return Vocabulary(path)


class Decoder:
    """Turns blocks of token ids into text; unknown ids give nothing."""

    def __init__(self, vocabulary: Vocabulary):
        self.data, self.edges = vocabulary.pieces
        self.spaced = not vocabulary.byte_level

    def blocks(self, ids: np.ndarray) -> Iterator[str]:
        """The text in pieces; a character split over blocks comes with the later one."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for i in range(0, len(ids), DECODED_BLOCK):
            block = ids[i : i + DECODED_BLOCK]
            block = block[(block >= 0) & (block < len(self.edges) - 1)]
            starts, lengths = self.edges[block], self.edges[block + 1] - self.edges[block]
            before = np.cumsum(lengths) - lengths
            at = np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)
            yield machine.decode(self.data[at].tobytes())
        yield machine.decode(b"", final=True)

    def text(self, ids: np.ndarray) -> str:
        whole = "".join(self.blocks(ids))
        return whole[1:] if self.spaced else whole


@lru_cache(maxsize=4)
def decoder_of(path: str) -> Decoder:
    """The decoder of a vocabulary file, built once per worker."""
    return Decoder(vocabulary_of(path))


def encode(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text in a column of integers.

    ``vocabulary`` is the path of a byte-level byte-pair vocabulary in the
    tokenizers library's format, readable on every executor. Added tokens that
    a text spells out get their own ids. A null text has no tokens, as an empty
    one. A column of ``docs`` named ``ids`` is replaced.
    """

    def compute(texts: Texts, rows: pa.RecordBatch) -> list[pa.Array]:
        tokens, edges = vocabulary_of(vocabulary).encode(texts)
        return [pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(tokens, pa.int32()))]

    return with_text_columns(docs, text, {ids: ArrayType(IntegerType())}, compute)


def decode(encoded: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its token ids stand for.

    A null list gives an empty text; null and unknown ids give nothing, and bytes
    that aren't UTF-8 give the replacement character. A column named ``text`` is
    replaced.
    """
    prepare_session(encoded.sparkSession)
    encoded = encoded.drop(text)
    kept, place = list(encoded.columns), encoded.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = decoder_of(vocabulary)
        for batch in batches:
            column = batch.column(place)
            lists = (np.zeros(0, np.int64) if x.values is None else x.values.fill_null(-1).to_numpy() for x in column)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(decoder.text, lists), pa.string())], [*kept, text])

    return encoded.mapInArrow(run, extended(encoded.schema, {text: "string"}))
