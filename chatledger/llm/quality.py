"""Quality rules on word statistics and on how well a tokenizer fits a text.

Ordinary prose splits into few, varied tokens. Shouted, garbled or machine-made
text splits into many short ones, falls back to single bytes, or repeats a few
tokens. Each text gets three measures under a public vocabulary: characters
per token, the share of byte-fallback tokens, and token entropy. Texts whose
measures lie outside the band of their language are rejected.

Defined cases: a null or empty text has no words, zero counts and fails the
base rules; a language without a band of its own, or null, takes the band of
the script that most of the text's letters belong to; repeated rows are measured alike, and other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.llm.staging import extended, prepare_session
from chatledger.llm.textbytes import Polynomial, Texts, byte_hashes, mix, text_slices
from chatledger.llm.tokens import piece_cache

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", "n_byte_tokens")
MEASURES = ("token_entropy",)
SCRIPT = "__script"


@dataclass(frozen=True)
class Band:
    """Accepted token measures of a language.

    ``min_spread`` bounds the token entropy relative to the most that a text
    of its length can have, so short texts are not rejected for being short.
    """

    min_chars_per_token: float = 1.3
    max_chars_per_token: float = 12.0
    max_byte_share: float = 0.10
    min_spread: float = 0.68


DEFAULT_BAND = Band()
# The vocabulary splits these scripts almost into letters, so entropy stays near that of an alphabet at any length.
_LETTERS = Band(min_chars_per_token=0.5, max_byte_share=0.5, min_spread=0.4)
# Of these it lacks most letters and falls back to their three bytes.
_BYTES = Band(min_chars_per_token=0.25, max_byte_share=1.0, min_spread=0.38)
SCRIPT_BANDS = {
    "cyrillic": Band(min_chars_per_token=0.8, max_byte_share=0.5),
    "han": Band(min_chars_per_token=0.3, max_byte_share=0.7),
    "hangul": Band(min_chars_per_token=0.3, max_byte_share=0.7, min_spread=0.5),
    "thai": Band(min_chars_per_token=0.3, max_byte_share=0.7, min_spread=0.5),
    **dict.fromkeys(("greek", "armenian", "hebrew", "arabic", "devanagari", "bengali", "tamil", "georgian"), _LETTERS),
    "other": _BYTES,
}
_LANGUAGE_SCRIPTS = {
    "zh": "han", "ja": "han", "ko": "hangul", "th": "thai", "ar": "arabic", "he": "hebrew", "hi": "devanagari",
    "el": "greek", "ru": "cyrillic", "uk": "cyrillic", "bg": "cyrillic",
}
LANGUAGE_BANDS = {language: SCRIPT_BANDS[script] for language, script in _LANGUAGE_SCRIPTS.items()}

# First code point of each block and its script; blocks without letters have none.
_BLOCKS = (
    (0x0000, ""), (0x00C0, "latin"), (0x02B0, ""), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0700, "other"), (0x0750, "arabic"), (0x0780, "other"), (0x0870, "arabic"), (0x0900, "devanagari"),
    (0x0980, "bengali"), (0x0A00, "other"), (0x0B80, "tamil"), (0x0C00, "other"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1C80, "cyrillic"), (0x1C90, "georgian"), (0x1CC0, "other"),
    (0x1D00, "latin"), (0x1F00, "greek"), (0x2000, ""), (0x2C00, "other"), (0x2E00, ""), (0x3040, "han"), (0x3130, "hangul"),
    (0x3190, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, ""), (0xF900, "han"), (0xFB00, ""), (0xFB50, "arabic"), (0xFE00, ""),
    (0xFE70, "arabic"), (0xFF00, ""),
)
_SCRIPTS = np.array(["latin", *SCRIPT_BANDS, ""])
_BLOCK_STARTS = np.array([start for start, _ in _BLOCKS])
_BLOCK_SCRIPTS = np.array([_SCRIPTS.tolist().index(script) for _, script in _BLOCKS])


def _per_document(owner: np.ndarray, count: int, weights: np.ndarray | None = None) -> np.ndarray:
    return np.bincount(owner, weights, minlength=count)


def scripts(texts: Texts) -> np.ndarray:
    """The script of most letters of each text; latin if there are none."""
    data, kinds = texts.data, len(_SCRIPTS)
    letters = np.concatenate([[0], np.cumsum((data | 32) - np.uint8(97) < 26)])
    at = np.flatnonzero((data >= 0xC0) & (data < 0xF0))
    lead = data[at].astype(np.int64)
    second = data[at + 1] & 0x3F
    third = data[np.minimum(at + 2, len(data) - 1)] & 0x3F
    point = np.where(lead < 0xE0, (lead & 0x1F) << 6 | second, (lead & 0x0F) << 12 | second.astype(np.int64) << 6 | third)
    script = _BLOCK_SCRIPTS[np.searchsorted(_BLOCK_STARTS, point, "right") - 1]
    doc = np.searchsorted(texts.offsets, at, "right") - 1
    counts = np.bincount(doc * kinds + script, minlength=texts.count * kinds).reshape(-1, kinds)
    counts[:, 0] += np.diff(letters[texts.offsets])
    return _SCRIPTS[counts[:, :-1].argmax(1)]


def measure(texts: Texts, vocabulary: str) -> dict[str, np.ndarray]:
    """All counts and measures of the documents of one slice."""
    n, data = texts.count, texts.data
    starts, ends, first = texts.words()
    n_words = np.diff(first)
    doc = np.repeat(np.arange(n), n_words)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    sums = byte_hashes(data)
    word_chars = _per_document(doc, n, characters[ends] - characters[starts])
    symbols = np.flatnonzero(np.isin(data, np.frombuffer(SYMBOLS, np.uint8)))
    n_symbols = _per_document(np.searchsorted(texts.offsets, symbols, "right") - 1, n)

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([texts.offsets[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([breaks, texts.offsets[1:]]))
    # A break that ends a document leaves an empty last line; it belongs to no one and has no word.
    worded = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    owner = np.searchsorted(texts.offsets, line_starts, "right") - 1
    lines = sums.ranges(line_starts, line_ends) ^ mix(owner.astype(np.uint64))
    _, kept = np.unique(lines, return_index=True)
    n_dup_lines = _per_document(owner, n) - _per_document(owner[kept], n)

    names = sums.ranges(starts, ends)
    at = np.arange(max(0, len(names) - WINDOW_WORDS + 1))
    at = at[doc[at] == doc[at + WINDOW_WORDS - 1]]
    windows = Polynomial(names).ranges(at, at + WINDOW_WORDS) ^ mix(doc[at].astype(np.uint64))
    _, back, seen = np.unique(windows, return_inverse=True, return_counts=True)
    again = at[seen[back] > 1]
    cover = np.zeros(len(names) + 1, np.int64)
    cover[again] += 1
    cover[again + WINDOW_WORDS] -= 1
    n_repeat_words = _per_document(doc[np.cumsum(cover[:-1]) > 0], n)

    cache, is_byte = piece_cache(vocabulary)
    tokens, per_word = cache.lookup(texts, starts, ends)
    token_doc = np.repeat(doc, per_word)
    n_tokens = _per_document(token_doc, n)
    n_byte_tokens = _per_document(token_doc[is_byte[tokens]], n)
    pairs = np.sort(token_doc * len(is_byte) + tokens)
    edges = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]])) if len(pairs) else np.zeros(0, np.int64)
    times = np.diff(np.append(edges, len(pairs)))
    of = pairs[edges] // len(is_byte)
    share = times / n_tokens[of]
    entropy = _per_document(of, n, -share * np.log2(share))
    values = (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_tokens, n_byte_tokens)
    return {k: v.astype(np.int64) for k, v in zip(COUNTS, values)} | {"token_entropy": entropy.astype(float), SCRIPT: scripts(texts)}


def with_measures(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with the counts, measures and script of each text as further columns.

    ``vocabulary`` is the path of a SentencePiece model with byte fallback, to
    be readable on every executor. Columns of ``docs`` named like a measure
    are replaced.
    """
    prepare_session(docs.sparkSession)
    docs = docs.drop(*[c for c in docs.columns if c.lower() in {*COUNTS, *MEASURES}])
    kept = list(docs.columns)
    place = kept.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure(texts, vocabulary) for texts in text_slices(batch.column(place))]
            if parts:
                added = [pa.array(np.concatenate([p[c] for p in parts])) for c in (*COUNTS, *MEASURES, SCRIPT)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*kept, *COUNTS, *MEASURES, SCRIPT])

    added = dict.fromkeys(COUNTS, "long") | dict.fromkeys(MEASURES, "double") | {SCRIPT: "string"}
    return docs.mapInArrow(run, extended(docs.schema, added))


def within_band(language: str = "lang", bands: dict[str, Band] = LANGUAGE_BANDS, default: Band = DEFAULT_BAND) -> F.Column:
    """True where the token measures lie inside the band of the row's language, or else of its script."""

    def inside(band: Band) -> F.Column:
        tokens = F.greatest(F.col("n_tokens"), F.lit(1))
        chars = F.col("word_chars") / tokens
        most = F.log2(F.greatest(F.least(F.col("n_tokens"), F.lit(512)), F.lit(2)))
        return (
            chars.between(band.min_chars_per_token, band.max_chars_per_token)
            & (F.col("n_byte_tokens") / tokens <= band.max_byte_share)
            & (F.col("token_entropy") / most >= band.min_spread)
        )

    verdict = inside(default)
    for column, named in ((SCRIPT, SCRIPT_BANDS), (language, bands)):
        for band in set(named.values()):
            names = [name for name, own in named.items() if own == band]
            verdict = F.when(F.col(column).isin(names), inside(band)).otherwise(verdict)
    return verdict


def judged(docs: DataFrame, vocabulary: str, text: str = "text", language: str = "lang") -> DataFrame:
    """``docs`` with measures, ``base_failed`` and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    return with_measures(docs, vocabulary, text).withColumns(
        {"base_failed": failed, "kept": ~failed & within_band(language)}
    ).drop(SCRIPT)
