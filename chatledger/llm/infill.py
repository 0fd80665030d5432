"""Fill-in-the-middle examples: texts cut in three and put together with the middle last.

A text is cut between units, so that no word is split: a unit is a run of
letters A to Z or one other character. Where units begin is kept in a
compressed boundary set over the texts of a batch, whose ``select`` gives the
two cuts of every text.

The cuts, and which form an example takes, follow from a hash of the document's
id, so they are the same in every run.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.llm.boundaries import BoundarySet
from chatledger.llm.staging import with_text_columns
from chatledger.llm.textbytes import Texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

_DRAWS = "_draws"
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


@dataclass(frozen=True)
class Shares:
    """Percent of texts that are cut, and percent of those that put the suffix first."""

    cut: int = 90
    suffix_first: int = 20


def unit_starts(texts: Texts) -> np.ndarray:
    """Where the units of all texts begin, in bytes."""
    letter = _LETTER[texts.data]
    starts = (texts.data & 0xC0) != 0x80  # the first byte of a character
    starts[1:] &= ~(letter[1:] & letter[:-1])
    starts[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = True
    return np.flatnonzero(starts)


def _split(texts: Texts, draws: np.ndarray, shares: Shares) -> list[pa.Array]:
    """Units, form, lengths in characters and example of each text, given four numbers drawn for it."""
    units = BoundarySet(unit_starts(texts))
    begin = units.rank(texts.offsets)
    n = np.diff(begin)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1) + begin[:-1, None]
    ends = np.repeat(texts.offsets[1:], 2)
    inner = cuts.ravel() < np.repeat(begin[1:], 2)  # a cut after the last unit is the text's end
    places = ends.copy()
    places[inner] = units.select(cuts.ravel()[inner])
    places = places.reshape(-1, 2)
    characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    at = characters[np.column_stack([texts.offsets[:-1], places])]

    raw, forms, outputs = texts.data.tobytes(), [], []
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
    rows = zip(texts.offsets[:-1].tolist(), *places.T.tolist(), texts.offsets[1:].tolist(), *draws[:, 2:].T.tolist())
    for start, first, second, end, cut_draw, order_draw in rows:
        text = raw[start:end]
        if not text or cut_draw % 100 >= shares.cut or any(m in text for m in marks):
            forms.append(PLAIN)
            outputs.append(text)
            continue
        prefix, middle, suffix = marks[0] + raw[start:first], marks[2] + raw[first:second], marks[1] + raw[second:end]
        turned = order_draw % 100 < shares.suffix_first
        forms.append(SUFFIX_FIRST if turned else PREFIX_FIRST)
        outputs.append((suffix + prefix if turned else prefix + suffix) + middle)
    plain = np.array([f == PLAIN for f in forms], bool)
    return [
        pa.array(n, pa.int64()),
        pa.array(forms, pa.string()),
        pa.array(at[:, 1] - at[:, 0], pa.int64(), mask=plain),
        pa.array(at[:, 2] - at[:, 1], pa.int64(), mask=plain),
        pa.array(outputs, pa.binary()).cast(pa.string()),
    ]


def to_infill(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 1, shares: Shares = Shares()) -> DataFrame:
    """``docs`` with the columns n, form, prefix_chars, middle_chars and output.

    ``n`` counts the text's units. ``form`` is ``psm`` (prefix, suffix, middle),
    ``spm`` (suffix first) or ``plain``; empty and null texts and those that
    already hold one of the three marks stay plain, their lengths null. Rows
    with the same id are cut alike if their texts have equally many units; a
    null id draws as the text ``null``. Columns of ``docs`` with these names
    are replaced.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("null"))), 256)
    numbers = F.array(*[F.conv(F.substring(drawn, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])
    added = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "string"}

    def compute(texts: Texts, rows: pa.RecordBatch) -> list[pa.Array]:
        return _split(texts, rows.column(_DRAWS).flatten().to_numpy().reshape(-1, 4), shares)

    return with_text_columns(docs.withColumn(_DRAWS, numbers), text, added, compute).drop(_DRAWS)


def restored(form: F.Column, output: F.Column) -> F.Column:
    """The text that an example was made from.

    A text with marks of its own is plain, so the first of each mark is ours.
    """
    def place(mark: str) -> F.Column:
        return F.instr(output, mark)

    def between(start: F.Column, end: F.Column) -> F.Column:
        return F.substring(output, start + 3, end - start - 3)

    end = F.length(output) + 1
    p, s, m = place(PREFIX), place(SUFFIX), place(MIDDLE)
    return (
        F.when(form == PREFIX_FIRST, F.concat(between(p, s), between(m, end), between(s, m)))
        .when(form == SUFFIX_FIRST, F.concat(between(p, m), between(m, end), between(s, p)))
        .otherwise(output)
    )
