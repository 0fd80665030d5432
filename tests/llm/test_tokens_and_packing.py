"""Token ids against the tokenizers library, the Hilbert curve, and exact round trips of packed sequences."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from chatledger.llm import packing, quality
from chatledger.llm.textbytes import text_slices
from chatledger.llm.tokens import byte_level_cache, byte_level_pieces
from tests.llm.clean_texts import CLEAN_TEXTS


def test_cached_tokens_equal_those_of_whole_texts(tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    whole = Tokenizer.from_file(path)
    texts = ["", None, "  a\n", "\n\n b  c\t d \n", "it's 's  'll", "x  y", "<|endoftext|> hi", "a<|endoftext|>b", "x  <|endoftext|>\n\n y  <|endoftext|>", "a b 　 c", "日本語 テキスト", " \n\tb", "\x1cq"]
    for part in text_slices(pa.array(texts)):
        starts, ends, first = byte_level_pieces(part, byte_level_cache(path).added)
        tokens, counts = byte_level_cache(path).lookup(part, starts, ends)
        cuts = np.concatenate([[0], np.cumsum(counts)])[first]
        for i in range(part.count):
            want = whole.encode(texts[part.first + i] or "", add_special_tokens=False).ids
            assert tokens[cuts[i] : cuts[i + 1]].tolist() == want


def test_hilbert_curve_visits_neighbours():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
        keys = packing.hilbert_keys(grid, bits)
        assert sorted(keys) == list(range(len(grid)))
        assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_packed_sequences_hold_every_document(made_docs, tokenizers):
    path = f"{tokenizers}/byte_bpe_50k.json"
    whole = Tokenizer.from_file(path)
    pieces = packing.pack(made_docs, path, sequence_tokens=64).toPandas().sort_values(["doc_id", "start"])
    for doc_id, text in {r.doc_id: r.text for r in made_docs.collect()}.items():
        own = pieces[pieces.doc_id == doc_id]
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
    pieces = pieces.sort_values(["sequence_id", "offset"])
    filled = pieces.groupby("sequence_id")
    assert ((filled.length.cumsum() - pieces.length) == pieces.offset).all()
    assert (filled.length.sum().iloc[:-1] == 64).all()
    assert packing.pack(made_docs.limit(0), path).count() == 0


def test_quality_counts(spark, tokenizers):
    texts = [None, "", "a b c d e f a b c d e\na b\n\na b", "#x é|", " \n \n"]
    docs = spark.createDataFrame([(i, t, "en", 7) for i, t in enumerate(texts)], "doc_id long, text string, lang string, N_WORDS int")
    got = {r.doc_id: r for r in quality.judged(docs, f"{tokenizers}/piece_bpe_32k.model").collect()}
    rows = {i: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for i, r in got.items()}
    assert rows == {
        0: (0, 0, 0, 0, 0, True),
        1: (0, 0, 0, 0, 0, True),
        2: (15, 15, 0, 1, 10, True),
        3: (2, 4, 2, 0, 0, True),
        4: (0, 0, 0, 0, 0, True),
    }


def test_clean_texts_of_every_script_are_kept(spark, tokenizers):
    # A text three times over stands for a longer one: its letters are as varied, and the band does not look at repeats.
    rows = [(f"{lang} {n} {given}", given, " ".join([text] * n)) for lang, text in CLEAN_TEXTS.items() for n in (1, 3) for given in (lang, None, "xx")]
    docs = spark.createDataFrame(rows, "name string, lang string, text string")
    measured = quality.with_measures(docs, f"{tokenizers}/piece_bpe_32k.model").withColumn("fits", quality.within_band())
    got = measured.collect()
    assert [r.name for r in got if not r.fits] == []
    assert sum(r.n_tokens >= 512 for r in got) >= len(got) / 2
    kept = quality.judged(docs, f"{tokenizers}/piece_bpe_32k.model").where("kept").select("name").collect()
    assert {f"{lang} 1 None" for lang in CLEAN_TEXTS} <= {r.name for r in kept}


def test_one_letter_over_and_over_is_rejected_in_any_script(spark, tokenizers):
    # Made-up junk: words of a single letter of each script.
    rows = [(lang, None, " ".join(text[1] * (2 + i % 7) for i in range(200))) for lang, text in CLEAN_TEXTS.items()]
    docs = spark.createDataFrame(rows, "name string, lang string, text string")
    assert quality.with_measures(docs, f"{tokenizers}/piece_bpe_32k.model").where(quality.within_band()).count() == 0
