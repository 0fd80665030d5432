from __future__ import annotations

import os
import random

import pytest

ODD_TEXTS = [None, "", " ", "\n\n", "one", "a b c", "x " * 40, "é" * 900, "same text here " * 60, "same text here " * 60]


@pytest.fixture(scope="session")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def made_docs(spark):
    """Texts made up for the tests: odd ones, and some put together from shared passages."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 7))) for _ in range(300)]
    passages = [" ".join(draw.choice(words) for _ in range(120)) for _ in range(8)]
    texts = list(ODD_TEXTS)
    for _ in range(120):
        parts = []
        for _ in range(draw.randint(1, 3)):
            passage = draw.choice(passages).split(" ")
            cut = draw.randint(0, 60)
            parts += passage[cut : cut + draw.randint(5, 110)] + [draw.choice(words) for _ in range(draw.choice([0, 2, 30]))]
        texts.append(" ".join(parts))
        if draw.random() < 0.3:
            again = parts[:]
            again[draw.randrange(len(again))] = "changed"
            texts.append(draw.choice([" ", "\n"]).join(again))
    rows = [(i, t, draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", None]), i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int").repartition(3)
