"""Each stage of the corpus pipeline on small documents, with columns named like those of the operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

CLASHING = ["size", "kept", "n_words", "n_removed", "target", "taken", "source_size", "component_id"]
SENTENCES = [
    "The harbour lights were still burning when the first boats came home with their catch that morning.",
    "Nobody in the village could remember a winter in which the river had frozen so early in the year.",
    "She packed two books, a lamp and some bread, and closed the door of the old house behind her.",
    "After the meeting they walked back through the park and talked about the plans for the new school.",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: clean ones, junk, a near copy, and one with a passage of another."""
    long = " ".join(SENTENCES)
    texts = {1: long, 2: long + " Truly.", 3: "a b c", 4: f"Here is something else to begin with. {SENTENCES[1]} And that was all there was to tell.", 5: None}
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in texts.items()]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    return table.withColumns({c: F.concat(F.lit(f"{c} "), "doc_id") for c in CLASHING})


def rows_of(result, docs) -> dict[int, str]:
    """Texts by id, after a look at all other columns."""
    assert result.schema.simpleString() == docs.schema.simpleString()
    rows = result.collect()
    assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in CLASHING)
    assert all(r.n_chars == len(r.text or "") for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_stages_keep_the_columns_of_documents(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert rows_of(pipeline.keep_good_texts(spark, docs, ""), docs) == {i: texts[i] for i in (1, 2, 4)}
    assert rows_of(pipeline.drop_near_duplicates(spark, docs, ""), docs) == {i: texts[i] for i in (1, 3, 4, 5)}
    cut = texts[4].replace(f" {SENTENCES[1]}", "")
    assert rows_of(pipeline.cut_repeated_passages(spark, docs, ""), docs) == {1: texts[1], 2: "Truly.", 3: texts[3], 4: cut, 5: None}
    mixed = rows_of(pipeline.mix_sources(spark, docs.where("doc_id in (1, 2)"), ""), docs)
    assert set(mixed) <= {1, 2} and all(texts[i].startswith(t[:40]) for i, t in mixed.items())


def test_pipeline_packs_what_the_stages_keep(spark, docs, tmp_path):
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    packed = pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {1, 4}
