"""Every stage of the corpus pipeline on empty tables, repeated rows and columns with clashing names."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, score double, spans string, kept string, "
          "id int, doc string, _kept int, lang_pred string, row string, key string, place int")
OWN = (0.5, "own spans", "own kept", 7, "own doc", 3, "own language", "own row", "own key", 9)


def row(doc_id: int | None, text: str | None) -> tuple:
    return (doc_id, text, "en", "made up", len(text or ""), *OWN)


@pytest.mark.parametrize("number", range(len(corpus_pipeline.STAGES)))
def test_an_empty_table_stays_empty(spark, scratch, number):
    name, stage = corpus_pipeline.STAGES[number]
    docs = spark.createDataFrame([], SCHEMA)
    assert stage(spark, docs, scratch).count() == 0, name
