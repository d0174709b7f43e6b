"""Stages of the corpus pipeline keep whole tables whole, whatever their ids and columns."""

import pytest

import corpus_pipeline as pipeline

# Made-up documents and a made-up password; ids repeat or are null, and two columns have names that the stages use.
SECRET = "the login page says password=hunter2hunter2 so change it"
TEXTS = [(1, "one two three four five six seven"), (1, SECRET), (None, "a quiet walk along the river in spring"),
         (None, None), (2, ""), (3, "one two three four five six seven")]


@pytest.fixture
def docs(spark):
    rows = [(i, text, "en", "web", len(text or ""), k, "x") for k, (i, text) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row int, spans string")


def test_near_copies_keep_one_row_of_each_group(spark, docs):
    kept = pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert sorted(texts) == sorted({text or "" for _, text in TEXTS})


def test_secrets_are_masked_in_their_own_row_only(spark, docs):
    out = pipeline.redact_secrets(spark, docs, "")
    assert out.dtypes == docs.dtypes
    found = {r.row: r for r in out.collect()}
    assert len(found) == out.count() == len(TEXTS)
    assert found[1].text == "the login page says [SECRET] so change it" and found[1].n_chars == len(found[1].text)
    assert all(found[k].text == text for k, (_, text) in enumerate(TEXTS) if k != 1)


def test_mix_takes_no_row_more_than_twice(spark, docs):
    taken = [r.row for r in pipeline.mix(spark, docs, "").collect()]
    assert taken and max(map(taken.count, taken)) <= 2 and 3 not in taken


@pytest.mark.parametrize("stage", [pipeline.drop_near_copies, pipeline.redact_secrets, pipeline.mix])
def test_an_empty_table_stays_empty(spark, docs, stage):
    out = stage(spark, docs.limit(0), "")
    assert out.columns == docs.columns and out.count() == 0
