"""The stages of the corpus pipeline, each on its own. All documents are made up for the tests."""

import random

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = ("doc_id long, text string, lang string, source string, n_words long, kept string, score string, text_hash string, "
          "fingerprint string, component_id string, _hash string")
CLEAN = ("The river was high in spring and the people of the town went to see it from the old bridge. "
         "They said that it had not been like this for many years, and that the summer would be dry.")


def documents(spark, texts):
    """Documents whose further columns are named like those that the stages use."""
    return spark.createDataFrame([(i, t, "en", "a", 1, "b", "c", "d", "e", "f", "g") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, [None, "", " \n", "...", CLEAN, CLEAN, CLEAN * 300, "漢字", None])


@pytest.mark.parametrize("name", list(STAGES))
def test_stages_take_odd_and_empty_tables(spark, odd, name):
    done = STAGES[name](spark, odd, "")
    rows = done.collect()
    if name == "packing":
        assert {r.doc_id for r in rows} == set(range(9))
    else:
        assert done.columns == odd.columns
        assert {r.doc_id for r in rows} >= {4} and all(tuple(r)[4:] == (1, "b", "c", "d", "e", "f", "g") for r in rows)
    assert STAGES[name](spark, odd.limit(0), "").count() == 0


def test_stages_take_effect(spark):
    rng = random.Random(3)
    key = "".join(rng.choices("0123456789abcdef", k=40))
    docs = documents(spark, [CLEAN, CLEAN, "word " * 200, f"{CLEAN} Then set token = {key} at once.", "12345"])
    kept = lambda name: {r.doc_id: r for r in STAGES[name](spark, docs, "").collect()}
    assert set(kept("quality rules")) == {0, 1, 3}
    assert set(kept("language ID")) == {0, 1, 2, 3}
    assert {0, 2, 4} <= set(kept("SimHash near-dedup")) and 1 not in kept("SimHash near-dedup")
    assert key not in kept("secret scans")[3].text and kept("secret scans")[0].text == CLEAN
