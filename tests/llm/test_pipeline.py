"""The corpus pipeline and the ready-made jobs on small tables."""

from __future__ import annotations

import os
import zlib

import pytest

import corpus_pipeline
from tests.llm.test_operators import prose
from tripmart.llm import queries


@pytest.fixture
def folder(spark, scratch):
    """Made-up documents: prose, a copy, junk, a null and a text that holds a benchmark item; labels for some."""
    item = prose(900, 40)
    texts = {i: prose(i, 120) for i in range(60)}
    texts |= {100: texts[7], 101: "# | $ " * 200, 102: None, 103: f"{prose(70, 90)} {item} {prose(71, 90)}"}
    texts |= {200 + i: "% ".join(prose(300 + i, 120).split()) for i in range(20)}
    docs = [(i, t, "aa", "s", len(t or "")) for i, t in texts.items()]
    labels = [(i, 1, 0) for i in range(0, 60, 2)] + [(200 + i, 0, 0) for i in range(20)]
    tables = {
        "documents": (docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    return scratch, texts


def test_every_stage_takes_effect_and_clean_texts_stay(spark, folder):
    path, texts = folder
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, path).collect()}
    assert kept.keys() == set(range(60))
    assert all(r.text == texts[i] and len(r.token_ids) > 0 for i, r in kept.items())


@pytest.mark.parametrize(("job", "folds", "held"), [(queries.scored_quality, 4, 2), (queries.predicted_languages, 3, 1)])
def test_learning_jobs_mark_the_fold_that_they_hold_out(spark, folder, job, folds, held):
    path, texts = folder
    rows = job(spark, path).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % folds == held for i in texts}


def test_only_untouched_documents_are_verified(spark, folder):
    path, texts = folder
    rows = queries.proven_documents(spark, path).collect()
    assert {r.doc_id: r.verified for r in rows} == {i: zlib.crc32(str(i).encode()) % 7 != 0 for i in texts}
