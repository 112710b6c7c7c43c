"""Pipeline tests on a synthetic corpus designed to exercise every stage."""

import random

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

import corpus_pipeline
from ledgerspark.runtime import materialize
from ledgerspark.sources.inputs import read_input
from tests import made_up
from tests.compare import collect_sorted_rows
from tests.llm.corpus import random_text, with_conflicting_columns

RNG = random.Random(1)
CLEAN, FOOTER, LONG, ITEM, OTHER = (
    random_text(RNG, num_words) for num_words in (30, 6, 200, 20, 30)
)
TEXTS = {
    1: f"{CLEAN}\nYou stupid idiot.",
    2: f"{CLEAN}\n{FOOTER}",
    3: f"{OTHER}\n{FOOTER}!",
    4: f"{FOOTER}\n\n{OTHER}",
    5: LONG,
    6: f"{LONG} and three more",
    7: f"{random_text(RNG, 9)} {ITEM[:50]}x{ITEM[50:]} {random_text(RNG, 9)}",
    8: None,
    9: "",
    None: random_text(RNG, 12),
}


def folder(path, docs):
    string_type, long_type = pa.string(), pa.int64()
    columns = {
        "doc_id": long_type,
        "text": string_type,
        "lang": string_type,
        "source": string_type,
        "n_chars": long_type,
    }
    rows = [
        (doc_id, body, None, "test", None if body is None else len(body))
        for doc_id, body in docs
    ]
    tables = {
        "documents": made_up.table(columns, rows),
        "labels": made_up.table(
            {"doc_id": long_type, "toxic": pa.int32()}, [(1, 1), (2, 0), (3, 0)]
        ),
        "benchmark": made_up.table(
            {"item_id": long_type, "text": string_type}, [(1, ITEM)]
        ),
    }
    return made_up.write_data_dir(path, tables)


@pytest.fixture
def data_dir(tmp_path):
    return folder(tmp_path, [*TEXTS.items(), (5, LONG)])


def test_each_stage_produces_expected_documents(spark, data_dir):
    docs_df = with_conflicting_columns(read_input(spark, data_dir, "documents"))
    docs_df, doc_ids_by_stage = (
        docs_df.selectExpr("*", "1 AS removed_lines", "2 AS leaks", "3 AS score"),
        {},
    )
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        doc_ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")
        ]
    assert doc_ids_by_stage == {
        "toxicity": [2, 3, 4, 5, 5, 6, 7, 8, 9, None],
        "line_dedup": [2, 3, 5, 5, 6, 7, 8, 9, None],
        "near_duplicates": [2, 3, 5, 7, 8, 9, None],
        "decontamination": [2, 3, 5, 8, 9, None],
        "sentencepiece": [2, 3, 5, 8, 9, None],
    }
    assert collect_sorted_rows(docs_df.filter("doc_id = 3"), "text", "n_chars") == [
        (OTHER, len(OTHER))
    ]
    assert set(
        collect_sorted_rows(docs_df, "lossless", "removed_lines", "leaks", "score")
    ) == {(True, 1, 2, 3)}


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    executed_stages = []
    results_dir = str(tmp_path / "results")
    conditions = {
        "low": "doc_id < 5",
        "even": "isnull(raise_error('stopped for the test'))",
    }

    def make_filter_stage(name):
        def stage(spark, docs_df, sf_dir):
            executed_stages.append(name)
            return docs_df.filter(conditions[name])

        return name, stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_filter_stage, conditions))
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped for the test"):
        corpus_pipeline.run(spark, data_dir, results_dir)
    conditions["even"] = "doc_id % 2 = 0"
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, results_dir), "doc_id"
    ) == [(2,), (4,)]
    assert executed_stages == ["low", "even", "even"]

    (tmp_path / "other").mkdir()
    other_dir = folder(tmp_path / "other", [(0, CLEAN), (1, OTHER)])
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, other_dir, results_dir), "doc_id"
    ) == [(0,)]


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, folder(tmp_path, [])).select("piece_ids").isEmpty()
    )
