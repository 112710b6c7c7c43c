"""Test the built-in corpus queries against their SQL definitions or on held-out documents."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerspark.llm import queries
from ledgerspark.sources.inputs import input_path, read_input
from tests.compare import assert_matches_definition, collect_sorted_rows, run_sql
from tests.made_up import write_data_dir


@pytest.fixture(scope="module")
def holed_dir(small_dir, tmp_path_factory):
    """The small dataset with null, empty, duplicate and near-duplicate texts injected."""

    def inject_edge_cases(name, column):
        table = pq.read_table(input_path(small_dir, name))
        texts = table[column].to_pylist()
        texts[:6] = [None, "", None, texts[9], texts[9], texts[8][1:]]
        return table.set_column(
            table.schema.get_field_index(column), column, pa.array(texts)
        )

    tables = {
        "documents": inject_edge_cases("documents", "text"),
        "pages": inject_edge_cases("pages", "html"),
    }
    return write_data_dir(tmp_path_factory.mktemp("holed"), tables)


@pytest.mark.parametrize(
    "query",
    [queries.archived_pages, queries.deduplicated_lines, queries.similar_documents],
)
def test_query_matches_sql_definition(spark, holed_dir, query):
    assert_matches_definition(query(spark, holed_dir), query, holed_dir)


def test_toxicity_f1_on_held_out_labels(spark, medium_dir):
    scores = queries.toxicity_scores(spark, medium_dir).filter("held_out")
    labels = read_input(spark, medium_dir, "labels")
    pairs = collect_sorted_rows(scores.join(labels, "doc_id"), "toxic", "predicted")
    true_positives = pairs.count((1, 1))
    assert (
        2
        * true_positives
        / (2 * true_positives + pairs.count((1, 0)) + pairs.count((0, 1)))
        > 0.75
    )


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = queries.document_languages(spark, medium_dir).filter("held_out")
    labelled = predictions.join(read_input(spark, medium_dir, "documents"), "doc_id")
    assert labelled.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def test_benchmark_leaks_include_all_exact_matches(spark, medium_dir):
    sql = "SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    exact_matches = {
        tuple(row.values()) for row in run_sql(sql, medium_dir).to_pylist()
    }
    leaks = set(
        collect_sorted_rows(
            queries.benchmark_leaks(spark, medium_dir), "doc_id", "explode(item_ids)"
        )
    )
    assert (
        exact_matches
        and exact_matches <= leaks
        and len(leaks) < 1.2 * len(exact_matches)
    )


@pytest.mark.parametrize(
    "query",
    [queries.sampled_pieces, queries.document_shards, queries.document_licenses],
)
def test_one_row_per_document(spark, holed_dir, query):
    ids = collect_sorted_rows(read_input(spark, holed_dir, "documents"), "doc_id")
    assert sorted((row.doc_id,) for row in query(spark, holed_dir).collect()) == ids
