import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerspark.llm.decontamination import PieceIndex, drop_contaminated, find_leaks
from ledgerspark.llm.line_dedup import dedup_lines
from ledgerspark.runtime import materialize
from tests.compare import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    edit_distance,
    make_df,
    apply_random_edits,
    random_text,
)

ITEM_SCHEMA = "item_id bigint, text string"


@settings(deadline=None, max_examples=150)
@given(st.randoms(use_true_random=False), st.sampled_from([0, 0.02, 0.1, 0.3, 0.5]))
def test_index_matches_brute_force_edit_distance(seed_rng, edit_rate):
    rng = random.Random(seed_rng.random())
    passages = {"".join(rng.choices("abcá", k=rng.randint(1, 150))) for _ in range(3)}
    index = PieceIndex({passage: [(passage,)] for passage in passages}, edit_rate)
    texts = [
        "ab" * rng.randint(0, 3)
        + apply_random_edits(rng, passage, int(len(passage) * edit_rate) + extra_edits)
        + "c"
        for passage in passages
        for extra_edits in (0, 2)
    ]
    for text, leaks in zip(texts, index.leaks(pa.array(texts))):
        distances = (
            (passage, edit_distance(passage, text, anywhere=True))
            for passage in passages
        )
        assert sorted(leaks) == sorted(
            pair for pair in distances if pair[1] <= len(pair[0]) * edit_rate
        )


@pytest.mark.parametrize("block_chars", [1, 1_000_000])
def test_detects_edited_and_reformatted_items(spark, block_chars):
    rng = random.Random(1)
    item = random_text(rng, 40)[:99] + "q"
    line = random_text(rng, 30)
    other_line = random_text(rng, 30)
    items = [
        (1, item),
        (1, item),
        (2, f"{other_line}\n{line}"),
        (3, "yes"),
        (4, None),
        (None, item),
    ]
    reformatted_item = item.upper().replace(" ", " ,\n ")
    docs = [
        (0, f"{random_text(rng, 50)} {reformatted_item} {random_text(rng, 50)}"),
        (1, "0".join(item[pos : pos + 9] for pos in range(0, 90, 9)) + "0" + item[90:]),
        (2, "00".join(item[pos : pos + 9] for pos in range(0, 100, 9))),
        (3, f"yes {line}"),
    ]
    leaks_df = find_leaks(
        make_df(spark, docs),
        make_df(spark, items, ITEM_SCHEMA),
        block_chars=block_chars,
    )
    assert [list(map(tuple, row.leaks)) for row in sorted(leaks_df.collect())] == [
        [(None, 0, 0), (1, 0, 0)],
        [(None, 0, 10), (1, 0, 10)],
        [],
        [(2, 2, 0)],
    ]


def test_detects_short_item_lines_remaining_after_line_dedup(spark):
    # The question and answer are synthetic.
    question = "Which of the red boats left port first?"
    answer = "Answer: the second"
    item = f"{question}\n{random_text(random.Random(1), 30)}\n{answer}"
    texts = [
        f"quiz {item} done",
        f"another quiz {item} the end",
        question.replace("red", "rad"),
        answer,
    ]
    docs_df = materialize(dedup_lines(make_df(spark, enumerate(texts))), "deduplicated")
    benchmark_df = make_df(spark, [(7, item)], ITEM_SCHEMA)
    leaks_by_doc = dict(
        find_leaks(docs_df, benchmark_df).select("doc_id", "leaks").collect()
    )
    assert [leaks_by_doc[1], leaks_by_doc[2], leaks_by_doc[3]] == [
        [(7, 1, 0)],
        [(7, 1, 1)],
        [],
    ]
    whole_item_filtered_df = drop_contaminated(
        docs_df, benchmark_df, min_line_chars=None
    )
    assert collect_sorted_rows(whole_item_filtered_df, "doc_id") == [(1,), (2,), (3,)]


def test_index_handles_highly_repetitive_text():
    index = PieceIndex({"a" * 99 + "b": [(7, 0)]}, 0.1)
    assert index.leaks(pa.array(["a" * 50_000, None])) == [[(7, 0, 1)], []]


def test_handles_edge_case_rows(spark, as_if_large):
    docs_df = corpus.with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))
    items = [
        "This row comes twice: unchanged",
        "word149997 word149998 word149999",
        EDGE_CASE_ROWS[3][1],
    ]
    benchmark_df = make_df(
        spark,
        zip("abcd", [*items, EDGE_CASE_ROWS[5][1]]),
        "item_id string, text string",
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (-(2**63),),
        (1,),
        (2,),
        (3,),
        (4,),
        (None,),
    ]
    corpus.assert_conflicting_columns_preserved(clean_df.collect())
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == len(
        EDGE_CASE_ROWS
    )
    assert find_leaks(docs_df.limit(0), benchmark_df).isEmpty()


@pytest.mark.parametrize("block_chars", [1, 1_000_000])
def test_deduplicates_items_within_and_across_blocks(spark, block_chars):
    item, other_item = (random_text(random.Random(seed), 10) for seed in (1, 2))
    items = [(7, item), (None, item), (3, other_item), (None, item), (7, item)]
    docs_df = make_df(spark, [(1, f"{item} {other_item}"), (2, "clean")])
    benchmark_df = make_df(spark, items, ITEM_SCHEMA)
    leaks_by_doc = dict(
        find_leaks(docs_df, benchmark_df, block_chars=block_chars)
        .drop("text")
        .collect()
    )
    assert leaks_by_doc == {1: [(None, 0, 0), (3, 0, 0), (7, 0, 0)], 2: []}


@pytest.mark.parametrize("operator", [find_leaks, drop_contaminated])
def test_single_block_uses_one_pass_without_join_or_shuffle(
    spark, as_if_large, operator
):
    benchmark_df = make_df(spark, [(1, "a made-up question to look for")], ITEM_SCHEMA)
    plan = corpus.get_executed_plan(
        operator(make_df(spark, EDGE_CASE_ROWS[:5]), benchmark_df)
    )
    assert (
        plan.count("in_slices(") == 1 and "Join" not in plan and "Exchange" not in plan
    )
