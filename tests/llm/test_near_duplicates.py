import random

import numpy as np
import pytest

from ledgerspark.llm.count_tree import CountTree, meets_similarity_threshold
from ledgerspark.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.compare import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, random_text


def brute_force_near_duplicates(docs, similarity):
    def get_shingles(text):
        words = text.encode().lower().split()
        width = similarity.width
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        return {tuple(words[start : start + width]) for start in starts}

    shingles_by_doc = {doc_id: get_shingles(text) for doc_id, text in docs}
    neighbors = {
        left_id: [
            right_id
            for right_id, b in shingles_by_doc.items()
            if left_id != right_id
            and a
            and 100 * len(a & b) >= similarity.percent * len(a | b)
        ]
        for left_id, a in shingles_by_doc.items()
    }
    component_by_doc = {}
    for root_id in sorted(shingles_by_doc):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_by_doc:
                component_by_doc[doc_id] = root_id
                stack += neighbors[doc_id]
    return [
        (node, len(shingles_by_doc[node]), component_by_doc[node], len(neighbors[node]))
        for node in sorted(shingles_by_doc)
    ]


def make_varied_corpus():
    """Build a corpus covering several duplication patterns.

    Includes a large near-duplicate cluster, a chain of successive edits, two templates, exact
    duplicates and short texts.
    """
    rng = random.Random(1)

    def replace_random_words(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = random_text(rng, 1)
        return " ".join(words)

    base = random_text(rng, 130)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 70)]
    for _ in range(25):
        chain.append(replace_random_words(chain[-1], 1))
    texts = (
        [replace_random_words(base, rng.randint(0, 4)) for _ in range(120)]
        + chain
        + chain[:4]
    )
    texts += [f"{passage} {random_text(rng, rng.randint(0, 20))}" for _ in range(50)]
    texts += [f"only the last word of this template differs {i // 2}" for i in range(9)]
    texts += [random_text(rng, rng.randint(0, 40)) for _ in range(30)]
    texts += ["A  b\tC", "a b\x0bc", "a b", "É", "é", "a\xa0b"]
    texts += ["1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7 8 9"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(chunk_tokens=5000),
        SimilarityConfig(2, 50, 9000),
        SimilarityConfig(percent=100),
    ],
    ids=["default", "split blocks", "loose", "equal sets"],
)
def test_groups_and_neighbor_counts_match_brute_force(spark, similarity):
    docs = make_varied_corpus()
    groups_df = find_near_duplicate_groups(make_df(spark, docs), similarity)
    assert collect_sorted_rows(groups_df) == brute_force_near_duplicates(
        docs, similarity
    )


def test_keeps_lowest_doc_id_per_group(spark, as_if_large):
    docs = make_varied_corpus()
    similarity = SimilarityConfig(chunk_tokens=5000)
    canonical_ids = {row[2] for row in brute_force_near_duplicates(docs, similarity)}
    deduped_df = drop_near_duplicates(make_df(spark, docs), similarity)
    assert collect_sorted_rows(deduped_df) == [
        row for row in docs if row[0] in canonical_ids
    ]


def test_count_tree_finds_all_candidate_pairs_and_prunes_leaves():
    rng = np.random.default_rng(1)
    points = rng.poisson(rng.uniform(0.5, 30, (600, 1)), (600, 8))
    sizes = points.sum(axis=1)
    all_indices = np.arange(600)
    candidate_mask = np.zeros((600, 600), bool)
    num_comparisons = 0
    for queries, members, pair_mask in CountTree(points, sizes, all_indices).search(
        all_indices, 80
    ):
        candidate_mask[np.ix_(queries, members)] = pair_mask
        num_comparisons += pair_mask.size
    overlap_bounds = np.minimum(points[:, None], points).sum(axis=2)
    assert (
        candidate_mask
        == meets_similarity_threshold(overlap_bounds, sizes[:, None] + sizes, 80)
    ).all()
    assert num_comparisons < candidate_mask.size / 2


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, EDGE_CASE_ROWS[-1][1] + " more"),
        (9, EDGE_CASE_ROWS[3][1]),
    ]
    docs_df = corpus.with_conflicting_columns(make_df(spark, rows))
    assert collect_sorted_rows(find_near_duplicate_groups(docs_df)) == [
        (-(2**63), 4, -(2**63), 0),
        *((doc_id, 0, doc_id, 0) for doc_id in (1, 2, 3)),
        (4, 2, 4, 0),
        (4, 3, 4, 0),
        *[(5, 1, 5, 1)] * 2,
        (8, 149_997, 8, 1),
        (9, 5, 9, 1),
        (2**63 - 1, 149_996, 8, 1),
        (None, 0, None, 0),
        (None, 5, 9, 1),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_rows(deduped_df, "doc_id")] == [
        -(2**63),
        1,
        2,
        3,
        4,
        4,
        5,
        8,
        9,
        None,
    ]
    corpus.assert_conflicting_columns_preserved(deduped_df.collect())


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_df(spark, [])).isEmpty()
