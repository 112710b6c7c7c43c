import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgerspark.llm.fingerprints import (
    anchors,
    compute_fingerprints,
    jaccard_similarity,
    find_matching_spans,
)
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    get_executed_plan,
    random_text,
    with_conflicting_columns,
)


@pytest.mark.parametrize(("k", "s"), [(20, 4), (7, 5)])
def test_anchors_are_kmers_with_min_smer_hash_at_either_end(spark, k, s):
    rng = random.Random(k)
    texts = [
        random_text(rng, 500),
        "ab" * 600,
        "é漢" * 30,
        "x" * (1023 + k),
        "y" * (1024 + k),
    ]
    encoded_texts = [text.encode() for text in texts]
    smers = {
        (encoded[pos : pos + s],)
        for encoded in encoded_texts
        for pos in range(len(encoded) - s + 1)
    }
    hash_rows = (
        make_df(spark, smers, "part binary").select("part", F.hash("part")).collect()
    )
    hash_by_smer = {bytes(smer): value for smer, value in hash_rows}
    expected = []
    for doc_id, encoded in enumerate(encoded_texts):
        for pos in range(len(encoded) - k + 1):
            window = [
                hash_by_smer[encoded[pos + offset : pos + offset + s]]
                for offset in range(k - s + 1)
            ]
            if min(window) in (window[0], window[-1]):
                expected.append((doc_id, pos))

    anchor_rows = collect_sorted_rows(
        anchors(make_df(spark, enumerate(texts)), k=k, s=s)
    )
    assert [row[:2] for row in anchor_rows] == expected
    kmers = {
        (encoded_texts[doc_id][pos : pos + k], anchor)
        for doc_id, pos, anchor in anchor_rows
    }
    assert len(kmers) == len(dict(kmers)) == len({anchor for _, anchor in kmers})


def test_anchors_are_context_independent(spark):
    rng = random.Random(1)
    passage = random_text(rng, 300)
    docs_df = make_df(
        spark,
        [(0, passage), (1, random_text(rng, 170) + passage + random_text(rng, 9))],
    )
    standalone_anchors, embedded_anchors = (
        set(row[1]) for row in collect_sorted_rows(compute_fingerprints(docs_df))
    )
    assert standalone_anchors < embedded_anchors


def test_matching_spans_locate_moved_passage(spark):
    rng = random.Random(2)
    passage = random_text(rng, 80)
    num_bytes = len(passage.encode())
    rows = [
        (1, "A" * 100 + passage, "B" * 30 + passage + "C" * 9),
        (2, passage, None),
        (3, "", ""),
    ]
    pairs_df = make_df(spark, rows, "position int, text string, other_text string")
    [(pair_id, shift, count, start, end)] = collect_sorted_rows(
        find_matching_spans(pairs_df, "position")
    )
    assert (pair_id, shift) == (1, -70) and count > 20
    assert 100 <= start < 116 and 84 + num_bytes < end <= 100 + num_bytes


def test_jaccard_similarity(spark):
    assert (
        spark.range(1)
        .select(jaccard_similarity(lit([1, 2, 3]), lit([2, 3, 4, 5])))
        .first()[0]
        == 0.4
    )


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))
    fingerprints = dict(compute_fingerprints(docs_df).collect())
    assert fingerprints.keys() == {doc_id for doc_id, _ in EDGE_CASE_ROWS}
    assert (
        fingerprints[1] == fingerprints[2] != fingerprints[3]
        and len(fingerprints[5]) == 1
    )
    assert len(fingerprints[2**63 - 1]) > 100_000
    assert compute_fingerprints(docs_df.limit(0)).isEmpty()
    assert not any(
        keyword in get_executed_plan(anchors(docs_df))
        for keyword in ("Python", "Exchange")
    )
