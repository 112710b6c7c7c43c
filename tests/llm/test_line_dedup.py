import random

import pytest

from ledgerspark.llm.line_dedup import dedup_lines
from tests.compare import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, edit_distance, make_df, apply_random_edits


def brute_force_line_dedup(docs, max_edits, min_chars):
    def is_duplicate(line, other):
        if (
            min(len(line), len(other)) < min_chars
            or abs(len(line) - len(other)) > max_edits
        ):
            return line == other
        return edit_distance(line, other) <= max_edits

    seen_lines, result = set(), []
    for doc_id, text in sorted(docs):
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            if line.strip() and any(is_duplicate(line, other) for other in seen_lines):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen_lines |= {line} if line.strip() else set()
        result.append((doc_id, "\n".join(retained_lines), removed_indices))
    return result


@pytest.mark.parametrize(("max_edits", "min_chars"), [(0, 10), (1, 10), (1, 1), (2, 1)])
def test_matches_brute_force_dedup(spark, max_edits, min_chars):
    rng = random.Random(max_edits + min_chars)
    lines = ["", " ", "a" * 33, "a" * 32]
    for length in [*range(1, 36), 63, 64, 65, 127, 128, 257] * 2:
        base = "".join(rng.choices("ab🙂é", k=length))
        lines += [
            apply_random_edits(rng, base, rng.randint(0, max_edits + 1), "ab漢")
            for _ in range(3)
        ]
    rng.shuffle(lines)
    docs = [
        (-start, "\n".join(lines[start : start + 6]))
        for start in range(0, len(lines), 6)
    ]
    deduped_df = dedup_lines(make_df(spark, docs), max_edits, min_chars)
    assert collect_sorted_rows(deduped_df) == brute_force_line_dedup(
        docs, max_edits, min_chars
    )


def test_handles_skew_from_repeated_and_templated_lines(spark, as_if_large):
    docs = [
        (n, f"the same in every document\nposted at {n:03d} o'clock")
        for n in range(0, 400, 7)
    ]
    assert collect_sorted_rows(
        dedup_lines(make_df(spark, docs))
    ) == brute_force_line_dedup(docs, 1, 10)


def test_handles_edge_case_rows(spark):
    long_text = EDGE_CASE_ROWS[-1][1]
    rows = [
        *EDGE_CASE_ROWS,
        (8, long_text[:700_000] + long_text[700_001:]),
        (9, EDGE_CASE_ROWS[3][1]),
    ]
    result_rows = dedup_lines(
        corpus.with_conflicting_columns(make_df(spark, rows))
    ).collect()
    corpus.assert_conflicting_columns_preserved(result_rows)
    duplicate_rows = {(2**63 - 1, long_text), EDGE_CASE_ROWS[3]}
    expected = [
        (row[0], "", [0]) if row in duplicate_rows else (*row, []) for row in rows
    ]
    actual = [(row.doc_id, row.text, row.removed_lines) for row in result_rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert dedup_lines(make_df(spark, [])).isEmpty()
