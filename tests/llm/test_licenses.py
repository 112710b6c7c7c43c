import random
import re
from itertools import combinations, pairwise

import pytest
import regex

from ledgerspark.llm.license_templates import default_templates
from ledgerspark.llm.licenses import scan_licenses
from tests.compare import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, get_executed_plan, random_text


def bigrams(text):
    return set(
        pairwise(re.findall(r"[^\W_]+", text.lower().replace("licence", "license")))
    )


def match_licenses_without_pruning(text, threshold):
    templates = [(name, bigrams(body)) for name, body in default_templates()]
    best_scores = {}
    clauses = [
        part
        for part in regex.split(r"[\p{P}|]\s|\n", text)
        if re.search(r"[^\W_]", part)
    ]
    candidates, matched_indices = [], set()
    for start, end in combinations(range(len(clauses) + 1), 2):
        span_bigrams = bigrams(" ".join(clauses[start:end]))
        neg_dice, name = min(
            (-2 * len(span_bigrams & t) / (len(span_bigrams) + len(t)), n)
            for n, t in templates
        )
        candidates.append((neg_dice, name, end - start, start))
    for neg_dice, name, length, start in sorted(candidates):
        if -neg_dice >= threshold and matched_indices.isdisjoint(
            range(start, start + length)
        ):
            matched_indices.update(range(start, start + length))
            best_scores[name] = max(best_scores.get(name, 0), -neg_dice)
    return sorted(best_scores.items(), key=lambda pair: (-pair[1], pair[0]))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_does_not_change_results(spark, threshold):
    rng, texts = random.Random(1), []
    for _, template in [
        *rng.sample(default_templates(), 40),
        *default_templates()[-14:],
    ]:
        words = [word for word in template.split(" ") if rng.random() < 0.95]
        texts.append(
            f"{random_text(rng, 5)}\n\n{' '.join(words)} {random_text(rng, rng.randint(0, 3))}"
        )
    scanned_df = scan_licenses(make_df(spark, enumerate(texts)), threshold=threshold)
    expected = [match_licenses_without_pruning(text, threshold) for text in texts]
    assert [list(map(tuple, row.licenses)) for row in scanned_df.collect()] == expected
    assert sum(map(bool, expected)) > 25


def test_distinguishes_similar_licenses(spark):
    notices = {
        "// LICENSED UNDER THE APACHE LICENCE, VERSION 2.0": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "She studied at MIT and holds a license.": None,
    }
    docs_df = make_df(
        spark, enumerate(f"Some text.\r\n{notice}\r\nMore text." for notice in notices)
    )
    assert [row.license for row in scan_licenses(docs_df).collect()] == list(
        notices.values()
    )


def collect_declared_licenses(spark, texts):
    rows = scan_licenses(make_df(spark, enumerate(texts))).collect()
    return [list(map(tuple, row.licenses)) for row in rows]


def test_detects_inline_notices(spark):
    # The copyright holders are fictional.
    notices = {
        "Copyright 2024 Acme. All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Home | (c) 2024 Acme, all rights reserved | Contact": "LicenseRef-All-Rights-Reserved",
        "Copyright (c) 2024 Jane Doe. Released under the MIT License.": "MIT",
        "# Written by Jane Doe. Released under\n# the MIT License. Patches are welcome.": "MIT",
        "so on\n" * 5_000 + "Made by Acme. Released under the MIT License.": "MIT",
    }
    assert collect_declared_licenses(spark, notices) == [
        [(name, 1.0)] for name in notices.values()
    ]


def test_detects_multi_paragraph_license_without_matching_variants(spark):
    templates = dict(default_templates())
    body = random_text(random.Random(2), 2_000)
    bsd_text = re.sub(r"\n(?=\d\.|THIS)", "\n\n", templates["BSD-3-Clause"])
    headers = [bsd_text, templates["GPL-3.0"], f"All rights reserved.\n{bsd_text}"]
    assert collect_declared_licenses(
        spark, [f"{header}\n\n{body}" for header in headers]
    ) == [
        [("BSD-3-Clause", 1.0)],
        [("GPL-3.0", 1.0)],
        [("BSD-3-Clause", 1.0), ("LicenseRef-All-Rights-Reserved", 1.0)],
    ]


def test_custom_templates_and_tie_breaking(spark):
    docs_df = make_df(spark, [(1, "free for all\nfree for all")])
    templates = [("b", "Free for all"), ("a", "free, for all"), ("c", "")]
    assert collect_sorted_rows(
        scan_licenses(docs_df, templates), "licenses.license", "dice"
    ) == [(["a"], 1.0)]
    assert collect_sorted_rows(scan_licenses(docs_df, []), "license") == [(None,)]


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (9, EDGE_CASE_ROWS[-1][1] + "\nReleased under the MIT License"),
    ]
    docs_df = corpus.with_conflicting_columns(make_df(spark, rows)).selectExpr(
        "*", "1 AS license"
    )
    scanned_df = scan_licenses(docs_df.coalesce(4))
    result_rows = scanned_df.drop("text").collect()
    corpus.assert_conflicting_columns_preserved(result_rows)
    assert [row.license for row in result_rows] == [None] * len(EDGE_CASE_ROWS) + [
        "MIT"
    ]
    assert result_rows[0].licenses == [] and scan_licenses(docs_df.limit(0)).isEmpty()
    assert not any(
        keyword in get_executed_plan(scanned_df) for keyword in ("Python", "Exchange")
    )
