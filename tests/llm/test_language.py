import math
from collections import Counter

import pyarrow as pa
import pytest

from ledgerspark.errors import TooManyRowsError
from ledgerspark.llm.language import NGrams, fit_languages, identify_language
from tests.compare import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, make_df

LABELLED_SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    ("en", "the weather is rather nice and they think that it will stay so"),
    ("en", "which of these two rows has the text with one word"),
    ("de", "die zwei kinder teilen sich eine nummer und sind nicht glücklich"),
    ("zh", "漢字 是 文字"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(
        make_df(
            spark, [*TRAINING_ROWS, (None, "sans nom"), ("fr", None)], LABELLED_SCHEMA
        )
    )


def char_ngrams(text):
    padded = f" {text} "
    return [
        padded[pos : pos + n] for n in range(1, 5) for pos in range(len(padded) - n + 1)
    ]


def test_posteriors_match_reference_naive_bayes(spark, model):
    texts = ["in", "d", "we sie", "字", "q"]
    expected = []
    for text in texts:
        joint_scores = {}
        for language in ("de", "en", "zh"):
            samples = [sample for label, sample in TRAINING_ROWS if label == language]
            counts = Counter(
                ngram for sample in samples for ngram in char_ngrams(sample)
            )
            total = counts.total() + 0.1 * 2**18
            joint_scores[language] = len(samples) * math.prod(
                (counts[ngram] + 0.1) / total for ngram in char_ngrams(text)
            )
        best_language = max(joint_scores, key=joint_scores.get)
        expected.append(
            (
                best_language,
                pytest.approx(
                    joint_scores[best_language] / sum(joint_scores.values()), rel=1e-4
                ),
            )
        )
    docs_df = make_df(
        spark, ((doc_id, f"{text.upper()}, 12!") for doc_id, text in enumerate(texts))
    )
    assert [
        row[2:] for row in collect_sorted_rows(identify_language(docs_df, model))
    ] == expected


def test_counts_each_ngram_once_in_long_text():
    text = "abc " * 300_000 + "d"
    chunks = list(NGrams().counts(pa.array(["x", text])))
    assert len(chunks) == 5
    assert (
        sum(counts[row_indices == 1].sum() for row_indices, _, counts in chunks)
        == 4 * (len(text) + 2) - 6
    )


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_languages(
        make_df(spark, [("b", "same"), ("a", "same")], LABELLED_SCHEMA)
    )
    assert tied_model.classify(pa.array(["same"])) == [("a", 0.5)]


def test_raises_when_max_languages_exceeded(spark):
    with pytest.raises(TooManyRowsError):
        fit_languages(make_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), max_languages=2)


def test_handles_edge_case_rows(spark, model):
    docs_df = corpus.with_conflicting_columns(
        make_df(spark, [*EDGE_CASE_ROWS, (8, "漢字"), (9, "12 + 3 ́")])
    )
    rows = identify_language(docs_df, model).drop("text").collect()
    corpus.assert_conflicting_columns_preserved(rows)
    assert (
        " ".join(row.lang_pred for row in rows[:9]) == "und und und en und en de en en"
    )
    assert rows[9].lang_pred in model.languages and rows[-2].lang_pred == "zh"
    assert (rows[-1].lang_pred, rows[-1].score) == ("und", 0.0)
    assert identify_language(docs_df.limit(0), model).isEmpty()
    untrained_model = fit_languages(make_df(spark, [], LABELLED_SCHEMA))
    assert untrained_model.classify(pa.array(["text"])) == [("und", 0.0)]
