"""All insults and threats in this file are synthetic test data."""

import itertools
import random

import pytest

from ledgerspark.llm.toxicity import (
    ClauseScorer,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from ledgerspark.llm.toxicity_training import fit_toxicity
from ledgerspark.llm.transducers import Transducer
from tests.compare import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, get_executed_plan, random_text

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def scorer():
    return ClauseScorer(ToxicityModel())


@pytest.mark.parametrize(
    ("clause", "weight"),
    [
        ("what an idiot", 0.9),
        ("you are an idiot", 1.8),
        ("you stupid idiot", 3.0),
        ("you are not an idiot", 0.18),
        ("no, you idiot", 1.8),
        ("the witness said that you are an idiot", 0.27),
        ('the word "idiot" is rude', 0.135),
        ("i will hurt you", 1.8),
        ("i will never hurt you", 0.18),
        ("the note said i will hurt you", 0.27),
        ("i will kill the process", 0),
        ("these shoes hurt you", 0),
        ("an idiotic scumble", 0),
    ],
)
def test_clause_weight_depends_on_pattern(scorer, clause, weight):
    assert scorer.clause_weight(clause) == pytest.approx(weight)
    assert (scorer.score(clause)[0] >= 0.5) == (weight > 0.5)


def test_skipping_clauses_without_triggers_preserves_total_weight(scorer):
    rng = random.Random(1)
    words = 'you not said will kill idiot idiots skill tree , " but scum 2fool'.split()
    for _ in range(200):
        clauses = [" ".join(rng.choices(words, k=rng.randint(0, 6))) for _ in range(4)]
        weight = sum(map(scorer.clause_weight, clauses))
        assert scorer.score(".".join(clauses).upper())[2] == pytest.approx(weight)


def test_transducer_composition_matches_sequential_application():
    rng = random.Random(2)

    def make_random_transducer():
        arcs = {
            pair: [(rng.randrange(3), rng.choice("ab"), rng.random()) for _ in range(2)]
            for pair in itertools.product(range(3), "ab")
        }
        return Transducer.from_rule(
            "ab", 0, lambda *pair: arcs[pair], lambda state: state / 2
        )

    def iter_paths(transducer, text, state=0):
        if not text:
            yield "", transducer.final[state]
            return
        for next_state, output, weight in transducer.arcs[state][text[0]]:
            yield from (
                (output + suffix, weight * w)
                for suffix, w in iter_paths(transducer, text[1:], next_state)
            )

    first = make_random_transducer()
    second = make_random_transducer()
    for text in itertools.product("ab", repeat=4):
        total = sum(
            w * v
            for intermediate, w in iter_paths(first, text)
            for _, v in iter_paths(second, intermediate)
        )
        assert first.then(second).weight(
            [(symbol, 1)] for symbol in text
        ) == pytest.approx(total)


def test_training_learns_stems_and_ignores_duplicated_text(spark):
    rng = random.Random(3)
    duplicated_text = random_text(rng, 20)
    toxic = [
        f"{random_text(rng, 9)} grumbo{random_text(rng, 9)} grumbo{random_text(rng, 9)}"
        for _ in range(20)
    ]
    toxic += [f"{duplicated_text} grumboka grumbolu {i}" for i in range(15)]
    texts = toxic + [random_text(rng, 30) for _ in range(100)]
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    labels += [(None, 1), (50, None), (0, 0)]
    docs = corpus.with_conflicting_columns(
        make_df(spark, [*enumerate(texts), (60, None)])
    )
    model = fit_toxicity(docs, make_df(spark, labels, LABEL_SCHEMA))
    eval_docs = make_df(
        spark,
        enumerate(["a grumbonesque grumbozz", duplicated_text, "you idiot", "hello"]),
    )
    assert collect_sorted_rows(drop_toxic(eval_docs, model), "doc_id") == [(1,), (3,)]


def learned_terms(spark, toxic, non_toxic):
    texts = [*toxic, *non_toxic]
    labels = [(doc_id, int(doc_id < len(toxic))) for doc_id in range(len(texts))]
    model = fit_toxicity(
        make_df(spark, enumerate(texts)), make_df(spark, labels, LABEL_SCHEMA)
    )
    return set(model.insults) - set(ToxicityModel().insults)


@pytest.mark.parametrize("changed_words", [0, 25])
def test_training_learns_insults_despite_many_long_duplicates(spark, changed_words):
    rng = random.Random(4)
    base_words = random_text(rng, 2_500).split()
    duplicates = []
    for _ in range(300):
        replacements = {
            i: random_text(rng, 1)
            for i in rng.sample(range(len(base_words)), changed_words)
        }
        duplicates.append(
            " ".join(replacements.get(i, word) for i, word in enumerate(base_words))
            + " idiot"
        )
    insults = ["grumbo", "snarvel", "plonkus"]
    toxic = [
        f"{random_text(rng, 9)} {insult} {random_text(rng, 9)}"
        for insult in insults * 12
    ]
    non_toxic = [random_text(rng, 30) for _ in range(200)]
    assert learned_terms(spark, duplicates + toxic, non_toxic) == set(insults)


def test_training_fits_all_supported_terms_in_large_vocabulary(spark):
    rng = random.Random(5)
    insults = [
        "ñ" + "".join(letters)
        for letters in itertools.product("abcdefghijklm", repeat=3)
    ]
    endings = ["today", "again", "here"]
    toxic = [f"such {insult} {ending}" for insult in insults for ending in endings]
    non_toxic = [f"such {random_text(rng, 2)} {ending}" for ending in endings * 2_500]
    assert len(insults) > 2_000 and learned_terms(spark, toxic, non_toxic) == set(
        insults
    )


def test_training_learns_insults_from_texts_with_long_shared_footer(spark):
    rng = random.Random(6)
    footer = random_text(rng, 100)
    toxic = [f"{random_text(rng, 4)} grumbo, says {footer}" for _ in range(20)]
    assert learned_terms(spark, toxic, [random_text(rng, 30) for _ in range(100)]) == {
        "grumbo"
    }


@pytest.mark.parametrize("labels", [[], [(2, 1), (3, 1)]])
def test_training_returns_default_model_without_both_classes(spark, labels):
    assert (
        fit_toxicity(
            make_df(spark, EDGE_CASE_ROWS[:3]), make_df(spark, labels, LABEL_SCHEMA)
        )
        == ToxicityModel()
    )


def test_training_handles_examples_without_words(spark):
    model = fit_toxicity(
        make_df(spark, EDGE_CASE_ROWS[:3]),
        make_df(spark, [(1, 0), (2, 1)], LABEL_SCHEMA),
    )
    assert model.insults == ToxicityModel().insults


def test_scoring_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (9, EDGE_CASE_ROWS[-1][1] + " you stupid idiot")]
    docs = corpus.with_conflicting_columns(make_df(spark, rows)).selectExpr(
        "*", "'x' AS score"
    )
    scored_df = score_toxicity(docs, ToxicityModel())
    scored_rows = scored_df.drop("text").collect()
    corpus.assert_conflicting_columns_preserved(scored_rows)
    assert [row.doc_id for row in scored_rows if row.score >= 0.5] == [9]
    assert len(scored_rows) == len(rows) and all(
        0 < row.score < 1 for row in scored_rows
    )
    assert get_executed_plan(scored_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(scored_df)
    assert drop_toxic(docs.limit(0), ToxicityModel()).isEmpty()
