import math
import os
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ledgerspark.llm.pieces import PieceLattice
from ledgerspark.llm.queries import PIECE_MODEL, load_default_tokenizer
from tests.compare import collect_sorted_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, make_df

MODEL_FILE = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


@pytest.fixture(scope="module")
def lattice():
    return PieceLattice(MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL_FILE)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text() | st.text(" ▁\n\rab<s>"), min_size=1),
    st.integers(0, 99),
)
@example([None, ""], 0)
@example(["  two  spaces ", "▁", "<0x41> <s>", "a" * 1_200_000, "🙂ﬁ\x00"], 1)
def test_lattice_and_sentencepiece_decode_losslessly(lattice, library, texts, seed):
    ids = lattice.sample(
        pa.array(texts, pa.string()), pa.array([seed] * len(texts)), alpha=0.2
    )
    assert lattice.spell(ids) == texts
    assert [library.decode(piece_ids or [1]) for piece_ids in ids.to_pylist()] == [
        t or "" for t in texts
    ]


@pytest.mark.parametrize("alpha", [0.0, 0.3])
def test_samples_segmentations_in_proportion_to_weight(lattice, library, alpha):
    def iter_segmentations(text):
        if not text:
            yield ()
        for end in range(1, len(text) + 1):
            if piece_id := library.piece_to_id(text[:end]):
                yield from (
                    (piece_id, *rest) for rest in iter_segmentations(text[end:])
                )

    weights = {
        ids: math.exp(alpha * lattice.log_weights[list(ids)].sum())
        for ids in iter_segmentations("▁the▁the")
    }
    num_samples = 40_000
    samples = lattice.sample(
        pa.array(["the the"] * num_samples), pa.array(range(num_samples)), alpha
    )
    observed_counts = Counter(map(tuple, samples.to_pylist()))
    assert observed_counts.keys() <= weights.keys()
    for ids, weight in weights.items():
        expected = num_samples * weight / sum(weights.values())
        assert abs(observed_counts[ids] - expected) < 5 * math.sqrt(expected) + 3


def test_invalid_ids_decode_to_replacement_characters(lattice):
    assert lattice.spell(pa.array([[1, 0, -5, 10**6, None, 258, 2]])) == ["�" * 5]


def test_sampling_is_deterministic_for_key_and_seed(spark, configure):
    tokenizer = load_default_tokenizer(spark)
    docs_df = make_df(
        spark, ((doc_id, "internationalization " * 20) for doc_id in range(30))
    )

    def collect_piece_ids(df, seed=0):
        return collect_sorted_rows(
            tokenizer.with_pieces(df, seed=seed), "doc_id", "piece_ids"
        )

    baseline = collect_piece_ids(docs_df.coalesce(1))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    assert (
        baseline
        == collect_piece_ids(docs_df.repartition(3))
        != collect_piece_ids(docs_df, seed=1)
    )
    assert len({tuple(ids) for _, ids in baseline}) > 25


def test_round_trip_encodes_once_and_matches_column_functions(spark, capsys):
    tokenizer = load_default_tokenizer(spark)
    docs_df = make_df(spark, EDGE_CASE_ROWS)
    encoded_df = tokenizer.with_pieces(docs_df, seed=3)
    encoded_df.explain()
    assert capsys.readouterr().out.count("in_slices(") == 1
    reencoded_col = tokenizer.encode("text", "doc_id", seed=3).alias("again")
    for row in encoded_df.select(
        "*", reencoded_col, tokenizer.decode("piece_ids").alias("spelt")
    ).collect():
        assert (row.again, row.spelt) == (row.piece_ids, row.text)


def test_handles_edge_case_rows(spark):
    tokenizer = load_default_tokenizer(spark)
    docs_df = corpus.with_conflicting_columns(make_df(spark, EDGE_CASE_ROWS))
    rows = tokenizer.with_pieces(docs_df).drop("piece_ids", "text").collect()
    corpus.assert_conflicting_columns_preserved(rows)
    assert [row.lossless for row in rows] == [True] * len(EDGE_CASE_ROWS)
    assert [row.n_pieces for row in rows[:2]] == [None, 0]
    assert tokenizer.with_pieces(docs_df.limit(0)).isEmpty()
