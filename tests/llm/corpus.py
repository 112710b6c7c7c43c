"""Small test corpora and reference implementations. All text here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Null and duplicate IDs, a duplicate row, and null, empty, blank, non-Latin and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n"),
    (None, "a text that has no id of its own"),
    (None, None),
    (4, "one id with two different texts"),
    (4, "zwei Texte, die sich eine Nummer teilen"),
    (5, "this row comes twice, unchanged"),
    (5, "this row comes twice, unchanged"),
    (-(2**63), "漢字 🙂 é \x00 ▁ İ ß  "),
    (2**63 - 1, " ".join(f"word{i}" for i in range(150_000))),
]

# Column names that could collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = """document result row first data start short hashes at line lines place key node size
    tokens set digest address slot bucket copies block term uses toxic leaks_ a.b""".split()


def make_df(
    spark: SparkSession, rows: Iterable, schema: str = "doc_id bigint, text string"
):
    """Create a DataFrame from tuples and a DDL schema string."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: Iterable) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate text from random words that are unlikely to repeat across calls."""
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "xyz"
) -> str:
    """Apply ``num_edits`` random single-character insertions, deletions or substitutions."""
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        text = (
            text[:pos] + rng.choice(alphabet) * num_inserted + text[pos + num_deleted :]
        )
    return text


def edit_distance(pattern: str, text: str, anywhere: bool = False) -> int:
    """Compute the Levenshtein distance with the standard dynamic programming algorithm.

    If ``anywhere`` is true, return the distance to the closest substring of ``text``.
    """
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
