"""Predict a line item's account from its description.

The model is naive Bayes over words. It is stored as a table of (word, account) weights and applied
with a join, so neither the vocabulary nor the list of accounts has to fit in one process.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from ledgerspark.operators.frames import aggregate_by
from ledgerspark.operators.joins import lookup_join
from ledgerspark.runtime import materialize_with_metrics
from ledgerspark.statements import ARRIVAL_SEQ_COLUMN

_WORDS_EXPR = (
    r"array_distinct(regexp_extract_all(lower(line), r'[\p{L}\p{M}\p{N}]+', 0))"
)

# Added to every item so that the most frequent account is always a candidate. It outscores any
# other account with no matching words, so those accounts do not need to be scored.
_WILDCARD_WORD = "''"

# Sum scores as decimals so the result does not depend on row order.
_SCORE_TYPE = "decimal(28,15)"


def line_items(dated_df: DataFrame) -> DataFrame:
    """Return each ``line`` with its first ``account`` in arrival order and its ``first_date``."""
    return aggregate_by(
        dated_df.filter("line IS NOT NULL"),
        ["line"],
        account=f"min_by(category, {ARRIVAL_SEQ_COLUMN})",
        first_date="min(date)",
    )


def train_model(items: DataFrame) -> DataFrame:
    """Compute a ``weight`` per (``word``, ``account``) pair, plus the account's ``log_prior``.

    Counts use Witten-Bell smoothing: the more accounts a word appears in, the less weight it
    carries for each of them.
    """
    account_sizes, metrics = materialize_with_metrics(
        aggregate_by(items, ["account"], size="count(*)"), "accounts", items="sum(size)"
    )
    prior = f"(size / {metrics['items'] or 1})"
    words = items.selectExpr("account", f"explode({_WORDS_EXPR}) AS word")
    word_counts = aggregate_by(words, ["word", "account"], items="count(*)").selectExpr(
        "*", "count(*) OVER (PARTITION BY word) AS accounts"
    )
    top_account = account_sizes.orderBy(desc("size"), "account").limit(1)
    fallback = top_account.selectExpr(
        "*", f"{_WILDCARD_WORD} AS word", "0L AS items", "1L AS accounts"
    )
    return (
        lookup_join(word_counts, account_sizes, ["account"], ["word"])
        .unionByName(fallback, allowMissingColumns=True)
        .selectExpr(
            "word",
            "account",
            f"CAST(log1p(items / (accounts * {prior})) AS {_SCORE_TYPE}) AS weight",
            f"ln({prior}) AS log_prior",
        )
    )


def predict_accounts(lines: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each distinct ``line``'s most likely account and its probability from a stored model.

    Probabilities are normalized over the accounts that match at least one word of the line.
    """
    words = lines.selectExpr(
        "line", f"explode(array_append({_WORDS_EXPR}, {_WILDCARD_WORD})) AS word"
    )
    scores = aggregate_by(
        lookup_join(words, model, ["word"], ["line"], "inner"),
        ["line", "account"],
        score="double(sum(weight)) + max(log_prior)",
    )
    odds = f"CAST(exp(score - max(score) OVER (PARTITION BY line)) AS {_SCORE_TYPE}) AS odds"
    return aggregate_by(
        scores.selectExpr("*", odds),
        ["line"],
        predicted_account="min_by(account, struct(-score, account))",
        confidence="1 / double(sum(odds))",
    )


def evaluate_accuracy(predictions: DataFrame, model: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and of the majority-class baseline."""
    top_account = model.filter(f"word = {_WILDCARD_WORD}").select("account").scalar()
    return aggregate_by(
        predictions.withColumn("commonest", top_account),
        [],
        items="count(*)",
        accuracy="avg(int(predicted_account <=> actual_account))",
        commonest_accuracy="avg(int(commonest <=> actual_account))",
    )
