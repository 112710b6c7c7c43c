"""Fit the toxicity model's insult weights and score calibration to labelled documents."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
)

from ledgerspark.llm.documents import let, shuffles_released
from ledgerspark.llm.tasks import SLICE_SIZE, ship_code_to_executors, iter_slices
from ledgerspark.llm.toxicity import (
    TOKEN_PATTERN,
    ToxicityModel,
    build_score_features,
    plain,
    score_toxicity,
    get_lexicon_terms,
)
from ledgerspark.operators.frames import aggregate_by
from ledgerspark.runtime import materialize, materialize_with_metrics

_EM_STEPS = 200
# Probability that a text with no known terms is toxic.
_LEAK_PROBABILITY = 0.002
# A new term must explain more than this many toxic examples, unless it is significant.
_TERM_PENALTY = 1.0
# Significance thresholds for a term: minimum fraction of toxic examples and p-value cutoff.
_EVIDENT_SHARE, _LUCK = 0.9, 1e-9
# Pseudocount for the prior weight of a seed term or significant term.
_PRIOR_COUNT = 5.0
_MIN_WEIGHT = 0.05
_L2_PENALTY = 0.1
# Near-duplicate detection uses a bottom-k sketch of each text's shingle hashes.
_SKETCH_SIZE, _SHINGLE_WORDS = 63, 5


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    initial_model: ToxicityModel | None = None,
    *,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``toxic`` as 0 or 1) for documents in any language.

    Null labels and ids are ignored, and an id with conflicting labels is treated as toxic. If an
    id has several texts, the first in sort order is used. Unless both classes are present,
    ``initial_model`` (the English model by default) is returned unchanged.

    Candidate terms are words and stems that occur in at least two toxic examples and in no more
    non-toxic examples than toxic ones. Content shared by exact or near-duplicates counts once.

    Args:
        max_examples: Maximum number of labelled documents to use, sampled by a hash of their id.
    """
    initial_model = initial_model or ToxicityModel()
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    with shuffles_released(docs.sparkSession):
        examples, metrics = materialize_with_metrics(
            labelled_docs.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")),
            "toxicity-examples",
            toxic_share="coalesce(avg(int(toxic)), 0)",
        )
        if not 0 < metrics["toxic_share"] < 1:
            return initial_model
        clusters, metrics = materialize_with_metrics(
            _group_near_duplicates(examples),
            "toxicity-families",
            toxic_share="sum(int(toxic) / members) / sum(1 / members)",
        )
        clustered_examples = examples.join(broadcast(clusters.drop("toxic")), "doc_id")
        term_counts = _collect_candidate_terms(
            clustered_examples, initial_model.insults
        )
    model = replace(
        initial_model,
        insults=_fit_insult_weights(
            term_counts, initial_model.insults, metrics["toxic_share"]
        ),
    )
    return replace(model, coefficients=_fit_calibration(examples, model))


def _group_near_duplicates(examples: DataFrame) -> DataFrame:
    """Return each example's near-duplicate cluster id (``family``) and cluster size (``members``).

    Each sketched shingle maps to the smallest ``doc_id`` with the same shingle and label. An
    example's cluster id is the median of those ids.
    """

    def build_sketch(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - _SHINGLE_WORDS + 1, lit(1)))
        hashes = transform(
            starts, lambda start: xxhash64(F.slice(words, start, _SHINGLE_WORDS))
        )
        return F.slice(sort_array(array_distinct(hashes)), 1, _SKETCH_SIZE)

    words = split(lower(coalesce("text", lit(""))), r"[^\p{L}\p{M}]+")
    shingles = examples.select(
        "doc_id", "toxic", explode(let(words, build_sketch)).alias("shingle")
    )
    min_doc_id = F.min("doc_id").over(Window.partitionBy("toxic", "shingle"))
    clusters = aggregate_by(
        shingles.withColumn("first", min_doc_id),
        ["doc_id", "toxic"],
        family="sort_array(collect_list(first))[int(count(*) / 2)]",
    )
    return clusters.withColumn(
        "members", F.count("*").over(Window.partitionBy("family"))
    )


def _weight_term_counts(examples: DataFrame) -> DataFrame:
    """Return one row per example and term, with its sample weight in ``share``.

    Within a cluster, the weights of examples that use a term in its most common context sum to 1.
    """
    ship_code_to_executors()
    schema = (
        f"{examples.drop('text').schema.toDDL()}, term string, uses int, context bigint"
    )
    singleton_terms = examples.filter("members = 1").mapInArrow(
        _iter_term_batches, schema
    )
    clustered_terms = (
        examples.filter("members > 1")
        .mapInArrow(_iter_term_batches, schema)
        .repartition("term", "family")
        .withColumn(
            "alike", F.count("*").over(Window.partitionBy("term", "family", "context"))
        )
        .withColumn(
            "share", 1 / F.max("alike").over(Window.partitionBy("term", "family"))
        )
        .drop("alike")
    )
    return (
        singleton_terms.withColumn("share", lit(1.0))
        .unionByName(clustered_terms)
        .drop("family", "members")
    )


def _collect_candidate_terms(
    examples: DataFrame, seed_weights: Mapping[str, float]
) -> pa.Table:
    """Collect per-example counts of the seed terms and of terms supported by toxic examples."""
    term_counts = materialize(_weight_term_counts(examples), "toxicity-terms")
    term_stats = aggregate_by(
        term_counts,
        ["term"],
        toxic="round(sum(share * int(toxic)), 6)",
        total="round(sum(share), 6)",
        footprint="bit_xor(xxhash64(doc_id, uses, left(term, 4)))",
    )
    # If a word and its stems have identical occurrences, the data supports only the longest term.
    longest_terms = aggregate_by(
        term_stats.filter("toxic >= 2 AND 2 * toxic >= total"),
        ["footprint", "toxic", "total"],
        term="max_by(term, struct(NOT endswith(term, '*'), length(term), term))",
    )
    seed_terms = explode(lit(list(seed_weights)).cast("array<string>")).alias("term")
    candidates = longest_terms.select("term").union(
        examples.sparkSession.range(1).select(seed_terms)
    )
    candidate_counts = term_counts.join(
        materialize(candidates, "toxicity-suspects"), "term", "semi"
    )
    return candidate_counts.toArrow().sort_by(
        [("doc_id", "ascending"), ("term", "ascending")]
    )


def _iter_term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one row per example and term, in small batches as the output far exceeds the input."""
    terms_type = pa.list_(
        pa.struct({"term": pa.string(), "uses": pa.int32(), "context": pa.int64()})
    )
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for row_slice in iter_slices(sizes, SLICE_SIZE // 2):
            term_lists = pa.array(
                list(map(_count_terms, batch["text"][row_slice].to_pylist())),
                terms_type,
            )
            exploded = (
                batch[row_slice]
                .drop_columns("text")
                .take(term_lists.value_parent_indices())
            )
            for field, values in zip(
                terms_type.value_type, term_lists.flatten().flatten()
            ):
                exploded = exploded.append_column(field, values)
            yield exploded


def _count_terms(text: str | None) -> list[tuple[str, int, int]]:
    """Return each term with its count and a hash of the word preceding one of its occurrences."""
    words = [
        token for token in TOKEN_PATTERN.findall(plain(text)) if token[0].isalpha()
    ]
    previous_words = {word: previous for previous, word in pairwise(["", *words])}
    term_counts, contexts = Counter(), {}
    for word, count in Counter(words).items():
        context_hash = zlib.crc32(previous_words[word].encode())
        for term in get_lexicon_terms(word):
            term_counts[term] += count
            contexts[term] = context_hash
    return [(term, count, contexts[term]) for term, count in term_counts.items()]


def _fit_insult_weights(
    term_counts: pa.Table, seed_weights: Mapping[str, float], toxic_rate: float
) -> dict[str, float]:
    """Fit a noisy-OR model with EM: each occurrence makes a text toxic with a per-term probability.

    Responsibility for each toxic text is shared among its terms, so a word that only co-occurs
    with insults gets no weight. Only distinct contexts in non-duplicate examples count towards a
    term's significance.
    """
    vocabulary = term_counts["term"].unique().sort()
    terms = vocabulary.to_pylist()
    term_idx = pc.index_in(term_counts["term"], vocabulary).to_numpy().astype(int)
    doc_idx = np.unique(term_counts["doc_id"].to_numpy(), return_inverse=True)[1]
    is_toxic, counts, contexts = (
        term_counts[column].to_numpy() for column in ("toxic", "uses", "context")
    )
    num_contexts = np.bincount(
        np.unique((term_idx << 32 | contexts)[is_toxic]) >> 32, minlength=len(terms)
    )
    sample_weights = term_counts["share"].to_numpy()
    support = np.bincount(term_idx, sample_weights * is_toxic).round(6)
    is_high_precision = support >= _EVIDENT_SHARE * np.bincount(
        term_idx, sample_weights
    ).round(6)
    significance_prior = _EVIDENT_SHARE * (
        is_high_precision & (toxic_rate ** np.minimum(num_contexts, support) < _LUCK)
    )

    prior = np.array(
        [
            seed_weights.get(term, weight)
            for term, weight in zip(terms, significance_prior)
        ]
    )
    pseudocounts = np.where(prior > 0, prior * _PRIOR_COUNT, -_TERM_PENALTY)
    total_counts = np.bincount(term_idx, sample_weights * counts) + np.where(
        prior > 0, _PRIOR_COUNT, 0.0
    )
    weights = np.full(len(terms), 0.5)
    for _ in range(_EM_STEPS):
        non_toxic_prob = np.exp(
            np.bincount(doc_idx, counts * np.log1p(-weights[term_idx]))
        )
        responsibilities = (
            is_toxic
            * counts
            * weights[term_idx]
            / (1 - (1 - _LEAK_PROBABILITY) * non_toxic_prob[doc_idx])
        )
        weights = (
            (np.bincount(term_idx, sample_weights * responsibilities) + pseudocounts)
            / total_counts
        ).clip(1e-3, 0.99)
    fitted_weights = {**seed_weights, **dict(zip(terms, weights.round(4).tolist()))}
    return {
        term: weight for term, weight in fitted_weights.items() if weight >= _MIN_WEIGHT
    }


def _fit_calibration(examples: DataFrame, model: ToxicityModel) -> tuple[float, ...]:
    """Fit logistic regression by damped Newton steps, with an L2 prior at the model's coefficients."""
    scored = score_toxicity(examples, model).selectExpr(
        "weight", "nvl(length(text), 0)", "toxic"
    )
    rows = sorted(scored.collect())
    features = np.array(
        [build_score_features(weight, num_chars) for weight, num_chars, _ in rows]
    )
    labels = np.array([row.toxic for row in rows])
    prior = coefficients = np.array(model.coefficients)
    for _ in range(100):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (probs - labels) + _L2_PENALTY * (coefficients - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + _L2_PENALTY * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1.0, np.abs(step).max())
    return tuple(coefficients.round(6).tolist())
