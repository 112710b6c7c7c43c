"""Licence detection based on the Dice coefficient of word bigrams, using only Spark SQL functions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_union,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    replace,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ledgerspark.llm.documents import let, with_struct_fields
from ledgerspark.llm.license_templates import default_templates

# Templates are embedded in the query plan. This limit is several times the full SPDX list's size.
MAX_TEMPLATE_CHARS = 20_000_000

_TEMPLATES_TYPE = "array<struct<license string, bigrams array<bigint>>>"
_RUNS_TYPE = "array<struct<first int, bigrams array<bigint>>>"
_MATCHES_TYPE = "array<struct<negated double, license string, clauses int, first int>>"
_FILTER_SLOTS_PER_BIGRAM = 32
_CLAUSE_END = r"[\p{P}|][\s\p{Z}]|\n"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Add the ``licenses`` detected in each text, and the best match as ``license`` and ``dice``.

    Text is split into clauses at newlines and at punctuation followed by whitespace. Every run of
    consecutive clauses is a candidate passage, which covers all sentences, lines, paragraphs and
    sequences of them. Matching ignores case and punctuation and treats "licence" as "license". A
    passage matches its most similar template if their Dice coefficient is at least ``threshold``.
    Non-overlapping matches are selected greedily by score, so that part of a licence is not
    mistaken for a related one. ``licenses`` lists each licence once, ordered by descending
    coefficient and then by identifier.

    A text that has no match, is null or has fewer than two words gets an empty list and null
    ``license`` and ``dice``. Rows are scanned independently, with no shuffle.

    Args:
        templates: (identifier, text) pairs. Defaults to templates for common open licences.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    raw_templates = default_templates() if templates is None else templates
    compiled_templates, bloom_filter = _compile_templates(
        docs.sparkSession, raw_templates
    )
    text = coalesce("text", lit(""))

    # The full text's bigram overlap with a template is an upper bound for any passage's overlap.
    def find_candidate_templates(text_bigrams: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            def can_meet_threshold(overlap: Column) -> Column:
                return (
                    _dice_coefficient(overlap, overlap, F.size(template.bigrams))
                    >= threshold
                )

            overlap = F.size(array_intersect(text_bigrams, template.bigrams))
            return can_meet_threshold(F.size(text_bigrams)) & let(
                overlap, can_meet_threshold
            )

        return F.filter(compiled_templates, is_candidate)

    def match_templates(candidates: Column) -> Column:
        matches = let(
            _tokenize_clauses(text),
            lambda clauses: _matches(clauses, candidates, threshold),
        )
        return when(F.size(candidates) > 0, _select_non_overlapping(matches)).otherwise(
            _empty_array(_MATCHES_TYPE)
        )

    filtered_bigrams = F.filter(
        _hash_bigrams(_tokenize(text)),
        lambda bigram: bloom_filter[pmod(bigram, F.size(bloom_filter)).cast("int")],
    )
    license_matches = let(
        let(filtered_bigrams, find_candidate_templates), match_templates
    )
    return with_struct_fields(
        docs, let(let(license_matches, _best_match_per_license), _summarize_matches)
    )


def _matches(clauses: Column, templates: Column, threshold: float) -> Column:
    """Return the runs of clauses that meet the threshold, each with its best-matching template.

    A run is extended until it has too many bigrams to match any template. Among runs with the same
    end and bigrams only the shortest is kept, so template size bounds the number of active runs.
    """
    max_size = array_max(
        transform(templates, lambda template: F.size(template.bigrams))
    )

    def process_clause(state: Column, index: Column) -> Column:
        def extend_runs(new_bigrams: Column) -> Column:
            return transform(
                state.runs,
                lambda run: run.withField(
                    "bigrams", array_union(run.bigrams, new_bigrams)
                ),
            )

        def prune_runs(runs: Column) -> Column:
            def should_keep(run: Column, run_index: Column) -> Column:
                size = F.size(run.bigrams)
                is_duplicate = size.eqNullSafe(F.size(get(runs, run_index + 1).bigrams))
                return ~is_duplicate & (
                    _dice_coefficient(max_size, size, max_size) >= threshold
                )

            return F.filter(runs, should_keep)

        def find_best_match(run: Column) -> Column:
            def score_template(template: Column) -> Column:
                sizes = F.size(run.bigrams), F.size(template.bigrams)
                overlap = F.size(array_intersect(run.bigrams, template.bigrams))
                match = struct(
                    (-_dice_coefficient(overlap, *sizes)).alias("negated"),
                    template.license.alias("license"),
                    (index + 1 - run.first).alias("clauses"),
                    run.first.alias("first"),
                )
                return when(
                    _dice_coefficient(least(*sizes), *sizes) >= threshold, match
                )

            return array_min(transform(templates, score_template))

        def score_runs(runs: Column) -> Column:
            new_matches = F.filter(
                transform(runs, find_best_match), lambda m: m.negated <= -threshold
            )
            return struct(
                runs.alias("runs"), concat(state.found, new_matches).alias("found")
            )

        extension_bigrams = _hash_bigrams(
            concat(F.slice(get(clauses, index - 1), -1, 1), clauses[index])
        )
        new_run = struct(
            index.alias("first"), _hash_bigrams(clauses[index]).alias("bigrams")
        )
        return let(
            let(
                concat(let(extension_bigrams, extend_runs), array(new_run)), prune_runs
            ),
            score_runs,
        )

    initial_state = struct(
        _empty_array(_RUNS_TYPE).alias("runs"),
        _empty_array(_MATCHES_TYPE).alias("found"),
    )
    return aggregate(
        transform(clauses, lambda _, i: i), initial_state, process_clause
    ).found


def _select_non_overlapping(matches: Column) -> Column:
    """Greedily select non-overlapping matches in descending score order."""

    def add_if_disjoint(selected: Column, match: Column) -> Column:
        def overlaps(other: Column) -> Column:
            end = least(match.first + match.clauses, other.first + other.clauses)
            return greatest(match.first, other.first) < end

        return when(exists(selected, overlaps), selected).otherwise(
            concat(selected, array(match))
        )

    return aggregate(sort_array(matches), _empty_array(_MATCHES_TYPE), add_if_disjoint)


def _dice_coefficient(overlap: Column, left_size: Column, right_size: Column) -> Column:
    return try_divide(2 * overlap, left_size + right_size)


def _compile_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> tuple[Column, Column]:
    """Return literal columns for the templates' bigrams and a single-hash Bloom filter of them."""
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates have more than {MAX_TEMPLATE_CHARS:,} characters"
        )
    hashed_templates = transform(
        _typed_literal(list(templates), "array<array<string>>"),
        lambda pair: struct(
            pair[0].alias("license"), _hash_bigrams(_tokenize(pair[1])).alias("bigrams")
        ),
    )
    rows = json.loads(spark.range(1).select(to_json(hashed_templates)).first()[0])
    hashes = {bigram for row in rows for bigram in row["bigrams"]}
    bloom_filter = [0] * (_FILTER_SLOTS_PER_BIGRAM * len(hashes) + 1)
    for bigram in hashes:
        bloom_filter[bigram % len(bloom_filter)] = 1
    return _typed_literal(rows, _TEMPLATES_TYPE), _typed_literal(
        bloom_filter, "array<int>"
    ).cast("array<boolean>")


def _typed_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _empty_array(data_type: str) -> Column:
    return array().cast(data_type)


def _tokenize(text: Column) -> Column:
    """Split text into lowercase words."""
    normalized = replace(lower(text), lit("licence"), lit("license"))
    return array_remove(split(normalized, r"[^\p{L}\p{N}]+"), "")


def _tokenize_clauses(text: Column) -> Column:
    """Split text into tokenized clauses, dropping those with no words."""
    return F.filter(
        transform(split(text, _CLAUSE_END), _tokenize), lambda words: F.size(words) > 0
    )


def _hash_bigrams(tokens: Column) -> Column:
    """Return the distinct word bigrams as 64-bit hashes."""

    def hash_word_pairs(words: Column) -> Column:
        first_words = F.slice(words, 1, greatest(F.size(words) - 1, lit(0)))
        hashes = transform(first_words, lambda word, i: xxhash64(word, words[i + 1]))
        return array_distinct(hashes)

    return let(tokens, hash_word_pairs)


def _best_match_per_license(matches: Column) -> Column:
    best_matches = F.filter(
        matches, lambda m, i: array_position(matches.license, m.license) == i + 1
    )
    return transform(
        best_matches,
        lambda m: struct(m.license.alias("license"), (-m.negated).alias("dice")),
    )


def _summarize_matches(found: Column) -> Column:
    best = get(found, 0)
    return struct(
        best.license.alias("license"), best.dice.alias("dice"), found.alias("licenses")
    )
