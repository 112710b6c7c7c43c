"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.documents import with_struct_fields
from ledgerspark.llm.tasks import (
    SLICE_SIZE,
    make_batch_udf,
    broadcast_model,
    to_normalized_code_points,
    ship_code_to_executors,
    iter_slices,
)
from ledgerspark.runtime import collect_bounded

UNDETERMINED = "und"

# 2^64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class NGrams:
    """Hashes n-grams of 1 to ``longest`` letters and spaces into ``2 ** bits`` feature buckets."""

    longest: int = 4
    bits: int = 18

    def counts(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (sorted rows, buckets, counts) chunks that sum to the sparse count matrix."""
        code_points, offsets = to_normalized_code_points(texts.to_pylist(), "LM")
        index_dtype = np.min_scalar_type(len(texts) << self.bits)
        rows = np.repeat(
            np.arange(len(texts), dtype=index_dtype) << self.bits, np.diff(offsets)
        )
        for start in range(0, len(code_points), SLICE_SIZE):
            chunk_rows = rows[start : start + SLICE_SIZE]
            hashes = np.zeros(len(chunk_rows), np.uint64)
            flat_indices = []
            for shift in range(self.longest):
                ends = slice(start + shift, start + shift + SLICE_SIZE)
                valid = slice(len(code_points[ends]))
                hashes = (
                    hashes[valid] ^ (hashes[valid] >> 32) ^ code_points[ends]
                ) * _HASH_MULTIPLIER
                buckets = (hashes >> (64 - self.bits)).astype(index_dtype)
                flat_indices.append(
                    (chunk_rows[valid] | buckets)[chunk_rows[valid] == rows[ends]]
                )
            unique_indices, counts = np.unique(
                np.concatenate(flat_indices), return_counts=True
            )
            yield unique_indices >> self.bits, (
                unique_indices & ((1 << self.bits) - 1)
            ).astype(np.intp), counts


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and n-gram bucket log probabilities per language."""

    ngrams: NGrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def classify(self, texts: pa.Array) -> list[tuple[str, float]]:
        """Return the most likely language and its posterior probability for each text."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        scores = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        for rows, buckets, counts in self.ngrams.counts(texts):
            row_starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
            for lang_scores, weights in zip(scores, self.log_probabilities):
                lang_scores[rows[row_starts]] += np.add.reduceat(
                    weights[buckets] * counts, row_starts
                )
        posteriors = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        has_letter_mask = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
        return [
            (
                (self.languages[best], round(posterior, 9))
                if has_letter
                else (UNDETERMINED, 0.0)
            )
            for best, posterior, has_letter in zip(
                scores.argmax(axis=0), posteriors, has_letter_mask
            )
        ]


def fit_languages(
    docs: DataFrame,
    ngrams: NGrams = NGrams(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the n-gram counts of rows with non-null ``text`` and ``lang``.

    Each task pre-aggregates its own rows, so only partial counts are shuffled, regardless of
    language skew. The model uses 4 bytes per language and bucket. Input with more than
    ``max_languages`` languages is rejected, which bounds the data collected and later broadcast.
    """
    labelled_docs = docs.select("lang", "text").dropna()
    lang_counts = sorted(
        collect_bounded(
            labelled_docs.groupBy("lang").count(), max_languages, "languages"
        )
    )
    languages = tuple(language for language, _ in lang_counts)
    num_cells = len(languages) << ngrams.bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_cells, np.int64)
        for batch in batches:
            lang_ids = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.intp)
            )
            for chunk in iter_slices(pc.binary_length(batch["text"]).to_numpy()):
                for rows, buckets, counts in ngrams.counts(batch["text"][chunk]):
                    np.add.at(
                        totals, (lang_ids[chunk] << ngrams.bits)[rows] | buckets, counts
                    )
        nonzero_cells = np.flatnonzero(totals)
        yield pa.record_batch({"cell": nonzero_cells, "uses": totals[nonzero_cells]})

    ship_code_to_executors()
    partial_counts = labelled_docs.mapInArrow(count_ngrams, "cell bigint, uses bigint")
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    smoothed_counts = np.full(num_cells, smoothing)
    smoothed_counts[total_counts["cell"].to_numpy()] += total_counts["uses"].to_numpy()
    smoothed_counts = smoothed_counts.reshape(len(languages), 1 << ngrams.bits)
    doc_counts = np.array([count for _, count in lang_counts], float)
    return LanguageModel(
        ngrams,
        languages,
        np.log(doc_counts / doc_counts.sum()),
        np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)).astype(
            np.float32
        ),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, based only on the full text.

    Null text and text without letters get ``und`` with score 0, as does all text if the model is
    empty. Ties go to the language that sorts first. No shuffle is needed.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    classify_udf = make_batch_udf(
        lambda texts: model_broadcast.value.classify(texts),
        "struct<lang_pred string, score double>",
    )
    return with_struct_fields(docs, classify_udf("text"))
