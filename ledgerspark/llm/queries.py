"""Queries that apply the corpus operators to the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerspark.llm.decontamination import find_leaks
from ledgerspark.llm.documents import held_out
from ledgerspark.llm.language import fit_languages, identify_language
from ledgerspark.llm.licenses import scan_licenses
from ledgerspark.llm.line_dedup import dedup_lines
from ledgerspark.llm.near_duplicates import find_near_duplicate_groups
from ledgerspark.llm.page_archive import read_archive_index, archive_pages
from ledgerspark.llm.pieces import PieceTokenizer
from ledgerspark.llm.sharding import write_shards
from ledgerspark.llm.toxicity import THRESHOLD, ToxicityModel, score_toxicity
from ledgerspark.llm.toxicity_training import fit_toxicity
from ledgerspark.runtime import new_scratch_path
from ledgerspark.sources.inputs import read_input

PIECE_MODEL = "piece_bpe_32k.model"


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents ``contaminated`` by the benchmark and list the matching benchmark items."""
    docs, benchmark = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "array_distinct(leaks.item_id) AS item_ids",
        "array_min(leaks.edits) AS fewest_edits",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar model fitted on the training labels."""
    docs = read_input(spark, data_dir, "documents")
    return score_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        "clauses",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages to a new scratch directory and read back the record index."""
    archive_dir = new_scratch_path(spark, "archives")
    archive_pages(read_input(spark, data_dir, "pages"), archive_dir)
    return read_archive_index(spark, archive_dir)


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ``piece_ids`` for each document and report whether they decode to its text."""
    encoded = load_default_tokenizer(spark).with_pieces(
        read_input(spark, data_dir, "documents")
    )
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_input(spark, data_dir, "documents")
    predictions = identify_language(docs, fit_languages(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write document shards to a new scratch directory and return the shard assignments."""
    shards = write_shards(
        read_input(spark, data_dir, "documents"), new_scratch_path(spark, "shards")
    )
    return shards.select("doc_id", "shard", "n_bytes")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document's text."""
    return dedup_lines(read_input(spark, data_dir, "documents")).selectExpr(
        "doc_id", "text", "size(removed_lines) AS n_removed", "removed_lines"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching license and the names of all detected licenses."""
    scanned = scan_licenses(read_input(spark, data_dir, "documents"))
    return scanned.selectExpr(
        "doc_id", "license", "dice", "licenses.license AS licenses"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and an 80% Jaccard threshold."""
    return find_near_duplicate_groups(read_input(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the documents in ``data_dir``, excluding held-out labels."""
    docs, labels = (
        read_input(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs, labels.filter(~held_out()))


def load_default_tokenizer(
    spark: SparkSession, model_dir: str | None = None
) -> PieceTokenizer:
    """Load the ``PIECE_MODEL`` tokenizer from ``model_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return PieceTokenizer(
        spark, os.path.join(model_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )
