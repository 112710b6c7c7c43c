"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a session, the previous stage's output, and the data directory, which also holds
``labels`` and ``benchmark``. All but the last preserve the columns of ``documents``. A document
with null or empty text passes every filter and ends up with null or empty piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from ledgerspark.llm.decontamination import drop_contaminated
from ledgerspark.llm.documents import shuffles_released, unique_column_name
from ledgerspark.llm.line_dedup import dedup_lines, is_blank
from ledgerspark.llm.near_duplicates import drop_near_duplicates
from ledgerspark.llm.queries import load_default_tokenizer, toxicity_model
from ledgerspark.llm.toxicity import drop_toxic
from ledgerspark.runtime import new_scratch_path
from ledgerspark.sources.inputs import read_input
from ledgerspark.sources.tables import Table


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit the toxicity grammar to the labels in ``sf_dir`` and drop the documents it flags."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop lines within one edit of an earlier line, and any documents left blank as a result.

    ``n_chars`` is recomputed for documents whose text changed.
    """
    removed_col = unique_column_name(docs, "removed_lines")
    is_changed = size(removed_col) > 0
    deduped = dedup_lines(docs, into=removed_col).filter(
        ~(is_changed & is_blank(col("text")))
    )
    if "n_chars" in docs.columns:
        char_count = when(is_changed, length("text")).otherwise(col("n_chars"))
        deduped = deduped.withColumn("n_chars", char_count)
    return deduped.drop(removed_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, or a line long enough to identify one."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add sampled ``piece_ids``, their count, and whether decoding them is ``lossless``."""
    return load_default_tokenizer(spark).with_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result as Parquet.

    Args:
        folder: Output directory, with one table per stage. Defaults to a new scratch directory.
            Pass the directory of an interrupted run on the same ``sf_dir`` to resume after its
            last completed stage. Use a new directory if the input files have changed.
    """
    folder = folder or new_scratch_path(spark, "corpus")
    docs = read_input(spark, sf_dir, "documents")
    lineage = {"input": str(sf_dir)}
    for name, stage in STAGES:
        table = Table(spark, f"{folder}/{name}")
        version = table.latest()
        if not version or version.labels != lineage:
            stage_output = stage(spark, docs, sf_dir)
            with shuffles_released(spark):
                version = table.replace(stage_output, lineage)
        docs = table.read(version.number)
        lineage = {"input": version.parts}
    return docs
