"""Readers for a data directory with one ``<name>.parquet`` file or directory per input table."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators.cleaning import entries
from ledgerspark.operators.frames import union_tagged
from ledgerspark.runtime import map_concurrently
from ledgerspark.statements import STATEMENTS, Statement


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the data directory."""
    return spark.read.parquet(input_path(data_dir, name))


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of paginated API responses."""
    return read_input(spark, data_dir, "api_pages")


def read_bronze(spark: SparkSession, data_dir: str, statement: Statement) -> DataFrame:
    """Read a statement's Bronze table."""
    return read_input(spark, data_dir, f"bronze_{statement.name}")


def read_extracts(
    spark: SparkSession, data_dir: str, statement: Statement, count: int = 2
) -> list[DataFrame]:
    """Read a statement's Bronze table and subsequent full extracts, ``count`` tables in total."""
    names = [
        f"bronze_{statement.name}{suffix}" for suffix in ("", "_next", "_third")[:count]
    ]
    return map_concurrently(
        spark, lambda name: read_input(spark, data_dir, name), names
    )


def read_entries(
    spark: SparkSession, data_dir: str, statement: Statement, *, ranged: bool = False
) -> DataFrame:
    """Read a statement, keeping the first valid row per date, fiscal year, category and line."""
    return entries(read_bronze(spark, data_dir, statement), statement, ranged=ranged)


def read_bronze_tables(
    spark: SparkSession, data_dir: str, statements: Iterable[Statement] = STATEMENTS
) -> dict[Statement, DataFrame]:
    """Read multiple Bronze tables concurrently and return them keyed by statement."""
    statements = list(statements)
    tables = map_concurrently(
        spark, lambda statement: read_bronze(spark, data_dir, statement), statements
    )
    return dict(zip(statements, tables))


def transform_and_union_statements(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, Statement], DataFrame],
    statements: Iterable[Statement] = STATEMENTS,
) -> DataFrame:
    """Transform each statement's Bronze table and union the results, tagged with ``table_name``."""

    def read_and_transform(statement: Statement) -> tuple[str, DataFrame]:
        return statement.name, transform(
            read_bronze(spark, data_dir, statement), statement
        )

    return union_tagged(
        "table_name", dict(map_concurrently(spark, read_and_transform, statements))
    )
