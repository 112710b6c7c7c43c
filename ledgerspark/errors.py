"""Exceptions for data quality problems, as opposed to cluster failures or bugs."""

from __future__ import annotations

from collections.abc import Sequence


class DataError(RuntimeError):
    """A job rejected its input. Retrying with the same data will not help."""


class IngestError(DataError):
    """Ingestion failed for some endpoints; their existing Bronze tables are unchanged."""


class MissingColumnsError(DataError):
    """A Bronze table is missing a column required for cleaning."""


class GrainMismatchError(DataError):
    """A Silver table's grain does not match the grain requested for the star schema."""


class TooManyRowsError(DataError):
    """A result exceeds the row limit for collecting to the driver."""


class ChecksFailedError(DataError):
    """Data quality checks failed for the tables listed in ``tables``."""

    def __init__(self, check_name: str, tables: Sequence[str]) -> None:
        super().__init__(f"{check_name} failed for {', '.join(tables)}")
        self.tables = tuple(tables)
