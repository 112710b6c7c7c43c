"""CSV exports that round-trip losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# RFC 4180 quoting. Spark's defaults would trim whitespace and escape quotes with a backslash.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap their size. This many rows also fit a spreadsheet.
_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, folder_per: str) -> None:
    """Write ``df`` as CSV to a new directory, partitioned by the ``folder_per`` column."""
    writer = df.hint("rebalance", folder_per).write.partitionBy(folder_per)
    writer.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export, failing on malformed rows instead of parsing them as nulls."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
    )
    # Nulls are written as empty fields and empty strings as "". The reader distinguishes them only
    # if nullValue matches neither, so use a random sentinel that does not occur in the data.
    return reader.option("nullValue", uuid.uuid4().hex).csv(path).select(*schema.names)
