"""Base class for streaming jobs: startup, checkpoint recovery and backfills from stored data."""

from __future__ import annotations

import math
import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgerspark.sources.files import Folder
from ledgerspark.sources.tables import Table
from ledgerspark.sources.warehouse import Warehouse

BATCH_BYTES = 32 << 30


class StreamJob(ABC):
    """A streaming job that keeps warehouse tables up to date.

    Jobs use no watermark, because late-arriving financial records must never be dropped. Results
    are therefore independent of micro-batch boundaries and ordering.

    Attributes:
        table: The output table. It is safe to read or ``expose`` while the job runs.
    """

    def __init__(self, warehouse: Warehouse, name: str, table: Table) -> None:
        self.spark = warehouse.spark
        self.table = table
        self.folder = warehouse.path("streams", name)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming plan whose new or updated rows are passed to ``commit``."""
        return stream_df

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Implementations must be idempotent."""

    def read(self) -> DataFrame:
        """Read the latest version of the output table."""
        return self.table.read()

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build a writer that resumes from the job's checkpoint. The caller sets the trigger."""
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.commit)
        )

    def catch_up(
        self, input_dir: str, schema: StructType, batch_bytes: int = BATCH_BYTES
    ) -> None:
        """Process all new Parquet files under ``input_dir``, then stop.

        Each micro-batch reads at most ``batch_bytes``, or a single file that exceeds that limit.
        """
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        stream_df = reader.parquet(input_dir, recursiveFileLookup=True)
        self.writer(stream_df).trigger(availableNow=True).start().awaitTermination()

    def replay(
        self, path: str, min_batches: int = 3, batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Replay a Parquet table through the job in micro-batches and return the output table.

        A stream cannot split a file across batches, so the rows are first copied into small enough
        files in an inbox directory. An interrupted replay resumes from its checkpoint when rerun.
        """
        df = self.spark.read.parquet(path)
        job_dir = Folder(self.spark, self.folder)
        inbox_path = f"{self.folder}/inbox"
        if not job_dir.exists("inbox"):
            staging_dir = f"draft-{uuid.uuid4().hex}"
            writer = df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / min_batches)
            )
            writer.parquet(f"{self.folder}/{staging_dir}")
            job_dir.move(staging_dir, "inbox")
        max_bytes_for_min_batches = (job_dir.size("inbox") - 1) // max(
            min_batches - 1, 1
        )
        self.catch_up(
            inbox_path, df.schema, min(batch_bytes, max_bytes_for_min_batches)
        )
        return self.read()
