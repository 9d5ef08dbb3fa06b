"""Base class and helpers for streaming jobs: output folder, checkpointing and idempotent batch writes."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    isnull,
    min_by,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from ledgerscore.functions.times import day_number
from ledgerscore.session import unless_set
from ledgerscore.sources.filesystem import Location
from ledgerscore.sources.scratch import materialize, short_lived_scratch
from ledgerscore.sources.tables import Table

# No job uses a watermark, because late rows must never be dropped. State therefore grows with the
# number of keys, so store it on disk in RocksDB unless the session is configured otherwise.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_DELIVERY_COUNT_COLUMN = "_deliveries"


class StreamJob(ABC):
    """A restartable streaming job that stores its checkpoint and tables in one folder.

    Spark may replay a batch after a failure. A job writes batch n as version n of its `own_tables`
    and skips versions that already exist, giving exactly-once semantics. This holds only if the job
    is the sole writer of those tables, so their ownership is tied to the checkpoint.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)
        self.own_tables: list[Table] = []

    def prepare(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformation. For aggregations, each batch contains the updated groups."""
        return source_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of prepared rows."""

    def start(
        self, source_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. '1 minute'), or with `availableNow` if unset."""
        identity_file = Location(self.spark, f"{self.folder}/checkpoint/identity")
        if not identity_file.exists():
            identity_file.create_text(uuid.uuid4().hex)
        for table in self.own_tables:
            table.claim(identity_file.read_text())
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(source_df).writeStream.outputMode("update").trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        # A query copies the session config when it starts, so these settings can be reverted afterwards.
        with unless_set(self.spark, STATE_SETTINGS):
            return writer.foreachBatch(self._on_batch).start()

    def catch_up(self, source_df: DataFrame) -> Self:
        """Process all available input that has not been processed yet, then stop."""
        self.start(source_df).awaitTermination()
        return self

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs its stateful operators exactly once and moves it to the job's
        # session, which, unlike the streaming session, has adaptive query execution enabled.
        with short_lived_scratch(self.spark):
            self.write_batch(materialize(batch_df, self.spark), batch_id)


def with_delivery_counts(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the stream with one row per key in each batch, holding that key's cumulative delivery count.

    The state stores only the keys and their counts. `dropDuplicates` would keep an arbitrary row from
    a key's first batch and shuffle all of its duplicates to a single task.
    """
    counts_df = stream_df.groupBy(*keys).agg(count("*").alias(_DELIVERY_COUNT_COLUMN))
    return stream_df.unionByName(counts_df, allowMissingColumns=True)


def deduplicate_batch(
    batch_df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the row with the lowest `order_col` for each new key in a `with_delivery_counts` batch."""
    payload = struct(
        *(
            name
            for name in batch_df.columns
            if name not in (*keys, _DELIVERY_COUNT_COLUMN)
        )
    )
    is_new = F.max(_DELIVERY_COUNT_COLUMN) == count_if(isnull(_DELIVERY_COUNT_COLUMN))
    first_rows_df = batch_df.groupBy(*keys).agg(
        min_by(payload, order_col).alias("_row"), is_new.alias("_is_new")
    )
    return first_rows_df.filter("_is_new").select(*keys, "_row.*")


def get_days_in_window(
    batch_df: DataFrame, time_col: str, before: int, after: int
) -> list[int]:
    """Return the batch's day numbers, each extended `before` days back and `after` days ahead.

    Collecting to the driver is safe because the result is bounded by the date range, not the row count.
    """
    days = batch_df.agg(collect_set(day_number(col(time_col)))).first()[0]
    return sorted(
        {day + offset for day in days for offset in range(-before, after + 1)}
    )
