"""Streaming jobs that maintain features, scores and activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgerscore.analysis.activity import hourly_totals
from ledgerscore.analysis.behaviour import (
    SESSION_GAP,
    merge_sessions,
    single_row_sessions,
)
from ledgerscore.functions.times import day_number
from ledgerscore.ledger.cleaning import clean
from ledgerscore.scoring.features import aggregate_wallet_totals
from ledgerscore.scoring.store import FeatureStore, ScoreStore
from ledgerscore.sources.scratch import materialize
from ledgerscore.sources.tables import KeyedTable
from ledgerscore.streaming.job import StreamJob, get_days_in_window

_LONG_SESSION_PARTITION = -1


class StreamingFeatures(StreamJob):
    """Maintains wallet totals in streaming state and upserts changed wallets into `wallets`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.wallets = FeatureStore(spark, f"{self.folder}/features")
        self.own_tables += [self.wallets.table]

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return aggregate_wallet_totals(clean(source_df))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.wallets.table.has_version(batch_id):
            self.wallets.upsert(batch_df)


class StreamingScores(StreamingFeatures):
    """Extends `StreamingFeatures` to publish a full snapshot of `scores` after every batch."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.scores = ScoreStore(spark, f"{self.folder}/scores")
        self.own_tables += [self.scores.table]

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().write_batch(batch_df, batch_id)
        self.scores.follow(self.wallets)


class StreamingHourlyActivity(StreamJob):
    """Upserts running hourly activity totals into `hours`, including corrections for late rows."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = KeyedTable(spark, f"{self.folder}/hours", ["hour_start", "type"])
        self.own_tables += [self.hours]

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return hourly_totals(clean(source_df))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.hours.has_version(batch_id):
            self.hours.upsert(batch_df)


class StreamingSessions(StreamJob):
    """Sessionizes each wallet's activity into `sessions`.

    Spark's session windows either drop late rows or emit every session in every batch. This job
    instead merges each batch with only the stored sessions it can affect, and replaces those. Sessions
    are partitioned by start `day`, so a late row reads only a few partitions. The rare sessions that
    extend beyond the next day go to a dedicated partition, which is always read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = ["day", "user", "session_start"]
        self.sessions = KeyedTable(
            spark, f"{self.folder}/sessions", keys, partition_by=["day"]
        )
        self.own_tables += [self.sessions]

    def prepare(self, source_df: DataFrame) -> DataFrame:
        return single_row_sessions(clean(source_df))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.sessions.has_version(batch_id):
            return
        affected_df = (
            self._stored_within_reach(batch_df) if batch_id else batch_df.limit(0)
        )
        merged_df = merge_sessions(
            batch_df.unionByName(affected_df, allowMissingColumns=True)
        )
        start_day = day_number(col("session_start"))
        end_day = day_number(col("session_end"))
        partition_day = when(end_day - start_day <= 1, start_day).otherwise(
            _LONG_SESSION_PARTITION
        )
        self.sessions.upsert(
            merged_df.withColumn("day", partition_day), remove=affected_df
        )

    def _stored_within_reach(self, batch_df: DataFrame) -> DataFrame:
        time_ranges_df = batch_df.groupBy(col("user").alias("wallet")).agg(
            (F.min("session_start") - SESSION_GAP).alias("since"),
            (F.max("session_end") + SESSION_GAP).alias("until"),
        )
        overlap_condition = (
            (col("user") == col("wallet"))
            & (col("session_end") >= col("since"))
            & (col("session_start") <= col("until"))
        )
        days = [
            _LONG_SESSION_PARTITION,
            *get_days_in_window(batch_df, "session_start", before=2, after=1),
        ]
        candidates_df = self.sessions.read().filter(col("day").isin(days))
        return materialize(
            candidates_df.join(
                materialize(time_ranges_df), overlap_condition, "left_semi"
            )
        )
