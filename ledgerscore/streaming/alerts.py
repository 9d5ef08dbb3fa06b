"""Streaming jobs that generate alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ledgerscore.analysis.behaviour import liquidations_after_borrowing
from ledgerscore.functions.bands import WEAK_SCORE
from ledgerscore.functions.times import DAY, WEEK, day_number
from ledgerscore.ledger.cleaning import BORROW, LIQUIDATION, clean, dated_rows
from ledgerscore.operators.skew import salted_join
from ledgerscore.scoring.model import score_ledger
from ledgerscore.sources.scratch import materialize
from ledgerscore.sources.tables import KeyedTable, Table
from ledgerscore.streaming.job import (
    StreamJob,
    get_days_in_window,
    deduplicate_batch,
    with_delivery_counts,
)


class LiquidationAlerts(StreamJob):
    """Maintains `alerts` for liquidations that occur within a week after a borrow.

    A borrow can arrive arbitrarily late, so both event types are stored in `events`, partitioned by day.
    Each batch re-evaluates the liquidations it can affect; alerts are never retracted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.events = Table(spark, f"{self.folder}/events", partition_by=["day"])
        self.alerts = KeyedTable(spark, f"{self.folder}/alerts", ["seq"])
        self.own_tables += [self.events, self.alerts]

    def prepare(self, source_df: DataFrame) -> DataFrame:
        events_df = dated_rows(clean(source_df)).filter(
            col("type").isin(BORROW, LIQUIDATION)
        )
        return events_df.select("seq", "user", "timestamp", "type")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.events.has_version(batch_id):
            self.events.append(
                batch_df.withColumn("day", day_number(col("timestamp"))).hint(
                    "rebalance", "day"
                )
            )
        if not self.alerts.has_version(batch_id):
            events_df = (
                batch_df.unionByName(self._context(batch_df, batch_id - 1))
                if batch_id
                else batch_df
            )
            self.alerts.upsert(liquidations_after_borrowing(events_df))

    def _context(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Return the stored liquidations the batch can affect and all stored borrows that could match."""
        event_time = col("timestamp")
        time_ranges_df = batch_df.groupBy("user").agg(
            F.min(event_time).alias("first"), F.max(event_time).alias("last")
        )
        liquidation_days, borrow_days = (
            get_days_in_window(batch_df, "timestamp", days, WEEK // DAY)
            for days in (0, WEEK // DAY)
        )
        history_df = self.events.read(version).filter(col("day").isin(borrow_days))
        history_df = history_df.filter(
            (col("type") == BORROW) | col("day").isin(liquidation_days)
        )
        start_time = when(col("type") == BORROW, col("first") - WEEK).otherwise(
            col("first")
        )
        joined_df = salted_join(
            history_df, materialize(time_ranges_df), ["user"], spread_by="seq"
        )
        return materialize(
            joined_df.filter(event_time.between(start_time, col("last") + WEEK)).select(
                *batch_df.columns
            )
        )


class RiskyBorrowAlerts(StreamJob):
    """Appends a change feed's new borrows to `alerts` when the wallet has a low score or no score.

    `scores` is computed from the export on the first run and is never refreshed.
    """

    def __init__(self, spark: SparkSession, folder: str, export_df: DataFrame):
        super().__init__(spark, folder)
        self.scores = Table(spark, f"{self.folder}/scores")
        self.alerts = Table(spark, f"{self.folder}/alerts")
        self.own_tables += [self.alerts]
        if not self.scores.has_version(0):
            self.scores.replace(
                score_ledger(clean(export_df)).select("user", "credit_score")
            )

    def prepare(self, source_df: DataFrame) -> DataFrame:
        inserts_df = clean(source_df).filter(
            (col("op") == "insert") & col("user").isNotNull()
        )
        borrows_df = inserts_df.filter(col("type") == BORROW)
        columns = ("change_seq", "user", "timestamp", "amountUSD")
        return with_delivery_counts(borrows_df.select(*columns), ["change_seq"])

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.alerts.has_version(batch_id):
            return
        score = col("credit_score")
        reason = when(score.isNull(), "unscored").when(score < WEAK_SCORE, "low_score")
        batch_df = materialize(deduplicate_batch(batch_df, ["change_seq"], "user"))
        scored_df = salted_join(
            batch_df, self.scores.read(), ["user"], "change_seq", "left"
        )
        alerts_df = scored_df.select(*batch_df.columns, score, reason.alias("reason"))
        self.alerts.append(alerts_df.filter(col("reason").isNotNull()))
