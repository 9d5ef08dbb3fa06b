"""Month-end score snapshots, band migrations and month-over-month drift."""

from collections.abc import Collection, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    log,
    zip_with,
)

from ledgerscore.functions.bands import band_name, equal_bins
from ledgerscore.functions.columns import constant_array
from ledgerscore.functions.times import month_label, month_number
from ledgerscore.ledger.cleaning import dated_rows
from ledgerscore.scoring.features import merge_totals_exprs, aggregate_wallet_totals
from ledgerscore.scoring.model import score_populations
from ledgerscore.sources.scratch import materialize
from ledgerscore.sources.tables import PartitionedTable

# An interrupted backfill has to recompute at most this many months.
MONTHS_PER_WRITE = 12

DRIFT_BIN_WIDTH = 50


class ScoreHistory:
    """Monthly score snapshots of a ledger, which is aggregated once into totals per wallet and month."""

    def __init__(self, ledger: DataFrame):
        self._ledger = ledger
        month = month_number(col("timestamp")).alias("month")
        totals = aggregate_wallet_totals(dated_rows(ledger), by=[month])
        self._monthly = materialize(
            totals.withColumn("month", month_label(col("month")))
        )
        # The number of calendar months bounds both this collect and the per-wallet windows below.
        self.months = sorted(
            row.month for row in self._monthly.select("month").distinct().collect()
        )

    def last_second(self) -> int | None:
        """Return the ledger's latest timestamp, including rows without a wallet."""
        return self._ledger.agg(F.max("timestamp")).first()[0]

    def snapshots(self, months: Sequence[str] | None = None) -> DataFrame:
        """Return the transaction count and score of every wallet seen by each month end (default: all months)."""
        target_months = constant_array(
            self.months if months is None else months, "string"
        )
        wallet_window = Window.partitionBy("user").orderBy("month")
        running_totals = {
            name: total.over(wallet_window)
            for name, total in merge_totals_exprs().items()
        }
        cumulative = self._monthly.withColumns(
            {**running_totals, "next": lead("month").over(wallet_window)}
        )

        def is_in_effective_range(month: Column) -> Column:
            return (month >= col("month")) & coalesce(month < col("next"), lit(True))

        forward_filled = cumulative.withColumn(
            "month", explode(F.filter(target_months, is_in_effective_range))
        )
        return score_populations(materialize(forward_filled.drop("next")), "month")

    def backfill(
        self, table: PartitionedTable, overwrite_months: Collection[str] = ()
    ) -> None:
        """Write the missing month partitions, and rewrite those in `overwrite_months`."""
        completed = table.partitions().keys() - set(overwrite_months)
        pending = [month for month in self.months if month not in completed]
        for months in batched(pending, MONTHS_PER_WRITE):
            table.replace_partitions(self.snapshots(months), months)
        if not table.has_version(0):
            table.replace_partitions(self.snapshots([]), [])


def count_band_migrations(snapshots: DataFrame) -> DataFrame:
    """Count wallets per band transition for each month after the first. New wallets come from 'New'."""
    previous_band = lag("to_band", default="New").over(
        Window.partitionBy("user").orderBy("month")
    )
    first_month = snapshots.agg(F.min("month")).scalar()
    migrations = (
        snapshots.withColumn("to_band", band_name(col("credit_score")))
        .withColumn("from_band", previous_band)
        .groupBy("month", "from_band", "to_band")
        .agg(count("*").alias("wallets"))
        .filter(col("month") > first_month)
    )
    from_band_total = F.sum("wallets").over(Window.partitionBy("month", "from_band"))
    return migrations.withColumn("share", col("wallets") / from_band_total)


def compute_psi(snapshots: DataFrame) -> DataFrame:
    """Compute each month's population stability index (`psi`) against the previous month."""
    bins = equal_bins(DRIFT_BIN_WIDTH)
    # Additive smoothing: add 0.5 to every bin count so that the logarithm is defined for empty bins.
    smoothed_total = count("*") + 0.5 * len(bins)
    shares = [
        (count_if(b.holds(col("credit_score"))) + 0.5) / smoothed_total for b in bins
    ]
    monthly = snapshots.groupBy("month").agg(
        count("*").alias("wallets"),
        avg("credit_score").alias("mean_score"),
        array(*shares).alias("shares"),
    )
    terms = zip_with(
        "shares", "before", lambda curr, prev: (curr - prev) * log(curr / prev)
    )
    psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    # The unpartitioned window is safe because its input has only one row per month.
    with_previous = monthly.withColumn(
        "before", lag("shares").over(Window.orderBy("month"))
    )
    return with_previous.select("month", "wallets", "mean_score", psi.alias("psi"))
