"""Feature and score tables, kept in sync with a changing ledger.

The tables share version numbers: version n of the features and of the scores corresponds to version n
of the ledger. After an interruption, each table resumes by writing its missing versions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, when

from ledgerscore.functions.bands import band_name
from ledgerscore.ledger.changes import BucketedLedger
from ledgerscore.ledger.cleaning import BORROW, DEPOSIT, REDEEM, REPAY
from ledgerscore.scoring.features import (
    TRANSACTION_COUNT,
    STANDARD_SPEC,
    derive_features,
    build_features_from_totals,
    collect_present_types,
    aggregate_wallet_totals,
)
from ledgerscore.scoring.model import score_population
from ledgerscore.sources.scratch import materialize
from ledgerscore.sources.tables import KeyedTable, Table


class FeatureStore:
    """An incrementally updated table of wallet features. Only changed wallets are rewritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["user"])

    def upsert(self, totals: DataFrame, remove: DataFrame | None = None) -> None:
        """Delete the wallets in `remove`, then upsert the features of those in `totals`.

        A ratio is 0 for all wallets while either of its transaction types is absent, so the whole
        table is rewritten in the rare case that such a type first appears or disappears.
        """
        if not self.table.has_version(0):
            self.table.replace(build_features_from_totals(totals))
            return
        changed_keys = (
            totals.select("user")
            if remove is None
            else totals.select("user").union(remove.select("user"))
        )
        existing = self.table.read()
        unchanged = existing.join(changed_keys, "user", "left_anti")
        spec = STANDARD_SPEC
        # Usually cheap: one unchanged wallet with all four types proves that they all remain present.
        if unchanged.filter(least(BORROW, DEPOSIT, REDEEM, REPAY) > 0).isEmpty():
            all_totals = unchanged.select(*totals.columns).union(totals)
            previous_spec, spec = (
                STANDARD_SPEC.among(df.agg(collect_present_types()).first()[0])
                for df in (existing, all_totals)
            )
            if previous_spec != spec:
                self.table.replace(derive_features(all_totals, spec))
                return
        self.table.upsert(derive_features(totals, spec), remove)

    def follow(self, ledger: BucketedLedger) -> None:
        """Apply all unprocessed ledger versions.

        Affected wallets are fully re-aggregated, because subtracting a deleted record could neither
        restore the min/max timestamps nor undo a very large or infinite amount.
        """
        for version in range(self.table.next_number(), ledger.table.next_number()):
            affected_wallets = (
                materialize(ledger.wallets_touched_by(version)) if version else None
            )
            records = (
                ledger.records_of(affected_wallets, version)
                if version
                else ledger.records(0)
            )
            self.upsert(
                materialize(aggregate_wallet_totals(records)), remove=affected_wallets
            )

    def features(self, version: int | None = None) -> DataFrame:
        """Read the features, materializing a multi-directory version so that it is cheap to rescan."""
        df = self.table.read(version)
        return materialize(df) if len(self.table.version(version).folders) > 1 else df


class ScoreStore:
    """The published scores. One wallet can affect every score, so each update is a full overwrite."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    def follow(self, feature_store: FeatureStore) -> None:
        """Score and publish all unprocessed feature store versions."""
        for version in range(
            self.table.next_number(), feature_store.table.next_number()
        ):
            scored = score_population(feature_store.features(version))
            band = band_name(col("credit_score")).alias("band")
            self.table.replace(
                scored.select("user", "credit_score", band, TRANSACTION_COUNT)
            )

    def movements(self, base_version: int = 0) -> DataFrame:
        """Return each wallet's score at `base_version` (default: the first), latest score and change status."""
        old_score = col("old_score")
        new_score = col("new_score")
        baseline = self.table.read(base_version).select("user", "credit_score")
        latest = self.table.read().withColumnRenamed("credit_score", "new_score")
        joined = (
            baseline.toDF("user", "old_score")
            .join(latest, "user", "full")
            .fillna(0, TRANSACTION_COUNT)
        )
        status = (
            when(old_score.isNull(), "new")
            .when(new_score.isNull(), "gone")
            .when(old_score != new_score, "changed")
            .otherwise("same")
        )
        return joined.select(
            "user", old_score, new_score, TRANSACTION_COUNT, status.alias("status")
        )
