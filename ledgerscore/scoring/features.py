"""Behavioural features per wallet.

Features are built in two steps. *Totals* are counts, sums and min/max timestamps from one aggregation;
partial aggregation reduces hot wallets before the shuffle, and totals are mergeable. *Features* add
the columns derived from a wallet's totals: its age and its two ratios.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, when

from ledgerscore.functions.columns import aliased, column, deduplicate_names
from ledgerscore.functions.numbers import null_if_nan, smoothed_ratio
from ledgerscore.functions.times import days_between
from ledgerscore.ledger.cleaning import (
    BORROW,
    DEPOSIT,
    LIQUIDATION,
    REDEEM,
    REPAY,
    STANDARD_TYPES,
)
from ledgerscore.sources.scratch import materialize_with_metric

TRANSACTION_COUNT = "transaction_count"
FIRST_TRANSACTION_DATE = "first_transaction_date"
LAST_TRANSACTION_DATE = "last_transaction_date"
TOTAL_VOLUME = "total_volume_usd"
WALLET_AGE = "wallet_age_days"
REPAY_RATIO = "repay_to_borrow_ratio"
REDEEM_RATIO = "redeem_to_deposit_ratio"

_RESERVED_COLUMNS = (
    "user",
    TRANSACTION_COUNT,
    FIRST_TRANSACTION_DATE,
    LAST_TRANSACTION_DATE,
    TOTAL_VOLUME,
    WALLET_AGE,
    REPAY_RATIO,
    REDEEM_RATIO,
    "credit_score",
    "per_type",
)


@dataclass(frozen=True)
class Roles:
    """The transaction type assigned to each role in the features and the score, or None if absent."""

    repay: str | None = REPAY
    borrow: str | None = BORROW
    redeem: str | None = REDEEM
    deposit: str | None = DEPOSIT
    scored_liquidation: str | None = LIQUIDATION
    scored_deposit: str | None = DEPOSIT


@dataclass(frozen=True)
class FeatureSpec:
    """The transaction types that get their own count and USD volume columns, and their roles."""

    types: Sequence[str] = STANDARD_TYPES
    roles: Roles = Roles()

    @cached_property
    def counts(self) -> dict[str, str]:
        """The count column name for each transaction type."""
        return dict(zip(self.types, deduplicate_names(self.types, _RESERVED_COLUMNS)))

    @cached_property
    def volumes(self) -> dict[str, str]:
        """The USD volume column name for each transaction type."""
        candidate_names = (f"{name}_total_usd" for name in self.counts.values())
        return dict(
            zip(self.types, deduplicate_names(candidate_names, self.counts.values()))
        )

    @property
    def columns(self) -> list[str]:
        """All feature column names, in output order."""
        per_type = [*self.counts.values(), *self.volumes.values()]
        return [
            TRANSACTION_COUNT,
            FIRST_TRANSACTION_DATE,
            LAST_TRANSACTION_DATE,
            TOTAL_VOLUME,
            WALLET_AGE,
            *per_type,
            REPAY_RATIO,
            REDEEM_RATIO,
        ]

    def among(self, present_types: Collection[str]) -> "FeatureSpec":
        """Return a spec with the same columns, clearing roles whose type is not in `present_types`."""
        cleared_roles = {
            role: None
            for role, name in asdict(self.roles).items()
            if name not in present_types
        }
        return FeatureSpec(self.types, replace(self.roles, **cleared_roles))


STANDARD_SPEC = FeatureSpec()


def build_features(
    ledger: DataFrame,
    spec: FeatureSpec = STANDARD_SPEC,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build each wallet's features, plus any `extra` aggregates, in a single scan of the ledger."""
    totals, present_types = materialize_with_metric(
        aggregate_wallet_totals(ledger, spec, extra=extra), collect_present_types(spec)
    )
    return derive_features(totals, spec.among(present_types))


def aggregate_wallet_totals(
    ledger: DataFrame,
    spec: FeatureSpec = STANDARD_SPEC,
    by: Sequence[Column | str] = (),
    weight: Column | None = None,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate a batch or streaming ledger per wallet and `by`, optionally weighting rows by `weight`."""
    row_weight = lit(1) if weight is None else weight
    usd = coalesce("amountUSD", lit(0.0))
    weighted = ledger.filter(col("user").isNotNull()).withColumns(
        {"_units": row_weight, "_usd": usd if weight is None else usd * weight}
    )
    is_type = {name: col("type") == name for name in spec.types}

    def sum_by_type(value: Column, aliases: Mapping[str, str]) -> list[Column]:
        return [
            F.sum(when(is_type[t], value).otherwise(0)).alias(aliases[t])
            for t in spec.types
        ]

    return weighted.groupBy(*by, "user").agg(
        F.sum("_units").alias(TRANSACTION_COUNT),
        F.min("timestamp").alias(FIRST_TRANSACTION_DATE),
        F.max("timestamp").alias(LAST_TRANSACTION_DATE),
        F.sum("_usd").alias(TOTAL_VOLUME),
        *sum_by_type(col("_units"), spec.counts),
        *sum_by_type(col("_usd"), spec.volumes),
        *aliased(extra or {}),
    )


def merge_totals_exprs(spec: FeatureSpec = STANDARD_SPEC) -> dict[str, Column]:
    """Return the aggregate expressions that merge partial totals into one row."""
    agg_overrides: dict[str, Callable[[Column], Column]] = {
        FIRST_TRANSACTION_DATE: F.min,
        LAST_TRANSACTION_DATE: F.max,
    }
    names = [
        TRANSACTION_COUNT,
        FIRST_TRANSACTION_DATE,
        LAST_TRANSACTION_DATE,
        TOTAL_VOLUME,
        *spec.counts.values(),
        *spec.volumes.values(),
    ]
    return {name: agg_overrides.get(name, F.sum)(column(name)) for name in names}


def build_features_from_totals(
    totals: DataFrame, spec: FeatureSpec = STANDARD_SPEC
) -> DataFrame:
    """Build the features of one population. `totals` is scanned twice, so it should be cheap to read."""
    return derive_features(
        totals, spec.among(totals.agg(collect_present_types(spec)).first()[0])
    )


def wallet_summary_exprs() -> dict[str, Column]:
    """Return expressions for the type-independent features: total volume and wallet age."""
    age = coalesce(
        days_between(col(FIRST_TRANSACTION_DATE), col(LAST_TRANSACTION_DATE)), lit(0)
    )
    return {TOTAL_VOLUME: null_if_nan(col(TOTAL_VOLUME)), WALLET_AGE: age}


def derive_features(totals: DataFrame, spec: FeatureSpec = STANDARD_SPEC) -> DataFrame:
    """Derive the feature columns using the spec's roles as given. Non-feature columns come first.

    Also accepts existing features, to recompute their ratios with different roles.
    """

    def volume_ratio(
        numerator_type: str | None, denominator_type: str | None
    ) -> Column:
        if numerator_type is None or denominator_type is None:
            return lit(0.0)
        return smoothed_ratio(
            column(spec.volumes[numerator_type]), column(spec.volumes[denominator_type])
        )

    derived = wallet_summary_exprs() | {
        name: null_if_nan(column(name)) for name in spec.volumes.values()
    }
    derived[REPAY_RATIO] = volume_ratio(spec.roles.repay, spec.roles.borrow)
    derived[REDEEM_RATIO] = volume_ratio(spec.roles.redeem, spec.roles.deposit)
    output_columns = [
        name for name in totals.columns if name not in spec.columns
    ] + spec.columns
    return totals.select(
        *(
            derived[name].alias(name) if name in derived else column(name)
            for name in output_columns
        )
    )


def collect_present_types(spec: FeatureSpec = STANDARD_SPEC) -> Column:
    """Aggregate the spec's types found in any wallet. A ratio is 0 for all wallets if either of its types is absent."""
    present_types = (
        when(F.max(column(count_col)) > 0, name)
        for name, count_col in spec.counts.items()
    )
    return array_compact(array(*present_types).cast("array<string>"))
