"""Discover the transaction types in an export and infer their scoring roles."""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    from_json,
    inline,
    lit,
    lower,
    map_from_arrays,
    map_from_entries,
    map_values,
    map_zip_with,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ledgerscore.functions.columns import (
    aliased,
    column,
    pushdown_barrier,
    constant_array,
    constant_table,
    deduplicate_names,
)
from ledgerscore.functions.numbers import null_if_nan
from ledgerscore.scoring.features import (
    TRANSACTION_COUNT,
    TOTAL_VOLUME,
    FeatureSpec,
    Roles,
    derive_features,
    merge_totals_exprs,
    aggregate_wallet_totals,
)
from ledgerscore.scoring.model import score_population
from ledgerscore.sources.scratch import materialize

# Order matters: a type's ratio role is the first of these keywords that its name contains.
RATIO_ROLE_KEYWORDS = ("repay", "borrow", "redeem", "deposit")
SCORE_ROLE_KEYWORDS = {"scored_liquidation": "liquidation", "scored_deposit": "deposit"}

_EMPTY_SPEC = FeatureSpec(()).among(())


def get_distinct_types(ledger: DataFrame) -> DataFrame:
    """Return the distinct transaction types of rows with a non-null wallet."""
    return ledger.filter(col("user").isNotNull()).select("type").distinct()


def discover_roles(ledger: DataFrame) -> Roles:
    """Match transaction types to roles by case-insensitive substring.

    If several types match, ratio roles use the last in code point order and score roles use the first.
    """
    type_col = col("type")
    type_lower = lower("type")
    ratio_role = coalesce(
        *(
            when(type_lower.contains(keyword), keyword)
            for keyword in RATIO_ROLE_KEYWORDS
        )
    )
    role_exprs = {
        keyword: F.max(when(ratio_role == keyword, type_col))
        for keyword in RATIO_ROLE_KEYWORDS
    }
    for role, keyword in SCORE_ROLE_KEYWORDS.items():
        role_exprs[role] = F.min(when(type_lower.contains(keyword), type_col))
    return Roles(
        **get_distinct_types(ledger).agg(*aliased(role_exprs)).first().asDict()
    )


def build_spec_for_roles(roles: Roles) -> FeatureSpec:
    """Build a feature spec containing only the transaction types assigned to a role."""
    return FeatureSpec(sorted(set(asdict(roles).values()) - {None}), roles)


def get_role_columns(spec: FeatureSpec) -> dict[str, Column]:
    """Map each role to its feature column: a count for liquidations, else USD volume; 0 if unassigned."""

    def get_feature_column(role: str, txn_type: str | None) -> Column:
        column_names = spec.counts if role == "scored_liquidation" else spec.volumes
        return (
            lit(0.0)
            if txn_type is None
            else column(column_names[txn_type]).cast("double")
        )

    return {
        role: get_feature_column(role, txn_type)
        for role, txn_type in asdict(spec.roles).items()
    }


def build_roles_table(spark: SparkSession, roles: Roles) -> DataFrame:
    """Return one (role, type) row per role, with a null type for unassigned roles."""
    type_by_role = {
        role: lit(txn_type).cast("string") for role, txn_type in asdict(roles).items()
    }
    return constant_table(
        spark,
        [{"role": role, "type": txn_type} for role, txn_type in type_by_role.items()],
    )


class TypePivot:
    """Pivot wallet transaction counts and USD totals over any number of transaction types.

    The ledger is aggregated once by wallet and type. `wallets` holds each wallet's totals and a `per_type`
    array with one (type, n, total_usd) struct for each of the sorted `types`. Missing types are zero-filled.
    """

    def __init__(self, ledger: DataFrame):
        type_totals_df = materialize(
            aggregate_wallet_totals(ledger, _EMPTY_SPEC, by=["type"])
        )
        # Collect the types to the driver because they determine the wide table's column names.
        self.types = sorted(
            row.type for row in type_totals_df.select("type").distinct().collect()
        )
        totals_by_type = map_from_entries(
            collect_list(struct("type", struct(TRANSACTION_COUNT, TOTAL_VOLUME)))
        )
        wallet_totals_df = type_totals_df.groupBy("user").agg(
            totals_by_type.alias("per_type"), *aliased(merge_totals_exprs(_EMPTY_SPEC))
        )

        def fill_missing_totals(txn_type: Column, _, totals: Column) -> Column:
            total_usd = null_if_nan(zeroifnull(totals[TOTAL_VOLUME]))
            return struct(
                txn_type.alias("type"),
                zeroifnull(totals[TRANSACTION_COUNT]).alias("n"),
                total_usd.alias("total_usd"),
            )

        type_names = constant_array(self.types, "string")
        dense_totals = map_values(
            map_zip_with(
                map_from_arrays(type_names, type_names), "per_type", fill_missing_totals
            )
        )
        self.wallets = materialize(wallet_totals_df).withColumn(
            "per_type", pushdown_barrier(dense_totals)
        )

    def wide(self, wallets: DataFrame, spec: FeatureSpec | None = None) -> DataFrame:
        """Expand `per_type` into count and USD columns for the spec's sorted types (all types by default).

        Each column group is built with a single JSON round-trip expression. Using one expression per
        column would make query planning time quadratic in the number of columns.
        """
        type_totals = (
            F.filter("per_type", lambda entry: entry.type.isin(spec.types))
            if spec
            else col("per_type")
        )
        spec = spec or FeatureSpec(self.types)
        for field, column_names, data_type in (
            ("n", spec.counts, LongType()),
            ("total_usd", spec.volumes, DoubleType()),
        ):
            if column_names := deduplicate_names(
                column_names.values(), taken=wallets.columns
            ):
                json_col = to_json(
                    map_from_arrays(
                        constant_array(column_names, "string"), type_totals[field]
                    )
                )
                schema = StructType(
                    [StructField(name, data_type) for name in column_names]
                )
                wallets = wallets.select(
                    "*", inline(array(from_json(json_col, schema)))
                )
        return wallets

    def score(self, roles: Roles) -> DataFrame:
        """Return `wallets` with wallet age, both ratios and `credit_score`, using the given roles."""
        spec = build_spec_for_roles(roles)
        scored_df = score_population(
            derive_features(materialize(self.wide(self.wallets, spec)), spec), spec
        )
        return scored_df.select(
            "user", *_EMPTY_SPEC.columns, "credit_score", "per_type"
        )
