"""Alternative scoring methods for sensitivity analysis of the standard score."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

from ledgerscore.functions.bands import band_name, to_score
from ledgerscore.functions.columns import aliased, constant_table
from ledgerscore.functions.numbers import finite_or_zero, to_whole_tokens, min_max_scale
from ledgerscore.functions.text import ascii_lower, canonical_address, is_valid_address
from ledgerscore.functions.times import DAY
from ledgerscore.ledger.cleaning import STANDARD_TYPES, dated_rows
from ledgerscore.operators.quantiles import exact_quantiles
from ledgerscore.operators.skew import broadcast_if_small
from ledgerscore.scoring.features import (
    STANDARD_SPEC,
    derive_features,
    build_features_from_totals,
    merge_totals_exprs,
    aggregate_wallet_totals,
)
from ledgerscore.scoring.model import (
    INPUTS,
    WEIGHTS,
    ScoreModel,
    fill_missing_input_rows,
    explode_inputs,
    prepared_inputs,
    score_ledger,
    score_population,
    weighted_sum,
)
from ledgerscore.sources.scratch import materialize, materialize_with_metric

# Weight sets are joined to the wallets in batches of about this size.
WEIGHT_SETS_PER_BATCH = 1_000


def normalize_type_case(ledger: DataFrame) -> DataFrame:
    """Normalize types that differ from a standard type only in ASCII case, as in older exports."""
    lowercase_type = ascii_lower(col("type"))
    canonical_types = create_map(
        *(lit(text) for t in STANDARD_TYPES for text in (t.lower(), t))
    )
    return ledger.withColumn(
        "type", coalesce(try_element_at(canonical_types, lowercase_type), "type")
    )


def pivot_weight_sets(weights: DataFrame) -> DataFrame:
    """Pivot (set_name, feature, weight) rows into one row per `set_name` with a column per input.

    Weights of duplicate features are summed. Unknown features, and null or infinite weights, count as 0.
    """
    weight = finite_or_zero(col("weight"))
    weight_sums = {
        name: F.sum(when(col("feature") == name, weight).otherwise(0.0))
        for name in INPUTS
    }
    return weights.groupBy("set_name").agg(*aliased(weight_sums))


def rescore(scored: DataFrame, weight_sets: DataFrame) -> DataFrame:
    """Return (set_name, user, standard_score, credit_score) per wallet and row of `pivot_weight_sets`.

    Scans the wallets twice regardless of the number of sets: once for each set's bounds, once to score.
    """
    materialized_sets, num_sets = materialize_with_metric(weight_sets, count("*"))
    num_batches = max(1, math.ceil(num_sets / WEIGHT_SETS_PER_BATCH))
    wallets = scored.withColumn(
        "bundle", explode(sequence(lit(0), lit(num_batches - 1)))
    )
    raw_score = weighted_sum(col("scaled"), {name: col("set")[name] for name in INPUTS})

    def cross_join_wallets(sets: DataFrame) -> DataFrame:
        batches = sets.groupBy(pmod(F.hash("set_name"), num_batches).alias("bundle"))
        batches = batches.agg(collect_list(struct(*sets.columns)).alias("sets"))
        return wallets.join(broadcast_if_small(batches), "bundle").withColumn(
            "set", explode("sets")
        )

    bounds = (
        cross_join_wallets(materialized_sets)
        .groupBy("set.set_name")
        .agg(F.min(raw_score).alias("low"), F.max(raw_score).alias("high"))
    )
    return cross_join_wallets(materialized_sets.join(bounds, "set_name")).select(
        "set.set_name",
        "user",
        col("credit_score").alias("standard_score"),
        to_score(min_max_scale(raw_score, col("set.low"), col("set.high"))).alias(
            "credit_score"
        ),
    )


def score_change() -> Column:
    """Return a variant's `credit_score` minus the `standard_score`."""
    return (col("credit_score") - col("standard_score")).alias("score_change")


def ablate(scored: DataFrame) -> DataFrame:
    """For each input, measure the score and band changes when its weight is set to 0."""
    ablation_sets = [{"set_name": name, **WEIGHTS, name: 0.0} for name in INPUTS]
    rescored = rescore(scored, constant_table(scored.sparkSession, ablation_sets))
    band_changed = band_name(col("credit_score")) != band_name(col("standard_score"))
    changes = rescored.groupBy(col("set_name").alias("feature")).agg(
        avg(F.abs(score_change())).alias("mean_abs_change"),
        F.max(F.abs(score_change())).alias("max_abs_change"),
        count_if(band_changed).alias("band_changes"),
    )
    return fill_missing_input_rows(changes, ["band_changes"])


def winsorize(
    scored: DataFrame, lower_quantile: float = 0.01, upper_quantile: float = 0.99
) -> DataFrame:
    """Rescore with each input clipped to two exact quantiles, keeping the `standard_score`."""
    values = scored.select(explode_inputs(prepared_inputs(scored)))
    quantiles = exact_quantiles(
        values, ["feature"], "value", {"low": lower_quantile, "high": upper_quantile}
    )
    bounds = {row.feature: (row.low, row.high) for row in quantiles.take(len(INPUTS))}
    features = scored.withColumnRenamed("credit_score", "standard_score")
    return ScoreModel.fit(features, input_bounds=bounds).score(features)


def score_in_whole_tokens(ledger: DataFrame, assets: DataFrame) -> DataFrame:
    """Score with amounts converted from base units. `unconverted` counts non-zero amounts of unknown assets."""
    decimals_lookup = broadcast_if_small(
        assets.select(col("symbol").alias("assetSymbol"), "decimals")
    )
    decimals = col("decimals")
    converted = ledger.join(decimals_lookup, "assetSymbol", "left").withColumn(
        "amountUSD", to_whole_tokens(col("amountUSD"), decimals)
    )
    unconverted_count = count_if(decimals.isNull() & (col("amount") != 0))
    return score_ledger(converted, {"unconverted": unconverted_count})


def score_with_time_decay(ledger: DataFrame, half_life: int = 30 * DAY) -> DataFrame:
    """Score with exponential decay: a row's weight halves every `half_life` before the latest timestamp."""
    transactions = dated_rows(ledger)
    max_timestamp, *presence_flags = transactions.agg(
        F.max("timestamp"), *(bool_or(col("type") == name) for name in STANDARD_TYPES)
    ).first()
    # Check presence on the unweighted rows, since a type whose weight has decayed to 0 is still present.
    spec = STANDARD_SPEC.among(
        [name for name, is_present in zip(STANDARD_TYPES, presence_flags) if is_present]
    )
    weight = F.pow(0.5, ((max_timestamp or 0) - col("timestamp")) / half_life)
    return score_population(
        derive_features(
            materialize(aggregate_wallet_totals(transactions, weight=weight)), spec
        )
    )


def score_canonical_addresses(ledger: DataFrame) -> DataFrame:
    """Score each valid canonical address, merging the totals of its raw variants (counted in `spellings`)."""
    totals = aggregate_wallet_totals(ledger).withColumn(
        "user", canonical_address(col("user"))
    )
    by_address = totals.filter(is_valid_address(col("user"))).groupBy("user")
    merged = by_address.agg(
        count("*").alias("spellings"), *aliased(merge_totals_exprs())
    )
    return score_population(build_features_from_totals(materialize(merged)))


def decompose_score_changes(
    old_features: DataFrame, new_features: DataFrame
) -> DataFrame:
    """Decompose each wallet's score change between two feature tables into two components.

    `own_change` is the score of its new features under the old model, minus its old score. The
    remainder, `scale_change`, is due to the change in scaling bounds.
    """
    old_model = ScoreModel.fit(old_features)

    def score_as(model: ScoreModel, features: DataFrame, output_col: str) -> DataFrame:
        return model.score(features).withColumnRenamed("credit_score", output_col)

    scored_by_both = score_as(
        ScoreModel.fit(new_features),
        score_as(old_model, new_features, "on_old_scale"),
        "new_score",
    )
    joined = (
        score_as(old_model, old_features, "old_score")
        .select("user", "old_score")
        .join(scored_by_both, "user")
    )
    own_change = (col("on_old_scale") - col("old_score")).alias("own_change")
    scale_change = (col("new_score") - col("on_old_scale")).alias("scale_change")
    return joined.select("user", "old_score", "new_score", own_change, scale_change)
