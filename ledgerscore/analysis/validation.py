"""Model validation: how well the score and its inputs predict later wallet outcomes."""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    get,
    lit,
    log,
    stddev_pop,
    try_divide,
    when,
)

from ledgerscore.functions.bands import MAX_SCORE, band_name, equal_bins
from ledgerscore.functions.columns import aliased, explode_rows, constant_array
from ledgerscore.functions.numbers import sum_where
from ledgerscore.functions.times import whole_periods
from ledgerscore.ledger.cleaning import LIQUIDATION, dated_rows
from ledgerscore.operators.quantiles import rank_values
from ledgerscore.operators.running import (
    UNBOUNDED_FRAME,
    with_running_aggregates,
    sum_of,
)
from ledgerscore.operators.skew import salted_join
from ledgerscore.scoring.features import (
    build_features_from_totals,
    aggregate_wallet_totals,
)
from ledgerscore.scoring.model import (
    INPUTS,
    explode_inputs,
    prepared_inputs,
    read_scored_wallets,
    get_scaled_input_columns,
    score_population,
)
from ledgerscore.sources.inputs import read_table
from ledgerscore.sources.scratch import materialize

# 2024-05-01T00:00:00Z, the default split between history and future for backtests and forecasts.
DEFAULT_CUTOFF = 1_714_521_600

# Round inputs to this many decimals before ranking, so floating-point error in a sum cannot break a tie.
_RANKED_DECIMALS = 9


def default_labels(outcomes_df: DataFrame) -> DataFrame:
    """Return one (user, label) row per reported wallet: 1 if any lender reported a default, else 0."""
    reports_df = outcomes_df.filter(
        col("wallet").isNotNull() & col("defaulted").isin(0, 1)
    )
    return reports_df.groupBy(col("wallet").alias("user")).agg(
        F.max("defaulted").alias("label")
    )


def read_labelled_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wallets in `data_dir` that have a `label`, scored against the full wallet population."""
    labels_df = default_labels(read_table(spark, data_dir, "wallet_outcomes"))
    return read_scored_wallets(spark, data_dir).join(labels_df, "user")


def score_at_cutoff(
    ledger_df: DataFrame, cutoff: int, extra: Mapping[str, Column] | None = None
) -> DataFrame:
    """Score wallets on their transactions before the cutoff, adding `active_later` and `liquidated_later`."""
    is_later = (col("timestamp") >= cutoff).alias("is_later")
    totals_df = materialize(
        aggregate_wallet_totals(dated_rows(ledger_df), by=[is_later], extra=extra)
    )
    scored_df = score_population(
        build_features_from_totals(totals_df.filter(~col("is_later")).drop("is_later"))
    )
    outcomes_df = totals_df.filter("is_later").select(
        "user",
        lit(True).alias("active_later"),
        (col(LIQUIDATION) > 0).alias("liquidated_later"),
    )
    return scored_df.join(outcomes_df, "user", "left").fillna(
        False, outcomes_df.columns[1:]
    )


def backtest(ledger_df: DataFrame, cutoff: int, bin_width: int = 100) -> DataFrame:
    """Compute the liquidation rate of wallets active after the cutoff, binned by their score at the cutoff."""
    bin_lo = (
        band_name(col("credit_score"), equal_bins(bin_width))
        .cast("int")
        .alias("bin_lo")
    )
    counts = [
        count_if(name).alias(name) for name in ("active_later", "liquidated_later")
    ]
    bins_df = (
        score_at_cutoff(ledger_df, cutoff)
        .groupBy(bin_lo)
        .agg(count("*").alias("wallets"), *counts)
    )
    return bins_df.withColumn(
        "liquidation_rate", try_divide("liquidated_later", "active_later")
    )


def _label_counts_by_value(df: DataFrame, *keys: str) -> DataFrame:
    """Count `goods` and `bads` per key and distinct `value`, with cumulative and total counts per key."""
    counts_df = df.groupBy(*keys, "value").agg(
        count_if(col("label") == 0).alias("goods"),
        count_if(col("label") == 1).alias("bads"),
    )
    cumulative_aggs = {f"{name}_so_far": sum_of(name) for name in ("goods", "bads")}
    total_aggs = {
        f"all_{name}": sum_of(name, UNBOUNDED_FRAME) for name in ("goods", "bads")
    }
    return with_running_aggregates(
        materialize(counts_df), keys, ["value"], cumulative_aggs | total_aggs
    )


def discrimination_metrics(labelled_df: DataFrame, score: Column) -> DataFrame:
    """Return AUC, Gini and KS against `label` as a single row. `score` must be higher for safer wallets."""
    counts_df = _label_counts_by_value(
        labelled_df.select(score.alias("value"), "label")
    )
    goods_share = try_divide("goods", "all_goods")
    bads_share_below = try_divide(col("bads_so_far") - col("bads") / 2, "all_bads")
    cdf_diff = try_divide("bads_so_far", "all_bads") - try_divide(
        "goods_so_far", "all_goods"
    )
    auc = F.sum(goods_share * bads_share_below)
    return counts_df.agg(
        coalesce(F.sum(col("goods") + col("bads")), lit(0)).alias("labelled"),
        coalesce(F.sum("bads"), lit(0)).alias("defaults"),
        auc.alias("auc"),
        (2 * auc - 1).alias("gini"),
        F.max(F.abs(cdf_diff)).alias("ks"),
    )


def approval_policies(
    scored_df: DataFrame, labels_df: DataFrame, step: int = 50
) -> DataFrame:
    """Compute the approval rate, default rate and share of defaults avoided at each minimum score."""
    wallets_df = scored_df.join(labels_df, "user", "left")
    score_counts_df = wallets_df.groupBy("credit_score").agg(
        count("*").alias("wallets"),
        count("label").alias("labelled"),
        F.sum("label").alias("defaults"),
    )
    is_approved = col("credit_score") >= col("min_score")
    approved, labelled, defaults = (
        sum_where(is_approved, col(name)) for name in score_counts_df.columns[1:]
    )
    policies_df = score_counts_df.withColumn(
        "min_score", explode(constant_array(range(0, MAX_SCORE, step), "int"))
    )
    return policies_df.groupBy("min_score").agg(
        approved.alias("approved"),
        (approved / F.sum("wallets")).alias("approval_rate"),
        try_divide(defaults, labelled).alias("default_rate"),
        (1 - try_divide(defaults, F.sum("defaults"))).alias("defaults_avoided"),
    )


def information_values(labelled_df: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute each input's weight of evidence per quantile bin (deciles by default) and its information value."""
    counts_df = _label_counts_by_value(
        labelled_df.select("label", _rounded_input_rows(labelled_df)), "feature"
    )
    count_below = col("goods_so_far") + col("bads_so_far") - col("goods") - col("bads")
    bin_number = (
        whole_periods(num_bins * count_below, col("all_goods") + col("all_bads")) + 1
    )
    binned_df = counts_df.groupBy(
        "feature", bin_number.cast("int").alias("bin"), "all_goods", "all_bads"
    ).agg(F.sum("goods").alias("goods"), F.sum("bads").alias("bads"))
    goods_share, bads_share = (
        try_divide(col(name) + 0.5, f"all_{name}") for name in ("goods", "bads")
    )
    woe = log(goods_share / bads_share)
    information_value = F.sum((goods_share - bads_share) * woe).over(
        Window.partitionBy("feature")
    )
    return binned_df.select(
        "feature",
        "bin",
        "goods",
        "bads",
        woe.alias("woe"),
        information_value.alias("information_value"),
    )


def correlations(scored_df: DataFrame) -> DataFrame:
    """Compute the `pearson` and `spearman` correlation of every pair of model inputs."""
    values_df = scored_df.select("user", _rounded_input_rows(scored_df))
    mean_rank = (col("last_rank") - (col("count") - 1) / 2).alias("rank")
    ranks_df = rank_values(values_df, ["feature"], "value").select(
        "feature", "value", mean_rank
    )
    rank_columns = {
        name: F.max(when(col("feature") == name, col("rank"))) for name in INPUTS
    }
    ranked_df = salted_join(values_df, ranks_df, ["feature", "value"], spread_by="user")
    spearman_df = _pairwise_correlations(
        ranked_df.groupBy("user").agg(*aliased(rank_columns)), "spearman"
    )
    # Scaling does not change a linear correlation, and it keeps the squares from overflowing.
    pearson_df = _pairwise_correlations(
        scored_df.select(*aliased(get_scaled_input_columns())), "pearson"
    )
    return pearson_df.join(spearman_df, ["feature_a", "feature_b"])


def _pairwise_correlations(wallets_df: DataFrame, output_column: str) -> DataFrame:
    pairs = list(combinations(INPUTS, 2))
    coefficients = [
        try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b)) for a, b in pairs
    ]
    rows = [
        {"feature_a": a, "feature_b": b, output_column: get("all", i)}
        for i, (a, b) in enumerate(pairs)
    ]
    return wallets_df.agg(array(*coefficients).alias("all")).select(explode_rows(rows))


def _rounded_input_rows(scored_df: DataFrame) -> Column:
    inputs = prepared_inputs(scored_df).items()
    return explode_inputs(
        {name: F.round(value, _RANKED_DECIMALS) for name, value in inputs}
    )
