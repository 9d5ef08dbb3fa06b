"""Score explanations, rankings, and selection of scored wallets for review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from ledgerscore.functions.bands import WEAK_SCORE, band_name
from ledgerscore.functions.numbers import finite_or_zero
from ledgerscore.functions.times import whole_periods
from ledgerscore.ledger.cleaning import BORROW
from ledgerscore.operators.running import with_row_number
from ledgerscore.scoring.model import WEIGHTS, get_scaled_input_columns


def compute_score_reasons(scored: DataFrame) -> DataFrame:
    """Return each input's `contribution`, `shortfall` from its best value and shortfall rank, per wallet."""

    def build_reason(input_index: int, name: str, scaled: Column) -> Column:
        weight = WEIGHTS[name]
        shortfall = (1 - scaled) * weight if weight > 0 else scaled * -weight
        return struct(
            (-F.round(shortfall, 9)).alias("largest_first"),
            lit(input_index).alias("place"),
            lit(name).alias("feature"),
            (scaled * weight + 0.0).alias("contribution"),
            shortfall.alias("shortfall"),
        )

    inputs = enumerate(get_scaled_input_columns().items())
    sorted_reasons = sort_array(
        array(*(build_reason(index, *item) for index, item in inputs))
    )
    return scored.select(
        "user", posexplode(sorted_reasons).alias("index", "reason")
    ).select(
        "user",
        "reason.feature",
        "reason.contribution",
        "reason.shortfall",
        (col("index") + 1).alias("reason_rank"),
    )


def with_ranks(scored: DataFrame) -> DataFrame:
    """Add `score_rank`, `percentile`, a unique `position` by descending score, and the `population` size.

    Ranks are derived from per-score counts, and there are at most 1,001 distinct scores. Wallets are
    sorted only within a score, which avoids a global sort in a single task.
    """
    running_window = Window.orderBy(desc("credit_score"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    score_counts = scored.groupBy("credit_score").count()
    score_counts = score_counts.select(
        "credit_score",
        (F.sum("count").over(running_window) - col("count")).alias("_better"),
        F.sum("count").over(full_window).alias("population"),
    )
    higher_count = col("_better")
    population = col("population")
    rank_exprs = {
        "score_rank": higher_count + 1,
        "percentile": 100.0 * (population - higher_count) / population,
        "position": higher_count + col("position"),
    }
    numbered = with_row_number(scored, ["credit_score"], ["user"], "position")
    return (
        numbered.join(broadcast(score_counts), "credit_score")
        .withColumns(rank_exprs)
        .drop("_better")
    )


def assign_quantile_bucket(num_buckets: int) -> Column:
    """Assign a ranked wallet to one of `num_buckets` equal-sized buckets, with 0 for the highest scores."""
    return whole_periods((col("position") - 1) * num_buckets, col("population")).cast(
        "int"
    )


def get_top_low_score_borrowers(
    ledger: DataFrame, scored: DataFrame, top_n: int = 25
) -> DataFrame:
    """Return each network's `top_n` borrowers by USD volume among wallets scoring below `WEAK_SCORE`."""
    borrow_totals = (
        ledger.filter(col("type") == BORROW)
        .dropna(subset=["network", "user"])
        .groupBy("network", "user")
        .agg(
            count("*").alias("borrows"),
            F.sum(finite_or_zero(col("amountUSD"))).alias("borrowed_usd"),
        )
        .filter(col("borrowed_usd") > 0)
    )
    low_scores = scored.filter(col("credit_score") < WEAK_SCORE).select(
        "user", "credit_score"
    )
    top_borrowers = _top_n_per_group(
        borrow_totals.join(low_scores, "user"), "network", desc("borrowed_usd"), top_n
    )
    return top_borrowers.select(
        "network", "place", "user", "credit_score", "borrows", "borrowed_usd"
    )


def sample_per_band(
    scored: DataFrame, sample_size: int = 50, seed: int = 0
) -> DataFrame:
    """Sample uniformly within each band; `weight` is the number of wallets each sampled row represents.

    Wallets are ordered by a hash of seed and address, so the sample is independent of row order and partitioning.
    """
    banded = scored.select(
        "user", band_name(col("credit_score")).alias("band"), "credit_score"
    )
    weights = banded.groupBy("band").agg(
        (count("*") / least(count("*"), lit(sample_size))).alias("weight")
    )
    sampled = _top_n_per_group(banded, "band", xxhash64(lit(seed), "user"), sample_size)
    return sampled.join(broadcast(weights), "band").select(
        "user", "band", "credit_score", "weight"
    )


def _top_n_per_group(
    wallets: DataFrame, group_col: str, order_by: Column, top_n: int
) -> DataFrame:
    # Spark applies this limit in every task before the shuffle, so large groups do not cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(group_col).orderBy(order_by, "user")
    )
    return wallets.withColumn("place", row_number).filter(col("place") <= top_n)
