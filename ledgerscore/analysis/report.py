"""The score report: overview, histogram, risk bands and cohort statistics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    percentile,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from ledgerscore.functions.bands import (
    FOUR_BANDS,
    HIGH_RISK,
    LOW_RISK,
    THREE_BANDS,
    Band,
    band_name,
    equal_bins,
)
from ledgerscore.functions.columns import explode_rows
from ledgerscore.functions.numbers import is_finite, sum_where
from ledgerscore.operators.quantiles import QUARTILES, approximate_quantiles, describe
from ledgerscore.scoring.features import (
    FIRST_TRANSACTION_DATE,
    LAST_TRANSACTION_DATE,
    STANDARD_SPEC,
)
from ledgerscore.scoring.model import explode_inputs, selected_inputs
from ledgerscore.sources.scratch import materialize
from ledgerscore.sources.tables import Table, publish

HISTOGRAM_BIN_WIDTH = 50

SCORED_COLUMNS = ("user", *STANDARD_SPEC.columns, "credit_score")


def overview(scores_df: DataFrame, wallets: Column | int = 1) -> DataFrame:
    """Return exact score statistics as one row. Here and below, `wallets` weights each row of `scores_df`."""
    score, wallets = col("credit_score"), lit(wallets)
    n, total, sum_squares = (
        F.sum(wallets * term).cast("decimal(18, 0)")
        for term in (1, score, score * score)
    )
    variance = try_divide(
        (n * sum_squares - total * total).cast("double"), (n * (n - 1)).cast("double")
    )
    return scores_df.agg(
        zeroifnull(n).cast("long").alias("wallets"),
        (total.cast("double") / n).alias("mean"),
        percentile(score, 0.5, wallets).alias("median"),
        sqrt(variance).alias("std"),
        F.min(score).alias("min"),
        F.max(score).alias("max"),
    )


def band_counts(
    scores_df: DataFrame, bands: Sequence[Band] = THREE_BANDS, wallets: Column | int = 1
) -> DataFrame:
    """Count the `wallets` in each band, including empty bands, with their `pct` of the total."""
    counts = array(
        *(sum_where(band.holds(col("credit_score")), lit(wallets)) for band in bands)
    )
    totals_df = scores_df.agg(
        F.sum(lit(wallets)).alias("everyone"), counts.alias("counts")
    )
    rows = [
        {"band": band.name, "wallets": get("counts", i)} for i, band in enumerate(bands)
    ]
    pct = try_divide(100.0 * col("wallets"), "everyone")
    return totals_df.select("everyone", explode_rows(rows)).select(
        "band", "wallets", pct.alias("pct")
    )


def histogram(
    scores_df: DataFrame,
    bin_width: int = HISTOGRAM_BIN_WIDTH,
    wallets: Column | int = 1,
) -> DataFrame:
    """Count the `wallets` in each score bin [`bin_lo`, `bin_hi`). The last bin includes the maximum score."""
    bin_lo = col("band").cast("int")
    bins_df = band_counts(scores_df, equal_bins(bin_width), wallets)
    return bins_df.select(
        bin_lo.alias("bin_lo"), (bin_lo + bin_width).alias("bin_hi"), "wallets"
    )


def report_table(scores_df: DataFrame, wallets: Column | int = 1) -> DataFrame:
    """Combine the overview, histogram and three risk bands into one (section, item, metric, value) table."""
    bins_df = histogram(scores_df, wallets=wallets)
    sections = {
        "overview": overview(scores_df, wallets).withColumn("item", lit("all")),
        "histogram": bins_df.select(
            col("bin_lo").cast("string").alias("item"), "wallets"
        ),
        "band": band_counts(scores_df, wallets=wallets).withColumnRenamed(
            "band", "item"
        ),
    }
    section_dfs = [
        df.unpivot("item", None, "metric", "value").select(
            lit(section).alias("section"), "item", "metric", col("value").cast("double")
        )
        for section, df in sections.items()
    ]
    return reduce(DataFrame.unionByName, section_dfs)


def cohort(scored_df: DataFrame, band: Band) -> DataFrame:
    """Return the wallets in one band, with their features and scores."""
    return scored_df.filter(band.holds(col("credit_score"))).select(*SCORED_COLUMNS)


def describe_columns(
    wallets: DataFrame, column_names: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact statistics over each named column's finite values. Standard deviation is null for dates."""
    return _describe_unpivoted(wallets.select(*by, _unpivot_columns(column_names)), by)


def cohort_statistics(scored_df: DataFrame) -> DataFrame:
    """Compute exact statistics of every feature and the score for the High Risk and Low Risk bands."""
    return describe_columns(
        _filter_outer_bands(scored_df), SCORED_COLUMNS[1:], by=["band"]
    )


def cohort_statistics_by_type(scored_df: DataFrame) -> DataFrame:
    """Compute cohort statistics of 'count' and 'total_usd' by type from `per_type`, with other columns under 'all'."""
    banded_df = _filter_outer_bands(scored_df)
    overall_columns = [
        name for name in scored_df.columns if name not in ("user", "per_type")
    ]
    per_type_df = banded_df.select("band", inline("per_type")).withColumnRenamed(
        "n", "count"
    )
    unpivoted_df = per_type_df.select(
        "band", "type", _unpivot_columns(["count", "total_usd"])
    )
    return _describe_unpivoted(
        unpivoted_df.union(
            banded_df.select("band", lit("all"), _unpivot_columns(overall_columns))
        ),
        ["band", "type"],
    )


def _filter_outer_bands(scored_df: DataFrame) -> DataFrame:
    return scored_df.withColumn(
        "band", band_name(col("credit_score"), (HIGH_RISK, LOW_RISK))
    ).dropna(subset="band")


def _unpivot_columns(column_names: Sequence[str]) -> Column:
    return explode_rows(
        {"column_name": name, "value": col(name).cast("double")}
        for name in column_names
    )


def _describe_unpivoted(unpivoted_df: DataFrame, by: Sequence[str]) -> DataFrame:
    std = when(
        ~col("column_name").isin(FIRST_TRANSACTION_DATE, LAST_TRANSACTION_DATE),
        col("std"),
    )
    return (
        describe(unpivoted_df, [*by, "column_name"], "value")
        .withColumn("std", std)
        .drop("non_finite")
    )


def sketched_cohort_quartiles(scored_df: DataFrame) -> DataFrame:
    """Compute approximate quartiles of the model inputs in each band, without a sort."""
    band = band_name(col("credit_score")).alias("band")
    values_df = scored_df.select("*", band).select(
        "band", explode_inputs(selected_inputs(scored_df))
    )
    finite_df = values_df.filter(is_finite(col("value")))
    return approximate_quantiles(finite_df, ["band", "feature"], "value", QUARTILES)


def publish_report(scored_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the scored wallets and all report tables, and return the main report table."""
    wallets = publish(scored_df.select(*SCORED_COLUMNS), output_dir, "scored_wallets")
    publish(cohort_statistics(wallets), output_dir, "cohort_statistics")
    return publish_summaries(wallets, output_dir)


def publish_summaries(scores_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the report tables that depend only on the scores, and return the main report table."""
    # There are at most 1,001 distinct scores, so one partition can feed every table without further shuffles.
    score_counts_df = materialize(scores_df.groupBy("credit_score").count()).coalesce(1)
    publish(
        band_counts(score_counts_df, FOUR_BANDS, col("count")), output_dir, "four_bands"
    )
    return publish(report_table(score_counts_df, col("count")), output_dir, "report")


def publish_scores_csv(scores_df: DataFrame, output_dir: str) -> DataFrame:
    """Write `user,credit_score` as CSV, globally sorted by wallet, and read it back as a consumer would."""
    table = Table(scores_df.sparkSession, f"{output_dir}/scores_csv", file_format="csv")
    table.replace(scores_df.select("user", "credit_score").orderBy("user"))
    table.announce()
    # The CSV reader parses an empty address as null. Scored wallets are never null, so restore the empty string.
    return table.read_announced().fillna("", "user")
