"""The credit score model: a weighted sum of six min-max scaled inputs.

Each input goes through three stages. It is *selected* from the features, *prepared* by zeroing
non-finite values and log-transforming monetary amounts, and *scaled* to 0..1. The weighted sum, the
*raw score*, is then rescaled to 0..1000. Fitting needs only minima and maxima, so it takes two
small aggregations over the wallets, and scoring is then a projection without a shuffle.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct, when

from ledgerscore.functions.bands import to_score
from ledgerscore.functions.columns import (
    aliased,
    explode_rows,
    column,
    pushdown_barrier,
    constant_table,
)
from ledgerscore.functions.numbers import (
    sum_columns,
    finite_or_zero,
    log_scale,
    min_max_scale,
)
from ledgerscore.ledger.cleaning import BORROW, LIQUIDATION, read_ledger
from ledgerscore.operators.skew import broadcast_if_small
from ledgerscore.scoring.features import (
    WALLET_AGE,
    TRANSACTION_COUNT,
    REPAY_RATIO,
    STANDARD_SPEC,
    TOTAL_VOLUME,
    FeatureSpec,
    derive_features,
    collect_present_types,
    aggregate_wallet_totals,
)
from ledgerscore.sources.scratch import materialize_with_metric
from ledgerscore.sources.tables import Table

DEPOSIT_VOLUME = "Deposit_total_usd"

# The model's inputs, in order, with their standard weights.
WEIGHTS = {
    WALLET_AGE: 0.15,
    TRANSACTION_COUNT: 0.10,
    TOTAL_VOLUME: 0.15,
    REPAY_RATIO: 0.25,
    LIQUIDATION: -0.35,
    DEPOSIT_VOLUME: 0.20,
}
INPUTS = tuple(WEIGHTS)
MONETARY_INPUTS = (TOTAL_VOLUME, DEPOSIT_VOLUME)

RAW_SCORE = "raw_score"

Bounds = tuple[float, float]


def selected_inputs(
    features: DataFrame, spec: FeatureSpec = STANDARD_SPEC
) -> dict[str, Column]:
    """Map each model input to its feature column cast to double, or to 0 if the column is missing."""
    source_columns = dict(zip(INPUTS, INPUTS))
    source_columns[LIQUIDATION] = spec.counts.get(spec.roles.scored_liquidation)
    source_columns[DEPOSIT_VOLUME] = spec.volumes.get(spec.roles.scored_deposit)
    return {
        name: column(source).cast("double") if source in features.columns else lit(0.0)
        for name, source in source_columns.items()
    }


def finite_inputs(
    features: DataFrame, spec: FeatureSpec = STANDARD_SPEC
) -> dict[str, Column]:
    """Return the selected inputs with null and non-finite values replaced by 0."""
    return {
        name: finite_or_zero(value)
        for name, value in selected_inputs(features, spec).items()
    }


def prepared_inputs(
    features: DataFrame, spec: FeatureSpec = STANDARD_SPEC
) -> dict[str, Column]:
    """Return the finite inputs with monetary amounts log-transformed."""
    inputs = finite_inputs(features, spec)
    return inputs | {name: log_scale(inputs[name]) for name in MONETARY_INPUTS}


def get_scaled_input_columns() -> dict[str, Column]:
    """Return the scaled input columns of a scored DataFrame, keyed by input name."""
    return {name: col(f"scaled.{name}") for name in INPUTS}


def explode_inputs(inputs: Mapping[str, Column]) -> Column:
    """Return a generator column that unpivots the inputs into (feature, value) rows."""
    return explode_rows(
        {"feature": name, "value": value} for name, value in inputs.items()
    )


def fill_missing_input_rows(
    summary: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Ensure a per-`feature` summary has all six rows even if empty, filling `count_columns` with 0."""
    inputs = constant_table(
        summary.sparkSession, [{"feature": name} for name in INPUTS]
    )
    return inputs.join(summary, "feature", "left").fillna(0, list(count_columns))


def weighted_sum(inputs: Column, weights: Mapping[str, Column | float]) -> Column:
    """Compute the raw score from a struct of scaled inputs."""
    return sum_columns(inputs[name] * weight for name, weight in weights.items())


@dataclass(frozen=True)
class ScoreModel:
    """A fitted model: the weights, and the bounds of each prepared input and of the raw score."""

    weights: Mapping[str, float]
    bounds: Mapping[str, Bounds]

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        spec: FeatureSpec = STANDARD_SPEC,
        weights: Mapping[str, float] = WEIGHTS,
        input_bounds: Mapping[str, Bounds] | None = None,
    ) -> "ScoreModel":
        """Fit the scaling bounds on `features`, using `input_bounds` for the inputs if provided.

        `features` is scanned up to twice, so it should be materialized, as by `build_features`.
        """
        if unknown := set(weights) - set(INPUTS):
            raise ValueError(
                f"weights for unknown inputs: {', '.join(sorted(unknown))}"
            )
        inputs = prepared_inputs(features, spec)
        input_bounds = input_bounds or _bounds(features, inputs)
        raw_scores = _with_raw_score(features, inputs, input_bounds, weights)
        return cls(
            weights,
            {**input_bounds, **_bounds(raw_scores, {RAW_SCORE: col(RAW_SCORE)})},
        )

    def score(
        self, features: DataFrame, spec: FeatureSpec = STANDARD_SPEC
    ) -> DataFrame:
        """Add the `scaled` struct, `raw_score` and `credit_score`, clipping to the fitted bounds."""
        raw_scores = _with_raw_score(
            features, prepared_inputs(features, spec), self.bounds, self.weights
        )
        return _with_credit_score(raw_scores, self.bounds[RAW_SCORE])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a table of (term, weight, low, high)."""
        terms = [
            {
                "term": term,
                "weight": float(self.weights.get(term, 0)),
                "low": low,
                "high": high,
            }
            for term, (low, high) in self.bounds.items()
        ]
        Table(spark, path).replace(constant_table(spark, terms))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScoreModel":
        """Load the latest model saved at `path`."""
        terms = {
            row.term: row for row in Table(spark, path).read().take(len(INPUTS) + 1)
        }
        bounds = {term: (row.low, row.high) for term, row in terms.items()}
        return cls({name: terms[name].weight for name in INPUTS}, bounds)


def score_population(
    features: DataFrame, spec: FeatureSpec = STANDARD_SPEC
) -> DataFrame:
    """Fit and score on the same wallets, so that the lowest scores 0 and the highest 1000."""
    return ScoreModel.fit(features, spec).score(features, spec)


def score_ledger(
    ledger: DataFrame, extra_aggs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return every wallet in a ledger with its features, any `extra_aggs`, and its score.

    The input bounds are collected while the features are materialized, which saves a scan.
    """
    provisional_features = derive_features(
        aggregate_wallet_totals(ledger, extra=extra_aggs)
    )
    metrics = struct(
        collect_present_types(), _min_max_expr(prepared_inputs(provisional_features))
    )
    materialized, (present_types, min_max_pairs) = materialize_with_metric(
        provisional_features, metrics
    )
    spec = STANDARD_SPEC.among(present_types)
    bounds = _as_bounds(INPUTS, min_max_pairs)
    if spec.roles.repay is None or spec.roles.borrow is None:
        bounds[REPAY_RATIO] = (0.0, 0.0)
    features = derive_features(materialized, spec)
    return ScoreModel.fit(features, input_bounds=bounds).score(features)


def read_scored_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `wallet_txns` from `data_dir` and return each wallet's features and standard score."""
    return score_ledger(read_ledger(spark, data_dir))


def score_populations(totals: DataFrame, group_col: str) -> DataFrame:
    """Score each `group_col` value as a separate population. `totals` should be cheap to rescan."""

    def join_group_bounds(
        df: DataFrame, exprs: Mapping[str, Column]
    ) -> tuple[DataFrame, dict[str, tuple[Column, Column]]]:
        min_max_exprs = {
            name: array(F.min(expr), F.max(expr)) for name, expr in exprs.items()
        }
        group_bounds = df.groupBy(group_col).agg(
            struct(*aliased(min_max_exprs)).alias("_bounds")
        )
        pairs = {name: col("_bounds")[name] for name in exprs}
        joined = df.join(broadcast_if_small(group_bounds), group_col)
        return joined, {name: (pair[0], pair[1]) for name, pair in pairs.items()}

    features = derive_features(totals)
    inputs = prepared_inputs(features)
    features, bounds = join_group_bounds(features, {**inputs, BORROW: col(BORROW)})
    # In a group with no borrows the repay ratio is 0 for every wallet, so collapse its range.
    low, high = bounds[REPAY_RATIO]
    bounds[REPAY_RATIO] = (low, when(bounds[BORROW][1] > 0, high).otherwise(low))
    raw_scores = _with_raw_score(features, inputs, bounds, WEIGHTS).drop("_bounds")
    raw_scores, bounds = join_group_bounds(raw_scores, {RAW_SCORE: col(RAW_SCORE)})
    return _with_credit_score(raw_scores, bounds[RAW_SCORE]).select(
        group_col, "user", TRANSACTION_COUNT, "credit_score"
    )


def _bounds(df: DataFrame, exprs: Mapping[str, Column]) -> dict[str, Bounds]:
    return _as_bounds(exprs, df.agg(_min_max_expr(exprs)).first()[0])


def _min_max_expr(exprs: Mapping[str, Column]) -> Column:
    return array(*(array(F.min(expr), F.max(expr)) for expr in exprs.values()))


def _as_bounds(
    names: Iterable[str], min_max_pairs: Sequence[Sequence[float | None]]
) -> dict[str, Bounds]:
    return {
        name: (low or 0.0, high or 0.0)
        for name, (low, high) in zip(names, min_max_pairs)
    }


def _with_raw_score(
    features: DataFrame,
    inputs: Mapping[str, Column],
    bounds: Mapping[str, Bounds | tuple[Column, Column]],
    weights: Mapping[str, float],
) -> DataFrame:
    scaled = {
        name: min_max_scale(value, *bounds[name]) for name, value in inputs.items()
    }
    with_scaled = features.withColumn("scaled", struct(*aliased(scaled)))
    return with_scaled.withColumn(RAW_SCORE, weighted_sum(col("scaled"), weights))


def _with_credit_score(
    raw_scores: DataFrame, bounds: Bounds | tuple[Column, Column]
) -> DataFrame:
    score = to_score(min_max_scale(col(RAW_SCORE), *bounds))
    return raw_scores.withColumn("credit_score", pushdown_barrier(score))
