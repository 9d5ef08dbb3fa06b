"""Models trained on wallet outcomes: defaults and liquidations."""

from collections.abc import Mapping

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    substring,
    when,
)

from ledgerscore.analysis.validation import score_at_cutoff, discrimination_metrics
from ledgerscore.functions.columns import aliased
from ledgerscore.functions.numbers import finite_or_zero, log_scale, min_max_scale
from ledgerscore.functions.times import DAY
from ledgerscore.ledger.cleaning import BORROW, LIQUIDATION, REPAY
from ledgerscore.operators.logistic import (
    LogisticModel,
    fit_logistic,
    fit_logistic_with_prior,
)
from ledgerscore.scoring.features import (
    WALLET_AGE,
    TRANSACTION_COUNT,
    LAST_TRANSACTION_DATE,
    REPAY_RATIO,
    TOTAL_VOLUME,
)
from ledgerscore.scoring.model import INPUTS, get_scaled_input_columns
from ledgerscore.sources.scratch import materialize
from ledgerscore.sources.tables import Table

# Wallets whose address ends in one of these form the test set, giving a deterministic 25% holdout.
TEST_ADDRESS_SUFFIXES = ("0", "1", "2", "3")

# Expected size of the change in log odds per standard deviation of a feature.
PRIOR_STD = 0.2

WEIGHT_PENALTY = 0.0005


def behaviour_features() -> dict[str, Column]:
    """Build model inputs from wallet features. All are finite and none is heavy-tailed."""
    borrows = col(BORROW)
    liquidations = col(LIQUIDATION)
    repays = col(REPAY)
    return {
        "log_transactions": log1p(TRANSACTION_COUNT),
        "age": col(WALLET_AGE).cast("double"),
        "log_volume": log_scale(F.abs(finite_or_zero(col(TOTAL_VOLUME)))),
        "log_liquidations": log1p(liquidations),
        "ever_liquidated": (liquidations > 0).cast("double"),
        "borrow_share": borrows / col(TRANSACTION_COUNT),
        "repay_share": repays / (borrows + repays + 1),
        "liquidation_share": liquidations / (borrows + liquidations + 1),
        "repaid_fraction": min_max_scale(finite_or_zero(col(REPAY_RATIO)), 0.0, 1.0),
    }


def predict(
    wallets: DataFrame, features: Mapping[str, Column], model_table: Table
) -> DataFrame:
    """Fit a logistic model for `label` on the training split, save it, and apply the saved model to all wallets.

    Adds each wallet's `split` and `probability`.
    """
    is_test = substring("user", -1, 1).isin(*TEST_ADDRESS_SUFFIXES)
    split = (
        when(col("label").isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )
    passthrough_cols = [
        name for name in ("user", "label", "credit_score") if name in wallets.columns
    ]
    dataset = materialize(
        wallets.select(*passthrough_cols, split.alias("split"), *aliased(features))
    )
    fitted_model = fit_logistic_with_prior(
        dataset.filter(col("split") == "train"), list(features), PRIOR_STD
    )
    saved_model = LogisticModel.from_table(
        model_table.replace(fitted_model.to_table(dataset.sparkSession))
    )
    return dataset.select(
        *passthrough_cols, "split", saved_model.probability().alias("probability")
    )


def forecast_liquidations(
    ledger: DataFrame, cutoff: int, model_table: Table
) -> DataFrame:
    """Predict each borrower's probability of liquidation after `cutoff` from its earlier activity."""
    is_borrow = col("type") == BORROW
    is_recent = col("timestamp") >= cutoff - 30 * DAY
    recency_exprs = {
        "recent_txns": count_if(is_recent),
        "recent_borrows": count_if(is_recent & is_borrow),
        "last_borrow": F.max(when(is_borrow, col("timestamp"))),
    }
    base_feature_names = (
        "log_transactions",
        "ever_liquidated",
        "liquidation_share",
        "repaid_fraction",
    )
    features = {
        name: expr
        for name, expr in behaviour_features().items()
        if name in base_feature_names
    } | {
        "log_recent_txns": log1p("recent_txns"),
        "log_recent_borrows": log1p("recent_borrows"),
        "log_idle_days": log1p((cutoff - col(LAST_TRANSACTION_DATE)) / DAY),
        "log_days_since_borrow": log1p((cutoff - col("last_borrow")) / DAY),
    }
    borrowers = score_at_cutoff(ledger, cutoff, recency_exprs).filter(col(BORROW) > 0)
    labelled = borrowers.withColumn("label", col("liquidated_later").cast("int"))
    return predict(labelled, features, model_table)


def held_out_metrics(predictions: DataFrame) -> DataFrame:
    """Return (metric, value) rows for the test split: AUC, log loss, and the AUC of `credit_score` if present."""
    test_set = predictions.filter(col("split") == "test")
    probability = col("probability")
    likelihood = greatest(
        when(col("label") == 1, probability).otherwise(1 - probability), lit(1e-15)
    )
    metrics = test_set.agg(
        lit("log_loss").alias("metric"), avg(-log(likelihood)).alias("value")
    )
    ranking_scores = {"auc": -probability}
    if "credit_score" in test_set.columns:
        ranking_scores["standard_score_auc"] = col("credit_score")
    for name, score in ranking_scores.items():
        metrics = metrics.union(
            discrimination_metrics(test_set, score).select(lit(name), "auc")
        )
    return metrics


def fit_score_weights(labelled: DataFrame) -> DataFrame:
    """Fit a logistic model on the scaled inputs and return (term, weight) rows. Positive weights mean lower risk."""
    repaid_label = (1 - col("label")).alias("label")
    training_set = materialize(
        labelled.select(repaid_label, *aliased(get_scaled_input_columns()))
    )
    model = fit_logistic(training_set, INPUTS, WEIGHT_PENALTY)
    weight = when(lit(model.saw_both_labels), col("weight"))
    return model.to_table(training_set.sparkSession).withColumn("weight", weight)


def calibrate(labelled: DataFrame) -> DataFrame:
    """Estimate the `default_probability` of each credit score with non-increasing isotonic regression."""
    per_score = materialize(
        labelled.groupBy("credit_score").agg(
            count("*").alias("wallets"), F.sum("label").alias("defaults")
        )
    )
    if per_score.isEmpty():
        return per_score.withColumn("default_probability", lit(None).cast("double"))
    default_rates = per_score.withColumns(
        {
            "score": col("credit_score").cast("double"),
            "rate": col("defaults") / col("wallets"),
        }
    )
    regression = IsotonicRegression(
        isotonic=False,
        featuresCol="score",
        labelCol="rate",
        weightCol="wallets",
        predictionCol="default_probability",
    )
    return regression.fit(default_rates).transform(default_rates).drop("score", "rate")
