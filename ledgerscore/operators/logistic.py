"""Ridge logistic regression for a few features, using Newton's method with one aggregation per iteration.

With few features, this converges to machine precision in about six passes over the data, whereas
a quasi-Newton solver takes dozens and stops at a slightly different point on every run.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, explode, expr, lit

from ledgerscore.functions.columns import constant_array, constant_table
from ledgerscore.functions.numbers import sum_columns

INTERCEPT = "intercept"

_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class LogisticModel:
    """A model of the log odds of label 1, with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    @property
    def saw_both_labels(self) -> bool:
        """Whether the training data had both classes. If not, the model predicts a constant 0 or 1."""
        return math.isfinite(self.intercept)

    def probability(self) -> Column:
        """Return the predicted probability of label 1."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum_columns([lit(self.intercept), *terms])))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as (term, weight) rows."""
        terms = {**self.weights, INTERCEPT: self.intercept}
        return constant_table(
            spark, [{"term": term, "weight": w} for term, w in terms.items()]
        )

    @classmethod
    def from_table(cls, df: DataFrame) -> "LogisticModel":
        """Load a model from the output of `to_table`."""
        terms = dict(df.select("term", "weight").collect())
        return cls(terms.pop(INTERCEPT), terms)


def fit_logistic(
    rows: DataFrame, feature_cols: Sequence[str], l2_penalty: float
) -> LogisticModel:
    """Minimise the mean log loss on `label` plus `l2_penalty` times the sum of the squared weights."""
    return _TrainingSet(rows, feature_cols).solve(
        np.full(len(feature_cols), l2_penalty)
    )


def fit_logistic_with_prior(
    rows: DataFrame, feature_cols: Sequence[str], prior_std: float
) -> LogisticModel:
    """Fit with a Gaussian prior on the weight of each standardised feature.

    The prior shrinks predictions towards the base rate on small datasets and weakens as rows are added.
    """
    training_set = _TrainingSet(rows, feature_cols)
    return training_set.solve(
        (training_set.spreads / prior_std) ** 2 / (2 * max(training_set.size, 1))
    )


class _TrainingSet:
    """Training data with features standardised to keep the Newton system well conditioned."""

    def __init__(self, rows: DataFrame, feature_cols: Sequence[str]):
        self.size, self.rate, means, stds = rows.agg(
            count("*"),
            avg("label"),
            array(*map(avg, feature_cols)),
            array(*map(F.std, feature_cols)),
        ).first()
        self.inputs = list(feature_cols)
        self.means = np.array([mean or 0.0 for mean in means])
        self.spreads = np.array([std if (std or 0) > 1e-9 else 1.0 for std in stds])
        standardised = [
            ((col(name) - float(mean)) / float(std)).alias(f"x{i}")
            for i, (name, mean, std) in enumerate(
                zip(feature_cols, self.means, self.spreads), 1
            )
        ]
        self.rows = rows.select("label", lit(1.0).alias("x0"), *standardised)

    def solve(self, penalties: np.ndarray) -> LogisticModel:
        if not self.rate or self.rate == 1:
            return LogisticModel(
                math.inf if self.rate else -math.inf, dict.fromkeys(self.inputs, 0.0)
            )
        standardised_weights = self._minimise(
            np.concatenate([[0.0], penalties / self.spreads**2])
        )
        weights = standardised_weights[1:] / self.spreads
        intercept = float(standardised_weights[0] - weights @ self.means)
        return LogisticModel(intercept, dict(zip(self.inputs, weights.tolist())))

    def _minimise(self, penalties: np.ndarray) -> np.ndarray:
        weights = np.zeros(len(penalties))
        step = np.zeros(len(penalties))
        weights[0], best_objective = math.log(self.rate / (1 - self.rate)), math.inf
        for _ in range(_MAX_ITERATIONS):
            trial = weights - step
            loss, gradient, hessian = self._derivatives(trial)
            objective = loss + penalties @ trial**2
            if objective > best_objective + 1e-12:
                step /= 2
                continue
            weights = trial
            best_objective = objective
            gradient = gradient + 2 * penalties * trial
            step = np.linalg.solve(hessian + np.diag(2 * penalties), gradient)
            if gradient @ step < _CONVERGENCE_TOLERANCE:
                return weights - step
        raise RuntimeError(
            f"logistic regression did not converge in {_MAX_ITERATIONS} passes"
        )

    def _derivatives(self, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        term_indices = range(len(weights))
        upper_triangle = np.triu_indices(len(weights))
        # Pass the weights as a column rather than literals so the generated code is the same each iteration.
        with_weights = self.rows.withColumn(
            "w", explode(constant_array([weights.tolist()], "array<double>"))
        )
        log_odds = " + ".join(f"w[{i}] * x{i}" for i in term_indices)
        predictions = with_weights.selectExpr("*", f"{log_odds} AS z").selectExpr(
            "*", "1 / (1 + exp(-z)) AS p"
        )
        loss, gradient, hessian_entries = predictions.agg(
            expr("sum(greatest(z, 0) + log1p(exp(-abs(z))) - label * z)"),
            array(*(expr(f"sum((p - label) * x{i})") for i in term_indices)),
            array(
                *(
                    expr(f"sum(p * (1 - p) * x{i} * x{j})")
                    for i, j in zip(*upper_triangle)
                )
            ),
        ).first()
        hessian = np.zeros((len(weights), len(weights)))
        hessian[upper_triangle] = hessian.T[upper_triangle] = hessian_entries
        return loss / self.size, np.array(gradient) / self.size, hessian / self.size
