"""Tests for the quality classifier: hand-computed statistics, the dense ridge solution and held-out accuracy."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from ledgerscore.llm import jobs, quality
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    documents,
    generate_prose,
)


def generate_low_quality_text(seed: int) -> str:
    """Generate prose degraded by all-caps exclamations, separators or word repetition."""
    words = generate_prose(seed).split()
    return ["!! ".join(words).upper(), " | ".join(words), " ".join(words[:1] * 100)][
        seed % 3
    ]


TRAINING_ROWS = [
    (seed, generate_prose(seed) if seed % 2 else generate_low_quality_text(seed))
    for seed in range(100, 220)
]


def labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_statistics_match_hand_computed_values(spark):
    actual_df = documents(spark, [(1, " Go go go, 42 42\n#stop! "), (2, None)]).select(
        "doc_id", quality.statistics("text")
    )
    ratios = [
        1 / 24,
        4 / 24,
        1 / 24,
        1 / 24,
        1 / 24,
        1 / 24,
        3 / 6,
        2 / 6,
        5 / 6,
        2 / 6,
        1 / 6,
    ]
    expected = [math.log(25), math.log1p(17 / 6), *map(math.sqrt, ratios)]
    assert dict(actual_df.collect()) == {
        1: pytest.approx(expected),
        2: [0.0] * len(quality.STATISTICS),
    }


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = quality.FourierMap.draw(bandwidths, 20_000, seed=0).features(
        pa.array(points.tolist())
    )[:, :-1]
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_distributed_fit_matches_dense_ridge_and_filters_low_quality(
    spark, unmerged_partitions, as_on_a_cluster
):
    stats_df = quality.describe(documents(spark, TRAINING_ROWS))
    dirty_labels = [(None, 1), (100, None), (101, 1), (999, 0)]
    model = quality.fit(
        stats_df,
        labels(
            spark, [(doc_id, doc_id % 2) for doc_id, _ in TRAINING_ROWS] + dirty_labels
        ),
    )
    table = stats_df.toArrow()
    features = model.fourier.features(table["statistics"].combine_chunks())
    targets = table["doc_id"].to_numpy() % 2
    gradient = (
        features.T @ (features @ model.weights - targets)
        + quality.RIDGE_PENALTY * model.weights
    )
    assert np.abs(gradient).max() < 1e-8
    assert (np.diff(model.curve_scores) > 0).all() and (
        np.diff(model.curve_probabilities) >= 0
    ).all()

    high_quality_rows = [
        (None, generate_prose(1)),
        (2, generate_prose(2)),
        (2, generate_prose(2)),
    ]
    unseen_df = documents(
        spark,
        [
            *high_quality_rows,
            *((seed, generate_low_quality_text(seed)) for seed in range(6)),
        ],
    )
    assert_same_rows(
        assert_columns_untouched(quality.keep_good(unseen_df, model), unseen_df),
        high_quality_rows,
    )
    scores = quality.score(
        quality.describe(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scores
    )


@pytest.mark.parametrize(
    "rows, known, expected",
    [([], [(1, 1)], None), (EDGE_CASE_ROWS, [], 0.5), (EDGE_CASE_ROWS, [(3, 1)], 1.0)],
)
def test_fit_handles_empty_or_minimal_training_data(spark, rows, known, expected):
    stats_df = quality.describe(documents(spark, rows))
    scores_df = quality.score(stats_df, quality.fit(stats_df, labels(spark, known)))
    assert_same_rows(scores_df, [(doc_id, expected) for doc_id, _ in rows])


def test_job_is_accurate_and_calibrated_on_held_out_documents(spark, larger_data):
    scored_df = jobs.quality_scores(spark, larger_data).join(
        spark.read.parquet(f"{larger_data}/labels.parquet"), "doc_id"
    )
    held_out_by_label = scored_df.filter("held_out").groupBy("quality")
    low_quality, high_quality = sorted(
        held_out_by_label.agg(
            avg("predicted").alias("kept"), F.sum("score"), count("*")
        ).collect()
    )
    assert high_quality.kept > 0.98 and low_quality.kept < 0.05
    assert (low_quality[2] + high_quality[2]) / high_quality[3] == pytest.approx(
        1, abs=0.02
    )
