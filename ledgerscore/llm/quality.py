"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-size linear
model. The normal equations are summed per partition, so training uses every labelled document but
collects only one small matrix. Isotonic regression on leave-one-out scores then maps each score to the
observed fraction of good documents at that score.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, floor, stddev_pop

from ledgerscore.llm.arrays import Ragged, dictionary_encode_words, slices_by_text_size
from ledgerscore.llm.documents import text_or_empty
from ledgerscore.llm.tasks import Batches, merge_summaries
from ledgerscore.sources.scratch import materialize

NUM_FOURIER_FEATURES = 256
RIDGE_PENALTY = 0.01
CALIBRATION_BINS = 200
THRESHOLD = 0.5

# Character classes whose relative frequencies in a text are used as statistics.
_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "stops": ".,;:",
    "outcries": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
STATISTICS = (
    "length",
    "word_length",
    *_CHARACTER_CLASSES,
    "short_words",
    "letterless_words",
    "distinct_words",
    "commonest_word",
    "repeated_neighbours",
)
_SHORT_WORD_BYTES = 3
_MIN_STD = 0.05


def statistics(text: Column | str) -> Column:
    """Compute the `STATISTICS` of the full text as an array. A null or empty text produces zeros."""

    def compute_statistics(texts: pa.Array) -> pa.Array:
        return _to_list_array(
            np.vstack(
                [
                    _compute_text_statistics(texts[rows])
                    for rows in slices_by_text_size(texts)
                ]
            )
        )

    return arrow_udf(compute_statistics, "array<double>")(text_or_empty(text))


def _compute_text_statistics(texts: pa.Array) -> np.ndarray:
    data = Ragged.of_bytes(texts)
    num_rows = len(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), 1):
        byte_to_class[list(characters.encode())] = class_id
    classes = byte_to_class[data.values]
    class_counts = [
        np.diff(np.flatnonzero(classes == class_id).searchsorted(data.offsets))
        for class_id in range(1, len(_CHARACTER_CLASSES) + 1)
    ]

    words, vocab = dictionary_encode_words(
        pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    )
    word_lengths = pc.binary_length(vocab).to_numpy()
    doc_indices = words.owners()
    has_no_letters = pc.match_substring_regex(vocab, r"^\PL+$").to_numpy(
        zero_copy_only=False
    )
    doc_word_keys = (doc_indices * len(vocab) + words.values)[
        word_lengths[words.values] > 0
    ]
    unique_keys, term_counts = np.unique(doc_word_keys, return_counts=True)
    max_term_counts = np.zeros(num_rows, np.int64)
    np.maximum.at(max_term_counts, unique_keys // len(vocab), term_counts)
    word_counts = [
        words.sums(
            (word_lengths > 0) & (word_lengths <= _SHORT_WORD_BYTES) & ~has_no_letters
        ),
        words.sums(has_no_letters),
        np.bincount(unique_keys // len(vocab), minlength=num_rows),
        max_term_counts,
        np.bincount(
            doc_word_keys[1:][np.diff(doc_word_keys) == 0] // len(vocab),
            minlength=num_rows,
        ),
    ]

    num_bytes = np.maximum(data.lengths, 1)
    num_words = np.maximum(words.sums(word_lengths > 0), 1)
    ratios = [
        *(count / num_bytes for count in class_counts),
        *(count / num_words for count in word_counts),
    ]
    # The square root spreads out small ratios, where even a little noise indicates low quality.
    return np.column_stack(
        [
            np.log1p(data.lengths),
            np.log1p(words.sums(word_lengths) / num_words),
            *np.sqrt(ratios),
        ]
    )


class FourierMap(NamedTuple):
    """Random Fourier features that approximate a Gaussian kernel, followed by a constant 1 for the intercept."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, bandwidths: np.ndarray, size: int, seed: int) -> "FourierMap":
        """Sample a feature map for the kernel exp(-|(x - y) / bandwidths|^2 / 2)."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(bandwidths), size)) / bandwidths[:, None],
            rng.uniform(0, 2 * np.pi, size),
        )

    def features(self, stats: pa.ListArray) -> np.ndarray:
        """Return a feature matrix with one row per list of statistics."""
        angles = (
            stats.flatten().to_numpy().reshape(-1, len(self.frequencies))
            @ self.frequencies
            + self.phases
        )
        return np.column_stack(
            [np.cos(angles) * np.sqrt(2 / len(self.phases)), np.ones(len(stats))]
        )


class QualityModel(NamedTuple):
    """Ridge weights on Fourier features, with a monotonic calibration curve from scores to probabilities."""

    fourier: FourierMap
    weights: np.ndarray
    curve_scores: np.ndarray
    curve_probabilities: np.ndarray

    def probability(self, document_statistics: Column | str) -> Column:
        """Return the calibrated probability that a document is good, given its `statistics`."""

        def predict_proba(stats: pa.Array) -> pa.Array:
            scores = self.fourier.features(stats) @ self.weights
            return pa.array(
                np.interp(scores, self.curve_scores, self.curve_probabilities)
            )

        return arrow_udf(predict_proba, "double")(document_statistics)


def describe(documents: DataFrame) -> DataFrame:
    """Return (doc_id, statistics) for every row, materialized for reuse in training and scoring."""
    return materialize(
        documents.select("doc_id", statistics("text").alias("statistics"))
    )


def fit(
    doc_stats: DataFrame,
    labels: DataFrame,
    size: int = NUM_FOURIER_FEATURES,
    ridge: float = RIDGE_PENALTY,
    seed: int = 0,
) -> QualityModel:
    """Train on all documents in `doc_stats` that have a `quality` in `labels`: 1 for good, 0 for bad.

    Kernel bandwidths are estimated from all documents, labelled or not. Null labels and null ids are ignored,
    and multiple labels for one id are averaged. With no labelled documents, the model always predicts 0.5.
    """
    std_exprs = [
        stddev_pop(col("statistics")[index]) for index in range(len(STATISTICS))
    ]
    stds = np.fmax(np.array(doc_stats.agg(*std_exprs).first(), float), _MIN_STD)
    fourier = FourierMap.draw(stds * np.sqrt(len(STATISTICS)), size, seed)
    targets = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
    )
    examples = materialize(
        doc_stats.join(targets, "doc_id").select("statistics", "target")
    )
    gram, moments = _compute_normal_equations(examples, fourier)
    # Invert by eigendecomposition: OpenBLAS's threaded LU can deadlock in a process that has forked to start Spark.
    inverse = np.linalg.pinv(gram + ridge * np.eye(len(gram)), hermitian=True)
    weights = inverse @ moments
    return QualityModel(
        fourier,
        weights,
        *_fit_isotonic(_bin_leave_one_out_scores(examples, fourier, weights, inverse))
    )


def score(doc_stats: DataFrame, model: QualityModel) -> DataFrame:
    """Return (doc_id, score) for every row of `doc_stats`, including duplicates, null ids and empty texts."""
    return doc_stats.select("doc_id", model.probability("statistics").alias("score"))


def keep_good(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to rows whose text scores at least `threshold`, keeping all columns. Requires no shuffle."""
    return documents.filter(model.probability(statistics("text")) >= threshold)


def _compute_normal_equations(
    examples: DataFrame, fourier: FourierMap
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'y over all examples, where Z is the feature matrix and y the target vector."""
    size = len(fourier.phases) + 1

    def sum_matrices(matrices: Iterator[np.ndarray]) -> Batches:
        yield pa.record_batch(
            {"sums": [sum(matrices, np.zeros(size * (size + 1))).tobytes()]}
        )

    def compute_products(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            features = fourier.features(batch["statistics"])
            yield (features.T @ np.column_stack([features, batch["target"]])).ravel()

    def merge_partial_sums(batches: Batches) -> Batches:
        return sum_matrices(
            np.frombuffer(sums)
            for batch in batches
            for sums in batch["sums"].to_pylist()
        )

    partial_sums = examples.mapInArrow(
        lambda batches: sum_matrices(compute_products(batches)), "sums binary"
    )
    merged = merge_summaries(partial_sums, merge_partial_sums)["sums"].to_pylist()
    sums = sum(map(np.frombuffer, merged), np.zeros(size * (size + 1))).reshape(
        size, size + 1
    )
    return sums[:, :-1], sums[:, -1]


def _bin_leave_one_out_scores(
    examples: DataFrame, fourier: FourierMap, weights: np.ndarray, inverse: np.ndarray
) -> list:
    """Return (count, sum of scores, sum of targets) per leave-one-out score bin, in ascending order.
    Ridge regression gives these scores in closed form, so no refitting is needed."""

    def predict_leave_one_out(stats: pa.Array, targets: pa.Array) -> pa.Array:
        features = fourier.features(stats)
        leverage = np.einsum("ij,ij->i", features @ inverse, features)
        return pa.array(
            np.clip(
                (features @ weights - leverage * targets.to_numpy()) / (1 - leverage),
                0,
                1,
            )
        )

    scored = examples.select(
        "target",
        arrow_udf(predict_leave_one_out, "double")("statistics", "target").alias(
            "score"
        ),
    )
    bins = scored.groupBy(floor(col("score") * CALIBRATION_BINS))
    return [
        row[1:]
        for row in sorted(
            bins.agg(F.count("*"), F.sum("score"), F.sum("target")).collect()
        )
    ]


def _fit_isotonic(bins: list) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm (PAVA) and return each pool's mean score and mean target."""
    pools = []
    for pool in map(np.array, bins):
        while pools and pools[-1][2] / pools[-1][0] > pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, target_sums = np.array(pools or [(1, 0.5, 0.5)]).T
    return score_sums / counts, target_sums / counts


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).as_lists()
