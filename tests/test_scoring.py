"""Tests for the cleaning and scoring rules, using examples small enough to verify by hand."""

import json
import math
from datetime import UTC, date, datetime

import pytest
from py4j.protocol import Py4JJavaError

from ledgerscore.analysis import report
from ledgerscore.functions.bands import FOUR_BANDS, extend_to_max_score
from ledgerscore.ledger.cleaning import MissingColumnsError, clean
from ledgerscore.plans import scores, variants
from ledgerscore.scoring.features import build_features
from ledgerscore.scoring.model import ScoreModel, score_ledger, score_population
from ledgerscore.sources.exports import read_json_records
from ledgerscore.sources.tables import Table
from tests.samples import DAY, START, write_data_folder, txn

EXAMPLE = [
    txn("w1", "Deposit", START, "1000", "2"),
    txn("w1", "Borrow", START + 10 * DAY, "499"),
    txn("w1", "Repay", START + 40 * DAY, "500"),
    txn("w1", "RedeemUnderlying", START + 100 * DAY, "500", "2"),
    txn("w2", "Deposit", START, "100"),
    txn("w2", "Borrow", START + DAY, "99"),
    txn("w2", "LiquidationCall", START + 20 * DAY, None, None),
    txn("w2", "LiquidationCall", START + 21 * DAY, None, None),
    txn("w3", "Deposit", START + 4 * DAY, "10"),
    txn("w4", "Deposit", START + DAY - 3600, "abc"),
    txn("w4", "Deposit", START + DAY + 3600, "50", "0.5"),
    txn("w5", "Deposit", START, "400"),
    txn("w5", "Borrow", START + 5 * DAY, "199"),
    txn("w5", "Repay", START + 50 * DAY, "100"),
    txn(None, "Deposit", START, "9999"),
]
EXAMPLE_SCORES = {"w1": 1000, "w2": 0, "w3": 65, "w4": 162, "w5": 626}

FLAT_SCHEMA = (
    "user string, type string, timestamp long, amount string, assetPriceUSD string"
)


def collect_scores(scores_df) -> dict[str, int]:
    return dict(scores_df.select("user", "credit_score").collect())


def collect_features(spark, rows) -> dict:
    return {
        row.user: row
        for row in build_features(
            clean(spark.createDataFrame(rows, FLAT_SCHEMA))
        ).collect()
    }


def test_worked_example(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, wallet_txns=EXAMPLE)
    assert collect_scores(scores.credit_scores(spark, data_dir)) == EXAMPLE_SCORES
    raw_scores = [
        row.raw_score
        for row in scores.scaled_model_inputs(spark, data_dir).orderBy("user").collect()
    ]
    assert raw_scores == pytest.approx(
        [0.85, -0.059492, 0.0, 0.088279, 0.510542], abs=1e-6
    )


@pytest.mark.parametrize("lines", [False, True])
def test_worked_example_from_json_with_inferred_schema(spark, tmp_path, lines):
    records = [
        row | {"_id": {"$oid": "x"} if index % 2 else "x"}
        for index, row in enumerate(EXAMPLE)
    ]
    text = (
        "\n".join(map(json.dumps, records)) if lines else json.dumps(records, indent=2)
    )
    (tmp_path / "export.json").write_text(text)
    ledger = clean(read_json_records(spark, tmp_path / "export.json", lines=lines))
    assert {row.id for row in ledger.collect()} == {"x"}
    assert collect_scores(score_ledger(ledger)) == EXAMPLE_SCORES


def test_reading_truncated_json_raises(spark, tmp_path):
    (tmp_path / "export.json").write_text(json.dumps(EXAMPLE)[:-20])
    with pytest.raises(Py4JJavaError, match="FAILFAST"):
        read_json_records(spark, tmp_path / "export.json").collect()


def test_scores_are_relative_to_population_unless_bounds_are_saved(spark, tmp_path):
    features_df = scores.wallet_features(
        spark, write_data_folder(tmp_path, wallet_txns=EXAMPLE)
    )
    without_lowest_df = features_df.filter("user <> 'w2'")
    assert collect_scores(score_population(without_lowest_df))["w3"] == 0
    ScoreModel.fit(features_df).save(spark, tmp_path / "model")
    assert (
        collect_scores(
            ScoreModel.load(spark, tmp_path / "model").score(without_lowest_df)
        )["w3"]
        == 65
    )


def test_weights_are_configurable_and_missing_features_are_constant(spark):
    features_df = spark.createDataFrame(
        [("a", 1), ("b", 2), ("c", 5)], "user string, transaction_count long"
    )
    assert collect_scores(score_population(features_df)) == {
        "a": 0,
        "b": 250,
        "c": 1000,
    }
    inverted_model = ScoreModel.fit(features_df, weights={"transaction_count": -1.0})
    assert collect_scores(inverted_model.score(features_df)) == {
        "a": 1000,
        "b": 750,
        "c": 0,
    }
    with pytest.raises(ValueError, match="unknown inputs: votes"):
        ScoreModel.fit(features_df, weights={"votes": 1.0})


def test_amounts_parse_as_ascii_decimals_or_default_to_zero(spark):
    cases = {
        " 12\t": 12.0,
        "+1.5E3": 1500.0,
        ".5": 0.5,
        "5.": 5.0,
        "2" + "0" * 21: 2e21,
    }
    cases |= {"-INF": -math.inf, "Infinity": math.inf, "1e999": math.inf}
    cases |= dict.fromkeys(
        [None, "", "NaN", "1,250", "250d", "1f", "0x1p3", "１２", "1e", "\x001"], 0.0
    )
    ledger = clean(
        spark.createDataFrame([("w", "t", 0, text, "1") for text in cases], FLAT_SCHEMA)
    )
    assert [row.amountUSD for row in ledger.collect()] == list(cases.values())


def test_wallet_age_counts_whole_days(spark):
    spans = {"short": [0, DAY - 1], "day": [0, DAY], "undated": [None, -1]}
    features = collect_features(
        spark,
        [(user, "t", time, "1", "1") for user, span in spans.items() for time in span],
    )
    assert [features[user].wallet_age_days for user in spans] == [0, 1, 0]
    assert features["undated"].first_transaction_date is None


def test_ratio_is_zero_for_all_wallets_unless_both_txn_types_exist(spark):
    repayment = ("a", "Repay", 0, "500", "1")
    null_user_borrow = (None, "Borrow", 0, "1", "1")
    assert (
        collect_features(spark, [repayment, null_user_borrow])[
            "a"
        ].repay_to_borrow_ratio
        == 0
    )
    features = collect_features(spark, [repayment, ("b", "Borrow", 0, "-1", "1")])
    assert (
        features["a"].repay_to_borrow_ratio,
        features["b"].repay_to_borrow_ratio,
    ) == (500, None)


@pytest.mark.parametrize(
    ("time", "data_type", "unit"),
    [
        (START * 1000 + 999, "long", "ms"),
        (START * 10**9, "long", "ns"),
        ("2024-01-01T00:00:00", "string", "s"),
        (datetime(2024, 1, 1, tzinfo=UTC), "timestamp", "s"),
        (datetime(2024, 1, 1), "timestamp_ntz", "s"),
        (date(2024, 1, 1), "date", "s"),
    ],
)
def test_timestamps_are_normalized_to_epoch_seconds(
    spark, as_on_a_cluster, time, data_type, unit
):
    raw_df = spark.createDataFrame(
        [("w", "t", time, "1", "1")], FLAT_SCHEMA.replace("long", data_type)
    )
    assert clean(raw_df, unit).first().timestamp == START


def test_parses_json_string_payloads(spark):
    payloads = [
        '{"type": "Repay", "amount": 4, "assetPriceUSD": "0.5"}',
        "no JSON",
        None,
    ]
    rows = [("w", 0, payload) for payload in payloads]
    ledger = clean(
        spark.createDataFrame(
            rows, "userWallet string, timestamp long, actionData string"
        )
    )
    assert [(row.type, row.amountUSD) for row in ledger.collect()] == [
        ("Repay", 2),
        ("nan", 0),
        ("nan", 0),
    ]


def test_error_lists_missing_columns(spark):
    raw_df = spark.createDataFrame([], FLAT_SCHEMA)
    with pytest.raises(
        MissingColumnsError, match=r"userWallet\), assetPriceUSD, type or .*action"
    ):
        clean(raw_df.drop("user", "type", "assetPriceUSD"))


def test_ids_are_generated_and_missing_type_falls_back_to_action(spark):
    raw_df = spark.createDataFrame(
        [("w", "repay", 0, "1", "1"), ("w", None, 0, "1", "1")], FLAT_SCHEMA
    )
    rows = clean(raw_df.withColumnRenamed("type", "action")).collect()
    assert [row.type for row in rows] == ["repay", "nan"] and rows[0].id != rows[1].id


def test_ratios_use_last_matching_type_and_score_uses_first(spark, tmp_path):
    actions = [
        "autorepay",
        "repayBorrow",
        "borrow",
        "DEPOSIT",
        "deposit",
        "liquidationcall",
    ]
    rows = [
        txn("w", top={"action": action}) for action in [*actions, "selfliquidation"]
    ]
    variants.scores_from_actions(
        spark, write_data_folder(tmp_path, wallet_txns=rows), tmp_path / "out"
    )
    assert dict(Table(spark, tmp_path / "out" / "roles").read().collect()) == {
        "repay": "repayBorrow",
        "borrow": "borrow",
        "redeem": None,
        "deposit": "deposit",
        "scored_liquidation": "liquidationcall",
        "scored_deposit": "DEPOSIT",
    }


def test_band_boundaries(spark):
    boundary_scores = [0, 199, 200, 499, 500, 799, 800, 999, 1000]
    scores_df = spark.createDataFrame(
        [(score,) for score in boundary_scores], "credit_score int"
    )

    def collect_wallet_counts(df) -> list[int]:
        return [row.wallets for row in df.collect()]

    assert collect_wallet_counts(report.band_counts(scores_df)) == [2, 4, 3]
    assert collect_wallet_counts(report.band_counts(scores_df, FOUR_BANDS)) == [
        2,
        2,
        2,
        2,
    ]
    assert collect_wallet_counts(
        report.band_counts(scores_df, extend_to_max_score(FOUR_BANDS))
    ) == [2, 2, 2, 3]
    assert collect_wallet_counts(report.histogram(scores_df))[-2:] == [0, 2]
