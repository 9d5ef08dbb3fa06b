"""Job tests with hand-calculated results, covering ties and boundary conditions. All records are synthetic.

For wallets that differ only in their number of zero-amount transactions, the score is linear in that count:
1, 2, 3 and 5 transactions score 0, 250, 500 and 1000.
"""

import math

import pytest

from ledgerscore.analysis.positions import exposure
from ledgerscore.plans import behaviour, models, positions, reports, scores, variants
from ledgerscore.scoring.model import INPUTS
from tests.compare import assert_same_rows
from tests.samples import DAY, START, address, write_data_folder, txn

ASSETS = [
    {"symbol": "AAA", "decimals": 2, "is_stable": True, "liquidation_threshold": 0.5},
    {"symbol": "BBB", "decimals": 0, "is_stable": False, "liquidation_threshold": 0.8},
    {"symbol": "CCC", "decimals": 0, "is_stable": False, "liquidation_threshold": None},
]


def make_zero_amount_txns(counts: dict[str, int], time: int = START) -> list[dict]:
    return [
        txn(user, "Other", time, amount="0")
        for user, count in counts.items()
        for _ in range(count)
    ]


def ticks(*quotes: tuple) -> list[dict]:
    return [dict(zip(("symbol", "tick_time", "price_usd"), quote)) for quote in quotes]


def make_leg(amount: str, symbol: str = "AAA", price: str = "1") -> dict:
    return {"symbol": symbol, "amount": amount, "priceUSD": price}


def test_health_and_exposure(spark, tmp_path):
    rows = [txn("even", "Deposit", amount="400"), txn("even", "Borrow", amount="200")]
    rows += [
        txn("volatile", "Deposit", amount="10", assetSymbol="BBB"),
        txn("volatile", "Borrow", amount="3200"),
    ]
    rows += [txn("overpaid", "Repay", amount="50", assetSymbol="BBB")]
    rows += [txn("overpaid", "Borrow", amount="5", assetSymbol="BBB")]
    rows += [txn("overpaid", assetSymbol=symbol) for symbol in ("CCC", "ZZZ")] + [
        txn("saver", assetSymbol="BBB")
    ]
    rows += [txn("closed", "Borrow", amount="5"), txn("closed", "Repay", amount="9")]
    quotes = ticks(
        ("AAA", 7, 3),
        ("AAA", 7, 2),
        ("AAA", 5, 9),
        ("AAA", 9, 0),
        ("AAA", 9, math.nan),
        ("BBB", 1, 10),
    )
    data_dir = write_data_folder(
        tmp_path, wallet_txns=rows, price_ticks=quotes, reserve_assets=ASSETS
    )
    health_df = positions.wallet_health(spark, data_dir)
    expected = [
        ("even", 8.0, 4.0, 0, 1.0, 1.0),
        ("volatile", 100.0, 64.0, 0, 80 / 64, 56 / 64),
        ("overpaid", 0.0, 50.0, 2, 0.0, 0.0),
        ("saver", 10.0, 0.0, 0, None, None),
    ]
    assert_same_rows(health_df, expected)

    boundary_scores = [
        ("even", 199),
        ("volatile", 200),
        ("overpaid", 799),
        ("saver", 800),
    ]
    expected = [
        ("High Risk", 1, 4.0, 0.0, 0.0, 1.0),
        ("Medium Risk", 2, 114.0, 50.0, 114.0, (64**2 + 50**2) / 114**2),
        ("Low Risk", 0, 0.0, 0.0, 0.0, None),
    ]
    assert_same_rows(
        exposure(
            health_df, spark.createDataFrame(boundary_scores, ["user", "credit_score"])
        ),
        expected,
    )


def test_only_liquidations_with_two_valid_legs_are_valued(spark, tmp_path):
    def make_liquidation(user, liquidator, collateral, principal):
        return txn(
            user,
            "LiquidationCall",
            liquidatorId=liquidator,
            collateral=collateral,
            principal=principal,
        )

    rows = [
        make_liquidation(
            "a", "x", make_leg("300", price="2"), make_leg("4", "BBB", "1.25")
        )
    ] * 2
    rows += [
        make_liquidation("a", "y", make_leg("300"), make_leg("0")),
        make_liquidation("a", None, make_leg("inf"), make_leg("1")),
    ]
    rows += [
        make_liquidation("b", None, make_leg("1", "aaa"), make_leg("1")),
        make_liquidation(None, "x", make_leg("1"), make_leg("1")),
    ]
    actual = positions.liquidation_losses(
        spark, write_data_folder(tmp_path, wallet_txns=rows, reserve_assets=ASSETS)
    )
    assert_same_rows(actual, [("a", 4, 2, 2, 12.0, 10.0), ("b", 1, 0, 0, 0.0, 0.0)])


def test_survival_counts_whole_days_from_first_borrow(spark, tmp_path):
    rows = [txn(user, "Borrow") for user in ("at once", "twice", "never")] + [
        txn("before", "Borrow", START + 1)
    ]
    liquidations = [
        ("at once", 0),
        ("before", 0),
        ("no loan", 1),
        ("twice", 2),
        ("twice", 3),
    ]
    rows += [
        txn(user, "LiquidationCall", START + days * DAY) for user, days in liquidations
    ]
    actual = behaviour.liquidation_survival(
        spark, write_data_folder(tmp_path, wallet_txns=rows)
    )
    assert_same_rows(actual, [(0, 4, 1, 0, 0.75), (2, 3, 1, 1, 0.5), (3, 1, 0, 1, 0.5)])


def test_drift_and_migration_skip_empty_months(spark, tmp_path):
    rows = make_zero_amount_txns(
        {"a": 1, "b": 2, "c": 5, "e": 1}
    ) + make_zero_amount_txns({"a": 8, "d": 1}, START + 70 * DAY)
    data_dir = write_data_folder(tmp_path, wallet_txns=rows)
    # By March only "a" has a nonzero wallet age, so "b" scores 50 and "c" scores 200, both on bin boundaries.
    # Map each (January wallet count, March wallet count) pair to the number of bins with those counts.
    bins = {(2, 2): 1, (1, 1): 1, (1, 0): 1, (0, 1): 2, (0, 0): 15}
    shares = {
        ((prev + 0.5) / 14, (curr + 0.5) / 15): num_bins
        for (prev, curr), num_bins in bins.items()
    }
    psi = sum(
        num_bins * (curr - prev) * math.log(curr / prev)
        for (prev, curr), num_bins in shares.items()
    )
    assert_same_rows(
        scores.score_drift(spark, data_dir),
        [("2024-01", 4, 312.5, None), ("2024-03", 5, 250.0, psi)],
    )
    transitions = [
        ("High Risk", "High Risk", 0.5),
        ("High Risk", "Low Risk", 0.5),
        ("Medium Risk", "High Risk", 1.0),
    ]
    transitions += [("Low Risk", "Medium Risk", 1.0), ("New", "High Risk", 1.0)]
    expected = [
        ("2024-03", from_band, to_band, 1, share)
        for from_band, to_band, share in transitions
    ]
    assert_same_rows(scores.band_migration(spark, data_dir), expected)


@pytest.fixture
def labelled(tmp_path) -> str:
    outcomes = [
        {"wallet": user, "defaulted": label}
        for user, label in zip("abccde", (1, 0, 0, 1, 0, 0))
    ]
    rows = make_zero_amount_txns(
        {"a": 1, "b": 1, "c": 2, "d": 3, "e": 5, "unreported": 3}
    )
    return write_data_folder(tmp_path, wallet_txns=rows, wallet_outcomes=outcomes)


def test_information_value_assigns_ties_to_same_bin(spark, labelled):
    expected = []
    for feature in INPUTS:
        bins = (
            [(1, 1, 1), (5, 0, 1), (7, 1, 0), (9, 1, 0)]
            if feature == "transaction_count"
            else [(1, 3, 2)]
        )
        shares = [
            ((good_count + 0.5) / 3, (bad_count + 0.5) / 2)
            for _, good_count, bad_count in bins
        ]
        information_value = sum(
            (good - bad) * math.log(good / bad) for good, bad in shares
        )
        expected += [
            (feature, *row, math.log(good / bad), information_value)
            for row, (good, bad) in zip(bins, shares)
        ]
    assert_same_rows(reports.input_information_value(spark, labelled), expected)


def test_calibration_pools_non_monotonic_default_rates(spark, labelled):
    expected = [
        (0, 2, 1, 2 / 3),
        (250, 1, 1, 2 / 3),
        (500, 1, 0, 0.0),
        (1000, 1, 0, 0.0),
    ]
    assert_same_rows(models.score_calibration(spark, labelled), expected)


def test_approval_threshold_is_inclusive(spark, labelled):
    expected = [
        (0, 6, 1.0, 0.4, 0.0),
        (250, 4, 4 / 6, 1 / 3, 0.5),
        (500, 3, 0.5, 0.0, 1.0),
        (750, 1, 1 / 6, 0.0, 1.0),
    ]
    assert_same_rows(reports.approval_thresholds(spark, labelled, step=250), expected)


def test_winsorization_uses_interpolated_percentiles(spark, tmp_path):
    # The clipping bounds are 1.06 and 108.5, so 60 transactions score 548 instead of 541.
    data_dir = write_data_folder(
        tmp_path, wallet_txns=make_zero_amount_txns({"a": 1, "b": 3, "c": 60, "d": 110})
    )
    expected = [("a", 0, 0), ("b", 18, 0), ("c", 548, 7), ("d", 1000, 0)]
    assert_same_rows(variants.scores_winsorized(spark, data_dir), expected)


def test_score_change_is_attributed_to_wallet_activity_and_rescaling(spark, tmp_path):
    new_txns = make_zero_amount_txns({"b": 1, "d": 4, "new": 1})
    inserts = [
        row | {"op": "insert", "_id": {"$oid": str(index)}}
        for index, row in enumerate(new_txns)
    ]
    data_dir = write_data_folder(
        tmp_path,
        wallet_txns=make_zero_amount_txns({"a": 1, "b": 2, "c": 3, "d": 5}),
        txn_changes=inserts,
    )
    expected = [
        ("a", 0, 0, 0, 0),
        ("b", 250, 250, 250, -250),
        ("c", 500, 250, 0, -250),
        ("d", 1000, 1000, 0, 0),
    ]
    assert_same_rows(scores.score_movement_causes(spark, data_dir), expected)


def test_addresses_are_normalized_and_invalid_ones_do_not_affect_bounds(
    spark, tmp_path
):
    a, b, c = map(address, (1, 2, 3))
    rows = make_zero_amount_txns(
        {
            a: 1,
            a.upper(): 1,
            f" {a} ": 1,
            b: 1,
            c: 5,
            "unknown": 9,
            a[:-1]: 9,
            f"{b}\n": 9,
        }
    )
    actual = variants.scores_by_address(
        spark, write_data_folder(tmp_path, wallet_txns=rows)
    )
    assert_same_rows(actual, [(a, 3, 3, 500), (b, 1, 1, 0), (c, 1, 5, 1000)])


def test_liquidation_flags_only_loans_it_repays(spark, tmp_path):
    def make_liquidation(days, units):
        return txn(
            "w", "LiquidationCall", START + days * DAY, principal=make_leg(units)
        )

    # Of four 10-unit loans, the first is repaid and the second is liquidated at the deadline, each for exactly 10.
    rows = [txn("w", "Borrow", amount="10")] * 4 + [
        txn("w", "Repay", START + 1, "10"),
        make_liquidation(7, "10"),
    ]
    rows += [txn("w", "Repay", START + 7 * DAY + 1, "10"), txn("idle")]
    rows += [
        txn("w", "Borrow", START + 40 * DAY, "1"),
        txn(None, time=START + 47 * DAY),
    ]
    expected = [
        ("2024-01", "New", 7, 4, 1, 1, 2, 0.25),
        ("2024-01", "New", 30, 4, 1, 2, 1, 0.25),
        ("2024-02", "Low Risk", 7, 1, 0, 0, 1, 0.0),
    ]
    assert_same_rows(
        positions.loan_vintages(spark, write_data_folder(tmp_path, wallet_txns=rows)),
        expected,
    )


def test_reserve_book_forward_fills_balances_and_prices(spark, tmp_path):
    repay_time = START + 5 * DAY
    rows = [
        txn("a", amount="400"),
        txn("a", "Borrow", amount="100"),
        txn("b", "Borrow", assetSymbol="ZZZ"),
    ]
    rows += [txn("a", "Repay", repay_time, "999")]
    quotes = ticks(
        ("AAA", -5, 2),
        ("AAA", START + DAY, 3),
        ("AAA", repay_time + DAY, 9),
        ("BBB", 0, 1),
    )
    data_dir = write_data_folder(
        tmp_path, wallet_txns=rows, price_ticks=quotes, reserve_assets=ASSETS
    )
    book_rows = positions.daily_reserve_book(spark, data_dir).collect()
    actual = [
        (*row[:4], int(row.collateral_units), int(row.debt_units), *row[6:])
        for row in book_rows
    ]
    expected = [
        ("2024-01-01", "AAA", 1, 1, 400, 100, 2.0, 8.0, 2.0, 0.25),
        ("2024-01-06", "AAA", 1, 0, 400, 0, 3.0, 12.0, 0.0, 0.0),
        *(
            (day, "ZZZ", 0, 1, 0, 1, None, None, None, None)
            for day in ("2024-01-01", "2024-01-06")
        ),
    ]
    assert_same_rows(actual, expected)
