"""Property-based tests for feature and score invariants that hold for any ledger."""

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerscore.analysis import report
from ledgerscore.functions.bands import FOUR_BANDS
from ledgerscore.ledger.cleaning import STANDARD_TYPES, clean
from ledgerscore.scoring.model import score_ledger

SCHEMA = "user string, type string, timestamp long, amount long, assetPriceUSD double"

# Integer amounts and prices in multiples of 0.25 keep floating-point sums exact in any order.
TRANSACTIONS = st.tuples(
    st.sampled_from(["a", "b", "c", "A", "", None]),
    st.sampled_from(STANDARD_TYPES),
    st.none() | st.integers(-5, 10**7),
    st.none() | st.integers(-2, 10**9),
    st.none() | st.integers(0, 40).map(lambda quarters: quarters / 4),
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(TRANSACTIONS, min_size=5, max_size=60))
def test_totals_reconcile_and_scores_ignore_row_order(spark, rows):
    scored_df = score_ledger(clean(spark.createDataFrame(rows, SCHEMA)))
    wallets = scored_df.orderBy("user").collect()
    for wallet in wallets:
        assert (
            sum(wallet[txn_type] for txn_type in STANDARD_TYPES)
            == wallet.transaction_count
        )
        assert (
            sum(wallet[f"{txn_type}_total_usd"] for txn_type in STANDARD_TYPES)
            == wallet.total_volume_usd
        )
        assert -0.35 <= round(wallet.raw_score, 12) <= 0.85

    scores = [wallet.credit_score for wallet in wallets]
    assert set(scores) <= {0} or (min(scores), max(scores)) == (0, 1000)
    assert sum(row.wallets for row in report.histogram(scored_df).collect()) == len(
        scores
    )
    four_band_total = sum(
        row.wallets for row in report.band_counts(scored_df, FOUR_BANDS).collect()
    )
    assert four_band_total == len(scores) - scores.count(1000)

    reordered_df = spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)
    assert score_ledger(clean(reordered_df)).orderBy("user").collect() == wallets
