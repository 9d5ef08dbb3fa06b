"""Test running balances and repayment matching against a sequential replay of the transactions."""

import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from ledgerscore.plans import positions
from tests.compare import assert_same_rows
from tests.samples import START, write_data_folder, txn


@pytest.fixture(scope="module")
def loans_and_payments() -> list[tuple[int, int, str, int]]:
    rng = random.Random(0)
    amounts = [0, 1, 2, 3, 5, 10**29 + 1, 10**30 - 1]
    events = [
        (START + rng.randrange(60), seq, rng.choice("aaaabcdefgh"), rng.choice(amounts))
        for seq in range(1, 601)
    ]
    return [
        (timestamp, seq, user, amount * rng.choice([1, -1]))
        for timestamp, seq, user, amount in events
    ]


@pytest.fixture
def data(loans_and_payments, tmp_path, as_on_a_cluster) -> str:
    rows = [
        txn(user, "Borrow" if delta > 0 else "Repay", timestamp, str(abs(delta)))
        for timestamp, _, user, delta in loans_and_payments
    ]
    invalid_rows = [
        txn("a", "Borrow", amount=text)
        for text in ("1" * 31, "1.0", " 1", "1\n", "-1", None)
    ]
    return write_data_folder(tmp_path, wallet_txns=rows + invalid_rows)


def test_balances_are_floored_at_zero_and_keep_full_precision(
    spark, data, loans_and_payments
):
    balances, expected = defaultdict(int), []
    for _, seq, user, delta in sorted(loans_and_payments):
        balances[user] = max(0, balances[user] + delta)
        expected.append(
            (seq, "debt", user, "AAA", Decimal(delta), Decimal(balances[user]))
        )
    assert_same_rows(positions.running_balances(spark, data), expected)


def test_repayments_match_loans_in_fifo_order(spark, data, loans_and_payments):
    open_loans = defaultdict(deque)
    outstanding = {}
    closures = defaultdict(lambda: (None, None))
    for timestamp, seq, user, delta in sorted(loans_and_payments):
        if delta > 0:
            open_loans[user].append((seq, timestamp))
            outstanding[seq] = delta
        while delta < 0 and open_loans[user]:
            loan_seq, borrowed_at = open_loans[user][0]
            paid = min(-delta, outstanding[loan_seq])
            outstanding[loan_seq], delta = outstanding[loan_seq] - paid, delta + paid
            if outstanding[loan_seq] == 0:
                closures[loan_seq] = (seq, timestamp - borrowed_at)
                open_loans[user].popleft()
    expected = [
        (seq, user, "AAA", Decimal(delta), Decimal(outstanding[seq]), *closures[seq])
        for _, seq, user, delta in loans_and_payments
        if delta > 0
    ]
    assert_same_rows(positions.repayment_matching(spark, data), expected)
