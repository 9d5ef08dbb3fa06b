"""Test job results on empty inputs, single-row inputs and boundary values."""

import json

import pytest

from ledgerscore.plans import stages
from ledgerscore.plans.catalog import JOBS
from tests.compare import assert_matches_sql, get_reference_sql
from tests.samples import make_file_rows, make_line_rows, write_data_folder, txn

END_TO_END_JOBS = [
    name for name, job in JOBS.items() if job.__module__ != stages.__name__
]


@pytest.fixture(scope="module", params=["no rows", "one repayment"])
def data(request, tmp_path_factory) -> str:
    records = (
        [txn("w", "Repay", amount="500")] if request.param == "one repayment" else []
    )
    return write_data_folder(
        tmp_path_factory.mktemp("degenerate"),
        wallet_txns=records,
        export_lines=make_line_rows([json.dumps(record) for record in records]),
        export_files=make_file_rows([json.dumps([record]) for record in records]),
    )


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_job_handles_empty_and_single_row_input(spark, data, name):
    result_df = JOBS[name](spark, data)
    if sql := get_reference_sql(name):
        assert_matches_sql(result_df, sql, data)
    else:
        assert {row.asDict().get("user", "w") for row in result_df.collect()} <= {"w"}


@pytest.mark.parametrize(
    "name",
    [
        "join_scores",
        "sink_scores_csv",
        "wallet_type_pivot",
        "scores_recency_weighted",
        "backfill_score_snapshots",
        "daily_quality_audit",
        "history_at_borrow",
    ],
)
def test_job_handles_extreme_values(spark, tmp_path, name):
    # The synthetic addresses and types exercise edge cases in CSV quoting and column naming.
    times = (-(2**63), 0, 253_402_300_799, 253_402_300_800, 2**63 - 1)
    rows = [
        txn("edge", kind, time, "5") for time in times for kind in ("Borrow", "Repay")
    ]
    rows += [
        txn("both", amount=amount) for amount in ("inf", "-inf", "1e400", "9" * 78)
    ]
    rows += [
        txn(user, amount=str(3**i))
        for i, user in enumerate(["\x00", "\r", '""', "\\", "user"])
    ]
    rows += [
        txn("kinds", kind)
        for kind in ("transaction_count", "Borrow_total_usd", "BORROW", "*")
    ]
    data = write_data_folder(tmp_path, wallet_txns=rows)
    assert_matches_sql(JOBS[name](spark, data), get_reference_sql(name), data)
