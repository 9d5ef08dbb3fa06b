"""Test that stateful jobs produce the same result regardless of batching, crashes and restarts."""

import itertools
import os
import random
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ledgerscore.plans import scores
from ledgerscore.plans.catalog import JOBS
from ledgerscore.sources.filesystem import Location
from ledgerscore.sources.tables import PartitionedTable, Table
from tests.compare import assert_matches_sql, assert_same_rows, get_reference_sql
from tests.samples import (
    DAY,
    SCHEMAS,
    START,
    make_dirty_tables,
    write_data_folder,
    numbered,
    txn,
    write_table,
)

SOURCE_TABLE_BY_JOB = {
    "stream_ingest_lines": "export_lines",
    "stream_drop_repeats": "wallet_txns",
    "stream_apply_changes": "txn_changes",
    "stream_wallet_features": "wallet_txns",
    "stream_credit_scores": "wallet_txns",
    "stream_hourly_activity": "wallet_txns",
    "stream_wallet_sessions": "wallet_txns",
    "stream_liquidation_alerts": "wallet_txns",
    "stream_risky_borrows": "txn_changes",
}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stopping(commits_allowed: int, after_commit: bool = False) -> Iterator[None]:
    """Allow `commits_allowed` table commits, then inject and expect a crash just before or after the next."""
    original_commit = Location.create_text
    commit_counter = itertools.count()

    def commit_or_crash(location: Location, text: str) -> None:
        should_crash = next(commit_counter) == commits_allowed
        if after_commit or not should_crash:
            original_commit(location, text)
        if should_crash:
            raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "create_text", commit_or_crash)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_streaming_job_matches_batch_result_after_restarts(spark, tmp_path, name):
    source_table = SOURCE_TABLE_BY_JOB[name]
    tables = {
        t: numbered(rows, next(iter(SCHEMAS[t])))
        for t, rows in make_dirty_tables().items()
    }
    source_rows = tables.pop(source_table)
    if name != "stream_drop_repeats":
        random.Random(0).shuffle(source_rows)
    for table, rows in tables.items():
        write_table(tmp_path / f"{table}.parquet", table, rows)

    def write_batch(index: int) -> None:
        path = tmp_path / f"{source_table}.parquet" / f"{index}.parquet"
        write_table(
            path,
            source_table,
            source_rows[
                index * len(source_rows) // 4 : (index + 1) * len(source_rows) // 4
            ],
        )
        # Set modification times a month apart to simulate a long pause between files.
        os.utime(path, (START + index * 30 * DAY,) * 2)

    def run():
        return JOBS[name](spark, str(tmp_path), tmp_path / "out", files_per_batch=1)

    write_batch(0)
    run()
    write_batch(1)
    with stopping(0):
        run()
    with stopping(0, after_commit=True):
        run()
    write_batch(2)
    write_batch(3)
    assert_matches_sql(run(), get_reference_sql(name), str(tmp_path))


@pytest.mark.parametrize(
    ("name", "commits"),
    [
        ("ingest_export_lines", 2),
        ("replay_quarantine", 5),
        ("merge_txn_changes", 2),
        ("refresh_scores", 8),
    ],
)
def test_batch_job_recovers_from_crash_at_every_commit(
    spark, awkward_data, tmp_path, name, commits
):
    def run():
        return JOBS[name](spark, awkward_data, tmp_path)

    for attempt in range(commits):
        with stopping(min(attempt, 1)):
            run()
    for _ in range(2):
        assert_matches_sql(run(), get_reference_sql(name), awkward_data)
        assert len(list(tmp_path.glob("**/_versions/*.json"))) == commits


def test_refreshing_in_two_batches_equals_refreshing_in_one(
    spark, awkward_data, tmp_path
):
    tables = make_dirty_tables()
    for i in (0, 1):
        batch_data = write_data_folder(
            tmp_path / str(i), **tables | {"txn_changes": tables["txn_changes"][i::2]}
        )
        actual = scores.refresh_scores(spark, batch_data, tmp_path / "out")
    assert_matches_sql(actual, get_reference_sql("refresh_scores"), awkward_data)
    causes_df = scores.score_movement_causes(spark, batch_data, tmp_path / "out")
    assert_matches_sql(
        causes_df, get_reference_sql("score_movement_causes"), awkward_data
    )
    latest_changes_df = scores.refresh_scores(
        spark, batch_data, tmp_path / "out", since_last_batch=True
    )
    first_batch_scores_df = (
        Table(spark, tmp_path / "out" / "scores").read(1).select("user", "credit_score")
    )
    assert_same_rows(
        latest_changes_df.select("user", "old_score").dropna(),
        first_batch_scores_df.collect(),
    )


def test_stored_ratios_are_zero_until_both_txn_types_arrive(spark, tmp_path):
    source_rows = numbered(
        [txn("early", "Repay", amount="500"), txn("other"), txn("late", "Borrow")]
    )
    for row, expected_ratio in zip(source_rows, (0, 0, 500)):
        write_table(
            tmp_path / "wallet_txns.parquet" / f"{row['seq']}.parquet",
            "wallet_txns",
            [row],
        )
        JOBS["stream_wallet_features"](spark, str(tmp_path), tmp_path / "out")
        stored_df = Table(spark, tmp_path / "out" / "features").read()
        assert (
            dict(stored_df.select("user", "repay_to_borrow_ratio").collect())["early"]
            == expected_ratio
        )
        assert_same_rows(
            stored_df, scores.wallet_features(spark, str(tmp_path)).collect()
        )


def test_crashed_run_preserves_previously_published_scores(spark, tmp_path):
    def run(user: str):
        return JOBS["sink_scores_csv"](
            spark, write_data_folder(tmp_path / user, wallet_txns=[txn(user)]), tmp_path
        )

    run("earlier")
    with stopping(0, after_commit=True):
        run("stopped")
    assert Table(spark, tmp_path / "scores_csv").read_announced().collect() == [
        ("earlier", 0)
    ]
    assert run("later").collect() == [("later", 0)]


def test_backfill_skips_completed_months_and_recomputes_only_requested_month(
    spark, tmp_path
):
    rows = [txn(f"w{month}", time=START + month * 31 * DAY) for month in range(14)]
    data = write_data_folder(tmp_path / "data", wallet_txns=rows)
    output = tmp_path / "out"
    table = PartitionedTable(spark, output / "score_history", "month")
    with stopping(1):
        scores.backfill_score_snapshots(spark, data, output)
    pre_crash_partitions = table.partitions()
    assert len(pre_crash_partitions) == 12
    scores.backfill_score_snapshots(spark, data, output)
    all_partitions = table.partitions()
    assert (
        len(all_partitions) == 14
        and pre_crash_partitions.items() <= all_partitions.items()
    )
    actual = scores.backfill_score_snapshots(spark, data, output, redo=["2024-03"])
    assert dict(table.partitions().items() - all_partitions.items()).keys() == {
        "2024-03"
    }
    assert_matches_sql(actual, get_reference_sql("backfill_score_snapshots"), data)


def test_ingested_ledger_is_partitioned_by_event_day(spark, awkward_data, tmp_path):
    JOBS["ingest_export_lines"](spark, awkward_data, tmp_path)
    day_partitions = {path.name for path in Path(tmp_path, "ledger").glob("*/day=*")}
    assert "day=unknown" in day_partitions and len(day_partitions) > 50
