"""Test that jobs avoid redundant scans and read only the partitions they need."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from ledgerscore.plans.catalog import JOBS
from tests.compare import assert_matches_sql, get_reference_sql
from tests.conftest import settings
from tests.samples import DAY, START, write_data_folder, numbered, txn, write_table


@contextmanager
def recorded_scans(spark) -> Iterator[list[str]]:
    """Capture the FileScan lines of the physical plans executed within the context."""
    scans, dataframe_cls = [], type(spark.range(0))

    def wrap_action(action):
        def wrapper(self, *args, **kwargs):
            plan = (
                vars(self).get("_df", self)._jdf.queryExecution().sparkPlan().toString()
            )
            scans.extend(line for line in plan.splitlines() if "FileScan" in line)
            return action(self, *args, **kwargs)

        return wrapper

    actions = [(DataFrameWriter, "parquet"), (DataFrameWriter, "save")]
    actions += [(dataframe_cls, name) for name in ("collect", "count", "isEmpty")]
    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {"spark.sql.maxMetadataStringLength": "9999"}
    ):
        for cls, name in actions:
            patch.setattr(cls, name, wrap_action(getattr(cls, name)))
        yield scans


def get_scanned_partitions(scans: list[str], table: str) -> set[int]:
    """Return the partition values scanned from a table's first write. Each scan must have a partition filter."""
    table_scans = [scan for scan in scans if f"{table}/write=0-" in scan]
    filters = [
        re.search(r"PartitionFilters: \[.*?#\d+ (?:IN|INSET|=) \(?([-\d, ]+)", scan)
        for scan in table_scans
    ]
    assert filters and all(filters), table_scans
    return {int(value) for match in filters for value in match[1].split(",")}


def test_small_change_batch_prunes_ledger_buckets(spark, tmp_path):
    initial_rows = numbered([txn(f"w{index}", oid=str(index)) for index in range(500)])
    write_table(tmp_path / "wallet_txns.parquet", "wallet_txns", initial_rows)
    batches = [
        [txn("new", oid="a")],
        [txn("w8", oid="7"), txn("w9", oid="9", amount="5")],
    ]
    for index, batch in enumerate(batches):
        changes = [row | {"op": "update", "change_seq": index} for row in batch]
        write_table(
            tmp_path / "txn_changes.parquet" / f"{index}.parquet",
            "txn_changes",
            changes,
        )
        with recorded_scans(spark) as scans:
            wallets = JOBS["stream_apply_changes"](
                spark, str(tmp_path), tmp_path / "out"
            )
    assert (
        len(get_scanned_partitions(scans, "ledger")) <= 3
        and len(get_scanned_partitions(scans, "_owners")) <= 2
    )
    volumes = dict(wallets.select("user", "total_volume_usd").collect())
    assert (len(volumes), volumes.get("w7"), volumes["w8"], volumes["w9"]) == (
        500,
        None,
        2,
        5,
    )


@pytest.mark.parametrize(
    ("name", "table", "most_days"),
    [
        ("stream_wallet_sessions", "sessions", 9),
        ("stream_liquidation_alerts", "events", 30),
    ],
)
def test_late_data_scans_only_nearby_day_partitions(
    spark, tmp_path, name, table, most_days
):
    history = [
        txn("w", kind, START + day * DAY)
        for day in range(3, 90, 3)
        for kind in ("Borrow", "LiquidationCall")
    ]
    history += [
        txn("tireless", time=START - 4 * DAY + 1_800 * step) for step in range(5 * 48)
    ]
    late_rows = [
        txn("w", "Borrow", START + DAY),
        txn("tireless", time=START + DAY),
        txn("w", "Borrow", START + 87 * DAY),
    ]
    rows = numbered(history + late_rows)
    for index, batch in enumerate([rows[: len(history)], rows[len(history) :]]):
        write_table(
            tmp_path / "wallet_txns.parquet" / f"{index}.parquet", "wallet_txns", batch
        )
        with recorded_scans(spark) as scans:
            result_df = JOBS[name](spark, str(tmp_path), tmp_path / "out")
    assert len(get_scanned_partitions(scans, table)) <= most_days
    assert_matches_sql(
        result_df,
        get_reference_sql(name),
        write_data_folder(tmp_path / "whole", wallet_txns=rows),
    )


def test_deduplication_state_stores_only_keys_and_counts(spark, tmp_path):
    JOBS["stream_drop_repeats"](
        spark,
        write_data_folder(tmp_path, wallet_txns=[txn("w", oid="a")] * 3),
        tmp_path / "out",
    )
    state = spark.read.format("statestore").load(
        os.path.join(tmp_path, "out", "checkpoint")
    )
    assert [tuple(row.value) for row in state.collect()] == [(3,)]


@pytest.mark.parametrize(
    "name", ["score_export_files", "validate_export_files", "load_export_files"]
)
def test_typical_export_files_are_scanned_once(spark, awkward_data, name):
    with recorded_scans(spark) as scans:
        JOBS[name](spark, awkward_data).collect()
    assert sum("export_files.parquet" in scan for scan in scans) == 1


@pytest.mark.parametrize(
    "name", ["running_balances", "automated_wallets", "liquidation_survival"]
)
def test_hot_key_requires_at_most_two_scans(spark, awkward_data, as_on_a_cluster, name):
    with recorded_scans(spark) as scans:
        JOBS[name](spark, awkward_data).collect()
    assert 0 < sum("wallet_txns.parquet" in scan for scan in scans) <= 2


@pytest.mark.parametrize(
    ("name", "limit"), [("score_report", 20), ("linked_wallet_groups", 60)]
)
def test_spark_job_count_is_below_limit(spark, sample_data, name, limit):
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        JOBS[name](spark, sample_data).collect()
    finally:
        sc.removeJobTag(tag)
    assert 0 < len(sc._jsc.sc().statusTracker().getJobIdsForTag(tag)) < limit
