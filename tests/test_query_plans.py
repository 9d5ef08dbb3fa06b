"""Test the query plan properties that jobs rely on to run at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from ledgerscore.ledger.cleaning import read_ledger
from ledgerscore.ledger.files import validate_small_files
from ledgerscore.ledger.lines import parse_lines
from ledgerscore.plans.catalog import JOBS
from ledgerscore.scoring.features import aggregate_wallet_totals
from ledgerscore.sources.inputs import read_table
from tests.conftest import settings
from tests.samples import DAY, START, write_data_folder, txn


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def count_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\bExchange\b", get_query_plan(df)))


def test_wallet_totals_read_five_fields_and_shuffle_once(spark, sample_data):
    totals_df = aggregate_wallet_totals(read_ledger(spark, sample_data))
    plan = get_query_plan(totals_df, "formatted")
    payload_schema = "actionData:struct<type:string,amount:string,assetPriceUSD:string>"
    assert (
        f"ReadSchema: struct<userWallet:string,timestamp:bigint,{payload_schema}>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(userWallet)]" in plan
    assert count_shuffles(totals_df) == 1 and "partial_sum" in plan


def test_applying_scores_does_not_shuffle(spark, sample_data):
    assert count_shuffles(JOBS["high_risk_wallets"](spark, sample_data)) == 0


@pytest.mark.parametrize("name", ["top_risky_borrowers", "review_sample"])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_data, name):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_query_plan(JOBS[name](spark, sample_data))
    )


def test_json_is_parsed_once_without_python_udfs_or_shuffles(spark, sample_data):
    lines_df = parse_lines(read_table(spark, sample_data, "export_lines"))
    files_df = validate_small_files(read_table(spark, sample_data, "export_files"))
    for parsed_df in (lines_df, files_df):
        valid_df = parsed_df.where("status = 'ok'")
        assert get_query_plan(valid_df).count('{"both":[') == 1
        assert count_shuffles(valid_df) == 0 and "Python" not in get_query_plan(
            valid_df
        )


@pytest.mark.parametrize(
    "name",
    ["running_balances", "repayment_matching", "history_at_borrow", "reprice_ledger"],
)
def test_hot_key_with_duplicate_rows_is_split_across_partitions(
    spark, tmp_path, as_on_a_cluster, name
):
    rows = [txn("hot", "Borrow")] * 3000 + [
        txn(f"w{i}", "Borrow", START + i * DAY) for i in range(3000)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        result_df = JOBS[name](spark, write_data_folder(tmp_path, wallet_txns=rows))
        partition_ids = (
            result_df.withColumn("task", spark_partition_id()).toPandas().task
        )
    assert len(partition_ids) == 6000
    assert partition_ids.value_counts(normalize=True).max() < 0.3
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition", get_query_plan(result_df)
    )
