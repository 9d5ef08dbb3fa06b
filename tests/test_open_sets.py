"""Types, weight sets and payload keys come from the data, so jobs must not limit their cardinality."""

import json

import numpy as np

from ledgerscore import workflows
from ledgerscore.ledger.cleaning import clean
from ledgerscore.plans import exports, scores, variants
from ledgerscore.sources.inputs import read_table
from ledgerscore.sources.tables import Table
from tests.compare import assert_same_rows
from tests.conftest import settings
from tests.samples import make_file_rows, make_line_rows, write_data_folder, txn

MANY_KEYS = {f"key{i:03}": i for i in range(520)}


def test_every_payload_key_gets_a_column_in_both_tables(spark, tmp_path):
    record = json.dumps(txn("w", **MANY_KEYS))
    data = write_data_folder(
        tmp_path,
        export_lines=make_line_rows([record]),
        export_files=make_file_rows([f"[{record}]"]),
    )
    exports.flatten_payload(spark, data, tmp_path / "out")
    loaded_df = workflows.load_files(
        read_table(spark, data, "export_files"), tmp_path / "out", fields=None
    )
    for df in (Table(spark, tmp_path / "out" / "flat_payloads").read(), loaded_df):
        assert MANY_KEYS.items() <= df.first().asDict().items()


def test_json_string_payload_preserves_unknown_keys(spark):
    payloads = [
        '{"memo": "x", "Memo": 1.50, "gas": {"fee": 7}}',
        '{"poolId": [1], "timestamp": "hidden"}',
    ]
    df = spark.createDataFrame(
        [("w", 0, text) for text in payloads],
        "user string, timestamp long, actionData string",
    )
    actual = clean(df).select("Memo", "memo~2", "`gas.fee`", "poolId", "timestamp")
    assert_same_rows(
        actual, [("1.50", "x", "7", None, 0), (None, None, None, "[1]", 0)]
    )
    assert {"gas.fee", "poolId"} & set(
        clean(df, payload_fields=["gas.fee"]).columns
    ) == {"gas.fee"}


def test_supports_over_ten_thousand_weight_sets(spark, tmp_path):
    weight_sets = [
        {"set_name": str(n), "feature": "transaction_count", "weight": (-1) ** n}
        for n in range(10_001)
    ]
    data = write_data_folder(
        tmp_path, wallet_txns=[txn("a"), txn("b"), txn("b")], weight_sets=weight_sets
    )
    expected = [(str(n), "a", n % 2 * 1000, n % 2 * 1000) for n in range(10_001)]
    expected += [
        (str(n), "b", 1000 - n % 2 * 1000, n % 2 * -1000) for n in range(10_001)
    ]
    assert_same_rows(variants.scores_by_weight_set(spark, data), expected)


def test_pivot_supports_more_types_than_pivot_max_values(spark, tmp_path):
    rows = [
        txn("ab"[i % 2], txn_type, amount=str(i)) for txn_type, i in MANY_KEYS.items()
    ]
    with settings(spark, {"spark.sql.pivotMaxValues": "10"}):
        actual = scores.wallet_type_pivot(
            spark, write_data_folder(tmp_path, wallet_txns=rows), tmp_path / "out"
        )
    counts = {
        (user, key): int("ab"[i % 2] == user)
        for user in "ab"
        for key, i in MANY_KEYS.items()
    }
    assert_same_rows(
        actual,
        [
            (user, key, n, float(n * MANY_KEYS[key]))
            for (user, key), n in counts.items()
        ],
    )
    pivot_df = Table(spark, tmp_path / "out" / "type_pivot").read()
    assert pivot_df.columns[6:] == [
        *MANY_KEYS,
        *(f"{txn_type}_total_usd" for txn_type in MANY_KEYS),
    ]
    assert_same_rows(
        pivot_df.select("user", "transaction_count", "key519_total_usd"),
        [("a", 260, 0.0), ("b", 260, 519.0)],
    )


def test_report_describes_every_discovered_type(spark, sample_data, tmp_path):
    records = (
        exports.load_export_files(spark, sample_data).dropna(subset="user").toPandas()
    )
    records["type"] = records.type.str.lower()
    actual = exports.report_discovered_types(
        spark, sample_data, tmp_path / "out"
    ).collect()
    wallets = (
        Table(spark, tmp_path / "out" / "scored_wallets")
        .read()
        .toPandas()
        .set_index("user")
    )

    action_txns = [
        txn(
            row.user,
            row.type,
            None if np.isnan(row.timestamp) else int(row.timestamp),
            repr(row.amountUSD),
        )
        for row in records.itertuples()
    ]
    action_scores = variants.scores_from_actions(
        spark, write_data_folder(tmp_path, wallet_txns=action_txns)
    ).collect()
    assert wallets.credit_score.to_dict() == {
        row.user: row.credit_score for row in action_scores
    }

    amounts = records.groupby(["user", "type"]).amountUSD
    per_type = {
        "count": amounts.size().unstack(fill_value=0),
        "total_usd": amounts.sum().unstack(fill_value=0),
    }
    band_masks = {
        "High Risk": wallets.credit_score < 200,
        "Low Risk": wallets.credit_score >= 800,
    }
    expected = []
    for band, txn_type, name, *_ in actual:
        values = (wallets[name] if txn_type == "all" else per_type[name][txn_type])[
            band_masks[band]
        ].astype(float)
        n, mean, std, *quantiles = values[np.isfinite(values)].describe().tolist()
        expected.append(
            (
                band,
                txn_type,
                name,
                int(n),
                mean,
                None if "date" in name or n < 2 else std,
                *quantiles,
            )
        )
    assert len({row[:3] for row in actual}) == 2 * (8 + 2 * records.type.nunique())
    assert_same_rows(actual, expected)
