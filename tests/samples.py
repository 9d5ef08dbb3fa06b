"""Builders for small test inputs. All addresses, amounts and malformed strings are synthetic."""

import json
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DAY = 86_400
START = 1_704_067_200

_TEXT = pa.string()
_LEG = pa.struct({"symbol": _TEXT, "amount": _TEXT, "priceUSD": _TEXT})
_PAYLOAD_TEXTS = (
    "type",
    "amount",
    "assetSymbol",
    "assetPriceUSD",
    "counterpartyId",
    "liquidatorId",
)
_RECORD = {
    "_id": pa.struct({"$oid": _TEXT}),
    "userWallet": _TEXT,
    "network": _TEXT,
    "txHash": _TEXT,
    "timestamp": pa.int64(),
    "action": _TEXT,
    "actionData": pa.struct(
        dict.fromkeys(_PAYLOAD_TEXTS, _TEXT)
        | {"collateral": _LEG, "principal": _LEG}
        | {"action": _TEXT, "route": pa.list_(_TEXT), "memo": _TEXT}
    ),
    "createdAt": pa.struct({"$date": _TEXT}),
    "updatedAt": pa.struct({"$date": _TEXT}),
}
SCHEMAS = {
    "wallet_txns": {"seq": pa.int64(), **_RECORD},
    "txn_changes": {"change_seq": pa.int64(), "op": _TEXT, **_RECORD},
    "export_files": {"file_id": pa.int64(), "file_name": _TEXT, "content": _TEXT},
    "export_lines": {"line_id": pa.int64(), "file_name": _TEXT, "line": _TEXT},
    "price_ticks": {
        "tick_id": pa.int64(),
        "symbol": _TEXT,
        "tick_time": pa.int64(),
        "price_usd": pa.float64(),
    },
    "wallet_outcomes": {
        "report_id": pa.int64(),
        "wallet": _TEXT,
        "defaulted": pa.int32(),
    },
    "reserve_assets": {
        "symbol": _TEXT,
        "decimals": pa.int32(),
        "is_stable": pa.bool_(),
        "liquidation_threshold": pa.float64(),
    },
    "weight_sets": {"set_name": _TEXT, "feature": _TEXT, "weight": pa.float64()},
}


def address(number: int) -> str:
    return f"0x{number * 0x9E3779B97F4A7C15F39CC0605CEDC8341082276B % 16**40:040x}"


def txn(
    user,
    kind="Deposit",
    time=START,
    amount="1",
    price="1",
    *,
    oid=None,
    top=None,
    **payload,
):
    """Build a nested transaction record. `top` sets top-level fields; extra keyword arguments set payload fields."""
    base_payload = {
        "type": kind,
        "amount": amount,
        "assetSymbol": "AAA",
        "assetPriceUSD": price,
    }
    return {
        "_id": {"$oid": oid},
        "userWallet": user,
        "timestamp": time,
        "action": kind and kind.lower(),
        "actionData": base_payload | payload,
        **(top or {}),
    }


def numbered(rows: Sequence[Mapping], column: str = "seq") -> list[dict]:
    return [{column: row_number, **row} for row_number, row in enumerate(rows, 1)]


def write_table(path: Path, name: str, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name])), path)


def write_data_folder(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to `folder`, leaving omitted ones empty. The first column defaults to the row number."""
    for name, schema in SCHEMAS.items():
        rows = numbered(tables.get(name, []), next(iter(schema)))
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def make_line_rows(texts: Sequence[str | None]) -> list[dict]:
    return [
        {"file_name": f"day-{index % 3}.jsonl", "line": text}
        for index, text in enumerate(texts)
    ]


def make_file_rows(texts: Sequence[str | None]) -> list[dict]:
    return [
        {"file_name": f"part-{index}.json", "content": text}
        for index, text in enumerate(texts)
    ]


_EDGE_CASE_WALLETS = [
    None,
    "",
    " ",
    "unknown",
    address(1).upper(),
    f" {address(1)}",
    'a,"b"',
    "é😀",
    "￿",
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "n/a",
    "1,250",
    "250d",
    "0x1f",
    "NaN",
    " 12 ",
    "1e3",
    ".5",
    "-3",
    "-1",
    "0",
]
_EDGE_CASE_TYPES = [None, "FlashLoan", "deposit", "user", "a.b`c", "", "all"]
_TYPES = (
    ["Deposit"] * 3
    + ["Borrow"] * 4
    + ["Repay"] * 3
    + ["RedeemUnderlying", "LiquidationCall"]
)


def make_dirty_txns(count: int, seed: int = 0) -> list[dict]:
    """Generate transactions with invalid values, ties and duplicates. About a third belong to one hot wallet."""
    rng = random.Random(seed)

    def maybe_replace(value, replacements, probability=0.06):
        return rng.choice(replacements) if rng.random() < probability else value

    def random_number(limit: int) -> str | None:
        return maybe_replace(
            maybe_replace(str(rng.randint(1, limit)), _EDGE_CASE_NUMBERS),
            ["Infinity", "-inf"],
            0.003,
        )

    def random_symbol() -> str | None:
        return maybe_replace(
            rng.choice(["AAA", "AAA", "AAA", "BBB", "CCC"]), [None, "aaa", "ZZZ"]
        )

    def random_leg() -> dict | None:
        return maybe_replace(
            {
                "symbol": random_symbol(),
                "amount": random_number(500),
                "priceUSD": random_number(9),
            },
            [None],
        )

    def random_record() -> dict:
        wallet_index = 0 if rng.random() < 1 / 3 else int(rng.random() ** 2 * 160) + 1
        kind = maybe_replace(rng.choice(_TYPES), _EDGE_CASE_TYPES)
        time = (
            START
            + rng.randrange(170) * DAY
            + rng.choice([0, 0, 1, 1800, 1801, 3600, 86_399])
        )
        counterparty = address(wallet_index + 1 if wallet_index else rng.randrange(200))
        top = {
            "network": maybe_replace(
                rng.choice(["north", "north", "south"]), [None, "unknown", "North"]
            ),
            "txHash": maybe_replace(f"tx{rng.randrange(40)}", [None]),
            "action": maybe_replace(
                kind and kind.lower(), [None, "autorepay", "selfliquidation", "DEPOSIT"]
            ),
            "createdAt": maybe_replace({"$date": "2024-01-01T00:00:00Z"}, [None]),
            "updatedAt": rng.choice(
                [None, {"$date": None}, {"$date": "nan"}, {"$date": "later"}]
            ),
        }
        return txn(
            maybe_replace(address(wallet_index), _EDGE_CASE_WALLETS),
            kind,
            maybe_replace(time, [None, -1, time * 1000]),
            random_number(1000),
            random_number(9),
            oid=maybe_replace(f"id{rng.randrange(3000)}", [None, "nan", "", "seq:5"]),
            top=top | maybe_replace({}, [{"actionData": None}, {"_id": None}], 0.01),
            assetSymbol=random_symbol(),
            counterpartyId=maybe_replace(
                None, [counterparty] * 8 + [address(wallet_index), "outsider"], 0.35
            ),
            liquidatorId=rng.choice([None, address(900), address(901)]),
            collateral=random_leg(),
            principal=random_leg(),
            action=maybe_replace(None, ["migrate"]),
        )

    rows = [random_record() for _ in range(count)]
    rows += [txn(address(0), "Borrow", START + 40 * DAY, "7", oid="copied")] * (
        count // 10
    )
    rows += [
        txn(address(300 + index), oid=f"twin{index}") for index in range(count // 30)
    ]
    rows += [txn(address(500), time=START + hour * 3600) for hour in range(count // 50)]
    rng.shuffle(rows)
    return rows


def make_dirty_changes(count: int) -> list[dict]:
    """Generate an out-of-order change feed with duplicate deliveries and multiple changes to some records."""
    rng = random.Random(1)
    changes = []
    for change_seq, record in enumerate(make_dirty_txns(count, seed=1)):
        op = rng.choice(
            ["insert", "insert", "update", "update", "delete", "noop", "INSERT"]
        )
        if rng.random() < 0.5:
            record = record | {"_id": {"$oid": f"id{rng.randrange(60)}"}}
        fields = {"_id": record["_id"]} if op == "delete" else record
        changes += [{"change_seq": change_seq, "op": op, **fields}] * rng.choice(
            [1, 1, 1, 2]
        )
    rng.shuffle(changes)
    return changes


def make_dirty_tables() -> dict[str, list[dict]]:
    """Generate small versions of all input tables, with the data quality issues their definitions allow."""
    rng = random.Random(2)
    records = make_dirty_txns(240, seed=2)
    valid_time_records = [
        record for record in records if 0 <= (record["timestamp"] or 0) < 10**10
    ]
    legacy_record = {"user": "w", "action": "REPAY", "amount": 5, "assetPriceUSD": 2.5}
    files = [
        json.dumps(valid_time_records[index::6], indent=index or None)
        for index in range(6)
    ]
    files += [
        json.dumps([legacy_record | {"timestamp": "2024-02-01T10:00:00.9+05:30"}, {}])
    ]
    files += [
        json.dumps(records),
        json.dumps([legacy_record]),
        files[0][:99],
        "[]",
        "[1]",
        "{}",
        "",
        None,
    ]
    lines = [json.dumps(record) for record in records] + [
        "{}",
        "[]",
        "7",
        "{",
        " ",
        "",
        None,
    ]
    ticks = [
        {
            "tick_id": tick_id,
            "symbol": rng.choice(["AAA", "AAA", "BBB", "ZZZ", None]),
            "tick_time": START
            + rng.randrange(170) * DAY
            + rng.choice([0, 0, 1, 86_399]),
            "price_usd": rng.choice(
                [*range(1, 10), 0, -1, None, float("nan"), float("inf")]
            ),
        }
        for tick_id in range(700)
    ]
    outcomes = [
        {
            "wallet": address(rng.randrange(340)),
            "defaulted": rng.choice([0, 0, 0, 1, 2, None]),
        }
        for _ in range(400)
    ]
    assets = [
        ("AAA", 2, False, 0.8),
        ("BBB", 0, True, None),
        ("CCC", 1, False, float("nan")),
    ]
    weights = [
        ("plain", "wallet_age_days", 0.5),
        ("plain", "wallet_age_days", 0.25),
        ("plain", "total_volume_usd", 0.3),
        ("plain", "LiquidationCall", float("inf")),
        ("empty", "liquidationcall", 1.0),
        ("empty", "transaction_count", None),
    ]
    return {
        "wallet_txns": make_dirty_txns(1500),
        "txn_changes": make_dirty_changes(300),
        "export_files": make_file_rows(files),
        "export_lines": make_line_rows(lines),
        "price_ticks": ticks + ticks[:50],
        "wallet_outcomes": [*outcomes, {"wallet": None, "defaulted": 1}],
        "reserve_assets": [dict(zip(SCHEMAS["reserve_assets"], row)) for row in assets],
        "weight_sets": [dict(zip(SCHEMAS["weight_sets"], row)) for row in weights],
    }
