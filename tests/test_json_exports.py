"""Test JSON export parsing against Python's parser. All records, including corrupt ones, are synthetic."""

import json
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.types import StructType

from ledgerscore import workflows
from ledgerscore.ledger import pieces
from ledgerscore.ledger.files import InvalidExportError, parse_files
from ledgerscore.plans import exports
from ledgerscore.sources import exports as export_readers
from ledgerscore.sources.inputs import read_table
from ledgerscore.sources.tables import Table
from tests.compare import assert_matches_sql, assert_same_rows, get_reference_sql
from tests.conftest import settings
from tests.samples import make_file_rows, make_line_rows, write_data_folder

RECORD = {
    "userWallet": "w",
    "timestamp": 5,
    "type": "Deposit",
    "amount": "2",
    "assetPriceUSD": 3,
}

_KEYS = [
    "a",
    "A",
    "b c",
    "",
    " ",
    "é",
    "\\u00e9",
    '\\"',
    "\\\\",
    "end",
    "action",
    "both",
]
_TEXTS = [
    "",
    " x ",
    "7",
    "true",
    "null",
    '{\\"a\\":1}',
    "[1]",
    "\\\\",
    '\\\\\\"',
    "\\n",
    "😀",
    "\\u0022 ",
]
_TEXTS += ["},{", "{", '\\"}, {']
_NON_STRING_LITERALS = ["null", "true", "false", "0", "-1.50", "2e3", "1e400", "9" * 78]
_NON_STRING_LITERALS += ["[]", "{}", "[{},{}]", '[1,{"a":"]"}]']


def random_object(rng: random.Random, depth: int) -> str:
    def random_value() -> str:
        if depth and rng.random() < 0.4:
            return random_object(rng, depth - 1)
        return (
            f'"{rng.choice(_TEXTS)}"'
            if rng.random() < 0.5
            else rng.choice(_NON_STRING_LITERALS)
        )

    space = rng.choice(["", " ", "\t"])
    members = (
        f'"{rng.choice(_KEYS)}"{space}:{space}{random_value()}'
        for _ in range(rng.randrange(5))
    )
    return "{" + ",".join(members) + "}"


def corrupt_text(rng: random.Random, text: str) -> str:
    offset = rng.choice([rng.randrange(len(text)), rng.randrange(len(text)), len(text)])
    noise = rng.choice(
        [*"{}[],:\"\\' 0", "NaN", ",{}", '],"x":[1', ',{"end":""}]}', "//"]
    )
    return rng.choice(
        [
            text[:offset],
            text[:offset] + text[offset + 1 :],
            text[:offset] + noise + text[offset:],
        ]
    )


def parse_strict_json(text: str | None):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def flatten_json(obj: dict, prefix: str = ""):
    for key, value in obj.items():
        name = prefix + key
        if isinstance(value, dict):
            yield from flatten_json(value, name + ".")
        elif isinstance(value, bool):
            yield name, "boolean", json.dumps(value), None
        elif isinstance(value, str):
            yield name, "text", value, None
        elif isinstance(value, list):
            yield name, "list", None, float(len(value))
        elif value is not None:
            yield name, "number", None, float(value)


@pytest.fixture(params=["whole", "in pieces"])
def either_way(request, monkeypatch):
    """Run a test twice: with unsplit files, and with files split into one chunk per record."""
    if request.param == "in pieces":
        monkeypatch.setattr(pieces, "LARGE_FILE_BYTES", 2)
        monkeypatch.setattr(pieces, "PIECE_CHARACTERS", 1)


@pytest.mark.parametrize("job", ["score", "validate", "load", "profile"])
def test_splitting_large_files_preserves_results(spark, sample_data, monkeypatch, job):
    monkeypatch.setattr(pieces, "LARGE_FILE_BYTES", 3_000)
    monkeypatch.setattr(pieces, "PIECE_CHARACTERS", 1_500)
    name = f"{job}_export_files"
    assert_matches_sql(
        getattr(exports, name)(spark, sample_data), get_reference_sql(name), sample_data
    )


def test_flattening_matches_python_on_random_lines(spark, tmp_path):
    rng = random.Random(0)
    lines = [
        f'{{"action":null,"a.a":1,"actionData":{random_object(rng, 7)}}}'
        for _ in range(3000)
    ]
    lines = [corrupt_text(rng, line) if rng.random() < 0.6 else line for line in lines]
    lines += [
        '{"actionData":"{\\"a\\":1}"}',
        '{"actionData":{"a":1},"actionData":{"b":2}}',
    ]
    records = {
        line_id: parse_strict_json(line) for line_id, line in enumerate(lines, 1)
    }
    records = {
        line_id: record
        for line_id, record in records.items()
        if isinstance(record, dict)
    }
    data = write_data_folder(tmp_path, export_lines=make_line_rows(lines))
    assert {
        row.line_id for row in exports.unwrap_store_fields(spark, data).collect()
    } == set(records)
    expected = [
        (line_id, *leaf)
        for line_id, record in records.items()
        if isinstance(record.get("actionData"), dict)
        for leaf in flatten_json(record["actionData"])
        if leaf[0] not in record
    ]
    assert_same_rows(exports.flatten_payload(spark, data), expected)


def test_file_validation_matches_python_parser(spark, tmp_path, either_way):
    rng = random.Random(1)
    files = [
        f"[{','.join(random_object(rng, 2) for _ in range(n % 4))}]"
        for n in range(2000)
    ]
    files = [corrupt_text(rng, text) for text in files] + [
        "[{},null]",
        '[{},""]',
        "[[{}]]",
        "[] []",
        None,
    ]

    def count_records(text: str | None) -> int | None:
        records = parse_strict_json(text)
        is_readable = isinstance(records, list) and all(
            isinstance(r, dict) for r in records
        )
        return len(records) if is_readable else None

    result_df = exports.validate_export_files(
        spark, write_data_folder(tmp_path, export_files=make_file_rows(files))
    )
    assert_same_rows(result_df.drop("status"), enumerate(map(count_records, files), 1))


def test_wide_payload_table_has_one_column_per_field(spark, tmp_path):
    payloads = [
        {"gas": {"used": 7}, "Memo": "x", "memo": True, "route": ["A", "b"]},
        {"memo": False},
    ]
    lines = make_line_rows(
        [json.dumps({"actionData": payload}) for payload in payloads]
    )
    exports.flatten_payload(
        spark, write_data_folder(tmp_path, export_lines=lines), tmp_path / "out"
    )
    wide_df = Table(spark, tmp_path / "out" / "flat_payloads").read()
    assert wide_df.columns == ["line_id", "Memo", "gas.used", "memo~2", "route"]
    assert_same_rows(
        wide_df, [(1, "x", 7.0, True, '["A","b"]'), (2, None, None, False, None)]
    )


def test_flattened_name_collision_keeps_last_value(spark, tmp_path):
    payloads = [
        '{"a.b":1,"a":{"b":2}}',
        '{"a":{"b":2},"a.b":1}',
        '{"a":{"b":{"c":{"d":3}},"b.c":{"d":4}}}',
    ]
    data = write_data_folder(
        tmp_path,
        export_lines=make_line_rows([f'{{"actionData":{text}}}' for text in payloads]),
    )
    result_df = exports.flatten_payload(spark, data, tmp_path / "out").select(
        "line_id", "column_name", "number_value"
    )
    assert_same_rows(result_df, [(1, "a.b", 2.0), (2, "a.b", 1.0), (3, "a.b.c.d", 4.0)])
    wide_df = Table(spark, tmp_path / "out" / "flat_payloads").read()
    assert_same_rows(wide_df, [(1, 2.0, None), (2, 1.0, None), (3, None, 4.0)])


def test_byte_range_reads_match_whole_file_reads(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    records = [RECORD | {"_id": index, "memo": "},{é"} for index in range(300)]
    valid_json = json.dumps(records, indent=1, ensure_ascii=False)
    texts = [
        f"[{' , '.join(random_object(rng, 2) for _ in range(n % 9))}]"
        for n in range(80)
    ]
    texts = [
        *texts[:20],
        *(corrupt_text(rng, text) for text in texts[20:]),
        valid_json,
        valid_json + "}",
        valid_json[:-2],
        "}}}",
        "[]",
        "",
    ]
    (tmp_path / "in").mkdir()
    for file in make_file_rows(texts):
        (tmp_path / "in" / file["file_name"]).write_text(file["content"])
    monkeypatch.setattr(export_readers, "WHOLE_FILE_BYTES", 2)
    monkeypatch.setattr(export_readers, "FRAGMENT_BYTES", 40)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "5000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        fragments_df = export_readers.read_export_files(spark, tmp_path / "in")
    rows = fragments_df.orderBy("fragment").collect()
    assert max(len(row.content) for row in rows) < len(valid_json) / 10
    for file in make_file_rows(texts):
        assert (
            "".join(row.content for row in rows if row.file_name == file["file_name"])
            == file["content"]
        )

    whole_files_df = read_table(
        spark,
        write_data_folder(tmp_path, export_files=make_file_rows(texts)),
        "export_files",
    )
    actual = parse_files(fragments_df)
    expected = parse_files(whole_files_df)
    assert_same_rows(
        *(
            parsed.verdicts.drop("file_id", "content").collect()
            for parsed in (actual, expected)
        )
    )
    assert_same_rows(
        *(parsed.ledger.drop("file_id").collect() for parsed in (actual, expected))
    )


def test_replay_uses_first_in_range_time_unit(spark, tmp_path):
    recoverable = {
        9_223_372_036_999: ("ms", 9_223_372_036),
        9_223_372_037_000: ("us", 9_223_372),
        "0" * 30 + "1704067200999999": ("us", 1_704_067_200),
        9_223_372_036_999_999_999: ("ns", 9_223_372_036),
    }
    unrecoverable = [
        9_223_372_037 * 10**9,
        -1_704_067_200_000,
        1704067200000.0,
        "soon",
        "1969-12-31T23:59:59",
    ]
    lines = [
        json.dumps(RECORD | {"timestamp": time})
        for time in [*recoverable, *unrecoverable, 5]
    ]
    result_df = exports.replay_quarantine(
        spark, write_data_folder(tmp_path, export_lines=make_line_rows(lines))
    )
    expected = [
        ("recovered", *unit_and_time) for unit_and_time in recoverable.values()
    ] + [("bad_timestamp", None, None)] * len(unrecoverable)
    assert [
        (row.status, row.unit, row.timestamp)
        for row in result_df.orderBy("line_id").collect()
    ] == expected


def test_store_fields_unwrap_to_strings(spark, tmp_path):
    cases = {
        '{"$oid": " a "}': " a ",
        '" a "': " a ",
        '{"$oid": 12}': "12",
        "1" * 40: "1" * 40,
        **{
            text: text
            for text in ("1.50", "1e2", "-1E+400", "-0", "12345678901234567890.5")
        },
        '{"$oid": 0.10}': "0.10",
        '[1.0, "#2.0", {"#": 3e0}]': '[1.0,"#2.0",{"#":3e0}]',
        '"#1.5"': "#1.5",
        '{"$oid": null, "x": 1}': "nan",
        "null": "nan",
        '{"$oid": "a", "$oid": "b"}': "b",
        '{"$OID": "a"}': '{"$OID":"a"}',
        '{"z": [1, " \\" "], "a": true}': '{"z":[1," \\" "],"a":true}',
        '{"$oid": {"$oid": "a"}}': '{"$oid":"a"}',
        '"{\\"$oid\\": \\"a\\"}"': '{"$oid": "a"}',
    }
    data = write_data_folder(
        tmp_path, export_lines=make_line_rows([f'{{"_id": {text}}}' for text in cases])
    )
    expected = [
        (line_id, text, "nan", "nan") for line_id, text in enumerate(cases.values(), 1)
    ]
    assert_same_rows(exports.unwrap_store_fields(spark, data), expected)


def test_parses_valid_timestamps_and_flags_invalid(spark, tmp_path, as_on_a_cluster):
    noon = int(datetime(2024, 2, 29, 12, tzinfo=UTC).timestamp())
    valid = {
        0: 0,
        "007": 7,
        253_402_300_799: 253_402_300_799,
        "2024-02-29T12:00:00": noon,
        "2024-02-29T12:00:00.999999999999Z": noon,
        "2024-02-29T17:30:00+05:30": noon,
        "2024-02-29T11:30:00.5-00:30": noon,
        None: None,
    }
    invalid = [
        -1,
        253_402_300_800,
        5.0,
        "5.0",
        " 5",
        "5\n",
        "+5",
        "５",
        "9" * 30,
        "",
        True,
        [5],
        {},
    ]
    invalid += [
        "2023-02-29T12:00:00",
        "2024-02-29T24:00:00",
        "2024-02-29T12:00:60",
        "2024-02-29",
    ]
    invalid += [
        "2024-02-29 12:00:00",
        "1969-12-31T23:59:59",
        "2024-02-29T12:00:00+0530",
    ]
    lines = [json.dumps(RECORD | {"timestamp": time}) for time in [*valid, *invalid]]
    result_df = exports.ingest_export_lines(
        spark, write_data_folder(tmp_path, export_lines=make_line_rows(lines))
    )
    expected = [("ok", time) for time in valid.values()] + [
        ("bad_timestamp", None)
    ] * len(invalid)
    assert [
        (row.status, row.timestamp) for row in result_df.orderBy("line_id").collect()
    ] == expected


def test_jsonl_schema_is_resolved_per_line(spark, tmp_path):
    payload = {"type": "Borrow", "amount": 4, "assetPriceUSD": "0.5"}
    records = [
        {"userWallet": None, "user": 17, "actionData": payload},
        {
            "userWallet": "",
            "user": "other",
            "type": None,
            "amount": None,
            "actionData": payload,
        },
        {"user": "w", "action": "deposit", "Type": "Deposit", "amount": "inf"},
        {"actionData": {"userWallet": "w"}},
    ]
    data = write_data_folder(
        tmp_path, export_lines=make_line_rows(list(map(json.dumps, records)))
    )
    expected = [
        (1, "ok", "nan", "17", "Borrow", None, 2.0),
        (2, "ok", "nan", "", "nan", None, 0.0),
        (3, "ok", "nan", "w", "nan", None, None),
        (4, "no_wallet", None, None, None, None, None),
    ]
    assert_same_rows(exports.ingest_export_lines(spark, data), expected)


def test_json_array_schema_is_resolved_per_file(spark, tmp_path, either_way):
    nested = {
        "user": "old",
        "action": "repay",
        "actionData": {"amount": 5, "assetPriceUSD": 1},
    }
    files = [
        [RECORD | {"_id": {"$oid": "a"}}, nested],
        [{"actionData": {"timestamp": "9"}}, nested],
    ]
    data = write_data_folder(
        tmp_path, export_files=make_file_rows(list(map(json.dumps, files)))
    )
    expected = [
        (1, 0, "a", "w", "Deposit", 5, 6.0),
        (1, 1, "nan", None, "nan", None, 0.0),
        (2, 0, "0", None, "nan", 9, 0.0),
        (2, 1, "1", "old", "repay", None, 5.0),
    ]
    assert_same_rows(exports.load_export_files(spark, data), expected)


def test_invalid_files_are_quarantined_and_fail_in_strict_mode(
    spark, tmp_path, either_way
):
    def make_json_without(key: str) -> str:
        return json.dumps(
            [{name: value for name, value in RECORD.items() if name != key}]
        )

    files = {
        "unreadable": json.dumps([RECORD])[:-1],
        "no_type": make_json_without("type"),
        "no_amount_or_price": make_json_without("assetPriceUSD"),
        "no_wallet": make_json_without("userWallet"),
        "no_timestamp": make_json_without("timestamp"),
        "bad_timestamp": json.dumps([RECORD, {"timestamp": "soon"}]),
        "ok": json.dumps([dict.fromkeys(RECORD)]),
    }
    data = write_data_folder(
        tmp_path, export_files=make_file_rows(list(files.values()))
    )
    result_df = exports.validate_export_files(spark, data, tmp_path / "out")
    assert [row.status for row in result_df.orderBy("file_id").collect()] == list(files)
    rejected_df = Table(spark, tmp_path / "out" / "rejected_files").read()
    assert_same_rows(rejected_df.select("status", "content"), list(files.items())[:-1])
    with pytest.raises(
        InvalidExportError, match="6 faulty.*part-4.json lacks timestamp"
    ):
        exports.score_export_files(spark, data, tmp_path / "strict", strict=True)
    assert not (tmp_path / "strict" / "scores_csv").exists()


def test_extra_fields_use_explicit_or_inferred_schema(spark, tmp_path):
    payload = {"gas": {"fee": {"tip": 0.5}}, "route": ["A"], "action": "hidden"}
    record = RECORD | {
        "action": "deposit",
        "createdAt": {"$date": "then"},
        "actionData": payload,
    }
    data = write_data_folder(
        tmp_path, export_files=make_file_rows([json.dumps([record], indent=2)])
    )
    files = read_table(spark, data, "export_files")
    explicit_schema = StructType.fromDDL(
        "`gas.fee.tip` string, route array<string>, absent int"
    )
    assert workflows.load_files(files, tmp_path / "out", explicit_schema).first()[
        -3:
    ] == ("0.5", ["A"], None)
    inferred_row = workflows.load_files(files, tmp_path / "out", None).first().asDict()
    expected = {
        "gas.fee.tip": 0.5,
        "route": '["A"]',
        "original_action": "deposit",
        "createdAt": "then",
    }
    assert expected.items() <= inferred_row.items()
