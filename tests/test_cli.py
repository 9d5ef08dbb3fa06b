"""Test the CLI on folders of synthetic export files."""

import csv
import json
from pathlib import Path

import pytest

from ledgerscore.cli import main
from ledgerscore.ledger.lines import LineStore
from ledgerscore.plans.catalog import JOBS
from ledgerscore.sources.exports import stream_export_lines
from ledgerscore.sources.tables import Table
from ledgerscore.streaming.ledger import LineIngestion
from tests.samples import START, txn

WALLETS = [
    "",
    " padded ",
    "#hash",
    'say "a,b"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "é😀",
    "Z",
    "z",
]


@pytest.fixture
def exports(tmp_path, spark) -> Path:
    folder = tmp_path / "exports"
    folder.mkdir()
    records = [txn(user, amount=str(10**index)) for index, user in enumerate(WALLETS)]
    (folder / "a.json").write_text(json.dumps(records[:3], indent=2))
    (folder / "b +%.json").write_text(json.dumps(records[3:], ensure_ascii=False))
    (folder / "cut.json").write_text(json.dumps(records)[:-9])
    (folder / "empty.json").write_text("")
    return folder


def command(name: str, source: Path, output: Path, *extra_args: str) -> int:
    return main([name, *extra_args, "--input", str(source), "--output", str(output)])


def read_csv_rows(output: Path) -> list[list[str]]:
    """Read the scores via the fixed LATEST manifest path, as an external consumer would."""
    rows = []
    for part in (output / "scores_csv" / "LATEST").read_text().splitlines():
        with open(part.removeprefix("file:"), newline="") as file:
            header, *body = csv.reader(file)
        assert header == ["user", "credit_score"]
        rows += body
    return rows


def test_score_writes_sorted_csv_and_overwrites_on_rerun(
    spark, exports, tmp_path, capsys
):
    output = tmp_path / "out"
    assert command("score", exports, output) == 0
    rows = read_csv_rows(output)
    assert [user for user, _ in rows] == sorted(WALLETS)
    assert (dict(rows)[""], dict(rows)["z"]) == ("0", "1000")
    stored_rows = Table(spark, output / "scores_csv").read().collect()
    assert sorted(row.user or "" for row in stored_rows) == sorted(WALLETS)
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("Rejected files: 2", "empty.json", "Medium-High Risk")
    )
    (exports / "a.json").write_text(json.dumps([txn("only")]))
    assert command("score", exports / "a.json", output) == 0
    assert read_csv_rows(output) == [["only", "0"]]
    capsys.readouterr()
    assert main(["scores", "--output", str(output)]) == 0
    assert capsys.readouterr().out == (output / "scores_csv" / "LATEST").read_text()


def test_score_supports_type_discovery_and_millisecond_timestamps(
    spark, tmp_path, capsys
):
    records = [
        txn("a", "FlashLoan", START * 1000 + 999),
        txn("b", "AutoDeposit", START * 1000),
    ]
    (tmp_path / "a.json").write_text(json.dumps(records))
    assert command("score", tmp_path / "a.json", tmp_path / "out", "--strict") == 1
    assert (
        command(
            "score",
            tmp_path / "a.json",
            tmp_path / "out",
            "--discover-types",
            "--time-unit",
            "ms",
        )
        == 0
    )
    assert "autodeposit" in capsys.readouterr().out and read_csv_rows(
        tmp_path / "out"
    ) == [["a", "0"], ["b", "1000"]]
    wallets = Table(spark, tmp_path / "out" / "scored_wallets").read().orderBy("user")
    assert wallets.select("flashloan", "first_transaction_date").collect() == [
        (1, START),
        (0, START),
    ]


def test_ingest_loads_appended_lines(spark, tmp_path):
    file = tmp_path / "feed.jsonl"
    line = json.dumps(txn("w", time=START * 10**6)) + "\n"
    other_line = json.dumps(txn("other", time=START * 10**6)) + "\n"
    for text in (line * 2 + "broken\n", "broken\n", line + other_line, ""):
        with file.open("a") as handle:
            handle.write(text)
        assert command("ingest", file, tmp_path / "out", "--time-unit", "us") == 0
    counts_df = (
        LineStore(spark, tmp_path / "out")
        .all_lines()
        .groupBy("user", "timestamp")
        .count()
    )
    assert set(counts_df.collect()) == {
        ("w", START, 3),
        ("other", START, 1),
        (None, None, 2),
    }


def test_watch_reports_file_modified_after_load(spark, tmp_path, capsys):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "a.jsonl").write_text(json.dumps(txn("w")))
    LineIngestion(spark, tmp_path / "out").catch_up(
        stream_export_lines(spark, tmp_path / "feed")
    )
    (tmp_path / "feed" / "a.jsonl").write_text(json.dumps(txn("w")) + "\n{}")
    assert command("watch", tmp_path / "feed", tmp_path / "out") == 1
    assert "changed after being loaded: a.jsonl" in capsys.readouterr().err


def test_profile_prints_every_column(spark, tmp_path, capsys):
    (tmp_path / "a.json").write_text(
        json.dumps([{f"key{index:03}": 1 for index in range(200)}])
    )
    assert main(["profile", "--input", str(tmp_path / "a.json")]) == 0
    assert capsys.readouterr().out.count("|key199") == 2


@pytest.mark.parametrize("name", ["score", "validate", "load"])
def test_strict_mode_reports_invalid_files(exports, tmp_path, capsys, name):
    assert command(name, exports, tmp_path / "out", "--strict") == 1
    assert "cut.json is not one well-formed JSON array" in capsys.readouterr().err


@pytest.mark.parametrize(
    "name", ["score", "validate", "load", "profile", "ingest", "watch"]
)
def test_missing_input_is_reported(spark, tmp_path, capsys, name):
    assert command(name, tmp_path / "nowhere", tmp_path / "out") == 1
    assert "input path does not exist" in capsys.readouterr().err


def test_profile_shows_types_and_five_records(spark, exports, tmp_path):
    assert command("profile", exports, tmp_path) == 0
    types = dict(Table(spark, tmp_path / "column_types").read().collect())
    assert (types["timestamp"], types["action"], types["actionData"]) == (
        "number",
        "text",
        "object",
    )
    assert Table(spark, tmp_path / "first_records").read().count() == 5


@pytest.mark.parametrize("as_stream", [False, True])
def test_each_jsonl_file_is_loaded_exactly_once(spark, tmp_path, as_stream):
    feed, output = tmp_path / "feed", tmp_path / "out"

    def load() -> None:
        if as_stream:
            LineIngestion(spark, output).catch_up(stream_export_lines(spark, feed))
        else:
            assert command("ingest", feed, output) == 0

    for day in ("monday", "tuesday"):
        (feed / day).mkdir(parents=True)
        (feed / day / "a b.jsonl").write_text(
            f"{json.dumps(txn(day))}\n" * 2 + "broken\n"
        )
        load()
    load()
    loaded_df = LineStore(spark, output).all_lines()
    assert dict(loaded_df.groupBy("user").count().collect()) == {
        "monday": 2,
        "tuesday": 2,
        None: 2,
    }
    assert {row.file_name for row in loaded_df.collect()} == {
        "monday/a b.jsonl",
        "tuesday/a b.jsonl",
    }


def test_streaming_and_batch_jobs_cannot_share_tables(spark, tmp_path, capsys):
    feed = tmp_path / "feed"
    feed.mkdir()
    (feed / "a.jsonl").write_text(json.dumps(txn("w")))
    assert command("ingest", feed, tmp_path / "batch") == 0
    with pytest.raises(ValueError, match="belongs to another job"):
        LineIngestion(spark, tmp_path / "batch").catch_up(
            stream_export_lines(spark, feed)
        )
    LineIngestion(spark, tmp_path / "live").catch_up(stream_export_lines(spark, feed))
    (feed / "b.jsonl").write_text(json.dumps(txn("w")))
    assert command("ingest", feed, tmp_path / "live") == 1
    assert "belongs to another job" in capsys.readouterr().err


def test_empty_input_folder_does_not_overwrite_scores(spark, tmp_path, capsys):
    assert command("score", tmp_path, tmp_path / "out") == 1
    assert "holds no files" in capsys.readouterr().err


def test_run_passes_options_and_writes_result(spark, awkward_data, tmp_path, capsys):
    assert command("run", awkward_data, tmp_path, "preview_ledger", "rows=3") == 0
    assert Table(spark, tmp_path / "preview_ledger" / "result").read().count() == 3
    assert command("run", awkward_data, tmp_path, "preview_ledger", "lines=3") == 1
    assert "has no option lines" in capsys.readouterr().err


def test_jobs_lists_one_job_per_line(capsys):
    assert main(["jobs"]) == 0
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert [name for name in JOBS if f"**`{name}`**" not in guide] == []
