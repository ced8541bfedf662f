"""Tests for the command-line interface."""

import json
import os
import time

import pytest

from placeloom import PlaceStore
from placeloom.cli import main
from placeloom.sources.tables import SCHEMAS
from tests.builders import at, make_df, collect_sorted, write_files

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def folders(tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"clp-1.json": [{}, {}], "dats-1.json": [{}]}
    )
    return ["--input", input_dir, "--output", str(tmp_path / "out")]


def run_cli_json(capsys, *args):
    assert main(args) == 0
    return json.loads(capsys.readouterr().out)


def test_run_resume_and_check(folders, capsys):
    assert run_cli_json(capsys, "run", "--brands", "CLP", *folders)["by_brand"] == {
        "clp": 2
    }
    assert run_cli_json(capsys, "resume", *folders) == {"resumed": []}
    assert run_cli_json(capsys, "check", *folders[2:]) == {"clp": 2}


def test_append_and_compact(folders, capsys):
    assert run_cli_json(capsys, "append", *folders)["total"] == 3
    assert run_cli_json(capsys, "append", *folders)["total"] == 0
    assert run_cli_json(capsys, "compact", *folders[2:])["public"] == {
        "clp": [1, 1],
        "dats": [1, 1],
    }


def test_stream_ingests_old_files_once_and_supports_erasure(
    spark, folders, tmp_path, capsys
):
    assert main(["stream", *folders]) == 0
    write_files(tmp_path / "in", {"clp-2.json": [{"placeId": 7}]})
    two_months_ago = time.time() - 60 * 86_400
    os.utime(tmp_path / "in" / "clp-2.json", (two_months_ago, two_months_ago))
    assert main(["stream", *folders]) == main(["stream", *folders]) == 0
    assert run_cli_json(capsys, "check", *folders[2:]) == {"clp": 3, "dats": 1}

    requests_path = str(tmp_path / "requests")
    make_df(spark, SCHEMAS["erasure_requests"], [(1, 7, at(1))]).write.save(
        requests_path
    )
    assert run_cli_json(capsys, "erase", "--requests", requests_path, *folders[2:]) == {
        "erased": 1
    }
    sensitive_df = PlaceStore(spark, folders[-1]).sensitive.read()
    assert (
        collect_sorted(sensitive_df, "placeId", "has_handoverServices")
        == [(None, 0)] * 3
    )


def test_replay_reassembles_multiline_json(folders, tmp_path, capsys):
    write_files(
        tmp_path / "in", {"spar-1.json": [json.dumps([{"a": 1}, {"a": 2}], indent=2)]}
    )
    run_cli_json(capsys, "run", *folders)
    assert run_cli_json(capsys, "replay", *folders[2:])["by_brand"] == {"spar": 2}


def test_erase_matches_places_by_source_id(
    spark, folders, tmp_path, capsys, either_size
):
    write_files(
        tmp_path / "in",
        {"clp-2.json": [{"placeId": 7}, {"placeId": "7", "a.b": 1}] * 20},
    )
    requests_path = str(tmp_path / "requests")
    make_df(
        spark, SCHEMAS["erasure_requests"], [(1, 7, at(1)), (2, 8, at(1))]
    ).write.save(requests_path)
    run_cli_json(capsys, "run", *folders)

    outcomes = run_cli_json(capsys, "erase", "--requests", requests_path, *folders[2:])
    assert outcomes == {"erased": 1, "unknown_place": 1}
    assert (
        collect_sorted(PlaceStore(spark, folders[-1]).sensitive.read(), "placeId")
        == [None] * 3
    )


def test_unknown_brand_logs_error_and_exits_nonzero(folders, caplog):
    assert main(["run", "--brands", "acme", *folders]) == 1
    assert "acme" in caplog.text


def test_queries_are_listed_and_saved(spark, sample_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "province_distribution: Places per brand" in capsys.readouterr().out
    out_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "province_distribution",
                "--tables",
                sample_dir,
                "--save",
                out_path,
            ]
        )
        == 0
    )
    assert "place_count" in spark.read.parquet(out_path).columns
