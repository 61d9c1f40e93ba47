"""The command-line entry finds reports and parses its commands."""

import pytest

from marketlake.__main__ import find_report, parser
from marketlake.jobs import runs
from marketlake.plans import reports


def test_reports_are_found_by_name():
    assert find_report("country_facts") is runs.run_country_facts
    assert find_report("weekly_country_trend") is reports.run_weekly_country_trend
    with pytest.raises(SystemExit):
        find_report("no_such_report")


def test_commands_parse():
    args = parser().parse_args(["append", "--input", "in", "--batch", "b1", "--lake", "lake"])
    assert (args.command, args.batch, args.namespace) == ("append", "b1", "dev")
    args = parser().parse_args(["report", "country_facts", "--tables", "t", "--out", "o"])
    assert (args.name, args.tables, args.out) == ("country_facts", "t", "o")


def test_step_commands_parse():
    p = parser()
    args = p.parse_args(["ingest", "--input", "in", "--lake", "lake", "--prefix", "sales"])
    assert (args.command, args.prefix, args.batch) == ("ingest", "sales", None)
    assert p.parse_args(["transform", "--lake", "lake"]).command == "transform"
    assert p.parse_args(["build-models", "--lake", "lake", "--namespace", "prod"]).namespace == "prod"


def test_steps_run_end_to_end(tmp_path):
    import os

    from marketlake.__main__ import main

    raw = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "sale_events.parquet")
    lake = str(tmp_path / "lake")
    main(["ingest", "--input", raw, "--lake", lake])
    main(["transform", "--lake", lake])
    main(["load-warehouse", "--lake", lake, "--namespace", "cli"])
    main(["build-models", "--lake", lake, "--namespace", "cli"])
