"""The command line, run in-process on the test session."""

from __future__ import annotations

import json
import os

import pytest

from tripmart.__main__ import main


def lines(capsys) -> list[dict]:
    return [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.strip()]


def test_land_refresh_and_report(spark, sf001, scratch, capsys):
    lake = os.path.join(scratch, "lake")
    main(["land", "--source", sf001, "--lake", lake], spark=spark)
    status = {r["name"]: r["status"] for r in lines(capsys)}
    assert status["fhvhv_2023_12"] == "failed"
    assert status["yellow_2024_01"] == "landed"

    main(["refresh", "--lake", lake], spark=spark)
    counts = {(r["layer"], r["table_name"]): r["row_count"] for r in lines(capsys)}
    assert set(counts) == {
        ("silver", "yellow"), ("silver", "fhvhv"),
        ("gold", "rides_per_hour"), ("gold", "provider_summary"), ("gold", "top_routes"), ("gold", "dow_demand"),
    }

    main(["update", "--lake", lake, "--dataset", "yellow_2024_02"], spark=spark)
    updated = {(r["layer"], r["table_name"]): r["row_count"] for r in lines(capsys)}
    assert updated[("gold", "provider_summary")] == counts[("gold", "provider_summary")]
    assert updated[("gold", "rides_per_hour")] == counts[("gold", "rides_per_hour")]

    main(["report", "provider_summary", "--lake", lake], spark=spark)
    summary = lines(capsys)
    assert sum(r["total_rides"] for r in summary) == counts[("silver", "yellow")] + counts[("silver", "fhvhv")]

    main(["report", "top_routes", "--lake", lake, "--provider", "uber", "--limit", "5"], spark=spark)
    routes = lines(capsys)
    assert len(routes) <= 5 and all(r["provider"] == "uber" for r in routes)

    main(["report", "rides_per_day", "--lake", lake, "--start-date", "2024-01-08", "--end-date", "2024-01-08"], spark=spark)
    assert {r["trip_date"] for r in lines(capsys)} == {"2024-01-08"}

    main(["analyze", "provider_market_share", "--lake", lake], spark=spark)
    shares = lines(capsys)
    assert sum(r["share_pct"] for r in shares) == pytest.approx(100.0)
    assert sum(r["rides"] for r in shares) == counts[("silver", "fhvhv")]


def test_bad_report_parameters_fail(spark, sf001, scratch, capsys):
    lake = os.path.join(scratch, "lake")
    with pytest.raises(ValueError):
        main(["report", "top_routes", "--lake", lake, "--limit", "500"], spark=spark)
    with pytest.raises(ValueError):
        main(["report", "rides_per_day", "--lake", lake, "--start-date", "08/01/2024"], spark=spark)


def test_load_accounts_for_the_manifest(spark, sf001, scratch, capsys):
    main(["load", "--source", sf001, "--lake", scratch], spark=spark)
    ledger = lines(capsys)
    assert {r["name"] for r in ledger if r["status"] == "failed"} == {"fhvhv_2023_12"}
    assert all(r["raw_rows"] == r["valid_trips"] + r["rejected_rows"] for r in ledger if r["status"] == "landed")
    main(["analyze", "trips_under_way", "--lake", scratch], spark=spark)
    assert all(r["peak_trips"] >= r["avg_trips"] > 0 for r in lines(capsys))
