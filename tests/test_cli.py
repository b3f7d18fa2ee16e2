"""Tests for running the CLI jobs against files. All venues and students are fictional."""

import json
import re
from pathlib import Path

import pytest

from perkmill.catalog import discover_queries
from perkmill.cli import main
from perkmill.ledger.store import LedgerTable
from perkmill.referrals.sql import MERGED_REWARDS
from perkmill.referrals.sync import RewardTable
from perkmill.sources.inputs import input_path
from perkmill.streaming.call_order import CallOrderStream
from perkmill.streaming.marks import PayoutStream
from perkmill.streaming.traffic import PartnerHoursStream
from tests.cashback_world import LOOKUP_ENTRIES, INDICATORS, make_call, stored
from tests.feed_world import event
from tests.support import (
    assert_rows_equal,
    connect,
    data_dir,
    create_df,
    write_landing_file,
    collect_tuples,
)


def run(*args, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([*args, *flags])


def test_list_prints_query_descriptions(capsys):
    run("list")
    assert "cashback_quote              Price every quote" in capsys.readouterr().out


def test_docs_list_every_query():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert set(re.findall(r"^\| `(\w+)` \|", docs, re.MULTILINE)) == set(
        discover_queries()
    )


def test_query_accepts_date_parameters_and_writes_output(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    run(
        "query",
        "cashback_usage",
        data=input_dir,
        set="today=2030-01-01",
        output=tmp_path / "usage",
    )
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "usage")), "max(used_general)"
    ) == [(0,)]
    with pytest.raises(SystemExit, match="takes these dates: today"):
        run("query", "cashback_usage", data=input_dir, set="tomorrow=2030-01-01")


def test_booking_refunds_is_idempotent(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    row_counts = [spark.read.parquet(input_path(input_dir, "cashback_ledger")).count()]
    for _ in range(2):
        run(
            "book",
            only="refunds",
            data=input_dir,
            requests=input_path(input_dir, "cashback_requests"),
            books=tmp_path,
        )
        row_counts.append(spark.read.parquet(str(tmp_path / "ledger")).count())
    assert row_counts[0] < row_counts[1] == row_counts[2]


def test_load_marks_reads_raw_json_files(spark, tmp_path, capsys):
    (tmp_path / "1.json").write_text(
        json.dumps({"data": [event("a", subjectTitle="Тарих")]}, indent=2)
    )
    (tmp_path / "2.json").write_text("<html>an error page</html>")
    run(
        "load-marks",
        "cursor",
        format="json",
        pages=tmp_path,
        payouts=tmp_path / "p",
        errors=tmp_path / "e",
    )
    assert capsys.readouterr().out == "run 1 skipped 1 unreadable pages\n"
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "p")), "subjecttitle", "cashback_sum"
    ) == [("Тарих", 100)]


def test_sync_referrals(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    run("sync-referrals", data=input_dir, target=tmp_path, run_time="2025-10-18T00:00")
    assert_rows_equal(
        RewardTable(spark, str(tmp_path)).read(),
        connect(input_dir).sql(MERGED_REWARDS).to_arrow_table(),
    )


def test_enrich_venues_overwrite_removes_stale_partitions_and_preserves_columns(
    spark, tmp_path
):
    cities = [
        {"kind": "city", "code": "Ash", "match_rank": rank, "lat": rank, "lng": 7.0}
        for rank in (9, 2)
    ]
    create_df(spark, "lookup_entries", cities).write.parquet(str(tmp_path / "lookups"))
    weather_df = create_df(
        spark, "weather", [(2.0, 7.0, 50.0, 10.0, day) for day in ("2025-09-02", None)]
    )
    weather_df.selectExpr("*", "'mast 4' AS station", "4 AS id").write.parquet(
        str(tmp_path / "weather")
    )
    paths = {name: tmp_path / name for name in ("weather", "lookups", "output")}
    for rows in (
        "1,Old,Elm,-40.0,-40.0,KZ\n",
        '2,"Two\nLines",Ash,55.5,,KZ\n3,Lost,Oak,,,UZ\n',
    ):
        (tmp_path / "venues.csv").write_text(
            "id,franchise_name,city,lat,lng,country\n" + rows
        )
        run(
            "enrich-venues",
            venues=tmp_path / "venues.csv",
            save_mode="overwrite",
            **paths,
        )
    columns = (
        "franchise_name",
        "country",
        "latitude",
        "geohash",
        "wthr_date",
        "station",
        "weather_id",
    )
    assert collect_tuples(spark.read.parquet(str(tmp_path / "output")), *columns) == [
        ("Lost", "UZ", None, None, None, None, None),
        ("Two\nLines", "KZ", 2.0, "s0kg", "2025-09-02", "mast 4", 4),
    ]
    paths["output"] = tmp_path / "coarse"
    run("enrich-venues", venues=tmp_path / "venues.csv", folder_length=2, **paths)
    assert (tmp_path / "coarse" / "geoprefix=s0").is_dir()


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    landing_dir = str(tmp_path / "inbox")
    job_dir = str(tmp_path / "job")
    create_df(spark, "cashback_requests", [make_call(1), make_call(2)]).write.parquet(
        landing_dir
    )
    run("stream", "partner-hours", data=data_dir(), inbox=landing_dir, folder=job_dir)
    assert collect_tuples(
        PartnerHoursStream(spark, landing_dir, job_dir).result(), "postings"
    ) == [(2,)]


def test_stream_reads_raw_json_pages(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    landing_dir.mkdir()
    (landing_dir / "1.json").write_text(json.dumps([event("a")], indent=2))
    (landing_dir / "2.json").write_text(json.dumps({"data": [event("b")]}))
    run(
        "stream",
        "marks-rewards",
        data=data_dir(),
        inbox=landing_dir,
        folder=job_dir,
        format="json",
    )
    payouts_df = PayoutStream(spark, str(landing_dir), str(job_dir)).result()
    assert collect_tuples(payouts_df, "mark_uuid") == [("a",), ("b",)]


def write_programme(spark, input_dir, **tables):
    defaults = {
        "lookup_entries": LOOKUP_ENTRIES,
        "loyalty_indicators": INDICATORS,
        "cashback_ledger": [],
    }
    for name, rows in {**defaults, **tables}.items():
        create_df(spark, name, rows).write.parquet(input_path(str(input_dir), name))


def test_back_test_applies_caps_and_refunds_per_rule_set(spark, tmp_path):
    # Ann has used 1500: below the current cap of 2000, but above the proposed 1000 and 300.
    calls = [
        make_call(1),
        make_call(2, iin="bo"),
        make_call(3, refer="R2", amount=500, is_reverse=1),
    ]
    calls += [make_call(4, iin="nobody", company_name=None)]
    write_programme(
        spark, tmp_path, cashback_requests=calls, cashback_ledger=[stored("old", 1500)]
    )
    proposed_rules = [{**tier, "month_limit": 1000} for tier in LOOKUP_ENTRIES[:2]]
    proposed_rules += [("partner_rate", "SHOP", "GOODS", None, 3, 1.5)]
    create_df(spark, "lookup_entries", proposed_rules).write.parquet(
        str(tmp_path / "draft")
    )
    paths = {
        "data": tmp_path,
        "rules": tmp_path / "draft",
        "output": tmp_path / "impact",
    }
    run("back-test", requests=input_path(str(tmp_path), "cashback_requests"), **paths)
    assert collect_tuples(spark.read.parquet(str(tmp_path / "impact"))) == [
        ("(none)", "(none)", 1, 0, 0, 0, 0),
        ("001", "SHOP", 1, 1, 50, 0, -50),
        ("002", "SHOP", 2, 2, 27.5, 30, 2.5),
    ]


def test_book_applies_bonuses_and_comments(spark, tmp_path):
    calls = [make_call(1), make_call(2), make_call(3)]
    bonuses = [(1, 7), (1, 7), (3, None)]
    write_programme(spark, tmp_path, cashback_requests=calls, partner_bonuses=bonuses)
    (tmp_path / "comments.json").write_text('{"accrued": "Thank you"}')
    run(
        "book",
        data=tmp_path,
        requests=input_path(str(tmp_path), "cashback_requests"),
        bonuses=input_path(str(tmp_path), "partner_bonuses"),
        comments=tmp_path / "comments.json",
        books=tmp_path / "books",
    )
    responses_df = spark.read.parquet(str(tmp_path / "books" / "responses"))
    actual = collect_tuples(
        responses_df, "request_id", "cashback_amount", "get_json_object(j, '$.comment')"
    )
    assert actual == [
        (1, 57, "Thank you"),
        (2, 50, "Thank you"),
        (3, None, "Thank you"),
    ]


def test_find_originals_returns_matching_ledger_rows(spark, tmp_path):
    ledger_df = create_df(
        spark, "cashback_ledger", [stored("A", 5, "2020-01-01"), stored("B", 7)]
    )
    LedgerTable(spark, f"{tmp_path}/ledger").start_with(ledger_df)
    write_landing_file(tmp_path / "asked", "apt_trn_id string", [("A",)])
    run(
        "find-originals",
        books=tmp_path,
        references=tmp_path / "asked",
        output=tmp_path / "out",
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/out"), "cashback_amount") == [
        (5,)
    ]


def test_sync_referrals_publishes_view(spark, tmp_path):
    run(
        "sync-referrals",
        data=data_dir("sf0.001"),
        target=tmp_path,
        view="default.synced_history",
    )
    assert spark.newSession().table("synced_history").count() > 0


def test_load_venues_prints_loaded_and_rejected_counts(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text(
        "lng,lat,id,city,franchise_name\n1,2,3,X,A\n1,?,4,X,A\n"
    )
    paths = {"venues": tmp_path / "venues", "rejects": tmp_path / "rejects"}
    run("load-venues", export=tmp_path / "a.csv", name="monday", **paths)
    assert "loaded 1 records and rejected 1" in capsys.readouterr().out


def test_call_order_stream_applies_delay_and_reconciles_input_files(
    spark, tmp_path, capsys
):
    landing_dir = tmp_path / "inbox"
    job_dir = tmp_path / "job"
    rows = [
        make_call(1, "2025-09-24 12:00:30"),
        make_call(2, "2025-09-24 12:00:20"),
        make_call(3),
    ]
    for file_rows in (rows, rows[:1]):
        write_landing_file(landing_dir / "a.parquet", "cashback_requests", file_rows)
        run(
            "stream",
            "call-order",
            "--reconcile",
            data="",
            inbox=landing_dir,
            folder=job_dir,
            delay=10,
        )
    result_df = CallOrderStream(spark, str(landing_dir), str(job_dir)).result()
    assert collect_tuples(result_df, "request_id", "place") == [
        (1, 2),
        (2, 1),
        (3, None),
    ]
    assert capsys.readouterr().out.endswith("a.parquet: 3 of 1 rows processed\n")


def test_lists_superseded_load_directories(spark, tmp_path, capsys):
    for name in ("0.first", "1.second", "2.third", "2.from.1"):
        (tmp_path / f"load={name}").mkdir()
    run("superseded", table=tmp_path)
    assert re.findall(r"load=(.*)", capsys.readouterr().out) == ["1.second", "2.third"]
