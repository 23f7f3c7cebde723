"""Text deliveries: exact round trips, and lines that don't fit."""

from __future__ import annotations

import datetime as dt

from marquee.plans.accounts import TICKETS, load_ticket_files
from marquee.sources import files

TIME = dt.datetime(2026, 3, 1, 23, 59, 59, 123456, tzinfo=dt.timezone.utc)
# Made-up ticket texts with everything that can upset a text file.
ODD = ['a,b "c" \\ d', "", None, " padded ", "line\nbreak", "cr\rlf\r\nend", "\\", '"', '""', "\\n", "ünï 🙂   x", "null", ",", "\t", "a\\\"b", "#x", "'"]


def test_every_value_comes_back(spark, tmp_path):
    rows = [(i, None if i % 3 else i, TIME, text, "Low", text or "x", text or "") for i, text in enumerate(ODD)]
    table = spark.createDataFrame(rows, TICKETS).repartition(2)
    zone = spark.conf.get("spark.sql.session.timeZone")
    files.write_csv(table, f"{tmp_path}/csv")
    files.write_json(table, f"{tmp_path}/json")
    for reader, path in ((files.read_csv, "csv"), (files.read_json, "json")):
        read = reader(spark, f"{tmp_path}/{path}", TICKETS)
        assert read.where("raw is not null").collect() == []
        assert sorted(read.drop("raw").collect()) == sorted(table.collect()), path
    assert spark.conf.get("spark.sql.session.timeZone") == zone


def test_damaged_lines_are_set_aside(spark, tmp_path):
    header = "ticket_id,user_id,created_at,category,priority,status,description\n"
    (tmp_path / "a.csv").write_text(
        header + '1,2,2026-01-01T00:00:00.000000Z,Billing,Low,Open,"fine, and ""quoted"""\n'
        "two,2,2026-01-01T00:00:00.000000Z,Billing,Low,Open,no number\n"
        "3,2,2026-01-01T00:00:00.000000Z,Billing\n"
        "4,2,yesterday,Billing,Low,Open,no time\n"
        "5,2,2026-01-01T00:00:00.000000Z,Billing,Low,Open,text,more\n"
        ",2,2026-01-01T00:00:00.000000Z,Billing,Low,Open,no id\n"
    )
    lines = ['{"ticket_id": 7, "description": "fine"}', '{"ticket_id": "8"', "[]", '{"ticket_id": 9, "colour": "red"}', '{"ticket_id": "ten"}', '{"user_id": 1}', "", '{"ticket_id": 11, "created_at": 5.5}', "null"]
    (tmp_path / "a.json").write_text("\n".join(lines))
    loaded = load_ticket_files(spark, f"{tmp_path}/a.csv", f"{tmp_path}/a.json", f"{tmp_path}/out")
    assert {r["ticket_id"]: r["description"] for r in loaded.collect()} == {1: 'fine, and "quoted"', 7: "fine"}
    aside = spark.read.parquet(f"{tmp_path}/out/lines").where("set_aside = 1")
    raw = {r["raw"] for r in aside.collect()}
    assert {*lines[1:5], lines[7], lines[8]} <= raw and any(r.startswith("two,2,") for r in raw) and any("no id" in r for r in raw)
    report = {r["format"]: (r["loaded"], r["set_aside"]) for r in spark.read.parquet(f"{tmp_path}/out/report").collect()}
    assert report == {"csv": (1, 5), "json": (1, 7)}
