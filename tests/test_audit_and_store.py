"""Differences between table versions, the audit log, and versions published together."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from tests.helpers import T0, table

from tarmac.operators.audit import table_changes
from tarmac.plans.audit import log_table_changes
from tarmac.sources import store
from tarmac.sources.tables import read_table


def changes(old, new):
    return {r.record_id: (r.action, r.old_data and json.loads(r.old_data), r.new_data and json.loads(r.new_data))
            for r in table_changes(old, new, "id", "things").collect()}


def test_only_changed_fields_are_audited(spark):
    shape = "id long, name string, price decimal(10,2), at timestamp, day date, ok boolean, tags array<string>, updated_at timestamp"
    at, day = dt.datetime(2026, 3, 1, 23, 30, 0, 1500), dt.date(2026, 3, 1)
    same = (1, 'a "quoted" é\n', Decimal("1.50"), at, day, True, ["x"], at)
    old = spark.createDataFrame([same, (2, "b", None, at, day, None, None, at), (3, "gone", None, None, None, None, None, None), (4, "", Decimal(0), None, day, True, [], at)], shape)
    new = spark.createDataFrame([(*same[:7], None), (2, "B", Decimal("2.00"), None, day, None, None, at), (5, "new", None, at, day, False, ["y"], at), (4, None, Decimal(0), None, day, True, [], at)], shape)
    found = changes(old, new)
    assert found == {
        2: ("UPDATE", {"name": "b", "price": None, "at": "2026-03-01T23:30:00.001500Z"}, {"name": "B", "price": 2.0, "at": None}),
        3: ("DELETE", {"id": 3, "name": "gone", "price": None, "at": None, "day": None, "ok": None, "tags": None}, None),
        4: ("UPDATE", {"name": ""}, {"name": None}),
        5: ("INSERT", None, {"id": 5, "name": "new", "price": None, "at": "2026-03-01T23:30:00.001500Z", "day": "2026-03-01", "ok": False, "tags": ["y"]})}
    swap = {"INSERT": "DELETE", "DELETE": "INSERT", "UPDATE": "UPDATE"}
    assert changes(new, old) == {k: (swap[a], n, o) for k, (a, o, n) in found.items()}
    assert changes(old, old) == {} and changes(old.drop("tags"), old) == {1: ("UPDATE", {"tags": None}, {"tags": ["x"]}), 4: ("UPDATE", {"tags": None}, {"tags": []})}


def test_times_are_utc_in_any_session_zone(spark):
    row = spark.createDataFrame([(1, T0)], "id long, at timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Ulaanbaatar")
        assert changes(row.where("false"), row)[1][2]["at"] == "2026-06-01T00:00:00.000000Z"
        assert row.select(store.utc_month("at")).first()[0] == "2026-06"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_the_log_grows_with_unique_ids(spark, tmp_dir):
    old, new = (spark.createDataFrame(rows, "id long, name string") for rows in ([(1, "a"), (2, "b")], [(1, "A"), (3, "c")]))
    log_table_changes(spark, old, new, "id", "things", tmp_dir, exists=False)
    log_table_changes(spark, new, old, "id", "things", tmp_dir)
    assert sorted(r.audit_id for r in read_table(spark, tmp_dir, "audit_log").collect()) == [1, 2, 3, 4, 5, 6]


def test_readers_see_whole_versions_only(spark, tmp_dir):
    def flights(*days):
        return table(spark, "flights", [{"flight_id": i, "departure_time": d} for i, d in enumerate(days)])

    staff = table(spark, "staff", [])
    assert store.newest_version(spark, tmp_dir) is None
    with pytest.raises(ValueError):
        store.read_published(spark, tmp_dir, "flights")
    may, june = dt.datetime(2026, 5, 31, 23, 59), dt.datetime(2026, 6, 1)
    assert store.publish(spark, tmp_dir, {"flights": flights(may, may, june), "staff": staff}) == 1
    first = {("flights", "2026-05", 2), ("flights", "2026-06", 1), ("staff", "all", 0)}
    assert set(map(tuple, store.published_rows(spark, tmp_dir).collect())) == first

    broken = staff.selectExpr("*", "raise_error('stopped half way') AS e").unionAll(table(spark, "staff", [{"user_id": 1}]).selectExpr("*", "raise_error('stopped half way') AS e"))
    with pytest.raises(Exception, match="stopped half way"):
        store.publish(spark, tmp_dir, {"flights": flights(june), "staff": broken})
    assert set(map(tuple, store.published_rows(spark, tmp_dir).collect())) == first

    assert store.publish(spark, tmp_dir, {"flights": flights(june), "staff": staff}) == 2
    assert set(map(tuple, store.published_rows(spark, tmp_dir).collect())) == {("flights", "2026-06", 1), ("staff", "all", 0)}
    month = store.read_published(spark, tmp_dir, "flights").where("month = '2026-06'")
    assert month.count() == 1 and "PartitionFilters: [isnotnull(month" in month._jdf.queryExecution().toString()
