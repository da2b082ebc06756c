"""Paged lists: pages by number and pages that continue from the last row."""

import datetime as dt

import pytest

from tarmac.operators.admin import list_bookings, list_flights
from tarmac.plans import admin as plans
from tarmac.sources.tables import read_table

TIMES = [dt.datetime(2026, 6, 1 + i % 4, 9) if i % 5 else None for i in range(23)]


@pytest.mark.parametrize(("listed", "columns", "newest_first"), [
    (list_bookings, "booking_id long, booking_code string, booking_date timestamp", True),
    (list_flights, "flight_id long, flight_number string, departure_time timestamp", False)])
def test_following_pages_hold_every_row_once_in_order(spark, listed, columns, newest_first):
    rows = spark.createDataFrame([(i, f"N{i}", t) for i, t in enumerate(TIMES)], columns).repartition(3)
    wanted = sorted(((t or dt.datetime.min, i) for i, t in enumerate(TIMES)), reverse=newest_first)
    found, after = [], None
    for number in range(1, 6):
        got = listed(rows, limit=5, after=after).orderBy("position").collect()
        assert got == listed(rows, limit=5, page_no=number).orderBy("position").collect()
        assert [r.position for r in got] == list(range(1, len(got) + 1)) and {(r.total, r.pages) for r in got} == {(23, 5)}
        found += [r[0] for r in got]
        after = (got[-1][3], got[-1][0])
    assert found == [i for _, i in wanted]
    assert not listed(rows, limit=5, after=after).collect()


def test_stored_lists_continue_from_the_last_row(spark, data_dir):
    busiest = read_table(spark, data_dir, "flights").groupBy("origin_airport_id").count().orderBy("count").tail(1)[0][0]
    origin = plans.hub_code(spark, data_dir, busiest)
    for listed, wanted in ((plans.list_bookings, {"status": None, "start": None, "end": None}),
                           (plans.list_flights, {"status": None, "origin": origin})):
        first, second = (listed(spark, data_dir, page_no=n, limit=3, **wanted).orderBy("position").collect() for n in (1, 2))
        following = listed(spark, data_dir, limit=3, after=(first[-1][3], first[-1][0]), **wanted)
        assert second and following.orderBy("position").collect() == second
