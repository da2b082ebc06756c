import datetime as dt
import json
import os
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tarmac.operators import bookings as B
from tarmac.sources.requests import distinct_requests
from tarmac.sources.tables import read_table
from tests.helpers import table

T = dt.datetime(2026, 6, 1)


def _request(rid, body, minutes, kind="booking_create"):
    return {"request_id": rid, "requested_at": T + dt.timedelta(minutes=minutes),
            "received_at": T, "client_ip": "10.0.0.1", "kind": kind,
            "body": body if isinstance(body, str) or body is None else json.dumps(body)}


def _booking(out, n, ret=None, cls=None, trip=None, phone="99112233", email=None):
    # Names, phones and emails are made up for the test.
    b = {"outbound_flight_id": out, "customer": {"last_name": "Test", "first_name": "Person",
                                                 "phone": phone},
         "passengers": [{"last_name": "P", "first_name": str(i), "birth_date": "1990-01-0%d" % (i + 1),
                         "gender": "F"} for i in range(n)]}
    if ret is not None:
        b["return_flight_id"] = ret
    if cls:
        b["class_type"] = cls
    if trip:
        b["trip_type"] = trip
    if email is not None:
        b["customer"]["email"] = email
    return b


def _flights(spark):
    far = dt.datetime(2026, 12, 1)
    return table(spark, "flights", [
        {"flight_id": 1, "available_seats": 3, "departure_time": far, "economy_price": Decimal("100")},
        {"flight_id": 2, "available_seats": 1, "departure_time": far, "economy_price": Decimal("50")},
        {"flight_id": 3, "available_seats": 9, "departure_time": T, "economy_price": Decimal("10")},
        {"flight_id": 4, "available_seats": 9, "departure_time": far, "economy_price": Decimal("10"),
         "business_price": None}])


def _admit(spark, reqs):
    log = table(spark, "api_requests", reqs)
    valid = B.validate_booking_requests(distinct_requests(log)).where("valid")
    return {r.request_id: (r.outcome, r.seats_after_outbound)
            for r in B.admit(valid, _flights(spark)).collect()}


def test_refusal_takes_no_seats(spark):
    got = _admit(spark, [_request(1, _booking(1, 2), 1), _request(2, _booking(1, 2), 2),
                         _request(3, _booking(1, 1), 3), _request(3, _booking(1, 1), 3)])
    assert got == {1: ("ACCEPTED", 1), 2: ("SEATS_UNAVAILABLE", 1), 3: ("ACCEPTED", 0)}


def test_round_trip_with_full_return_leaves_outbound(spark):
    got = _admit(spark, [_request(1, _booking(2, 1), 1),
                         _request(2, _booking(1, 1, ret=2, trip="round_trip"), 2),
                         _request(3, _booking(1, 3), 3),
                         _request(4, _booking(3, 1), 4 * 60 * 24),
                         _request(5, _booking(4, 1, cls="business"), 5),
                         _request(6, _booking(77, 1), 6)])
    assert got[2] == ("SEATS_UNAVAILABLE", 3)
    assert got[3] == ("ACCEPTED", 0)
    assert got[4][0] == "FLIGHT_DEPARTED"
    assert got[5][0] == "CLASS_UNAVAILABLE"
    assert got[6] == ("FLIGHT_NOT_FOUND", None)


def test_validation_defaults_and_refusals(spark):
    log = table(spark, "api_requests", [
        _request(1, _booking(1, 1, email=""), 1),
        _request(2, _booking(1, 1, trip="round_trip"), 2),
        _request(3, {**_booking(1, 1), "passengers": []}, 3),
        _request(4, _booking(1, 1, phone="abc"), 4),
        _request(5, '{"outbound_flight_id": ', 5),  # truncated body, made up for the test
        _request(6, _booking("12", 1, ret=12), 6)])
    rows = {r.request_id: r for r in B.validate_booking_requests(distinct_requests(log)).collect()}
    assert rows[1].valid and rows[1].trip_type == "one_way" and rows[1].email is None
    assert rows[1].class_type == "economy" and rows[1].passengers == 1
    assert [rows[i].valid for i in (2, 3, 4, 5, 6)] == [False] * 5


def test_booking_codes_unique_reproducible_and_free(spark):
    existing = table(spark, "bookings", [{"booking_id": 1, "booking_code": "AG22222"}])
    reqs = spark.range(1, 2001).select(F.col("id").alias("request_id"))
    a = {r.request_id: r.code for r in B.assign_booking_codes(reqs, existing).collect()}
    b = {r.request_id: r.code for r in B.assign_booking_codes(reqs, existing).collect()}
    assert a == b and len(set(a.values())) == 2000 and "AG22222" not in a.values()
    assert all(re.fullmatch(r"AG[ABCDEFGHJKLMNPQRSTUVWXYZ2-9]{5}", c) for c in a.values())


def test_booking_codes_for_ids_of_any_size_and_spacing(spark):
    existing = table(spark, "bookings", [{"booking_id": 1, "booking_code": "AGAAAAA"}])
    ids = [i * 2**25 for i in range(60)] + [10**12 + 1, 2**63 - 1]
    reqs = spark.createDataFrame([(i,) for i in ids], "request_id long")
    codes = {r.request_id: r.code for r in B.assign_booking_codes(reqs, existing).collect()}
    assert set(codes) == set(ids) and len(set(codes.values())) == len(ids)
    assert "AGAAAAA" not in codes.values()
    assert all(re.fullmatch(r"AG[ABCDEFGHJKLMNPQRSTUVWXYZ2-9]{5}", c) for c in codes.values())


def test_a_long_chain_of_round_trips_is_admitted_in_order(spark):
    """Each request needs the last seat that the one before it may have taken."""
    n, far = 20, dt.datetime(2026, 12, 1)
    flights = table(spark, "flights", [{"flight_id": i, "available_seats": 1, "departure_time": far,
                                        "economy_price": Decimal("100")} for i in range(1, n + 2)])
    log = table(spark, "api_requests", [_request(i, _booking(i, 1, ret=i + 1, trip="round_trip"), i) for i in range(1, n + 1)])
    valid = B.validate_booking_requests(distinct_requests(log)).where("valid")
    got = {r.request_id: r.outcome for r in B.admit(valid, flights).collect()}
    assert got == {i: "ACCEPTED" if i % 2 else "SEATS_UNAVAILABLE" for i in range(1, n + 1)}
