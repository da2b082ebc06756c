import datetime as dt
import json

from pyspark.sql import functions as F

from tarmac.operators import bookings as B
from tarmac.sources.requests import distinct_requests
from tests.helpers import table

T = dt.datetime(2026, 6, 1)


def _req(rid, kind, body, minutes=0, **extra):
    return {"request_id": rid, "kind": kind, "client_ip": "10.0.0.9",
            "requested_at": T + dt.timedelta(minutes=minutes),
            "body": body if isinstance(body, str) else json.dumps(body), **extra}


def test_customer_matching_by_phone_and_email_claims(spark):
    # Customers, phones and emails below are made up for the test.
    customers = table(spark, "customers", [
        {"customer_id": 5, "phone": "111111", "email": "a@x.io"},
        {"customer_id": 3, "phone": "111111", "email": None},
        {"customer_id": 8, "phone": "222222", "email": "taken@x.io"}])

    def body(phone, email):
        return {"outbound_flight_id": 1, "customer": {"last_name": "L", "first_name": "F",
                                                      "phone": phone, "email": email},
                "passengers": [{"last_name": "L", "first_name": "F", "birth_date": "1990-01-01",
                                "gender": "M"}]}

    log = table(spark, "api_requests", [
        _req(1, "booking_create", body("111111", "new@x.io"), 1),
        _req(2, "booking_create", body("333333", "taken@x.io"), 2),
        _req(3, "booking_create", body("333333", "fresh@x.io"), 3),
        _req(4, "booking_create", body("444444", "fresh@x.io"), 4)])
    valid = B.validate_booking_requests(distinct_requests(log))
    got = {r.request_id: (r.matched_id, r.created, r.email_set, r.customer_id)
           for r in B.match_customers(valid, customers, 8).collect()}
    assert got[1] == (3, False, True, 3)
    assert got[2] == (None, True, False, 9)
    assert got[3] == (9, False, True, 9)
    assert got[4] == (None, True, False, 10)
