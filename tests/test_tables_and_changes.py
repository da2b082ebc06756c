import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F
from tarmac.operators import documents as D
from tarmac.operators import logs as G
from tarmac.operators import quality as Q
from tarmac.operators import schedule as S
from tarmac.sources.requests import distinct_requests
from tarmac.sources.tables import DOMAIN_TABLES
from tests.helpers import table

T = dt.datetime(2026, 6, 1)


def _req(rid, kind, body, minutes=0, **extra):
    return {"request_id": rid, "kind": kind, "client_ip": "10.0.0.9",
            "requested_at": T + dt.timedelta(minutes=minutes),
            "body": body if isinstance(body, str) or body is None else json.dumps(body), **extra}


def _domain(spark, **rows):
    return {n: table(spark, n, rows.get(n, [])) for n in DOMAIN_TABLES}


def test_constraint_rules_and_nulls_passing(spark):
    tables = _domain(
        spark,
        aircraft=[{"aircraft_id": 1, "airline_id": 1, "model": "m", "total_seats": 10,
                   "economy_seats": 8, "business_seats": 1, "first_seats": 0}],
        flights=[{"flight_id": 5, "flight_number": "X1", "airline_id": 1, "origin_airport_id": 2,
                  "destination_airport_id": 2, "departure_time": T, "arrival_time": T,
                  "duration_minutes": 0, "economy_price": Decimal("-1"), "available_seats": 1,
                  "status": "Scheduled"}],
        customers=[{"customer_id": 3, "last_name": "L", "first_name": "F", "phone": "1" * 21,
                    "gender": None}])
    got = {(r.table_name, r.row_id, r.rule) for r in Q.check_constraints(tables).collect()}
    assert ("aircraft", 1, "cabins aircraft") in got
    for rule in ("airports flights", "times flights", "positive duration_minutes",
                 "non_negative economy_price", "enum status"):
        assert ("flights", 5, rule) in got
    assert ("customers", 3, "length phone") in got
    assert not any(r[2] == "enum gender" for r in got)  # a null enum passes


def test_orphans_duplicates_and_report(spark):
    tables = _domain(
        spark,
        airlines=[{"airline_id": 1, "iata_code": "AA"}, {"airline_id": 2, "iata_code": "AA"}],
        customers=[{"customer_id": 1, "email": None}, {"customer_id": 2, "email": None}],
        bookings=[{"booking_id": 1, "customer_id": 9, "created_by": None, "booking_code": "AG1"}],
        tickets=[{"ticket_id": 1, "booking_id": 1, "passenger_id": 1, "flight_id": 1, "status": "issued",
                  "ticket_number": "t1"},
                 {"ticket_id": 2, "booking_id": 1, "passenger_id": 1, "flight_id": 1,
                  "status": "cancelled", "ticket_number": "t2"}])
    orphans = {(r.table_name, r.row_id, r.column_name, r.missing_id) for r in Q.orphans(tables).collect()}
    assert ("bookings", 1, "customer_id", 9) in orphans
    assert not any(o[2] == "created_by" for o in orphans)  # null references pass
    dups = {(r.rule, r.key_value, r.holders) for r in Q.duplicates(tables).collect()}
    # Two null emails and one issued plus one cancelled ticket are not duplicates.
    assert dups == {("unique airlines.iata_code", "AA", 2)}
    report = {r.check_name: r.violations for r in Q.data_quality_report(tables).collect()}
    assert report["unique airlines.iata_code"] == 2 and report["fk bookings.customer_id"] == 1
    assert report["unique issued tickets.passenger_id,flight_id"] == 0 and len(report) == 23


def test_booking_documents_sorting_and_empty_children(spark):
    tables = _domain(
        spark,
        airlines=[{"airline_id": 1, "iata_code": "AA"}],
        airports=[{"airport_id": 1, "iata_code": "ULN"}, {"airport_id": 2, "iata_code": "ICN"}],
        flights=[{"flight_id": 1, "airline_id": 1, "origin_airport_id": 1, "destination_airport_id": 2,
                  "departure_time": T + dt.timedelta(days=2), "flight_number": "A1"},
                 {"flight_id": 2, "airline_id": 1, "origin_airport_id": 2, "destination_airport_id": 1,
                  "departure_time": T + dt.timedelta(days=1), "flight_number": "A2"}],
        customers=[{"customer_id": 1}],
        bookings=[{"booking_id": 1, "customer_id": 1}, {"booking_id": 2, "customer_id": 1},
                  {"booking_id": 3, "customer_id": 77}],
        passengers=[{"passenger_id": 9, "booking_id": 1}, {"passenger_id": 4, "booking_id": 1}],
        tickets=[{"ticket_id": 1, "booking_id": 1, "flight_id": 1, "ticket_number": "late"},
                 {"ticket_id": 2, "booking_id": 1, "flight_id": 2, "ticket_number": "early"},
                 {"ticket_id": 3, "booking_id": 1, "flight_id": 99, "ticket_number": "lost"}],
        payments=[{"payment_id": 1, "booking_id": 1, "paid_at": T},
                  {"payment_id": 2, "booking_id": 1, "paid_at": T + dt.timedelta(hours=1)},
                  {"payment_id": 3, "booking_id": 1, "paid_at": T + dt.timedelta(hours=1)}])
    docs = {r.booking_id: r for r in D.booking_documents(
        tables["bookings"], tables["customers"], tables["passengers"], tables["tickets"],
        tables["flights"], tables["airports"], tables["airlines"], tables["payments"]).collect()}
    assert set(docs) == {1, 2}
    assert [p.passenger_id for p in docs[1].passengers] == [4, 9]
    assert [t.ticket_number for t in docs[1].tickets] == ["early", "late"]
    assert [p.payment_id for p in docs[1].payments] == [3, 2, 1]
    assert docs[2].passengers == [] and docs[2].tickets == [] and docs[2].payments == []


def test_schedule_expansion_and_idempotent_seed(spark):
    flights = table(spark, "flights", [
        {"flight_id": 1, "flight_number": "ZQ417", "departure_time": dt.datetime(2026, 5, 20, 7, 15),
         "duration_minutes": 95, "available_seats": 71},
        {"flight_id": 2, "flight_number": "ZQ417", "departure_time": dt.datetime(2026, 5, 21, 7, 15)},
        {"flight_id": 3, "flight_number": "YB52", "departure_time": dt.datetime(2026, 5, 20, 16, 40),
         "duration_minutes": 130}])
    x = S.expand_schedule(S.templates(flights), "2026-05-20", "2026-05-29")
    assert x.count() == 20
    first = x.where("flight_number = 'ZQ417'").orderBy("departure_time").first()
    assert first.arrival_time == dt.datetime(2026, 5, 20, 8, 50) and first.available_seats == 71
    added = S.seed_flight_schedule(flights, "2026-05-20", "2026-05-29")
    assert added.count() == 17 and added.agg(F.min("flight_id")).first()[0] == 4
    assert sorted(r.flight_id for r in added.collect()) == list(range(4, 21))
    again = S.seed_flight_schedule(flights.unionByName(added.select(*[
        (F.col(c) if c in added.columns else F.lit(None).cast(flights.schema[c].dataType)).alias(c)
        for c in flights.columns])), "2026-05-20", "2026-05-29")
    assert again.count() == 0


def test_transcripts_and_logins(spark):
    # Chat turns and accounts below are made up for the test.
    turns = spark.createDataFrame(
        [(1, 1, "user", "hi"), (1, 2, "assistant", "hello"), (1, 3, "user", "book"),
         (1, 3, "user", "book"), (2, 1, "system", "rules"), (2, 2, "user", "x"),
         (3, 1, "user", "a" * 4001)], "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.turn): r.valid for r in G.trim_transcripts(turns, keep=2).collect()}
    assert got == {(1, 2): True, (1, 3): True, (2, 1): False, (2, 2): False, (3, 1): False}
    staff = table(spark, "staff", [{"user_id": 1, "username": "ana", "is_active": True},
                                   {"user_id": 2, "username": "bo", "is_active": False}])
    log = table(spark, "api_requests", [
        _req(1, "login", {"username": " ana ", "password_ok": True}, 1),
        _req(2, "login", {"username": "ana", "password_ok": False}, 2),
        _req(3, "login", {"username": "bo", "password_ok": True}, 3),
        _req(4, "login", {"username": "Ana", "password_ok": True}, 4),
        _req(5, "login", {"username": "ana", "password_ok": "yes"}, 5)])
    res = {r.request_id: (r.result, r.record_id, r.last_login_at)
           for r in G.login_audit(distinct_requests(log), staff).collect()}
    assert res[1] == ("SUCCESS", 1, T + dt.timedelta(minutes=1))
    assert res[2] == ("BAD_PASSWORD", 1, T + dt.timedelta(minutes=1))
    assert res[3][:2] == ("DISABLED", 2) and res[4][:2] == ("UNKNOWN_USER", 0)
    assert res[5] == ("INVALID_REQUEST", 0, None)


def test_offer_feed_golden_document(spark):
    # A fare-feed answer shaped like the distribution system's, made up for the test.
    doc = {"CatalogProductOfferingsResponse": {
        "CatalogProductOfferings": {"CatalogProductOffering": [
            {"Departure": "OSL", "Arrival": "LIS", "ProductBrandOptions": [{"flightRefs": ["f1"],
             "ProductBrandOffering": [{"BestCombinablePrice": {"TotalPrice": 412500,
                                                                "CurrencyCode": {"value": "MNT"}}}]}]},
            {"Departure": "OSL", "Arrival": "LIS", "ProductBrandOptions": [{"flightRefs": ["f9"],
             "ProductBrandOffering": [{"BestCombinablePrice": {"TotalPrice": 388000}}]}]}]},
        "ReferenceList": [{"@type": "ReferenceListBrand"}, {"@type": "ReferenceListFlight", "Flight": [
            {"id": "f1", "carrier": "XX", "number": "1"},
            {"id": "f1", "carrier": "ZQ", "number": "417",
             "Departure": {"location": "OSL", "date": "2026-11-17", "time": "06:45:00"},
             "Arrival": {"location": "LIS", "date": "2026-11-17", "time": "10:20:00"}}]}]}}
    log = table(spark, "api_requests", [
        _req(1, "offer_search", "{}", response_body=json.dumps(doc)),
        _req(2, "offer_search", "{}", response_body=None),
        _req(3, "offer_search", "{}", response_body='{"CatalogProductOfferingsResponse": {'),
        _req(4, "offer_search", "{}", response_body="{}")])
    rows = sorted(G.offer_feed_flatten(distinct_requests(log)).collect(), key=lambda r: r.offer_no)
    assert [(r.request_id, r.flight, r.airline, r.route, r.depart, r.arrive, r.economy_mnt,
             r.business_mnt, r.currency) for r in rows] == [
        (1, "ZQ417", "ZQ", "OSL → LIS", "2026-11-17T06:45:00", "2026-11-17T10:20:00", 412500.0,
         None, "MNT"),
        (1, "", "", "OSL → LIS", None, None, 388000.0, None, None)]
