"""Approximate aggregates against exact answers computed from the same tables."""

import os

from pyspark.sql import functions as F

from tarmac.operators import sketches as K
from tarmac.sources.requests import distinct_requests
from tarmac.sources.tables import read_table


def _sf(data_dir):
    return os.path.join(os.path.dirname(data_dir), "sf0.01")


def test_heavy_hitters_within_bounds(spark, data_dir):
    d = _sf(data_dir)
    log = read_table(spark, d, "api_requests")
    exact = distinct_requests(log).groupBy("client_ip").count()
    total = distinct_requests(log).count()
    exp = {r.client_ip: r["count"] for r in exact.collect()}
    got = {r.client_ip: r.requests_approx for r in K.heavy_client_ips(log).collect()}
    for ip, n in exp.items():
        if n >= 0.01 * total:
            assert ip in got
        if n < 0.009 * total:
            assert ip not in got
    for ip, n in got.items():
        assert abs(n - exp[ip]) <= 0.001 * total


def test_carrier_distinct_counts_within_five_percent(spark, data_dir):
    d = _sf(data_dir)
    t = {n: read_table(spark, d, n) for n in ("payments", "tickets", "flights", "airlines", "bookings")}
    got = {r.iata_code: r for r in K.approx_carrier_bookings(
        t["payments"], t["tickets"], t["flights"], t["airlines"], t["bookings"]).collect()}
    paying = t["payments"].where("status = 'success'").select("booking_id").distinct()
    exact = (t["tickets"].join(t["flights"].select("flight_id", "airline_id"), "flight_id")
             .join(paying, "booking_id", "left_semi").join(t["bookings"].select("booking_id", "customer_id"),
                                                           "booking_id", "left")
             .join(t["airlines"].select("airline_id", "iata_code"), "airline_id")
             .groupBy("iata_code").agg(F.count_distinct("booking_id").alias("b"),
                                       F.count_distinct("customer_id").alias("c")))
    exp = {r.iata_code: r for r in exact.collect()}
    assert set(got) == set(exp)
    for k, r in exp.items():
        assert abs(got[k].bookings_approx - r.b) <= 0.05 * r.b
        assert abs(got[k].customers_approx - r.c) <= 0.05 * r.c


def test_fare_quantiles_rank_error(spark, data_dir):
    d = _sf(data_dir)
    flights, airports = read_table(spark, d, "flights"), read_table(spark, d, "airports")
    got = K.fare_quantiles_by_route(flights, airports).collect()
    codes = {r.airport_id: r.iata_code for r in airports.collect()}
    fares = {}
    for r in flights.where("status = 'scheduled'").collect():
        if r.origin_airport_id in codes and r.destination_airport_id in codes:
            key = (codes[r.origin_airport_id], codes[r.destination_airport_id])
            fares.setdefault(key, []).append(r.economy_price)
    assert {(r.origin_code, r.dest_code) for r in got} == set(fares)
    for r in got:
        xs = sorted(fares[(r.origin_code, r.dest_code)])
        n = len(xs)
        assert r.flights == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
