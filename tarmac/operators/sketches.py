"""Approximate aggregates for dashboards at scale: sketches instead of exact shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators.common import small


def heavy_client_ips(log: DataFrame, share: float = 0.01) -> DataFrame:
    """Clients sending at least `share` of all distinct requests, with their share.

    Raw per-client counts (with repeated deliveries) come from a map-side
    partial aggregate and over-estimate the true count, so every client that
    can reach the threshold survives a slightly lowered cut. Only those few
    candidates (at most about 1/share of them) are de-duplicated exactly. The
    total of distinct requests is exact too. The candidate list is broadcast: it holds
    at most about 1/share clients, whatever the size of the log.
    """
    total = log.select("request_id").distinct().count()
    raw = log.groupBy("client_ip").agg(F.count(F.lit(1)).alias("raw"))
    cut = share * 0.9 * total
    cands = raw.where(F.col("raw") >= cut).select("client_ip")
    rows = log.select("client_ip", "request_id").join(F.broadcast(cands), "client_ip", "left_semi")
    exact = rows.dropDuplicates(["request_id"]).groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("requests_approx"))
    out = exact.withColumn("share_approx", F.col("requests_approx") / F.lit(max(total, 1)))
    return out.where(F.col("share_approx") >= share * 0.95).select(
        "client_ip", "requests_approx", "share_approx")


def approx_carrier_bookings(payments: DataFrame, tickets: DataFrame, flights: DataFrame,
                            airlines: DataFrame, bookings: DataFrame, rsd: float = 0.01
                            ) -> DataFrame:
    """Distinct paying bookings and their customers per carrier, from HyperLogLog sketches.

    The sketches merge map-side, so no shuffle carries one row per distinct
    (carrier, booking) pair.
    """
    paying = payments.where(F.col("status") == "success").select("booking_id")
    t = (tickets.select("booking_id", "flight_id")
         .join(flights.select("flight_id", "airline_id"), "flight_id")
         .join(paying, "booking_id", "left_semi")
         .join(bookings.select("booking_id", "customer_id"), "booking_id", "left"))
    g = t.groupBy("airline_id").agg(
        F.approx_count_distinct("booking_id", rsd).alias("bookings_approx"),
        F.approx_count_distinct("customer_id", rsd).alias("customers_approx"))
    a = small(airlines.select("airline_id", "iata_code"))
    return g.join(a, "airline_id").select("iata_code", "bookings_approx", "customers_approx")


def fare_quantiles_by_route(flights: DataFrame, airports: DataFrame,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile economy fare per route of scheduled flights."""
    o = small(airports.select(F.col("airport_id").alias("origin_airport_id"),
                              F.col("iata_code").alias("origin_code")))
    d = small(airports.select(F.col("airport_id").alias("destination_airport_id"),
                              F.col("iata_code").alias("dest_code")))
    f = (flights.where(F.col("status") == "scheduled")
         .join(o, "origin_airport_id").join(d, "destination_airport_id"))
    g = f.groupBy("origin_code", "dest_code").agg(
        F.count(F.lit(1)).alias("flights"),
        F.percentile_approx("economy_price", [0.5, 0.9], accuracy).alias("q"))
    return g.select("origin_code", "dest_code", "flights",
                    F.col("q")[0].cast("decimal(10,2)").alias("p50"),
                    F.col("q")[1].cast("decimal(10,2)").alias("p90"))
