"""Nested booking documents, lookups and compact summaries.

Children (passengers, tickets, payments) are aggregated per booking before
joining, so the joins never fan out: each child table becomes at most one row
per booking holding a sorted array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.text import trim_all
from tarmac.functions import json as J
from tarmac.operators.common import small


def sorted_array(keys: list[Column], payload: Column, descending: bool = False) -> Column:
    """collect_list of payload ordered by keys (an aggregate expression)."""
    s = F.sort_array(F.collect_list(F.struct(*[k.alias(f"k{i}") for i, k in enumerate(keys)],
                                             payload.alias("p"))), asc=not descending)
    return F.transform(s, lambda x: x["p"])


def routed_tickets(tickets: DataFrame, flights: DataFrame, airports: DataFrame,
                   airlines: DataFrame) -> DataFrame:
    """Tickets whose flight, both airports and carrier exist, with flight facts."""
    f = flights.select("flight_id", "flight_number", "departure_time", "airline_id",
                       "origin_airport_id", "destination_airport_id")
    o = small(airports.select(F.col("airport_id").alias("origin_airport_id"),
                              F.col("iata_code").alias("origin")))
    d = small(airports.select(F.col("airport_id").alias("destination_airport_id"),
                              F.col("iata_code").alias("destination")))
    a = small(airlines.select("airline_id"))
    return (tickets.join(f, "flight_id").join(a, "airline_id", "left_semi")
            .join(o, "origin_airport_id").join(d, "destination_airport_id"))


def _empty(c: str, t: str) -> Column:
    return F.coalesce(F.col(c), F.array().cast(t))


def booking_documents(bookings: DataFrame, customers: DataFrame, passengers: DataFrame,
                      tickets: DataFrame, flights: DataFrame, airports: DataFrame,
                      airlines: DataFrame, payments: DataFrame) -> DataFrame:
    """One nested document per booking whose customer exists."""
    cust = customers.select("customer_id", F.struct(
        "customer_id", "last_name", "first_name", "phone", "email").alias("customer"))
    pax = passengers.groupBy("booking_id").agg(sorted_array(
        [F.col("passenger_id")],
        F.struct("passenger_id", "last_name", "first_name", "passenger_type")).alias("passengers"))
    tk = routed_tickets(tickets, flights, airports, airlines).groupBy("booking_id").agg(
        sorted_array([F.col("departure_time"), F.col("ticket_id")], F.struct(
            "ticket_number", "status", "price", "flight_number", "departure_time", "origin",
            "destination")).alias("tickets"))
    pay = payments.groupBy("booking_id").agg(sorted_array(
        [F.col("paid_at"), F.col("payment_id")],
        F.struct("payment_id", "amount", "currency", "status", "paid_at"),
        descending=True).alias("payments"))
    j = (bookings.join(cust, "customer_id").join(pax, "booking_id", "left")
         .join(tk, "booking_id", "left").join(pay, "booking_id", "left"))
    return j.select(
        "booking_id", "booking_code", "status", "total_amount", "paid_amount", "customer",
        _empty("passengers", "array<struct<passenger_id:bigint,last_name:string,"
                             "first_name:string,passenger_type:string>>").alias("passengers"),
        _empty("tickets", "array<struct<ticket_number:string,status:string,price:decimal(10,2),"
                          "flight_number:string,departure_time:timestamp,origin:string,"
                          "destination:string>>").alias("tickets"),
        _empty("payments", "array<struct<payment_id:bigint,amount:decimal(12,2),"
                           "currency:string,status:string,paid_at:timestamp>>").alias("payments"))


def booking_lookup(requests: DataFrame, bookings: DataFrame, passengers: DataFrame,
                   tickets: DataFrame, flights: DataFrame, airports: DataFrame,
                   airlines: DataFrame, payments: DataFrame) -> DataFrame:
    """Answer booking lookups by exact code with ids of passengers, tickets and payments."""
    v = F.col("v")
    code = trim_all(J.string(v, "$.code"))
    r = requests.select("request_id", v.isNotNull().alias("parsed"), code.alias("code"))
    ok = F.col("parsed") & F.coalesce(F.col("code").rlike(r"^[A-Za-z0-9]{6,10}$"), F.lit(False))
    r = r.withColumn("ok", ok)
    b = bookings.select("booking_id", "booking_code", "status", "total_amount", "paid_amount")
    found = r.where("ok").join(b, r["code"] == b["booking_code"], "left")
    pax = passengers.groupBy("booking_id").agg(
        F.sort_array(F.collect_list("passenger_id")).alias("passenger_ids"))
    tk = routed_tickets(tickets, flights, airports, airlines).groupBy("booking_id").agg(
        sorted_array([F.col("departure_time"), F.col("ticket_id")], F.col("ticket_number"))
        .alias("ticket_numbers"))
    pay = payments.groupBy("booking_id").agg(
        sorted_array([F.col("paid_at"), F.col("payment_id")], F.col("payment_id"),
                     descending=True).alias("payment_ids"))
    hit = F.col("booking_id").isNotNull()
    found = (found.join(pax, "booking_id", "left").join(tk, "booking_id", "left")
             .join(pay, "booking_id", "left"))
    answered = found.select(
        "request_id", F.when(~hit, F.lit("NOT_FOUND")).alias("error_code"), "booking_id",
        "status", "total_amount", "paid_amount",
        F.when(hit, _empty("passenger_ids", "array<bigint>")).alias("passenger_ids"),
        F.when(hit, _empty("ticket_numbers", "array<string>")).alias("ticket_numbers"),
        F.when(hit, _empty("payment_ids", "array<bigint>")).alias("payment_ids"))
    invalid = r.where(~F.col("ok")).select(
        "request_id", F.lit("INVALID_REQUEST").alias("error_code"),
        F.lit(None).cast("long").alias("booking_id"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("decimal(12,2)").alias("total_amount"),
        F.lit(None).cast("decimal(12,2)").alias("paid_amount"),
        F.lit(None).cast("array<bigint>").alias("passenger_ids"),
        F.lit(None).cast("array<string>").alias("ticket_numbers"),
        F.lit(None).cast("array<bigint>").alias("payment_ids"))
    return answered.unionByName(invalid)


def booking_summaries(requests: DataFrame, bookings: DataFrame, customers: DataFrame,
                      tickets: DataFrame, flights: DataFrame, airports: DataFrame,
                      airlines: DataFrame) -> DataFrame:
    """Compact summaries by trimmed, upper-cased code for the assistant."""
    v = F.col("v")
    r = requests.where(v.isNotNull()).select(
        "request_id", F.upper(trim_all(J.string(v, "$.code"))).alias("code"))
    c = customers.select("customer_id", F.concat(F.col("last_name"), F.lit(" "),
                                                  F.col("first_name")).alias("customer"))
    b = bookings.select("booking_id", "booking_code", "customer_id", "status", "total_amount",
                        "paid_amount")
    tk = routed_tickets(tickets, flights, airports, airlines).groupBy("booking_id").agg(
        sorted_array([F.col("departure_time"), F.col("ticket_id")], F.struct(
            F.col("ticket_number").alias("no"), F.col("status").alias("status"),
            F.col("flight_number").alias("flight"),
            F.concat(F.col("origin"), F.lit("→"), F.col("destination")).alias("route")))
        .alias("tickets"))
    j = (r.join(b, r["code"] == b["booking_code"], "left").join(c, "customer_id", "left")
         .join(tk, "booking_id", "left"))
    hit = F.col("booking_id").isNotNull()
    return j.select(
        "request_id", "code", hit.alias("found"), "status", "customer",
        F.col("total_amount").alias("total"), F.col("paid_amount").alias("paid"),
        (F.col("total_amount") - F.col("paid_amount")).cast("decimal(13,2)").alias("balance"),
        F.when(hit, _empty("tickets", "array<struct<no:string,status:string,flight:string,"
                                      "route:string>>")).alias("tickets"))


def first_departure_by_booking(tickets: DataFrame, flights: DataFrame,
                               bookings: DataFrame | None = None) -> DataFrame:
    """Earliest departure over each booking's issued tickets whose flight exists."""
    t = tickets.where(F.col("status") == "issued").select("booking_id", "flight_id").join(
        flights.select("flight_id", "departure_time"), "flight_id")
    if bookings is not None:
        t = t.join(bookings.select("booking_id"), "booking_id", "left_semi")
    g = t.groupBy("booking_id").agg(F.min(F.struct("departure_time", "flight_id")).alias("m"),
                                    F.count(F.lit(1)).alias("issued_tickets"))
    return g.select("booking_id", F.col("m.departure_time").alias("first_departure"),
                    F.col("m.flight_id").alias("flight_id"), "issued_tickets")


# Reference SQL (DuckDB) for first_departure_by_booking.
FIRST_DEPARTURE_BY_BOOKING_SQL = """
SELECT booking_id, departure_time AT TIME ZONE 'UTC' AS first_departure, flight_id, issued_tickets
FROM (
  SELECT t.booking_id, f.departure_time, f.flight_id,
         COUNT(*) OVER (PARTITION BY t.booking_id) AS issued_tickets,
         ROW_NUMBER() OVER (PARTITION BY t.booking_id ORDER BY f.departure_time, f.flight_id) AS r
  FROM tickets t JOIN flights f USING (flight_id)
  WHERE t.status = 'issued' AND t.booking_id IN (SELECT booking_id FROM bookings))
WHERE r = 1
"""
