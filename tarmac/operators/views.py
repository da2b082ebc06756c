"""The flat flight, booking and ticket views, and nested flight documents.

Dimension sides (carriers, airports, aircraft, staff) keep a fixed size as the
facts grow, so they are broadcast behind a size check; the fact tables stream
through without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.common import small

FLIGHT_COLUMNS = [
    "flight_id", "flight_number", "airline_id", "airline_name", "airline_code", "airline_logo",
    "origin_airport_id", "origin_code", "origin_name", "origin_city", "origin_country",
    "dest_airport_id", "dest_code", "dest_name", "dest_city", "dest_country",
    "departure_time", "arrival_time", "duration_minutes", "economy_price", "business_price",
    "first_price", "available_seats", "status", "aircraft_model", "aircraft_total_seats"]


def airport_side(airports: DataFrame, prefix: str, key: str) -> DataFrame:
    """Airports renamed for one end of a flight (origin_ or dest_)."""
    return small(airports.select(
        F.col("airport_id").alias(key),
        F.col("iata_code").alias(f"{prefix}_code"), F.col("name").alias(f"{prefix}_name"),
        F.col("city").alias(f"{prefix}_city"), F.col("country").alias(f"{prefix}_country")))


def flight_details(flights: DataFrame, airlines: DataFrame, airports: DataFrame,
                   aircraft: DataFrame) -> DataFrame:
    """Every flight whose carrier and both airports exist, with the optional aircraft."""
    a = small(airlines.select("airline_id", F.col("name").alias("airline_name"),
                              F.col("iata_code").alias("airline_code"),
                              F.col("logo_url").alias("airline_logo")))
    ac = small(aircraft.select("aircraft_id", F.col("model").alias("aircraft_model"),
                               F.col("total_seats").alias("aircraft_total_seats")))
    j = (flights.join(a, "airline_id")
         .join(airport_side(airports, "origin", "origin_airport_id"), "origin_airport_id")
         .join(airport_side(airports, "dest", "destination_airport_id"), "destination_airport_id")
         .join(ac, "aircraft_id", "left")
         .withColumn("dest_airport_id", F.col("destination_airport_id")))
    return j.select(*FLIGHT_COLUMNS)


def valid_flights(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights whose carrier and both airports exist (the rows of the flight view)."""
    return (flights.join(small(airlines.select("airline_id")), "airline_id", "left_semi")
            .join(small(airports.select(F.col("airport_id").alias("origin_airport_id"))),
                  "origin_airport_id", "left_semi")
            .join(small(airports.select(F.col("airport_id").alias("destination_airport_id"))),
                  "destination_airport_id", "left_semi"))


def booking_details(bookings: DataFrame, customers: DataFrame, staff: DataFrame) -> DataFrame:
    """Every booking whose customer exists, with customer, agent and balance due."""
    c = customers.select(
        "customer_id",
        F.concat(F.col("last_name"), F.lit(" "), F.col("first_name")).alias("customer_name"),
        F.col("phone").alias("customer_phone"), F.col("email").alias("customer_email"))
    s = small(staff.select(F.col("user_id").alias("created_by"),
                           F.col("full_name").alias("agent_name")))
    j = bookings.join(c, "customer_id").join(s, "created_by", "left")
    return j.select(
        "booking_id", "booking_code", "booking_date", F.col("status").alias("booking_status"),
        "trip_type", "customer_id", "customer_name", "customer_phone", "customer_email",
        "total_passengers", "total_amount", "paid_amount",
        (F.col("total_amount") - F.col("paid_amount")).cast("decimal(13,2)").alias("balance_due"),
        "agent_name", "metadata", "created_at", "updated_at")


def ticket_itinerary(tickets: DataFrame, flights: DataFrame, airports: DataFrame,
                     airlines: DataFrame) -> DataFrame:
    """Tickets of any status with flight, both airports and carrier; legs numbered per booking."""
    f = flights.select("flight_id", "flight_number", "departure_time", "arrival_time",
                       "airline_id", "origin_airport_id", "destination_airport_id")
    a = small(airlines.select("airline_id", F.col("iata_code").alias("airline_code"),
                              F.col("name").alias("airline_name")))
    o = small(airports.select(F.col("airport_id").alias("origin_airport_id"),
                              F.col("iata_code").alias("origin_code"),
                              F.col("city").alias("origin_city")))
    d = small(airports.select(F.col("airport_id").alias("destination_airport_id"),
                              F.col("iata_code").alias("dest_code"),
                              F.col("city").alias("dest_city")))
    j = (tickets.join(f, "flight_id").join(a, "airline_id")
         .join(o, "origin_airport_id").join(d, "destination_airport_id"))
    w = Window.partitionBy("booking_id").orderBy("departure_time", "ticket_id")
    return j.select(
        "ticket_id", "ticket_number", "booking_id", "passenger_id", "flight_id", "class_type",
        "price", "baggage_kg", "status", "issued_at", "flight_number", "departure_time",
        "arrival_time", "origin_code", "origin_city", "dest_code", "dest_city", "airline_code",
        "airline_name", F.row_number().over(w).cast("int").alias("leg_no"))


def active_airlines(airlines: DataFrame) -> DataFrame:
    """Active carriers with their count on every row; shown by name."""
    active = airlines.where(F.col("is_active"))
    # The carrier list is a fixed-size dimension, so one window over it is cheap.
    return active.select("airline_id", "iata_code", "icao_code", "name", "country", "logo_url",
                         "website", F.count(F.lit(1)).over(Window.partitionBy()).alias("active_count"))


def flight_documents(ids: DataFrame, flights: DataFrame, airlines: DataFrame,
                     airports: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Nested flight documents for the given flight_id values; unknown ids are NOT_FOUND."""
    det = flight_details(flights, airlines, airports, aircraft).join(
        flights.select("flight_id", "aircraft_id"), "flight_id")
    logo = small(airlines.select("airline_id", F.col("logo_url").alias("logo")))
    ac = small(aircraft.select("aircraft_id", F.col("model").alias("m"),
                               F.col("total_seats").alias("ts")))
    det = det.join(logo, "airline_id", "left").join(ac, "aircraft_id", "left")
    doc = det.select(
        "flight_id", "flight_number",
        F.struct(F.col("airline_id"), F.col("airline_code").alias("code"),
                 F.col("airline_name").alias("name"), F.col("logo").alias("logo_url")
                 ).alias("airline"),
        F.struct(F.col("origin_airport_id").alias("airport_id"), F.col("origin_code").alias("code"),
                 F.col("origin_name").alias("name"), F.col("origin_city").alias("city"),
                 F.col("origin_country").alias("country")).alias("origin"),
        F.struct(F.col("dest_airport_id").alias("airport_id"), F.col("dest_code").alias("code"),
                 F.col("dest_name").alias("name"), F.col("dest_city").alias("city"),
                 F.col("dest_country").alias("country")).alias("destination"),
        "departure_time", "arrival_time", "duration_minutes",
        F.struct(F.col("economy_price").alias("economy"), F.col("business_price").alias("business"),
                 F.col("first_price").alias("first")).alias("price"),
        "available_seats", "status",
        F.when(F.col("m").isNotNull(), F.struct(F.col("m").alias("model"),
                                                F.col("ts").alias("total_seats"))
               ).alias("aircraft"),
        F.lit("MNT").alias("currency"))
    out = ids.select("flight_id").distinct().join(doc, "flight_id", "left")
    return out.select(
        "flight_id",
        F.when(F.col("flight_number").isNull(), F.lit("NOT_FOUND")).alias("error_code"),
        "flight_number", "airline", "origin", "destination", "departure_time", "arrival_time",
        "duration_minutes", "price", "available_seats", "status", "aircraft",
        F.when(F.col("flight_number").isNotNull(), F.col("currency")).alias("currency"))


# Reference SQL (DuckDB) for active_airlines.
ACTIVE_AIRLINES_SQL = """
SELECT airline_id, iata_code, icao_code, name, country, logo_url, website,
       COUNT(*) OVER () AS active_count
FROM airlines WHERE is_active
"""

FLIGHT_DETAILS_SQL = """
SELECT f.flight_id, f.flight_number, f.airline_id, a.name AS airline_name, a.iata_code AS airline_code,
       a.logo_url AS airline_logo, f.origin_airport_id, o.iata_code AS origin_code, o.name AS origin_name,
       o.city AS origin_city, o.country AS origin_country, f.destination_airport_id AS dest_airport_id,
       d.iata_code AS dest_code, d.name AS dest_name, d.city AS dest_city, d.country AS dest_country,
       f.departure_time AT TIME ZONE 'UTC' AS departure_time,
       f.arrival_time AT TIME ZONE 'UTC' AS arrival_time, f.duration_minutes, f.economy_price,
       f.business_price, f.first_price, f.available_seats, f.status, ac.model AS aircraft_model,
       ac.total_seats AS aircraft_total_seats
FROM flights f JOIN airlines a USING (airline_id)
JOIN airports o ON o.airport_id = f.origin_airport_id
JOIN airports d ON d.airport_id = f.destination_airport_id
LEFT JOIN aircraft ac ON ac.aircraft_id = f.aircraft_id
"""

BOOKING_DETAILS_SQL = """
SELECT b.booking_id, b.booking_code, b.booking_date AT TIME ZONE 'UTC' AS booking_date,
       b.status AS booking_status, b.trip_type, b.customer_id,
       c.last_name || ' ' || c.first_name AS customer_name, c.phone AS customer_phone,
       c.email AS customer_email, b.total_passengers, b.total_amount, b.paid_amount,
       CAST(b.total_amount - b.paid_amount AS DECIMAL(13,2)) AS balance_due, s.full_name AS agent_name,
       b.metadata, b.created_at AT TIME ZONE 'UTC' AS created_at,
       b.updated_at AT TIME ZONE 'UTC' AS updated_at
FROM bookings b JOIN customers c USING (customer_id)
LEFT JOIN staff s ON s.user_id = b.created_by
"""

TICKET_ITINERARY_SQL = """
SELECT t.ticket_id, t.ticket_number, t.booking_id, t.passenger_id, t.flight_id, t.class_type, t.price,
       t.baggage_kg, t.status, t.issued_at AT TIME ZONE 'UTC' AS issued_at, f.flight_number,
       f.departure_time AT TIME ZONE 'UTC' AS departure_time,
       f.arrival_time AT TIME ZONE 'UTC' AS arrival_time, o.iata_code AS origin_code,
       o.city AS origin_city, d.iata_code AS dest_code, d.city AS dest_city, a.iata_code AS airline_code,
       a.name AS airline_name,
       CAST(ROW_NUMBER() OVER (PARTITION BY t.booking_id ORDER BY f.departure_time, t.ticket_id)
            AS INTEGER) AS leg_no
FROM tickets t JOIN flights f USING (flight_id) JOIN airlines a ON a.airline_id = f.airline_id
JOIN airports o ON o.airport_id = f.origin_airport_id
JOIN airports d ON d.airport_id = f.destination_airport_id
"""
