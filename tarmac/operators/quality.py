"""Data-quality checks: declared rules, orphan references, duplicate keys, counts.

Each table is checked in one pass: the names of the rules a row breaks are
gathered into an array and exploded, so adding a rule adds no scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.time import utc
from tarmac.operators.common import small
from tarmac.sources.tables import DOMAIN_TABLES, ENUMS, required_columns

# Enumerated columns per table: (column, allowed-values key).
ENUM_COLUMNS = {
    "staff": [("role", "role")],
    "customers": [("gender", "gender")],
    "passengers": [("gender", "gender"), ("passenger_type", "passenger_type")],
    "flights": [("status", "flight_status")],
    "bookings": [("trip_type", "trip_type"), ("status", "booking_status")],
    "tickets": [("class_type", "class_type"), ("status", "ticket_status")],
    "payments": [("payment_method", "payment_method"), ("status", "payment_status")],
}

NON_NEGATIVE = {
    "aircraft": ["economy_seats", "business_seats", "first_seats"],
    "flights": ["economy_price", "business_price", "first_price", "available_seats"],
    "bookings": ["total_amount", "paid_amount"],
    "tickets": ["price", "baggage_kg"],
}

POSITIVE = {
    "aircraft": ["total_seats"],
    "flights": ["duration_minutes"],
    "bookings": ["total_passengers"],
    "payments": ["amount"],
}

# Longest allowed text per column; iata_code depends on the table.
MAX_LENGTH = {
    "currency": 3, "flight_number": 10, "booking_code": 10, "ticket_number": 20,
    "passport_no": 20, "register_no": 20, "phone": 20, "last_name": 60, "first_name": 60,
    "username": 50, "email": 120,
}
IATA_LENGTH = {"airlines": 2, "airports": 3}

# Foreign keys: (table, column, parent table, parent column).
FOREIGN_KEYS = [
    ("aircraft", "airline_id", "airlines", "airline_id"),
    ("flights", "airline_id", "airlines", "airline_id"),
    ("flights", "aircraft_id", "aircraft", "aircraft_id"),
    ("flights", "origin_airport_id", "airports", "airport_id"),
    ("flights", "destination_airport_id", "airports", "airport_id"),
    ("bookings", "customer_id", "customers", "customer_id"),
    ("bookings", "created_by", "staff", "user_id"),
    ("passengers", "booking_id", "bookings", "booking_id"),
    ("tickets", "booking_id", "bookings", "booking_id"),
    ("tickets", "passenger_id", "passengers", "passenger_id"),
    ("tickets", "flight_id", "flights", "flight_id"),
    ("payments", "booking_id", "bookings", "booking_id"),
    ("payments", "received_by", "staff", "user_id"),
]

# Uniqueness rules: (table, columns, only over rows where).
UNIQUE_KEYS = [
    ("airlines", ["iata_code"], None), ("airports", ["iata_code"], None),
    ("aircraft", ["registration_no"], None), ("staff", ["username"], None),
    ("customers", ["register_no"], None), ("customers", ["passport_no"], None),
    ("customers", ["email"], None), ("bookings", ["booking_code"], None),
    ("tickets", ["ticket_number"], None),
    ("tickets", ["passenger_id", "flight_id"], "status = 'issued'"),
]


def unique_rule_name(table: str, cols: list[str], where: str | None) -> str:
    return f"unique {'issued ' if where else ''}{table}.{','.join(cols)}"


def row_rules(table: str, df: DataFrame, with_lengths: bool = True) -> list[tuple[str, Column]]:
    """(rule name, broken) pairs for one table; a rule whose inputs are null passes."""
    cols = set(df.columns)
    rules: list[tuple[str, Column]] = []
    for c in required_columns(table):
        if c in cols:
            rules.append((f"not_null {c}", F.col(c).isNull()))
    for c, key in ENUM_COLUMNS.get(table, []):
        rules.append((f"enum {c}", ~F.col(c).isin(*ENUMS[key])))
    for c in NON_NEGATIVE.get(table, []):
        rules.append((f"non_negative {c}", F.col(c) < 0))
    for c in POSITIVE.get(table, []):
        rules.append((f"positive {c}", F.col(c) <= 0))
    if table == "aircraft":
        rules.append(("cabins aircraft", F.col("economy_seats") + F.col("business_seats")
                      + F.col("first_seats") != F.col("total_seats")))
    if table == "flights":
        rules.append(("times flights", F.col("arrival_time") <= F.col("departure_time")))
        rules.append(("airports flights",
                      F.col("origin_airport_id") == F.col("destination_airport_id")))
    if with_lengths:
        for c, n in MAX_LENGTH.items():
            if c in cols:
                rules.append((f"length {c}", F.length(c) > n))
        if table in IATA_LENGTH:
            rules.append(("length iata_code", F.length("iata_code") > IATA_LENGTH[table]))
    return rules


def broken_rules(table: str, df: DataFrame, with_lengths: bool = True) -> Column:
    """Array of the names of the rules a row breaks."""
    return F.array_compact(F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.lit(name))
                                     for name, bad in row_rules(table, df, with_lengths)]))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, rule) for every broken rule of every domain-table row."""
    parts = []
    for name in DOMAIN_TABLES:
        df = tables[name]
        parts.append(df.select(F.lit(name).alias("table_name"),
                               F.col(df.columns[0]).alias("row_id"),
                               F.explode(broken_rules(name, df)).alias("rule")))
    return reduce(DataFrame.unionByName, parts)


def orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, column_name, missing_id) for every non-null orphan reference."""
    parts = []
    for table, col, parent, pcol in FOREIGN_KEYS:
        child = tables[table]
        keys = tables[parent].select(F.col(pcol).alias(col))
        o = child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")
        parts.append(o.select(F.lit(table).alias("table_name"),
                              F.col(child.columns[0]).alias("row_id"),
                              F.lit(col).alias("column_name"), F.col(col).alias("missing_id")))
    return reduce(DataFrame.unionByName, parts)


def duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """(rule, key_value, holders) for every key value held by two or more rows."""
    parts = []
    for table, cols, where in UNIQUE_KEYS:
        df = tables[table]
        if where:
            df = df.where(where)
        df = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))
        key = (F.col(cols[0]).cast("string") if len(cols) == 1 else
               F.concat_ws(",", *[F.col(c).cast("string") for c in cols]))
        g = df.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("holders"))
        parts.append(g.where(F.col("holders") > 1).select(
            F.lit(unique_rule_name(table, cols, where)).alias("rule"), "key_value", "holders"))
    return reduce(DataFrame.unionByName, parts)


def data_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named check with its violation count, zero included."""
    spark = next(iter(tables.values())).sparkSession
    names = ([f"fk {t}.{c}" for t, c, _, _ in FOREIGN_KEYS]
             + [unique_rule_name(t, c, w) for t, c, w in UNIQUE_KEYS])
    fk = (orphans(tables).groupBy(F.concat(F.lit("fk "), F.col("table_name"), F.lit("."),
                                           F.col("column_name")).alias("check_name"))
          .agg(F.count(F.lit(1)).alias("violations")))
    uq = duplicates(tables).groupBy(F.col("rule").alias("check_name")).agg(
        F.sum("holders").alias("violations"))
    all_checks = spark.createDataFrame([(n,) for n in names], "check_name string")
    counts = fk.unionByName(uq)
    return all_checks.join(counts, "check_name", "left").select(
        "check_name", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows stored per table, repeats included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def reconcile_paid_amounts(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Bookings whose stored paid amount differs from their successful payments."""
    paid = (payments.where(F.col("status") == "success").groupBy("booking_id")
            .agg(F.sum("amount").alias("s")))
    j = bookings.select("booking_id", "paid_amount").join(paid, "booking_id", "left")
    exp = F.coalesce(F.col("s"), F.lit(0)).cast("decimal(18,2)")
    j = j.withColumn("expected_paid", exp).where(F.col("paid_amount") != F.col("expected_paid"))
    return j.select("booking_id", "paid_amount", "expected_paid",
                    (F.col("paid_amount") - F.col("expected_paid")).cast("decimal(18,2)")
                    .alias("difference"))


def flight_load_factors(flights: DataFrame, tickets: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Live tickets (issued or used) against aircraft capacity per flight."""
    sold = (tickets.where(F.col("status").isin("issued", "used")).groupBy("flight_id")
            .agg(F.count(F.lit(1)).alias("sold")))
    ac = aircraft.select("aircraft_id", F.col("total_seats").alias("capacity"))
    j = (flights.select("flight_id", "aircraft_id").join(sold, "flight_id", "left")
         .join(small(ac), "aircraft_id", "left"))
    s = F.coalesce(F.col("sold"), F.lit(0)).cast("long")
    cap = F.col("capacity")
    return j.select("flight_id", s.alias("sold"), cap,
                    F.when(cap.isNotNull() & (cap != 0), s / cap).alias("load_factor"),
                    F.when(cap.isNotNull(), s > cap).alias("overbooked"))


def stale_pending_bookings(bookings: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Pending bookings still not fully paid 24 hours after booking, as of a time."""
    deadline = F.col("booking_date") + F.expr("INTERVAL 24 HOURS")
    b = bookings.where((F.col("status") == "pending") & (deadline <= utc(as_of))
                       & (F.col("paid_amount") < F.col("total_amount")))
    c = customers.select("customer_id", F.col("phone").alias("customer_phone"))
    j = b.join(c, "customer_id", "left")
    hours = F.floor((F.unix_micros(utc(as_of)) - F.unix_micros(deadline)) / 3_600_000_000)
    return j.select("booking_id", "booking_code", deadline.alias("deadline"),
                    (F.col("total_amount") - F.col("paid_amount")).cast("decimal(13,2)")
                    .alias("balance_due"), hours.cast("long").alias("hours_overdue"),
                    "customer_phone")


# Reference SQL (DuckDB, tables registered as views under their names).
TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count FROM {t}"
    for t in DOMAIN_TABLES + ("row_changes", "api_requests"))

ORPHANS_SQL = " UNION ALL ".join(
    f"SELECT '{child}' AS table_name, c.{{first_{child}}} AS row_id, '{col}' AS column_name, "
    f"c.{col} AS missing_id FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
    for child, col, parent, pcol in FOREIGN_KEYS)

_FIRST = {"aircraft": "aircraft_id", "flights": "flight_id", "bookings": "booking_id",
          "passengers": "passenger_id", "tickets": "ticket_id", "payments": "payment_id"}
ORPHANS_SQL = ORPHANS_SQL.format(**{f"first_{k}": v for k, v in _FIRST.items()})

RECONCILE_PAID_AMOUNTS_SQL = """
SELECT b.booking_id, b.paid_amount, CAST(COALESCE(p.s, 0) AS DECIMAL(18,2)) AS expected_paid,
       CAST(b.paid_amount - COALESCE(p.s, 0) AS DECIMAL(18,2)) AS difference
FROM bookings b LEFT JOIN (
  SELECT booking_id, SUM(amount) AS s FROM payments WHERE status = 'success' GROUP BY booking_id
) p USING (booking_id)
WHERE b.paid_amount <> COALESCE(p.s, 0)
"""

FLIGHT_LOAD_FACTORS_SQL = """
SELECT f.flight_id, COALESCE(s.sold, 0) AS sold, a.total_seats AS capacity,
       CASE WHEN a.total_seats IS NOT NULL AND a.total_seats <> 0
            THEN COALESCE(s.sold, 0) / a.total_seats END AS load_factor,
       CASE WHEN a.total_seats IS NOT NULL THEN COALESCE(s.sold, 0) > a.total_seats END AS overbooked
FROM flights f
LEFT JOIN (SELECT flight_id, COUNT(*) AS sold FROM tickets
           WHERE status IN ('issued', 'used') GROUP BY flight_id) s USING (flight_id)
LEFT JOIN aircraft a ON a.aircraft_id = f.aircraft_id
"""

DUPLICATES_SQL = " UNION ALL ".join(
    f"SELECT '{unique_rule_name(t, cols, w)}' AS rule, "
    + (f"CAST({cols[0]} AS VARCHAR)" if len(cols) == 1
       else " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in cols))
    + f" AS key_value, COUNT(*) AS holders FROM {t} WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in cols)
    + (f" AND {w}" if w else "")
    + " GROUP BY 2 HAVING COUNT(*) > 1"
    for t, cols, w in UNIQUE_KEYS)

STALE_PENDING_BOOKINGS_SQL = """
SELECT b.booking_id, b.booking_code, (b.booking_date + INTERVAL 24 HOUR) AT TIME ZONE 'UTC' AS deadline,
       CAST(b.total_amount - b.paid_amount AS DECIMAL(13,2)) AS balance_due,
       CAST(floor((epoch_us(TIMESTAMPTZ '2027-01-01 00:00:00+00')
                   - epoch_us(b.booking_date + INTERVAL 24 HOUR)) / 3600000000) AS BIGINT) AS hours_overdue,
       c.phone AS customer_phone
FROM bookings b LEFT JOIN customers c USING (customer_id)
WHERE b.status = 'pending' AND b.booking_date + INTERVAL 24 HOUR <= TIMESTAMPTZ '2027-01-01 00:00:00+00'
  AND b.paid_amount < b.total_amount
"""

DATA_QUALITY_REPORT_SQL = " UNION ALL ".join(
    [f"SELECT 'fk {child}.{col}' AS check_name, COUNT(*) AS violations FROM {child} c "
     f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
     for child, col, parent, pcol in FOREIGN_KEYS]
    + [f"SELECT '{unique_rule_name(t, cols, w)}' AS check_name, "
       f"CAST(COALESCE(SUM(n), 0) AS BIGINT) AS violations FROM (SELECT COUNT(*) AS n FROM {t} WHERE "
       + " AND ".join(f"{c} IS NOT NULL" for c in cols) + (f" AND {w}" if w else "")
       + f" GROUP BY {', '.join(cols)} HAVING COUNT(*) > 1)"
       for t, cols, w in UNIQUE_KEYS])
