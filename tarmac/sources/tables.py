"""Declared schemas of the agency's tables, typed reads and versioned writes.

Every table is read with its declared column types. A column missing from the
stored files takes its declared default, so older files load unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TYPES = {
    "long": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "bool": T.BooleanType(), "ts": T.TimestampType(), "date": T.DateType(),
    "money10": T.DecimalType(10, 2), "money12": T.DecimalType(12, 2),
    "geo": T.DecimalType(9, 6),
}

# name: [(column, type, nullable, default)]; default None means no default.
_COLUMNS: dict[str, list[tuple[str, str, bool, object]]] = {
    "airlines": [
        ("airline_id", "long", False, None), ("iata_code", "string", False, None),
        ("icao_code", "string", True, None), ("name", "string", False, None),
        ("country", "string", False, None), ("logo_url", "string", True, None),
        ("website", "string", True, None), ("is_active", "bool", False, True),
        ("created_at", "ts", False, None), ("updated_at", "ts", False, None)],
    "airports": [
        ("airport_id", "long", False, None), ("iata_code", "string", False, None),
        ("icao_code", "string", True, None), ("name", "string", False, None),
        ("city", "string", False, None), ("country", "string", False, None),
        ("timezone", "string", True, "UTC"), ("latitude", "geo", True, None),
        ("longitude", "geo", True, None),
        ("created_at", "ts", False, None), ("updated_at", "ts", False, None)],
    "aircraft": [
        ("aircraft_id", "long", False, None), ("airline_id", "long", False, None),
        ("model", "string", False, None), ("registration_no", "string", True, None),
        ("total_seats", "int", False, None), ("economy_seats", "int", False, 0),
        ("business_seats", "int", False, 0), ("first_seats", "int", False, 0),
        ("created_at", "ts", False, None), ("updated_at", "ts", False, None)],
    "staff": [
        ("user_id", "long", False, None), ("username", "string", False, None),
        ("full_name", "string", False, None), ("email", "string", False, None),
        ("phone", "string", True, None), ("role", "string", False, "agent"),
        ("is_active", "bool", False, True), ("last_login_at", "ts", True, None),
        ("created_at", "ts", False, None), ("updated_at", "ts", False, None)],
    "flights": [
        ("flight_id", "long", False, None), ("flight_number", "string", False, None),
        ("airline_id", "long", False, None), ("aircraft_id", "long", True, None),
        ("origin_airport_id", "long", False, None),
        ("destination_airport_id", "long", False, None),
        ("departure_time", "ts", False, None), ("arrival_time", "ts", False, None),
        ("duration_minutes", "int", False, None), ("economy_price", "money10", False, 0),
        ("business_price", "money10", True, None), ("first_price", "money10", True, None),
        ("available_seats", "int", False, 0), ("status", "string", False, "scheduled"),
        ("created_at", "ts", False, None), ("updated_at", "ts", False, None)],
    "customers": [
        ("customer_id", "long", False, None), ("last_name", "string", False, None),
        ("first_name", "string", False, None), ("register_no", "string", True, None),
        ("passport_no", "string", True, None), ("birth_date", "date", True, None),
        ("gender", "string", True, None), ("nationality", "string", True, "Mongolian"),
        ("email", "string", True, None), ("phone", "string", False, None),
        ("address", "string", True, None),
        ("created_at", "ts", False, None), ("updated_at", "ts", False, None)],
    "bookings": [
        ("booking_id", "long", False, None), ("booking_code", "string", False, None),
        ("customer_id", "long", False, None), ("created_by", "long", True, None),
        ("booking_date", "ts", False, None), ("trip_type", "string", False, "one_way"),
        ("total_passengers", "int", False, 1), ("total_amount", "money12", False, 0),
        ("paid_amount", "money12", False, 0), ("status", "string", False, "pending"),
        ("metadata", "string", False, "{}"), ("notes", "string", True, None),
        ("created_at", "ts", False, None), ("updated_at", "ts", False, None)],
    "passengers": [
        ("passenger_id", "long", False, None), ("booking_id", "long", False, None),
        ("last_name", "string", False, None), ("first_name", "string", False, None),
        ("passport_no", "string", True, None), ("passport_expiry", "date", True, None),
        ("birth_date", "date", False, None), ("gender", "string", False, None),
        ("nationality", "string", False, "Mongolian"),
        ("passenger_type", "string", False, "adult"),
        ("seat_number", "string", True, None), ("meal_preference", "string", True, None),
        ("created_at", "ts", False, None), ("updated_at", "ts", False, None)],
    "tickets": [
        ("ticket_id", "long", False, None), ("ticket_number", "string", False, None),
        ("booking_id", "long", False, None), ("passenger_id", "long", False, None),
        ("flight_id", "long", False, None), ("class_type", "string", False, "economy"),
        ("price", "money10", False, None), ("baggage_kg", "int", True, 20),
        ("status", "string", False, "issued"), ("issued_at", "ts", False, None),
        ("updated_at", "ts", False, None)],
    "payments": [
        ("payment_id", "long", False, None), ("booking_id", "long", False, None),
        ("amount", "money12", False, None), ("currency", "string", False, "MNT"),
        ("payment_method", "string", False, None), ("transaction_no", "string", True, None),
        ("status", "string", False, "pending"), ("paid_at", "ts", False, None),
        ("received_by", "long", True, None), ("notes", "string", True, None),
        ("created_at", "ts", False, None), ("updated_at", "ts", False, None)],
    "row_changes": [
        ("seq", "long", False, None), ("changed_at", "ts", False, None),
        ("table_name", "string", False, None), ("op", "string", False, None),
        ("ticket_id", "long", True, None), ("flight_id", "long", True, None),
        ("payment_id", "long", True, None), ("booking_id", "long", True, None),
        ("old_status", "string", True, None), ("new_status", "string", False, None),
        ("old_amount", "money12", True, None), ("new_amount", "money12", True, None)],
    "api_requests": [
        ("request_id", "long", False, None), ("requested_at", "ts", False, None),
        ("received_at", "ts", False, None), ("client_ip", "string", False, None),
        ("user_agent", "string", True, None), ("user_id", "long", True, None),
        ("kind", "string", False, None), ("body", "string", True, None),
        ("response_body", "string", True, None)],
    "audit_log": [
        ("audit_id", "long", False, None), ("request_id", "long", True, None),
        ("table_name", "string", False, None), ("record_id", "long", False, None),
        ("action", "string", False, None), ("user_id", "long", True, None),
        ("old_data", "string", True, None), ("new_data", "string", True, None),
        ("ip_address", "string", True, None), ("user_agent", "string", True, None),
        ("created_at", "ts", False, None)],
    "conversations": [
        ("conv_id", "long", False, None), ("turn", "long", True, None),
        ("role", "string", True, None), ("text", "string", True, None)],
}

DOMAIN_TABLES = ("airlines", "airports", "aircraft", "staff", "flights", "customers",
                 "bookings", "passengers", "tickets", "payments")

# Allowed values of the enumerated columns.
ENUMS = {
    "role": ("admin", "manager", "agent"),
    "gender": ("M", "F", "O"),
    "flight_status": ("scheduled", "boarding", "departed", "arrived", "cancelled", "delayed"),
    "trip_type": ("one_way", "round_trip", "multi_city"),
    "booking_status": ("pending", "confirmed", "cancelled", "completed", "refunded"),
    "passenger_type": ("adult", "child", "infant"),
    "class_type": ("economy", "business", "first"),
    "ticket_status": ("issued", "used", "cancelled", "refunded"),
    "payment_method": ("cash", "card", "bank_transfer", "qpay", "socialpay", "other"),
    "payment_status": ("pending", "success", "failed", "refunded"),
}


def columns(name: str) -> list[tuple[str, str, bool, object]]:
    """Declared (column, type, nullable, default) tuples of a table."""
    return _COLUMNS[name]


def schema(name: str) -> T.StructType:
    """Declared Spark schema of a table."""
    return T.StructType([T.StructField(c, _TYPES[t], True) for c, t, _, _ in _COLUMNS[name]])


def required_columns(name: str) -> list[str]:
    """Columns declared NOT NULL."""
    return [c for c, _, nullable, _ in _COLUMNS[name] if not nullable]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stored_columns(spark: SparkSession, path: str, fmt: str = "parquet") -> dict[str, T.DataType]:
    """Column types stored at a path, as they are now."""
    df = spark.read.parquet(path) if fmt == "parquet" else spark.read.format(fmt).option("header", "true").load(path)
    return {f.name: f.dataType for f in df.schema.fields}


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of one table; columns absent from the files get their defaults.

    The scan is given an explicit schema. Columns are cast to
    their declared type, so Catalyst still prunes unused columns and pushes
    filters down to the Parquet scan.
    """
    path = table_path(data_dir, name) if fmt == "parquet" else data_dir
    if name not in _COLUMNS:
        return spark.read.format(fmt).load(path)
    stored = stored_columns(spark, path, fmt)
    present = [c for c, _, _, _ in _COLUMNS[name] if c in stored]
    file_schema = T.StructType([T.StructField(c, stored[c], True) for c in present])
    raw = spark.read.schema(file_schema).format(fmt).option("header", "true").load(path)
    cols: list[Column] = []
    for c, t, _, default in _COLUMNS[name]:
        if c in stored:
            col = raw[c]
            if stored[c] != _TYPES[t]:
                col = col.cast(_TYPES[t])
            cols.append(col.alias(c))
        else:
            cols.append(F.lit(default).cast(_TYPES[t]).alias(c))
    return raw.select(*cols)


def read_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Iterable[str] = ()) -> str:
    """Write a new table version.

    Versions go to a fresh path chosen by the caller; the default mode refuses
    to overwrite, so an input path is never replaced in place.
    """
    writer = df.write.mode(mode)
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)
    return path
