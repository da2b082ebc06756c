"""Jobs that apply logged requests to the tables and write the new table versions.

New versions go to fresh folders under the session's checkpoint folder (or an
explicit out_dir); input folders are never written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import json as J
from tarmac.functions.text import trim_all
from tarmac.operators import changes as C
from tarmac.operators import merge
from tarmac.operators.common import settled
from tarmac.session import scratch_path
from tarmac.sources.requests import request_log
from tarmac.sources.tables import read_table, table_path, write_table


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def write_versions(spark: SparkSession, versions: dict[str, DataFrame], name: str,
                   out_dir: str | None = None) -> str:
    """Write every table of a change set to a new folder and return its path."""
    out = out_dir or scratch_path(spark, name)
    for table, df in versions.items():
        if table != "outcomes":
            write_table(df, table_path(out, table))
    return out


def quote_refunds(spark: SparkSession, data_dir: str,
                  as_of: dt.datetime = dt.datetime(2026, 10, 1)) -> DataFrame:
    b, t, f = _t(spark, data_dir, "bookings", "tickets", "flights")
    return C.quote_refunds(b, t, f, as_of)


def cancel_from_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    req = request_log(spark, data_dir, ["booking_cancel"])
    res = C.cancel_bookings(req, *_t(spark, data_dir, "bookings", "tickets", "flights"))
    write_versions(spark, res, "cancel", out_dir)
    return res["outcomes"]


def refund_from_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None
                         ) -> DataFrame:
    req = request_log(spark, data_dir, ["booking_refund"])
    res = C.refund_bookings(req, *_t(spark, data_dir, "bookings", "tickets", "payments", "flights"))
    write_versions(spark, res, "refund", out_dir)
    return res["outcomes"]


def _flight_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.validate_flight_changes(request_log(spark, data_dir, ["flight_create", "flight_patch"]))


def validate_flight_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flight_changes(spark, data_dir).select("request_id", "kind", "valid", "errors")


def create_flights_from_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None
                                 ) -> DataFrame:
    res = C.create_flights(_flight_changes(spark, data_dir),
                           *_t(spark, data_dir, "flights", "airlines", "aircraft", "airports"))
    write_versions(spark, res, "create-flights", out_dir)
    return res["outcomes"]


def patch_flights_from_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None
                                ) -> DataFrame:
    res = C.patch_flights(_flight_changes(spark, data_dir), *_t(spark, data_dir, "flights"))
    write_versions(spark, {"flights": res["flights"], "audit": res["audit"],
                           "patch_outcomes": res["outcomes"]}, "patch-flights", out_dir)
    return res["state"]


def audit_flight_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    res = C.patch_flights(_flight_changes(spark, data_dir), *_t(spark, data_dir, "flights"))
    return res["audit"]


def mark_completed_bookings(spark: SparkSession, data_dir: str,
                            as_of: dt.datetime = dt.datetime(2027, 1, 1),
                            out_dir: str | None = None) -> DataFrame:
    b, t, f = _t(spark, data_dir, "bookings", "tickets", "flights")
    nb = C.mark_completed(b, t, f, as_of)
    out = write_versions(spark, {"bookings": nb.drop("_changed"),
                                 "changed": nb.where("_changed").select("booking_id")},
                         "completed", out_dir)
    changed = spark.read.parquet(table_path(out, "changed"))
    return (spark.read.parquet(table_path(out, "bookings")).join(changed, "booking_id", "left_semi")
            .select("booking_id", "status", "updated_at"))


def delete_bookings_cascade(spark: SparkSession, data_dir: str,
                            cutoff: dt.datetime = dt.datetime(2026, 7, 1),
                            out_dir: str | None = None) -> DataFrame:
    res = C.delete_bookings(*_t(spark, data_dir, "bookings", "passengers", "tickets", "payments"),
                            cutoff)
    write_versions(spark, res, "delete", out_dir)
    return res["outcomes"]


def insert_missing_flights(spark: SparkSession, data_dir: str, out_dir: str | None = None
                           ) -> DataFrame:
    """Requested new flights whose (number, departure) is new and whose carrier exists.

    The new flights table holds them with what their requests say; an arrival or
    duration left out follows from the other, and missing fares and seats are 0.
    """
    req = request_log(spark, data_dir, ["flight_create"])
    v = F.col("v")
    rows = req.where(J.is_string(v, "$.flight_number")).select(
        "request_id", "requested_at", trim_all(J.string(v, "$.flight_number")).alias("flight_number"),
        C._instant(v, "$.departure_time").alias("departure_time"),
        C._whole(v, "$.airline_id").alias("airline_id"), F.struct(
            *(e.alias(k) for k, e in C.flight_change_fields(v).items() if k not in ("flight_id", "flight_number", "departure_time", "airline_id"))).alias("more")
    ).where(F.col("departure_time").isNotNull())
    flights, airlines = _t(spark, data_dir, "flights", "airlines")
    added = merge.insert_missing(flights, rows, ["flight_number", "departure_time"], C.ORDER,
                                 airlines, ["airline_id"])
    added = settled(merge.assign_ids(added, C.ORDER, merge.current_max(flights, "flight_id"), "flight_id"), "added-flights")
    kinds = {f.name: f.dataType for f in flights.schema.fields}
    minutes = F.coalesce("more.duration_minutes", F.timestamp_diff("MINUTE", F.col("departure_time"), F.col("more.arrival_time")), F.lit(0))
    filled = {"duration_minutes": minutes, "arrival_time": F.coalesce("more.arrival_time", F.col("departure_time") + F.make_dt_interval(mins=minutes)),
              "economy_price": F.coalesce("more.economy_price", F.lit(0)), "available_seats": F.coalesce("more.available_seats", F.lit(0)),
              "status": F.coalesce("more.status", F.lit("scheduled")), "created_at": F.col("requested_at"), "updated_at": F.col("requested_at")}
    given = {c: F.col(c) for c in ("flight_id", "flight_number", "departure_time", "airline_id")}
    others = {c: F.col(f"more.{c}") for c in flights.columns if c not in {*given, *filled}}
    new = added.select(*(value.cast(kinds[c]).alias(c) for c, value in (given | filled | others).items()))
    write_versions(spark, {"flights": flights.unionByName(new)}, "insert-flights", out_dir)
    return added.select("request_id", "flight_number", "departure_time", "airline_id")


def upsert_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers from booking requests by phone: names overwritten on a match, new phones added."""
    req = request_log(spark, data_dir, ["booking_create"])
    v = F.col("v")
    rows = req.select("request_id", "requested_at",
                      trim_all(J.string(v, "$.customer.phone")).alias("phone"),
                      trim_all(J.string(v, "$.customer.last_name")).alias("last_name"),
                      trim_all(J.string(v, "$.customer.first_name")).alias("first_name"))
    rows = rows.where((F.length("phone") > 0) & (F.length("last_name") > 0)
                      & (F.length("first_name") > 0))
    latest = rows.groupBy("phone").agg(F.max_by(F.struct("last_name", "first_name"),
                                                F.struct(*C.ORDER)).alias("n"),
                                       F.min(F.struct(*C.ORDER)).alias("first"))
    (customers,) = _t(spark, data_dir, "customers")
    held = customers.groupBy("phone").agg(F.min("customer_id").alias("customer_id"))
    j = latest.join(held, "phone", "left")
    new = merge.assign_ids(
        j.where(F.col("customer_id").isNull()).select(
            "phone", F.col("first.requested_at").alias("requested_at"),
            F.col("first.request_id").alias("request_id")),
        C.ORDER, merge.current_max(customers, "customer_id"), "new_id")
    j = j.join(new.select("phone", "new_id"), "phone", "left")
    out = j.select(F.coalesce("customer_id", "new_id").alias("customer_id"), "phone",
                   F.col("n.last_name").alias("last_name"), F.col("n.first_name").alias("first_name"),
                   F.col("customer_id").isNull().alias("is_new"))
    upd = j.select(F.coalesce("customer_id", "new_id").alias("customer_id"), "phone", "n.*", F.col("first.requested_at").alias("_at"))
    full = (upd.join(customers.drop("last_name", "first_name", "phone"), "customer_id", "left")
            .withColumns({"created_at": F.coalesce("created_at", "_at"), "updated_at": F.coalesce("updated_at", "_at"),
                          "nationality": F.coalesce("nationality", F.lit("Mongolian"))}))
    version = merge.upsert(customers, full.select(*customers.columns), "customer_id",
                           ["last_name", "first_name"])
    write_versions(spark, {"customers": version}, "upsert-customers", out_dir)
    return out


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """New booking ids above the current maximum, in request order."""
    req = request_log(spark, data_dir, ["booking_create"]).where(J.parse("body").isNotNull())
    (bookings,) = _t(spark, data_dir, "bookings")
    r = merge.assign_ids(req.select("request_id", "requested_at"), C.ORDER,
                         merge.current_max(bookings, "booking_id"), "booking_id")
    return r.select("request_id", "booking_id")
