"""Jobs that keep the audit log and publish table versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import changes as C
from tarmac.operators import merge
from tarmac.operators import timeline as T
from tarmac.operators.audit import audit_rows, table_changes
from tarmac.operators.logs import login_events
from tarmac.session import scratch_path
from tarmac.sources.requests import request_log
from tarmac.sources.store import publish, published_rows
from tarmac.sources.tables import DOMAIN_TABLES, columns, read_table, table_path, write_table


def append_to_log(spark: SparkSession, rows: DataFrame, log_dir: str, exists: bool = True) -> DataFrame:
    """Append rows to the audit log of `log_dir` with new ids, and return the whole log."""
    top = merge.current_max(read_table(spark, log_dir, "audit_log"), "audit_id") if exists else 0
    missing = {c: F.lit(None) for c, *_ in columns("audit_log") if c not in {*rows.columns, "audit_id"}}
    numbered = merge.assign_ids(rows.withColumns(missing), ["created_at", "request_id", "table_name", "record_id"], top, "audit_id")
    write_table(numbered.select(*(F.col(c).cast(kind) for c, kind in read_types().items())), table_path(log_dir, "audit_log"), "append")
    return read_table(spark, log_dir, "audit_log")


def read_types() -> dict[str, str]:
    """Column types of the audit log."""
    return {c: {"ts": "timestamp"}.get(kind, kind) for c, kind, _, _ in columns("audit_log")}


def write_audit_log(spark: SparkSession, data_dir: str, log_dir: str | None = None) -> DataFrame:
    """Start an audit log with every audited action of the request log.

    Logged are staff logins, new flights, flight edits with the fields they
    change, and refunds with the booking as it stood after earlier cancellations.
    """
    tables = {n: read_table(spark, data_dir, n) for n in DOMAIN_TABLES}
    requests = request_log(spark, data_dir, ["login", "flight_create", "flight_patch", "booking_cancel", "booking_refund"])
    kind = lambda *names: requests.where(F.col("kind").isin(*names))
    changes = C.validate_flight_changes(kind("flight_create", "flight_patch"))
    made = C.create_flights(changes, *(tables[n] for n in ("flights", "airlines", "aircraft", "airports")))
    none = changes.where("false")
    history = T.flight_history(tables["flights"], none.select("request_id", "requested_at", F.lit(0).cast("long").alias("flight_id")), none)
    closed = T.close_bookings(kind("booking_cancel"), kind("booking_refund"), tables, history)
    rows = audit_rows([login_events(kind("login"), tables["staff"]), made["audit"], C.patch_flights(changes, tables["flights"])["audit"], closed["audit"]], requests)
    log = append_to_log(spark, rows, log_dir or scratch_path(spark, "audit"), exists=False)
    return log.drop("audit_id")


def log_table_changes(spark: SparkSession, old: DataFrame, new: DataFrame, key: str, name: str, log_dir: str, exists: bool = True) -> DataFrame:
    """Append what differs between two versions of a table to the audit log, and return it."""
    found = table_changes(old, new, key, name)
    append_to_log(spark, found.withColumn("created_at", F.current_timestamp()), log_dir, exists)
    return found


def publish_table_versions(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Publish all tables as one version, and count what a reader of the store then finds."""
    store = store or scratch_path(spark, "store")
    publish(spark, store, {n: read_table(spark, data_dir, n) for n in (*DOMAIN_TABLES, "row_changes", "api_requests")})
    return published_rows(spark, store)
