"""Jobs over the API request log and assistant transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators import logs as L
from tarmac.operators import sketches as K
from tarmac.sources.requests import request_log
from tarmac.sources.tables import read_table


def redact_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.redact_pii(request_log(spark, data_dir))


def offer_feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.offer_feed_flatten(request_log(spark, data_dir, ["offer_search"]))


def login_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify login attempts; write their audit rows and the staff version with
    each account's latest successful login."""
    from pyspark.sql import functions as F

    from tarmac.session import scratch_path
    from tarmac.sources.tables import write_table

    req = request_log(spark, data_dir, ["login"])
    staff = read_table(spark, data_dir, "staff")
    result = L.login_audit(req, staff)
    out = out_dir or scratch_path(spark, "logins")
    write_table(L.login_audit_rows(req, staff), f"{out}/audit")
    latest = (result.where(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.max("last_login_at").alias("_last")))
    version = staff.join(latest, "user_id", "left").withColumn(
        "last_login_at", F.coalesce("_last", "last_login_at")).select(*staff.columns)
    write_table(version, f"{out}/staff")
    return result


def rate_limit_windows(spark: SparkSession, data_dir: str, limit: int = 60,
                       width: str = "1 minute") -> DataFrame:
    return L.rate_limit_windows(request_log(spark, data_dir), limit, width)


def trim_transcripts(spark: SparkSession, data_dir: str, keep: int = 24) -> DataFrame:
    return L.trim_transcripts(read_table(spark, data_dir, "conversations"), keep)


def heavy_client_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.heavy_client_ips(read_table(spark, data_dir, "api_requests"))


def approx_carrier_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.approx_carrier_bookings(*[read_table(spark, data_dir, n) for n in (
        "payments", "tickets", "flights", "airlines", "bookings")])


def fare_quantiles_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.fare_quantiles_by_route(read_table(spark, data_dir, "flights"),
                                     read_table(spark, data_dir, "airports"))
