"""Booking jobs over the logged booking requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions import json as J
from tarmac.operators import bookings as B
from tarmac.sources.requests import request_log
from tarmac.sources.tables import read_table


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.validate_booking_requests(request_log(spark, data_dir, ["booking_create"]))


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return _validated(spark, data_dir).where("valid")


def validate_booking_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _validated(spark, data_dir).select(
        "request_id", "valid", "trip_type", "outbound_flight_id", "return_flight_id",
        "class_type", "passengers", "phone", "email", "errors")


def quote_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.quote_fares(_valid(spark, data_dir), read_table(spark, data_dir, "flights"))


def admitted(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.admit(_valid(spark, data_dir), read_table(spark, data_dir, "flights"))


def admit_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return admitted(spark, data_dir).select("request_id", "outcome", "seats_after_outbound")


def assign_booking_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    req = request_log(spark, data_dir, ["booking_create"]).where(J.parse("body").isNotNull())
    codes = B.assign_booking_codes(req.select("request_id"), read_table(spark, data_dir, "bookings"))
    return codes.select("request_id", F.col("code").alias("booking_code"))
