"""Single odd rows, late rows and other machines' settings never change or end a job."""

import datetime as dt
import json
import os
import time
from decimal import Decimal

from tests.helpers import T0, table
from pyspark.sql import functions as F

from tarmac.functions import money
from tarmac.functions.time import utc
from tarmac.operators import logs
from tarmac.plans import changes as change_jobs
from tarmac.sources.tables import read_table


def request(n, kind, body, at=T0):
    return {"request_id": n, "requested_at": at, "received_at": at, "client_ip": "192.0.2.1", "kind": kind,
            "body": body if isinstance(body, str) else json.dumps(body)}


def test_money_is_rounded_away_from_zero_at_halves(spark):
    pairs = [(-300000, 100), (5, 2), (-5, 2), (5, -2), (-5, -2), (4, 3), (-4, 3), (0, 7)]
    rows = spark.createDataFrame(pairs, "a long, b long").select(money.div_half_up(F.col("a"), F.col("b"))).collect()
    assert [int(r[0]) for r in rows] == [-3000, 3, -3, -3, 3, 1, -1, 0]


def test_time_literals_ignore_the_machine_zone(spark):
    zone = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Ulaanbaatar"
    time.tzset()
    try:
        micros = spark.range(1).select(F.unix_micros(utc(dt.datetime(2026, 8, 1)))).first()[0]
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()
    assert micros == 1785542400 * 10**6


def test_unusual_bodies_are_redacted_or_withheld(spark):
    bodies = ['{"password": "x", "note": "\\ud83d"}', "[" * 200_000 + "]" * 200_000, '{"city": "Мөрөн", "password": 1}']
    log = table(spark, "api_requests", [request(i, "login", b) for i, b in enumerate(bodies)])
    rows = {r.request_id: r for r in logs.redact_pii(log).collect()}
    assert json.loads(rows[0].body_redacted) == {"note": "\ud83d"}
    assert rows[1].body_redacted is None
    assert rows[2].body_redacted == '{"city": "Мөрөн"}'


def test_a_rewritten_table_is_read_as_it_is_now(spark, tmp_dir):
    path = f"{tmp_dir}/flights.parquet"
    spark.range(1).select(F.col("id").alias("flight_id")).write.parquet(path)
    assert read_table(spark, tmp_dir, "flights").first().status == "scheduled"
    spark.range(1).select(F.col("id").alias("flight_id"), F.lit("cancelled").alias("status")).write.mode("overwrite").parquet(path)
    assert read_table(spark, tmp_dir, "flights").first().status == "cancelled"


def test_new_customers_get_times_and_defaults(spark, tmp_dir):
    # Names and numbers are made up for the test.
    body = {"customer": {"phone": "70000001", "last_name": "Ode", "first_name": "Nia"}}
    table(spark, "api_requests", [request(1, "booking_create", body)]).write.parquet(f"{tmp_dir}/api_requests.parquet")
    table(spark, "customers", [{"customer_id": 5, "last_name": "A", "first_name": "B", "phone": "1"}]).write.parquet(f"{tmp_dir}/customers.parquet")
    change_jobs.upsert_customers(spark, tmp_dir, out_dir=f"{tmp_dir}/out").collect()
    new = read_table(spark, f"{tmp_dir}/out", "customers").where("phone = '70000001'").first()
    assert (new.first_name, new.nationality, new.created_at, new.updated_at) == ("Nia", "Mongolian", T0, T0)
    assert Decimal(new.customer_id) == 6
