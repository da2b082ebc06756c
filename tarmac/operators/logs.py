"""Request-log analyses: redaction, fare-feed flattening, logins, rate limits, transcripts."""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import json as J
from tarmac.functions.shipping import ship_by_value
from tarmac.functions.text import trim_all
from tarmac.operators.common import small

ship_by_value(__name__)

# Member names removed from logged bodies, at any depth (exact, case-sensitive).
SECRET_MEMBERS = ("authorization", "password", "passport_no", "register_no")


_SURROGATE = re.compile("[\ud800-\udfff]")


def _strip(doc: object, names: frozenset) -> int:
    """Take members named in `names` out of a parsed JSON value, and count them."""
    gone, left = 0, [doc]
    while left:
        node = left.pop()
        if isinstance(node, dict):
            for k in [k for k in node if k in names]:
                del node[k]
                gone += 1
            left.extend(node.values())
        elif isinstance(node, list):
            left.extend(node)
    return gone


def _redact_batch(bodies: pd.Series) -> pd.DataFrame:
    names = frozenset(SECRET_MEMBERS)
    texts, counts = [], []
    for b in bodies:
        if b is None:
            texts.append(None)
            counts.append(0)
            continue
        try:
            doc = json.loads(b)
            gone = _strip(doc, names)
            text = json.dumps(doc, ensure_ascii=False)
        except (ValueError, RecursionError):  # unreadable, or nested deeper than the parser goes: share nothing
            texts.append(None)
            counts.append(0)
            continue
        # half of a surrogate pair has no UTF-8 form, so such a text keeps its escapes
        texts.append(text if text.isascii() or not _SURROGATE.search(text) else json.dumps(doc))
        counts.append(gone)
    return pd.DataFrame({"body_redacted": texts, "removed": counts})


_redact = F.pandas_udf(_redact_batch, T.StructType([
    T.StructField("body_redacted", T.StringType()), T.StructField("removed", T.LongType())]))


def redact_pii(requests: DataFrame) -> DataFrame:
    """Bodies without credentials or identity numbers at any depth, with the count removed.

    Walking arbitrary JSON to any depth has no built-in form, so a vectorised
    pandas UDF does it per Arrow batch; the request log stays partitioned as read.
    """
    r = requests.select("request_id", "kind", _redact(F.col("body")).alias("x"))
    return r.select("request_id", "kind", "x.body_redacted", "x.removed")


_OFFERS = "$.CatalogProductOfferingsResponse.CatalogProductOfferings.CatalogProductOffering"
_REFS = "$.CatalogProductOfferingsResponse.ReferenceList"


def _s(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "string")


def offer_feed_flatten(requests: DataFrame) -> DataFrame:
    """One compact row per offer of each logged fare-feed answer.

    Only the first brand option, flight reference and price are read. The
    flight comes from the first flight reference list; for a repeated id the
    last entry wins. A malformed answer gives no rows.
    """
    v = J.parse("response_body")
    r = requests.select("request_id", v.alias("doc"))
    offers = F.try_variant_get(F.col("doc"), _OFFERS, "array<variant>")
    refs = F.try_variant_get(F.col("doc"), _REFS, "array<variant>")
    flight_lists = F.filter(refs, lambda x: _s(x, "$['@type']") == "ReferenceListFlight")
    flights = F.try_variant_get(F.get(flight_lists, 0), "$.Flight", "array<variant>")
    r = r.select("request_id", flights.alias("flights"), F.posexplode(offers).alias("pos", "o"))
    o = F.col("o")
    ref = _s(o, "$.ProductBrandOptions[0].flightRefs[0]")
    r = r.withColumn("ref", ref)
    matches = F.filter("flights", lambda f: _s(f, "$.id") == F.col("ref"))
    r = r.withColumn("f", F.try_element_at(matches, F.lit(-1)))
    f = F.col("f")
    price = "$.ProductBrandOptions[0].ProductBrandOffering[0].BestCombinablePrice"
    origin = F.coalesce(_s(f, "$.Departure.location"), _s(o, "$.Departure"), F.lit(""))
    dest = F.coalesce(_s(f, "$.Arrival.location"), _s(o, "$.Arrival"), F.lit(""))

    def when_both(d: str, t: str) -> Column:
        a, b = _s(f, d), _s(f, t)
        return F.when(a.isNotNull() & b.isNotNull(), F.concat(a, F.lit("T"), b))

    carrier = F.coalesce(_s(f, "$.carrier"), F.lit(""))
    return r.select(
        "request_id", (F.col("pos") + 1).cast("int").alias("offer_no"),
        F.concat(carrier, F.coalesce(_s(f, "$.number"), F.lit(""))).alias("flight"),
        carrier.alias("airline"), F.concat(origin, F.lit(" → "), dest).alias("route"),
        when_both("$.Departure.date", "$.Departure.time").alias("depart"),
        when_both("$.Arrival.date", "$.Arrival.time").alias("arrive"),
        F.try_variant_get(o, f"{price}.TotalPrice", "double").alias("economy_mnt"),
        F.lit(None).cast("double").alias("business_mnt"),
        F.try_variant_get(f, "$.availableSeats", "int").alias("seats_left"),
        _s(o, f"{price}.CurrencyCode.value").alias("currency"))


def classify_logins(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Result, matched account and record id of every logged login attempt."""
    v = F.col("v")
    user = trim_all(J.string(v, "$.username"))
    ok = J.boolean(v, "$.password_ok")
    r = requests.select("request_id", "requested_at", "client_ip", "user_agent",
                        user.alias("username"), ok.alias("password_ok"),
                        (v.isNotNull() & J.is_object("body") & F.coalesce(
                            F.length(user).between(1, 50), F.lit(False))
                         & J.is_bool(v, "$.password_ok")).alias("well_formed"))
    s = small(staff.groupBy("username").agg(
        F.min_by("user_id", "user_id").alias("uid"), F.min_by("is_active", "user_id").alias("active"),
        F.min_by("last_login_at", "user_id").alias("prev_login")))
    j = r.join(s, "username", "left")
    result = (F.when(~F.col("well_formed"), "INVALID_REQUEST")
              .when(F.col("uid").isNull(), "UNKNOWN_USER")
              .when(~F.col("active"), "DISABLED")
              .when(~F.col("password_ok"), "BAD_PASSWORD").otherwise("SUCCESS"))
    j = j.withColumn("result", result).withColumn(
        "user_id", F.when(F.col("well_formed"), F.col("uid")))
    return j


def login_audit(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Every attempt's result with each account's latest successful login."""
    j = classify_logins(requests, staff)
    last = (j.where(F.col("result") == "SUCCESS").groupBy("user_id")
            .agg(F.max("requested_at").alias("last_ok")))
    j = j.join(last, "user_id", "left")
    return j.select("request_id", "result", "user_id",
                    F.coalesce(F.col("user_id"), F.lit(0)).cast("long").alias("record_id"),
                    F.when(F.col("user_id").isNotNull(),
                           F.coalesce(F.col("last_ok"), F.col("prev_login"))).alias("last_login_at"))


def login_events(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """An audited change of its account for every well-formed login attempt."""
    event = F.when(F.col("result") == "SUCCESS", "login_success").otherwise("login_failed")
    return classify_logins(requests, staff).where("result <> 'INVALID_REQUEST'").select(
        "request_id", F.lit("users").alias("table_name"), F.coalesce("user_id", F.lit(0)).cast("long").alias("record_id"),
        F.lit("UPDATE").alias("action"), "user_id", F.lit(None).cast("string").alias("old_data"),
        F.to_json(F.struct(event.alias("event"), "username")).alias("new_data"))


def login_audit_rows(requests: DataFrame, staff: DataFrame) -> DataFrame:
    """Audit rows: login_success or login_failed with username, client and agent."""
    j = classify_logins(requests, staff)
    event = F.when(F.col("result") == "SUCCESS", "login_success").otherwise("login_failed")
    return j.select("request_id", F.lit("users").alias("table_name"),
                    F.coalesce(F.col("user_id"), F.lit(0)).cast("long").alias("record_id"),
                    event.alias("action"), "user_id",
                    F.to_json(F.struct("username")).alias("new_data"),
                    F.col("client_ip").alias("ip_address"), "user_agent",
                    F.col("requested_at").alias("created_at"))


def rate_limit_windows(requests: DataFrame, limit: int = 60, width: str = "1 minute") -> DataFrame:
    """Clients over the limit in clock-aligned tumbling windows of requested_at."""
    g = requests.groupBy("client_ip", F.window("requested_at", width).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"))
    return g.where(F.col("requests") > limit).select(
        "client_ip", F.col("w.start").alias("window_start"), "requests",
        (F.col("requests") - limit).alias("excess"))


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, as a browser counts characters."""
    return (F.octet_length(F.encode(c, "UTF-16LE")) / 2).cast("long")


def trim_transcripts(turns: DataFrame, keep: int = 24) -> DataFrame:
    """Each conversation's last `keep` turns, flagged valid if it would be accepted."""
    t = turns.select("conv_id", "turn", "role", "text").distinct()
    w = Window.partitionBy("conv_id").orderBy(F.col("turn").desc())
    t = t.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= keep)
    g = Window.partitionBy("conv_id")
    ok_turn = (F.col("role").isin("user", "assistant")
               & F.coalesce(utf16_length(F.col("text")).between(1, 4000), F.lit(False)))
    t = t.withColumn("_n", F.count(F.lit(1)).over(g)).withColumn(
        "_ok", F.min(F.coalesce(ok_turn, F.lit(False)).cast("int")).over(g)).withColumn(
        "_last", F.max_by("role", "turn").over(g))
    valid = F.col("_n").between(1, 30) & (F.col("_ok") == 1) & F.coalesce(
        F.col("_last") == "user", F.lit(False))
    return t.select("conv_id", "turn", "role", "text", valid.alias("valid"))


def search_demand(requests: DataFrame) -> DataFrame:
    """Flight searches per route and UTC hour, with distinct clients (batch form).

    Counts every distinct search whose body holds origin and dest of three
    characters after trimming; codes compare upper-cased.
    """
    v = F.col("v")
    o = F.upper(trim_all(J.string(v, "$.origin")))
    d = F.upper(trim_all(J.string(v, "$.dest")))
    s = requests.where(F.col("kind") == "flight_search").select(
        "request_id", "client_ip", F.date_trunc("hour", "requested_at").alias("hour_start"),
        o.alias("origin"), d.alias("dest")).where((F.length("origin") == 3) & (F.length("dest") == 3))
    return s.groupBy("origin", "dest", "hour_start").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("client_ip").alias("clients"))


def login_failures(requests: DataFrame, staff: DataFrame, threshold: int = 5) -> DataFrame:
    """Usernames with at least `threshold` failed logins in a UTC hour (batch form).

    A failure is an attempt by an unknown username, a disabled account, or with
    password_ok false.
    """
    v = F.col("v")
    s = requests.where((F.col("kind") == "login") & v.isNotNull()).select(
        "request_id", "client_ip", F.date_trunc("hour", "requested_at").alias("hour_start"),
        trim_all(J.string(v, "$.username")).alias("username"),
        J.boolean(v, "$.password_ok").alias("password_ok"))
    accounts = small(staff.groupBy("username").agg(F.min_by("is_active", "user_id").alias("active")))
    s = s.join(accounts, "username", "left")
    failed = (F.col("active").isNull() | ~F.col("active")
              | F.coalesce(F.col("password_ok") == F.lit(False), F.lit(False)))
    g = s.where(failed & F.col("username").isNotNull()).groupBy("username", "hour_start").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("client_ip").alias("clients"),
        F.max(F.col("active").isNotNull()).alias("known"))
    return g.where(F.col("failures") >= threshold)
