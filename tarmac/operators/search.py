"""Flight searches in bulk: validation, route-and-day matching, facets, filters, sorting.

One logged search is one row, so a million searches are one equi-join of
requests to flights on (origin code, destination code, UTC day). Carriers and
airports are broadcast; the request-to-flight join shuffles on the route key
and AQE splits the hub routes, which carry most of the traffic.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import json as J
from tarmac.functions.text import trim_all
from tarmac.operators.common import evaluate_once, small
from tarmac.operators.views import valid_flights
from tarmac.sources.tables import ENUMS

_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"


def _errors(*checks: tuple[Column, str]) -> Column:
    """Names of failed rules: each check is (passes, name)."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name))
                                     for ok, name in checks]))


def _code(v: Column, path: str) -> Column:
    return F.upper(trim_all(J.string(v, path)))


def real_date(text: Column) -> Column:
    """A YYYY-MM-DD string that names a real calendar day, as a date; else null."""
    return F.when(text.rlike(_DATE_SHAPE), F.try_to_date(text, "yyyy-MM-dd"))


def _date(v: Column, path: str) -> Column:
    return real_date(trim_all(J.string(v, path)))


def _whole_or_digits(v: Column, path: str) -> Column:
    """A whole JSON number, or a string of digits, as a long; else null."""
    s = trim_all(J.string(v, path))
    from_str = F.when(s.rlike(r"^\d+$"), s.try_cast("long"))
    return F.when(J.is_number(v, path), J.whole_number(v, path)).otherwise(from_str)


def validate_searches(requests: DataFrame) -> DataFrame:
    """Normalise and check flight, airport and offer searches.

    Input: distinct requests with kind and the parsed body `v`. Output: one row
    per request with valid, the normalised fields (filled on valid rows only)
    and the names of failed rules.
    """
    v = F.col("v")
    typed = evaluate_once(requests.select("request_id", "kind", "client_ip", "requested_at",
                                          "body", "v"), {
        "_parsed": v.isNotNull() & J.is_object("body"),
        "_origin": _code(v, "$.origin"), "_dest": _code(v, "$.dest"),
        "_dep": _date(v, "$.departure_date"), "_ret_present": J.present(v, "$.return_date"),
        "_ret": _date(v, "$.return_date"), "_pax_present": J.present(v, "$.passengers"),
        "_pax": _whole_or_digits(v, "$.passengers"), "_cls_present": J.present(v, "$.class"),
        "_cls": trim_all(J.string(v, "$.class")), "_q": trim_all(J.string(v, "$.q")),
        "_lim_present": J.present(v, "$.limit"), "_lim": _whole_or_digits(v, "$.limit"),
        "_off_date": _date(v, "$.date")})
    c = F.col
    parsed, origin, dest, dep, ret = c("_parsed"), c("_origin"), c("_dest"), c("_dep"), c("_ret")
    ret_present, cls_present, cls, q = c("_ret_present"), c("_cls_present"), c("_cls"), c("_q")
    pax = F.when(c("_pax_present"), c("_pax")).otherwise(F.lit(1))
    lim = F.when(c("_lim_present"), c("_lim")).otherwise(F.lit(10))
    off_date = c("_off_date")
    kind = F.col("kind")
    flight_errors = _errors(
        (parsed, "body_unparseable"),
        (F.length(origin) == 3, "origin_length"), (F.length(dest) == 3, "dest_length"),
        (origin != dest, "same_airports"), (dep.isNotNull(), "departure_date"),
        (~ret_present | ret.isNotNull(), "return_date"),
        (~ret_present | ret.isNull() | dep.isNull() | (ret >= dep), "return_before_departure"),
        (pax.between(1, 9), "passengers"),
        (~cls_present | cls.isin(*ENUMS["class_type"]), "class"))
    airport_errors = _errors(
        (parsed, "body_unparseable"), (F.length(q).between(1, 50), "q_length"),
        (lim.between(1, 50), "limit"))
    offer_errors = _errors(
        (parsed, "body_unparseable"),
        (F.length(origin) == 3, "origin_length"), (F.length(dest) == 3, "dest_length"),
        (off_date.isNotNull(), "date"))
    errors = (F.when(kind == "flight_search", flight_errors)
              .when(kind == "airport_search", airport_errors)
              .when(kind == "offer_search", offer_errors)
              .otherwise(F.array(F.lit("unknown_kind"))))
    out = typed.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)
    ok = F.col("valid")
    is_f, is_a, is_o = (kind == "flight_search"), (kind == "airport_search"), (kind == "offer_search")
    return out.select(
        "request_id", "kind", "valid",
        F.when(ok & (is_f | is_o), origin).alias("origin"),
        F.when(ok & (is_f | is_o), dest).alias("dest"),
        F.when(ok & is_f, dep).when(ok & is_o, off_date).alias("departure_date"),
        F.when(ok & is_f, ret).alias("return_date"),
        F.when(ok & is_f, pax.cast("int")).alias("passengers"),
        F.when(ok & is_f, cls).alias("cabin_class"),
        F.when(ok & is_a, q).alias("q"),
        F.when(ok & is_a, lim.cast("int")).alias("result_limit"),
        "errors", "client_ip", "requested_at")


def valid_flight_searches(checked: DataFrame) -> DataFrame:
    return checked.where((F.col("kind") == "flight_search") & F.col("valid"))


def flight_legs(flights: DataFrame, airlines: DataFrame, airports: DataFrame) -> DataFrame:
    """Flights of the flight view keyed by origin code, destination code and UTC day."""
    f = valid_flights(flights, airlines, airports)
    o = small(airports.select(F.col("airport_id").alias("origin_airport_id"),
                              F.col("iata_code").alias("origin_code"),
                              F.col("city").alias("origin_city")))
    d = small(airports.select(F.col("airport_id").alias("destination_airport_id"),
                              F.col("iata_code").alias("dest_code"),
                              F.col("city").alias("dest_city")))
    a = small(airlines.select("airline_id", F.col("iata_code").alias("airline_code"),
                              F.col("name").alias("airline_name")))
    return (f.join(o, "origin_airport_id").join(d, "destination_airport_id").join(a, "airline_id")
            .withColumn("day", F.to_date("departure_time")))


def search_keys(searches: DataFrame, round_trip_only: bool = False) -> DataFrame:
    """One row per search and leg: OUT on the departure day, RET reversed on the return day."""
    s = searches.where(F.col("return_date").isNotNull()) if round_trip_only else searches
    legs = F.array(
        F.struct(F.lit("OUT").alias("leg"), F.col("origin").alias("o"), F.col("dest").alias("d"),
                 F.col("departure_date").alias("day")),
        F.struct(F.lit("RET").alias("leg"), F.col("dest").alias("o"), F.col("origin").alias("d"),
                 F.col("return_date").alias("day")))
    x = s.select("request_id", "passengers", "client_ip", F.explode(legs).alias("k"))
    return x.where(F.col("k.day").isNotNull()).select(
        "request_id", "passengers", "client_ip", "k.leg",
        F.col("k.o").alias("origin_code"), F.col("k.d").alias("dest_code"), "k.day")


def match_legs(keys: DataFrame, legs: DataFrame, check_seats: bool = True) -> DataFrame:
    """Scheduled flights on each search leg's route and day, with enough seats."""
    f = legs.where(F.col("status") == "scheduled")
    j = keys.join(f, ["origin_code", "dest_code", "day"])
    if check_seats:
        j = j.where(F.col("available_seats") >= F.col("passengers"))
    return j


def rank_within(df: DataFrame, by: list[str], order: list[Column | str],
                name: str = "rank") -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def search_flights(checked: DataFrame, legs: DataFrame) -> DataFrame:
    """One-way answers: request, rank, flight, departure."""
    keys = search_keys(valid_flight_searches(checked)).where(F.col("leg") == "OUT")
    m = rank_within(match_legs(keys, legs), ["request_id"], ["departure_time", "flight_id"])
    return m.select("request_id", "rank", "flight_id", "departure_time")


def round_trip_results(checked: DataFrame, legs: DataFrame, round_trip_only: bool = True) -> DataFrame:
    """Both legs of every search as two independent ranked lists."""
    keys = search_keys(valid_flight_searches(checked), round_trip_only)
    return rank_within(match_legs(keys, legs), ["request_id", "leg"],
                       ["departure_time", "flight_id"])


def search_round_trips(checked: DataFrame, legs: DataFrame) -> DataFrame:
    r = round_trip_results(checked, legs)
    return r.select("request_id", "leg", "rank", "flight_id")


def answer_flight_searches(checked: DataFrame, legs: DataFrame) -> DataFrame:
    """Every flight search: its ranked flights per leg, one empty row, or INVALID_REQUEST.

    One left join of every search to its ranked matches gives all three cases:
    an invalid search has no matches and gets the error code; a valid search
    without matches keeps one row of nulls.
    """
    fs = checked.where(F.col("kind") == "flight_search")
    hits = round_trip_results(fs, legs, round_trip_only=False).select(
        "request_id", "leg", "rank", "flight_id")
    j = fs.select("request_id", "valid").join(hits, "request_id", "left")
    return j.select("request_id", "leg", "rank", "flight_id",
                    F.when(~F.col("valid"), F.lit("INVALID_REQUEST")).alias("error_code"))


def search_facets(checked: DataFrame, legs: DataFrame) -> DataFrame:
    """Per valid search: outbound and return counts and the distinct carriers found."""
    s = valid_flight_searches(checked)
    r = round_trip_results(s, legs, round_trip_only=False)
    agg = r.groupBy("request_id").agg(
        F.count_if(F.col("leg") == "OUT").alias("out_count"),
        F.count_if(F.col("leg") == "RET").alias("in_count"),
        F.array_sort(F.collect_set("airline_code")).alias("carriers"))
    out = s.select("request_id").join(agg, "request_id", "left")
    return out.select(
        "request_id", F.coalesce("out_count", F.lit(0)).cast("long").alias("out_count"),
        F.coalesce("in_count", F.lit(0)).cast("long").alias("in_count"),
        F.coalesce("carriers", F.array().cast("array<string>")).alias("carriers"))


def time_bucket(ts: Column, zone: str) -> Column:
    """morning before 12, afternoon before 18, else evening, in local time."""
    h = F.hour(F.from_utc_timestamp(ts, zone))
    return F.when(h < 12, "morning").when(h < 18, "afternoon").otherwise("evening")


def filter_results(results: DataFrame, carriers: Iterable[str] = (), buckets: Iterable[str] = (),
                   zone: str = "Asia/Ulaanbaatar") -> DataFrame:
    """Keep results of the chosen carriers and local time buckets; an empty choice keeps all."""
    carriers, buckets = list(carriers), list(buckets)
    r = results.withColumn("bucket", time_bucket(F.col("departure_time"), zone))
    if carriers:
        r = r.where(F.col("airline_code").isin(carriers))
    if buckets:
        r = r.where(F.col("bucket").isin(buckets))
    return r.select("request_id", "leg", "flight_id", "airline_code", "bucket")


def sort_results(results: DataFrame, mode: str = "price_asc") -> DataFrame:
    """Rank each (request, leg) list by the page's sort mode; ties keep departure order."""
    if mode == "price_desc":
        key = [F.coalesce(F.col("economy_price"), F.lit(0)).desc()]
    elif mode == "dep_early":
        key = [F.col("departure_time").asc()]
    elif mode == "duration":
        key = [F.col("duration_minutes").asc()]
    else:
        key = [F.coalesce(F.col("economy_price").cast("double"), F.lit(1e15)).asc()]
    r = rank_within(results, ["request_id", "leg"], key + ["departure_time", "flight_id"],
                    "sort_rank")
    return r.select("request_id", "leg", "flight_id", "sort_rank")


def cheapest_flights(checked: DataFrame, legs: DataFrame, k: int = 8) -> DataFrame:
    """The k cheapest scheduled flights per search on its route and day; seats not checked."""
    keys = search_keys(valid_flight_searches(checked)).where(F.col("leg") == "OUT")
    m = match_legs(keys, legs, check_seats=False)
    m = rank_within(m, ["request_id"], ["economy_price", "departure_time", "flight_id"])
    m = m.where(F.col("rank") <= k)
    return m.select(
        "request_id", "rank", "flight_id", "flight_number",
        F.concat(F.col("airline_code"), F.lit(" "), F.col("airline_name")).alias("airline"),
        F.concat(F.col("origin_code"), F.lit(" "), F.col("origin_city"), F.lit(" → "),
                 F.col("dest_code"), F.lit(" "), F.col("dest_city")).alias("route"),
        "economy_price", F.col("available_seats").alias("seats_left"))


def unmet_search_demand(checked: DataFrame, legs: DataFrame) -> DataFrame:
    """Route-days whose searches found no bookable outbound flight."""
    keys = search_keys(valid_flight_searches(checked)).where(F.col("leg") == "OUT")
    met = match_legs(keys, legs).select("request_id").distinct()
    unmet = keys.join(met, "request_id", "left_anti")
    agg = unmet.groupBy("origin_code", "dest_code", "day").agg(
        F.count(F.lit(1)).alias("unmet"), F.count_distinct("client_ip").alias("clients"))
    sched = (legs.where(F.col("status") == "scheduled")
             .groupBy("origin_code", "dest_code", "day").agg(F.count(F.lit(1)).alias("scheduled")))
    out = agg.join(sched, ["origin_code", "dest_code", "day"], "left")
    return out.select(F.col("origin_code").alias("origin"), F.col("dest_code").alias("dest"),
                      F.col("day").alias("departure_date"), "unmet", "clients",
                      F.coalesce("scheduled", F.lit(0)).cast("long").alias("scheduled"))


def resolve_search_airport_ids(requests: DataFrame, airports: DataFrame) -> DataFrame:
    """Swap the searched airport codes for airport ids; unknown codes give null."""
    from tarmac.operators.merge import resolve_keys

    v = F.col("v")
    s = requests.where(J.is_string(v, "$.origin") & J.is_string(v, "$.dest")).select(
        "request_id", _code(v, "$.origin").alias("origin_code"),
        _code(v, "$.dest").alias("dest_code"))
    s = resolve_keys(s, airports, "origin_code", "origin_airport_id", "iata_code", "airport_id")
    s = resolve_keys(s, airports, "dest_code", "dest_airport_id", "iata_code", "airport_id")
    return s.select("request_id", "origin_code", "dest_code", "origin_airport_id",
                    "dest_airport_id")
