import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tarmac.functions import text as X
from tarmac.operators import airports as A
from tarmac.operators import search as S
from tarmac.sources.requests import distinct_requests
from tests.helpers import table


def test_trigram_similarity_values(spark):
    pairs = [("ulan", "Ulaanbaatar", 3 / 14), ("seol", "Seoul", 3 / 8), ("tokio", "Tokyo", 3 / 9),
             ("bejing", "Beijing", 5 / 10), ("hong", "Hong Kong", 5 / 8), ("", "x", 0.0)]
    df = spark.createDataFrame(pairs, "a string, b string, s double")
    got = df.select("s", X.similarity(X.trigrams("a"), X.trigrams("b")).alias("g")).collect()
    for r in got:
        assert abs(r.s - r.g) < 1e-12


def _airports(spark):
    return table(spark, "airports", [
        {"airport_id": 1, "iata_code": "ULN", "name": "Chinggis Khaan International", "city": "Ulaanbaatar"},
        {"airport_id": 2, "iata_code": "UGA", "name": "Bulgan Airport", "city": "Ulaangom"},
        {"airport_id": 3, "iata_code": "ICN", "name": "Incheon International", "city": "Seoul"},
        {"airport_id": 4, "iata_code": "GMP", "name": "Gimpo International", "city": "Seoul"},
        {"airport_id": 5, "iata_code": "NRT", "name": "Narita", "city": "Tokyo "}])


def _brute(terms, airports):
    """Plain Python scoring of every term against every airport."""
    import re

    def grams(s):
        out = set()
        for w in re.findall(r"[^\W_]+", s.lower()):
            p = "  " + w + " "
            out |= {p[i:i + 3] for i in range(len(p) - 2)}
        return out

    def sim(a, b):
        ga, gb = grams(a), grams(b)
        return len(ga & gb) / len(ga | gb) if ga and gb else 0.0

    res = {}
    for rid, t, lim in terms:
        scored = []
        for a in airports:
            tl, code, city, name = t.lower(), a["iata_code"].lower(), a["city"].lower(), a["name"].lower()
            cs, ns = sim(t, a["city"]), sim(t, a["name"])
            vals = [v for ok, v in [(code == tl, 1.0), (code.startswith(tl), 0.9),
                                    (city.startswith(tl), 0.85), (tl in city, 0.7),
                                    (tl in name, 0.65), (cs >= 0.15, cs), (ns >= 0.2, ns * 0.8)] if ok]
            if vals:
                scored.append((-max(vals), a["city"], a["airport_id"]))
        res[rid] = [x[2] for x in sorted(scored)[:lim]]
    return res


def test_autocomplete_matches_brute_force(spark):
    ap = _airports(spark)
    raw = [r.asDict() for r in ap.collect()]
    terms = [(1, "ulan", 10), (2, "seoul", 10), (3, "u", 2), (4, "tokio", 10), (5, "zzz", 10),
             (6, "ICN", 10), (7, "inter", 10)]
    t = spark.createDataFrame(terms, "request_id long, term string, result_limit int")
    got = {}
    for r in A.autocomplete(t, ap).orderBy("request_id", "rank").collect():
        got.setdefault(r.request_id, []).append(r.airport_id)
    exp = {k: v for k, v in _brute(terms, raw).items() if v}
    assert got == exp


def test_alias_hit_returns_one_airport(spark):
    ap = _airports(spark)
    t = spark.createDataFrame([(1, " ULAANBAATAR "), (2, "tokyo"), (3, "seoul")], "request_id long, term string")
    got = {}
    for r in A.resolve_airports(t, ap, A.aliases(ap)).collect():
        got.setdefault(r.request_id, []).append(r.iata_code)
    assert got[1] == ["ULN"] and got[2] == ["NRT"]
    assert sorted(got[3]) == ["GMP", "ICN"]  # Seoul is held by two airports: no alias


def test_search_validation_and_matching(spark):
    d = dt.datetime(2026, 6, 15)
    reqs = table(spark, "api_requests", [
        {"request_id": i, "kind": "flight_search", "client_ip": "1.1.1.1", "body": json.dumps(b)}
        for i, b in enumerate([
            {"origin": "uln", "dest": "icn", "departure_date": "2026-06-15"},
            {"origin": "ULN", "dest": "ULN", "departure_date": "2026-06-15"},
            {"origin": "ULN", "dest": "ICN", "departure_date": "15-06-2026"},
            {"origin": "ULN", "dest": "ICN", "departure_date": "2026-06-15", "return_date": "2026-06-14"},
            {"origin": "ULN", "dest": "ICN", "departure_date": "2026-06-15", "passengers": "3"},
            {"origin": "ULN", "dest": "ICN", "departure_date": "2026-02-30"}])])
    ap = _airports(spark)
    al = table(spark, "airlines", [{"airline_id": 1, "iata_code": "OM", "name": "M"}])
    fl = table(spark, "flights", [
        {"flight_id": 10, "airline_id": 1, "origin_airport_id": 1, "destination_airport_id": 3,
         "departure_time": d + dt.timedelta(hours=3), "available_seats": 5, "status": "scheduled",
         "economy_price": Decimal("5")},
        {"flight_id": 11, "airline_id": 1, "origin_airport_id": 1, "destination_airport_id": 3,
         "departure_time": d + dt.timedelta(hours=1), "available_seats": 2, "status": "scheduled",
         "economy_price": Decimal("9")},
        {"flight_id": 12, "airline_id": 1, "origin_airport_id": 1, "destination_airport_id": 3,
         "departure_time": d + dt.timedelta(hours=2), "available_seats": 9, "status": "delayed"}])
    checked = S.validate_searches(distinct_requests(reqs))
    valid = {r.request_id: r.valid for r in checked.collect()}
    assert valid == {0: True, 1: False, 2: False, 3: False, 4: True, 5: False}
    legs = S.flight_legs(fl, al, ap)
    got = [(r.request_id, r.rank, r.flight_id) for r in
           S.search_flights(checked, legs).orderBy("request_id", "rank").collect()]
    assert got == [(0, 1, 11), (0, 2, 10), (4, 1, 10)]
    cheap = [r.flight_id for r in S.cheapest_flights(checked, legs, 3).where("request_id = 4")
             .orderBy("rank").collect()]
    assert cheap == [10, 11]
