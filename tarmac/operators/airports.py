"""Airport lookup in bulk: city aliases, ranked autocomplete and the assistant's matcher.

Matching never compares every term with every airport. Candidates come from
one equi-join against an index built once from the airports table, holding
two kinds of keys:

* substrings: every lower-cased substring of up to three characters of each
  airport's code, city and name. A term can only pass a LIKE test (equals,
  starts with, contains) on a field that contains the term's longest literal
  fragment, and so its first three characters; % and _ act as wildcards in
  the exact test applied afterwards.
* trigrams: similarity above zero needs a shared trigram, so joining on the
  trigrams of the term finds every airport that can pass a similarity test.

Terms are de-duplicated before matching, and the exact scores are computed
only on the candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import json as J
from tarmac.functions import text as X
from tarmac.operators.common import small


def aliases(airports: DataFrame) -> DataFrame:
    """alias -> iata_code: cities held by exactly one airport, plus every code itself."""
    city = (airports.groupBy(X.norm_term("city").alias("alias"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("iata_code").alias("iata_code"))
            .where(F.col("n") == 1).select("alias", "iata_code", F.lit(1).alias("pri")))
    code = airports.select(F.lower("iata_code").alias("alias"), "iata_code", F.lit(0).alias("pri"))
    both = code.unionByName(city)
    w = Window.partitionBy("alias").orderBy("pri", "iata_code")
    return both.withColumn("r", F.row_number().over(w)).where("r = 1").select("alias", "iata_code")


def resolve_city_alias(terms: DataFrame, alias_map: DataFrame) -> DataFrame:
    """Replace terms that are known city spellings (any case, trimmed) with the airport code."""
    t = terms.withColumn("norm", X.norm_term("q"))
    j = t.join(small(alias_map), t["norm"] == alias_map["alias"], "left")
    return j.select("request_id", "q", F.coalesce(F.col("iata_code"), F.col("q")).alias("resolved"),
                    F.col("iata_code").isNotNull().alias("hit"))


def substring_index(airports: DataFrame) -> DataFrame:
    """(frag, airport_id): every lower-cased substring of up to 3 characters of code, city
    and name, plus the empty string. A field containing a longer fragment contains its
    first three characters, so the index stays small and still finds every match.
    """
    fields = airports.select("airport_id", F.explode(F.array(
        F.lower("iata_code"), F.lower("city"), F.lower("name"))).alias("s"))
    pos = fields.select("airport_id", "s", F.explode(
        F.sequence(F.lit(1), F.greatest(F.length("s"), F.lit(1)))).alias("i"))
    frags = pos.select("airport_id", F.explode(F.array(
        F.lit(""), F.substring("s", F.col("i"), F.lit(1)), F.substring("s", F.col("i"), F.lit(2)),
        F.substring("s", F.col("i"), F.lit(3)))).alias("frag"))
    return frags.distinct()


def _longest_fragment(t: Column) -> Column:
    """Longest run of the term without % or _ (the empty string when none)."""
    parts = F.split(t, "[%_]")
    return F.coalesce(F.try_element_at(F.array_sort(
        F.transform(parts, lambda p: F.struct((-F.length(p)).alias("k"), p.alias("p")))), F.lit(1))["p"],
        F.lit(""))


def airport_index(airports: DataFrame) -> DataFrame:
    """(key, airport_id): substring keys 's'+fragment, city trigram keys 'c'+gram and
    name trigram keys 'n'+gram.

    Its size is bounded by the airports table, a dimension that does not grow
    with the facts (at most a few thousand keys per airport), so it is
    broadcast to the term side.
    """
    subs = substring_index(airports).select(F.concat(F.lit("s"), "frag").alias("key"), "airport_id")
    city = airports.select("airport_id", F.explode(X.trigrams("city")).alias("g")).select(
        F.concat(F.lit("c"), "g").alias("key"), "airport_id")
    name = airports.select("airport_id", F.explode(X.trigrams("name")).alias("g")).select(
        F.concat(F.lit("n"), "g").alias("key"), "airport_id")
    return subs.unionByName(city).unionByName(name)


def _scored(terms: DataFrame, airports: DataFrame) -> DataFrame:
    """Candidate (term, airport) pairs with every test evaluated exactly.

    A term probes the index with its longest literal fragment (first three
    characters) and with each of its trigrams, once as a city and once as a
    name trigram. Counting the trigram hits of a pair gives the exact number of
    shared trigrams, so similarity needs no array work, and pairs that share
    too few trigrams and no substring are dropped before any string test.
    """
    t = terms.select("term").distinct().select(
        "term", X.trigrams("term").alias("tg"),
        F.lower("term").alias("lt"))
    keys = F.array_union(
        F.array(F.concat(F.lit("s"), F.substring(_longest_fragment(F.col("lt")), 1, 3))),
        F.flatten(F.transform("tg", lambda g: F.array(F.concat(F.lit("c"), g),
                                                      F.concat(F.lit("n"), g)))))
    probes = t.select("term", F.size("tg").alias("nt"), F.explode(keys).alias("key"))
    hits = probes.join(small(airport_index(airports)), "key")
    kind = F.substring("key", 1, 1)
    pairs = hits.groupBy("term", "airport_id").agg(
        F.max("nt").alias("nt"), F.max((kind == "s").cast("int")).alias("sub"),
        F.count_if(kind == "c").alias("sc"), F.count_if(kind == "n").alias("sn"))
    a = small(airports.select(
        "airport_id", "iata_code", "city", F.lower("iata_code").alias("lcode"),
        F.lower("city").alias("lcity"), F.lower("name").alias("lname"),
        F.size(X.trigrams("city")).alias("nc"), F.size(X.trigrams("name")).alias("nn")))
    j = pairs.join(a, "airport_id")
    # Both trigram sets are sets, so |union| = |a| + |b| - |shared|.
    uc = F.col("nc") + F.col("nt") - F.col("sc")
    un = F.col("nn") + F.col("nt") - F.col("sn")
    some_c = (F.col("nc") > 0) & (F.col("nt") > 0)
    some_n = (F.col("nn") > 0) & (F.col("nt") > 0)
    city_15 = some_c & (F.col("sc") * 100 >= uc * 15)
    name_20 = some_n & (F.col("sn") * 100 >= un * 20)
    j = j.where((F.col("sub") == 1) | city_15 | name_20)
    lt = F.lower("term")
    pat = X.like_pattern(lt)
    wild = F.col("term").rlike("[%_]")

    def test(field: str, plain: Column, pattern: Column) -> Column:
        return F.when(wild, F.like(F.col(field), pattern)).otherwise(plain)

    pct = F.lit("%")
    return j.select(
        "term", "airport_id", "iata_code", "city",
        test("lcode", F.col("lcode") == lt, pat).alias("code_eq"),
        test("lcode", F.startswith("lcode", lt), F.concat(pat, pct)).alias("code_prefix"),
        test("lcity", F.startswith("lcity", lt), F.concat(pat, pct)).alias("city_prefix"),
        test("lcity", F.contains("lcity", lt), F.concat(pct, pat, pct)).alias("city_contains"),
        test("lname", F.contains("lname", lt), F.concat(pct, pat, pct)).alias("name_contains"),
        F.when(some_c, F.col("sc") / uc).otherwise(F.lit(0.0)).alias("city_sim"),
        city_15.alias("city_sim_15"),
        (some_c & (F.col("sc") * 100 > uc * 15)).alias("city_sim_over_15"),
        F.when(some_n, F.col("sn") / un).otherwise(F.lit(0.0)).alias("name_sim"),
        name_20.alias("name_sim_20"))


def autocomplete(terms: DataFrame, airports: DataFrame) -> DataFrame:
    """Ranked airports per request: terms has request_id, term and result_limit.

    Airports are ranked once per distinct term, up to the largest limit asked
    for that term, and each request then keeps its own first `limit` rows.
    """
    s = _scored(terms.select("term"), airports)

    def score(ok: Column, value: Column) -> Column:
        return F.when(ok, value)

    best = F.greatest(
        score(F.col("code_eq"), F.lit(1.0)), score(F.col("code_prefix"), F.lit(0.9)),
        score(F.col("city_prefix"), F.lit(0.85)), score(F.col("city_contains"), F.lit(0.7)),
        score(F.col("name_contains"), F.lit(0.65)),
        score(F.col("city_sim_15"), F.col("city_sim")),
        score(F.col("name_sim_20"), F.col("name_sim") * 0.8))
    matches = s.select("term", "airport_id", "iata_code", "city", best.alias("score")).where(
        F.col("score").isNotNull())
    deepest = terms.groupBy("term").agg(F.max("result_limit").alias("_deep"))
    w = Window.partitionBy("term").orderBy(F.col("score").desc(), "city", "airport_id")
    ranked = (matches.join(deepest, "term").withColumn("rank", F.row_number().over(w).cast("int"))
              .where(F.col("rank") <= F.col("_deep")))
    j = terms.join(ranked, "term").where(F.col("rank") <= F.col("result_limit"))
    return j.select("request_id", "rank", "airport_id", "iata_code", "score")


def resolve_airports(terms: DataFrame, airports: DataFrame, alias_map: DataFrame,
                     keep: int = 6) -> DataFrame:
    """Alias hit -> that airport alone; otherwise the best city-weighted matches."""
    t = terms.withColumn("norm", X.norm_term("term"))
    codes = airports.groupBy("iata_code").agg(F.min("airport_id").alias("airport_id"),
                                               F.min("city").alias("city"))
    hits = (t.join(small(alias_map), t["norm"] == alias_map["alias"])
            .join(small(codes), "iata_code")
            .select("request_id", F.lit(1).alias("rank"), "airport_id", "iata_code", "city"))
    rest = t.join(hits.select("request_id"), "request_id", "left_anti")
    s = _scored(rest.select("term"), airports)
    qualifies = (F.col("code_prefix") | F.col("city_prefix") | F.col("city_contains")
                 | F.col("name_contains") | F.col("city_sim_over_15"))
    order = F.greatest(F.when(F.col("code_eq"), F.lit(1.0)).otherwise(F.lit(0.0)),
                       F.when(F.col("city_prefix"), F.lit(0.8)).otherwise(F.lit(0.0)),
                       F.col("city_sim"))
    m = s.where(qualifies).select("term", "airport_id", "iata_code", "city", order.alias("o"))
    j = rest.join(m, "term")
    w = Window.partitionBy("request_id").orderBy(F.col("o").desc(), "city", "airport_id")
    r = j.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= keep)
    return hits.unionByName(r.select("request_id", "rank", "airport_id", "iata_code", "city"))


def search_terms(requests: DataFrame) -> DataFrame:
    """q of airport searches whose body parses and holds a string q (no other checks)."""
    v = F.col("v")
    return requests.where(J.is_string(v, "$.q")).select(
        "request_id", J.string(v, "$.q").alias("q"))
