"""Airport lookup jobs over the logged airport searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import airports as A
from tarmac.operators.search import validate_searches
from tarmac.sources.requests import request_log
from tarmac.sources.tables import read_table


def _valid_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = validate_searches(request_log(spark, data_dir, ["airport_search"]))
    return checked.where("valid").select("request_id", F.col("q").alias("term"), "result_limit")


def resolve_city_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    airports = read_table(spark, data_dir, "airports")
    terms = A.search_terms(request_log(spark, data_dir, ["airport_search"]))
    return A.resolve_city_alias(terms, A.aliases(airports))


def autocomplete_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.autocomplete(_valid_terms(spark, data_dir), read_table(spark, data_dir, "airports"))


def resolve_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    airports = read_table(spark, data_dir, "airports")
    return A.resolve_airports(_valid_terms(spark, data_dir), airports, A.aliases(airports))


def answer_airport_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each airport search, resolve a city alias to its code, then rank airports.

    Every search keeps at least one row: an invalid one carries INVALID_REQUEST,
    a valid one without matches has null rank. Both come from left joins of
    the searches to their resolved terms and ranked airports.
    """
    airports = read_table(spark, data_dir, "airports")
    checked = validate_searches(request_log(spark, data_dir, ["airport_search"]))
    valid = checked.where("valid").select("request_id", "q", "result_limit")
    resolved = A.resolve_city_alias(valid, A.aliases(airports)).join(
        valid.select("request_id", "result_limit"), "request_id")
    terms = resolved.select("request_id", F.col("resolved").alias("term"), "result_limit", "hit")
    ranked = A.autocomplete(terms, airports)
    j = (checked.select("request_id", "valid")
         .join(terms.select("request_id", "term", "hit"), "request_id", "left")
         .join(ranked, "request_id", "left"))
    return j.select("request_id", "term", "hit", "rank", "airport_id", "iata_code", "score",
                    F.when(~F.col("valid"), F.lit("INVALID_REQUEST")).alias("error_code"))
