"""Find and remove personal data, and the words that give it away.

Addresses and numbers are found by their format. The words of documents that
share one are then weighed by what they disclose: if most documents that hold a
word also hold one certain address or number, reading the word is nearly as
good as reading the address itself. Such words, often names,
are removed too; words that only narrow it down are generalised.

Everything is a DataFrame expression, so it runs inside Spark's own engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared import broadcast_if, settled
from tarmac.operators.common import evaluate_once

# A match starts where no earlier one could have started, so runs of any
# length are read once; possessive repeats keep the matcher's stack flat.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
HINTS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){12}", "phone": r"\+[0-9]"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
MARK = "\x01"
CHUNK = 256
SHINGLE = 5

SPAN = "struct<kind:string,start:bigint,end:bigint,value:string>"


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _running(numbers: Column) -> Column:
    """Sum of all numbers before each one, in chunks so that long arrays stay cheap."""
    def sums(block: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("total"), F.array().cast("array<bigint>").alias("before"))
        return F.aggregate(block, start, lambda a, x: F.struct(
            (a["total"] + x).alias("total"), F.concat(a["before"], F.array(a["total"])).alias("before")))

    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / CHUNK).cast("int")),
                         lambda i: sums(F.slice(numbers, i * CHUNK + 1, CHUNK)))
    offsets = sums(F.transform(chunks, lambda c: c["total"]))["before"]
    return F.flatten(F.zip_with(chunks, offsets, lambda c, o: F.transform(c["before"], lambda x: x + o)))


def _spans(kind: str, text: Column) -> Column:
    """Spans of one format. Matches are set between marks, so every second piece is one."""
    pieces = F.split(F.regexp_replace(F.translate(text, MARK, "\x02"), FORMATS[kind], f"{MARK}$0{MARK}"), MARK)
    starts = _running(F.transform(pieces, lambda p: F.length(p).cast("long")))
    pairs = F.filter(F.zip_with(pieces, starts, lambda p, s: F.struct(p.alias("p"), s.alias("s"))), lambda x, i: i % 2 == 1)
    found = F.transform(F.filter(pairs, lambda x: _valid(kind, x["p"])), lambda x: F.struct(
        F.lit(kind).alias("kind"), x["s"].alias("start"), (x["s"] + F.length(x["p"])).alias("end"), x["p"].alias("value")))
    return F.when(text.rlike(HINTS[kind]), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """`docs` with `personal`, an array of (kind, start, end, value) by kind, then start.

    Offsets are code points, end exclusive. A null or empty text has none. A
    column called personal is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = evaluate_once(docs.drop("personal"), {f"_{k}": _spans(k, text) for k in FORMATS}, per_step=1)
    return found.withColumn("personal", F.concat(*(f"_{k}" for k in FORMATS))).drop(*(f"_{k}" for k in FORMATS))


def _words(text: Column) -> Column:
    return F.array_distinct(_all_words(text))


def _all_words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")


def _sketch(words: Column) -> Column:
    """The smallest hash of a run of words, which two texts share as often as they share such runs."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1)))
    return F.array_min(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE))))


def disclosing_words(found: DataFrame, text_col: str = "text", places: int = 3,
                     least_share: float = 0.5, least_bits: float = 3.0) -> DataFrame:
    """(word, share, bits) for words that disclose a protected value, wherever in the text they stand.

    `share` is the part of the documents holding the word that also hold the
    value; `bits` is how much likelier the word makes it, against all
    documents. The documents that hold both must amount to `places` different
    texts: copies and near copies count about as one, so they prove nothing.

    Values that the same documents hold are weighed as one, and only words
    that mostly stand beside repeated values meet them, so neither a list of
    addresses nor a common word multiplies rows.
    """
    docs = found.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"), "personal")
    holdings = settled(docs.where(F.size("personal") > 0)
                       .select("key", F.explode(F.array_distinct(F.transform("personal", lambda p: F.lower(p["value"])))).alias("value"))
                       .groupBy("key", "value").agg(F.count("*").alias("n")), "personal-values")
    total = docs.count()
    repeated = (holdings.groupBy("value").agg(F.count("*").alias("texts"), F.sum("n").alias("holders"),
                                              F.sum(F.col("key").cast("decimal(20,0)")).alias("keys"))
                .where((F.col("texts") >= places) & (F.col("holders") * 2 ** least_bits <= total))
                .select("value", "holders", F.xxhash64(F.col("keys").cast("string"), "holders").alias("held_by")))
    carriers = settled(holdings.join(repeated, "value").groupBy("key")
                       .agg(F.collect_set(F.struct("held_by", "holders")).alias("values")), "holders-of-repeated-values")
    n = carriers.count()
    if not n:
        return found.sparkSession.createDataFrame([], "word string, share double, bits double")
    bare = F.regexp_replace("text", FORMATS["email"], " ")  # an address does not disclose itself
    bodies = evaluate_once(docs.select("text", "key").join(broadcast_if(carriers, n, 256), "key"), {"words": _all_words(bare)})
    bodies = settled(bodies.select("values", _sketch(F.col("words")).alias("sketch"), F.array_distinct("words").alias("words")),
                     "texts-with-repeated-values")
    beside = bodies.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("beside")).where(F.col("beside") >= places)
    everywhere = docs.select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("all"))
    telling = settled(beside.join(everywhere, "word").where(F.col("beside") >= least_share * F.col("all")).select("word", "all"), "telling-words")
    pairs = (bodies.select("values", "sketch", F.explode("words").alias("word")).join(broadcast_if(telling, telling.count()), "word")
             .select("word", "all", "sketch", F.inline("values")).where(F.col("holders") >= least_share * F.col("all"))
             .groupBy("word", "all", "held_by", "holders", "sketch").agg(F.count("*").alias("n"))
             .groupBy("word", "all", "held_by", "holders")
             .agg(F.sum("n").alias("both"), F.sum(F.col("n").cast("double") * F.col("n")).alias("alike")))
    share = F.col("both") / F.col("all")
    return (pairs.where(F.col("both").cast("double") * F.col("both") >= places * F.col("alike"))
            .withColumn("share", share).withColumn("bits", F.log2(share * total / F.col("holders")))
            .where((F.col("share") >= least_share) & (F.col("bits") >= least_bits))
            .groupBy("word").agg(F.max("share").alias("share"), F.max("bits").alias("bits")))


def _cut(text: Column, spans: Column) -> Column:
    """`text` with each span replaced by its label; a span inside an earlier one is covered by it."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    cut = F.aggregate(F.array_sort(spans, lambda a, b: (a["start"] - b["start"]).cast("int")), start, lambda a, s: F.when(
        s["start"] < a["at"], F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out"))).otherwise(F.struct(
            s["end"].alias("at"), F.concat(a["out"], F.substring(text, a["at"].cast("int") + 1, (s["start"] - a["at"]).cast("int")),
                                           F.when(s["kind"] == "name", "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))).alias("out"))))
    return F.concat(cut["out"], F.substring(text, cut["at"].cast("int") + 1, F.length(text)))


def sanitise(docs: DataFrame, text_col: str = "text", removed_share: float = 0.9) -> DataFrame:
    """`docs` with `personal`, disclosing words included, and `sanitised`, the text without them.

    Words that disclose a value in `removed_share` of their documents have the
    kind `name` and are removed; weaker ones have the kind `term` and become
    `[TERM]`, as addresses become `[EMAIL]` and so on. A null text stays null.
    Columns of these names are replaced.
    """
    docs = docs.drop("personal", "sanitised")
    found = find_personal_data(docs.select(F.struct("*").alias("document"), F.col(text_col).alias("text")))
    words = settled(disclosing_words(found), "disclosing-words")
    text, n = F.col("text"), words.count()
    if n:
        held = settled(found.select(F.xxhash64("text").alias("key"), F.explode(_words(text)).alias("word")).join(broadcast_if(words, n), "word")
                       .groupBy("key").agg(F.collect_set(F.when(F.col("share") >= removed_share, F.col("word"))).alias("names"),
                                           F.collect_set("word").alias("words")), "texts-with-disclosing-words")
        size = held.agg(F.count("*") + F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
        marked = F.split(F.regexp_replace(F.translate(text, MARK, "\x02"), F.concat(
            F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("words", "|"), F.lit(r")(?!\p{L})")), F.lit(f"{MARK}$0{MARK}")), MARK)
        starts = _running(F.transform(marked, lambda p: F.length(p).cast("long")))
        pairs = F.filter(F.zip_with(marked, starts, lambda p, s: F.struct(p.alias("p"), s.alias("s"))), lambda x, i: i % 2 == 1)
        terms = F.transform(pairs, lambda x: F.struct(
            F.when(F.array_contains("names", F.lower(x["p"])), "name").otherwise("term").alias("kind"), x["s"].alias("start"),
            (x["s"] + F.length(x["p"])).alias("end"), x["p"].alias("value")))
        found = evaluate_once(found.withColumn("key", F.xxhash64("text")).join(broadcast_if(held, size), "key", "left"),
                              {"terms": F.when(F.col("words").isNotNull(), terms)})
        found = found.withColumn("personal", F.concat("personal", F.coalesce("terms", F.array().cast(f"array<{SPAN}>"))))
    return found.select("document.*", "personal", _cut(text, F.col("personal")).alias("sanitised"))
