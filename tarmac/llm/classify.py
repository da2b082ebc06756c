"""A naive Bayes text classifier made of DataFrame operations only.

Features of a text are its distinct words and a few measures of its form, in
steps: share of symbols, of capitals, of repeated words. The model is a small
table of feature weights, so scoring is one join and one sum.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared import broadcast_if, settled

EVERY = "#every"  # a feature of every text; carries the share of each class


def _step(name: str, share: Column) -> Column:
    return F.concat(F.lit(f"#{name}"), F.least(F.floor(share * 20), F.lit(19)).cast("string"))


def features(text: Column) -> Column:
    """Distinct features of a text; a null text has those of an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")
    size, length = F.greatest(F.size(words), F.lit(1)), F.greatest(F.length(text), F.lit(1))

    def held(chars: str) -> Column:
        return (F.length(text) - F.length(F.translate(text, chars, ""))) / length

    return F.array_union(F.array_distinct(words), F.array(
        F.lit(EVERY), _step("symbols", held("!#$%&*+/<=>@^_`{|}~")), _step("capitals", held("ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        _step("repeated", 1 - F.size(F.array_distinct(words)) / size)))


def learn_classes(docs: DataFrame, labels: DataFrame, classes: list[str], text_col: str = "text", class_col: str = "class",
                  id_col: str = "doc_id", max_documents: int = 20_000, max_features: int = 500,
                  least_telling: float = 20.0, least_lift: float = 2.0) -> DataFrame:
    """(feature, weights): log odds of the most telling features in each class.

    A feature is telling if its counts depart from the class sizes, by the log
    likelihood ratio, and if some class has it `least_lift` times as often as
    usual; common words of one language are neither class's mark. Texts without it count against the classes that have it:
    the sum of that for all features lies in the weight of EVERY.

    `labels` holds the class of each `id_col`. Fitted on about `max_documents`
    rows, chosen by a hash of `id_col`; rows of other classes, or of none, are
    not used. Their few labels go to the texts, so no text is shuffled.
    `max_features` bounds the model, whatever the size of the table.
    """
    labels = labels.select(id_col, class_col).where(F.col(class_col).isin(classes))
    known = docs.select(id_col).join(labels, id_col).count()
    if known > max_documents:
        labels = labels.where(F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1_000_000)) < int(1e6 * max_documents / known))
    rows = docs.select(id_col, text_col).join(broadcast_if(labels, labels.count()), id_col)
    counts = (rows.select(F.explode(features(F.col(text_col))).alias("feature"), F.col(class_col).alias("class"))
              .groupBy("feature").agg(*(F.sum((F.col("class") == c).cast("double")).alias(f"n{k}") for k, c in enumerate(classes))))
    sizes = [n or 0.0 for n in rows.agg(*(F.sum((F.col(class_col) == c).cast("double")) for c in classes)).first()]
    seen = sum(F.col(f"n{k}") for k in range(len(classes)))
    telling, lift, present, absent = F.lit(0.0), F.lit(0.0), [], []
    for k, size in enumerate(sizes):
        n = F.col(f"n{k}")
        usual = seen * max(size, 1.0) / max(sum(sizes), 1.0)
        telling += F.when(n > 0, n * F.log(n / usual)).otherwise(0.0)
        lift = F.greatest(lift, n / usual)
        share = (n + 0.5) / (size + 1)
        present.append(F.log(share / (1 - share)))
        absent.append(F.sum(F.log(1 - share)))
    chosen = settled(counts.where(F.col("feature") != EVERY).withColumn("telling", telling)
                     .where((F.col("telling") >= least_telling) & (lift >= least_lift))
                     .orderBy(F.desc("telling"), "feature").limit(max_features), "telling-features")
    bases = [log((size + 1) / (sum(sizes) + len(classes))) + (off or 0.0) for size, off in zip(sizes, chosen.agg(*absent).first(), strict=True)]
    every = counts.sparkSession.range(1).select(F.lit(EVERY), F.array(*map(F.lit, bases)))
    return chosen.select("feature", F.array(*present).alias("weights")).union(every)


def class_shares(docs: DataFrame, model: DataFrame, classes: list[str], keep: list[str], text_col: str = "text") -> DataFrame:
    """The `keep` columns of each row, its number of words, and `shares`, the posterior of each class.

    Without a labelled row every class has the same share.
    """
    text = F.col(text_col)
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: w != "")
    # measured before the features are spread over rows, so once for each text
    rows = (docs.select(F.monotonically_increasing_id().alias("_row"), *keep, F.size(words).cast("long").alias("words"),
                        features(text).alias("_features"))
            .select("_row", *keep, "words", F.explode("_features").alias("feature")))
    best = [F.sum(F.coalesce(F.col("weights")[k], F.lit(0.0))) for k in range(len(classes))]
    sums = (rows.join(F.broadcast(model), "feature", "left").groupBy("_row", *keep, "words")
            .agg(F.array(*best).alias("logs")))
    odds = F.transform("logs", lambda x: F.exp(x - F.array_max("logs")))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    return sums.withColumn("odds", odds).select(*keep, "words", F.transform("odds", lambda x: x / total).alias("shares"))
