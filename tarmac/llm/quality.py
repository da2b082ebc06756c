"""Document quality from the text and from the site that it comes from.

A classifier rates each text. Sites and their sections are rated by the mean of
their documents, shrunk toward the level above: a section toward its site, a
site toward the corpus, the more so the fewer documents it has. How much is
estimated from the data, by how far sites differ beyond chance. The document's
odds are then moved by its section's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared import settled


def _odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, mean: str) -> DataFrame:
    """Posterior mean of each group: its own mean and `mean`, weighed by a beta prior's strength.

    The strength solves the moments of the group means: variance between
    groups = spread / (strength + 1), once the variance due to group size is
    taken off.
    """
    off = (F.col("total") / F.col("n") - F.col(mean)) ** 2
    row = groups.agg(F.sum(F.col("n") * off), F.sum(F.col(mean) * (1 - F.col(mean)) * F.col("n")), F.sum("n"), F.count("*")).first()
    strength = 1.0
    if row[2]:
        chance = row[1] / row[2]
        between = max((row[0] - row[3] * chance) / row[2], 1e-6)
        strength = max(chance / between - 1, 1.0)
    return groups.withColumn("posterior", (F.col("total") + strength * F.col(mean)) / (F.col("n") + strength))


def site_adjusted_quality(docs: DataFrame, evidence: str, site: str, section: str) -> DataFrame:
    """`docs` with `quality`, the posterior (0 to 1) given the text's `evidence` and its site.

    A null site or section is one of its own. Groups are summed before the
    shuffle, so a site with much of the corpus is no single task's work. A
    column called quality is replaced.
    """
    docs = docs.drop("quality").withColumns({"_site": F.coalesce(F.col(site).cast("string"), F.lit("")),
                                             "_section": F.coalesce(F.col(section).cast("string"), F.lit(""))})
    sections = settled(docs.groupBy("_site", "_section").agg(F.sum(evidence).alias("total"), F.count(evidence).alias("n"))
                       .where("n > 0"), "sections")
    overall = sections.agg(F.sum("total") / F.sum("n")).first()[0]
    overall = 0.5 if overall is None else float(overall)
    sites = _shrunk(sections.groupBy("_site").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
                    .withColumn("overall", F.lit(overall)), "overall").select("_site", F.col("posterior").alias("above"))
    rated = settled(_shrunk(sections.join(sites, "_site"), "above").select("_site", "_section", "posterior"), "rated-sections")
    moved = _odds(F.col(evidence)) + _odds(F.coalesce("posterior", F.lit(overall))) - _odds(F.lit(overall))
    return (docs.join(rated, ["_site", "_section"], "left").withColumn("quality", 1 / (1 + F.exp(-moved)))
            .drop("_site", "_section", "posterior"))
