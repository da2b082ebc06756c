"""Document rates that bring a corpus to target shares of its domains.

A document belongs to each domain by its posterior share. The rates are the
nonnegative least-squares fit of the expected domain totals to the targets, by
projected gradient: each step sums the totals over all documents and moves
every rate along its document's shares, never below zero. Only the few totals
reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.shared import settled


def fit_rates(docs: DataFrame, targets: list[float], shares: str = "shares", tokens: str = "words",
              tolerance: float = 1e-4, steps: int = 100) -> DataFrame:
    """`docs` with `rate`, the number of times to use each document.

    `targets` are the wanted shares of all tokens, in the order of the domains
    in `shares`; they are scaled to a sum of 1, and the total number of tokens
    stays. Residuals are weighed by the inverse spread of the shares, so a rare
    domain counts as much as a common one. The fit ends when the totals are
    within `tolerance`, or stop moving because the targets can't be met. A
    table without tokens keeps rates of 1. A column called rate is replaced.
    """
    wanted, size = np.array(targets, dtype=float) / sum(targets), len(targets)
    share = [F.coalesce(F.col(shares)[k], F.lit(0.0)) for k in range(size)]
    rate: Column = F.lit(1.0)
    spread = docs.agg(F.sum(tokens), *(F.sum(F.col(tokens) * share[i] * share[j]) for i in range(size) for j in range(size))).first()
    total = spread[0]
    if total:
        weights = np.linalg.pinv(np.array(spread[1:], dtype=float).reshape(size, size) / total, rcond=1e-6)
        before = None
        for step in range(1, steps + 1):
            if step % 10 == 0:  # keeps the expression of a rate short
                docs, rate = settled(docs.withColumn("rate", rate), "rates"), F.col("rate")
            sums = docs.agg(*(F.sum(F.col(tokens) * rate * s) for s in share)).first()
            off = np.array(sums, dtype=float) / total - wanted
            if np.abs(off).max() <= tolerance or before is not None and np.abs(off - before).max() <= tolerance / 100:
                break
            before, move = off, weights @ off
            rate = F.greatest(F.lit(0.0), rate - sum(s * float(m) for s, m in zip(share, move, strict=True)))
    return docs.withColumn("rate", rate)
