"""Language identification by known words, backing off to character n-grams.

A word that was seen in training scores by its log frequency in each language.
An unseen word scores by its n-grams of LONGEST characters; if none of them is
known either, by shorter ones, down to single characters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.shared import extended, ship

ship(__name__)

UNKNOWN = "und"
LONGEST = 4
WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams, one column for each language."""

    languages: list[str]
    words: list[str]
    word_scores: np.ndarray
    grams: dict[str, np.ndarray]


def _grams(word: str, n: int) -> list[str]:
    padded = f"<{word}>"
    return [padded[i:i + n] for i in range(len(padded) - n + 1)] if n > 1 else list(word)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.string()),
                                           pa.array(list(counts.values()), pa.int64())], ["lang", "word", "n"])

    for rows in batches:
        for lang, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True):
            for word, n in Counter(WORD.findall(text.lower())).items():
                counts[lang, word] += n
        if len(counts) > 500_000:
            yield batch()
            counts.clear()
    yield batch()


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        counts: Counter = Counter()
        for lang, word, n in zip(*(rows.column(c).to_pylist() for c in range(3)), strict=True):
            for size in range(1, LONGEST + 1):
                for gram in _grams(word, size):
                    counts[lang, gram] += n
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.string()),
                                          pa.array(list(counts.values()), pa.int64())], ["lang", "word", "n"])


def _log_frequencies(rows: list, languages: list[str]) -> tuple[list[str], np.ndarray]:
    """Smoothed log share of each term in each language, less its mean over languages."""
    terms = {t: i for i, t in enumerate(dict.fromkeys(r.word for r in rows))}
    counts = np.full((len(terms), len(languages)), 0.5)
    for r in rows:
        counts[terms[r.word], languages.index(r.lang)] += r.n
    if not len(terms):
        return [], counts.astype(np.float32)
    scores = np.log(counts / counts.sum(axis=0, keepdims=True))
    return list(terms), (scores - scores.mean(axis=1, keepdims=True)).astype(np.float32)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", order_col: str = "doc_id",
                    max_documents: int = 20_000, max_words: int = 50_000, max_grams: int = 50_000) -> LanguageModel:
    """Fit a model on a bounded sample of labelled rows.

    At most about `max_documents` rows are read, chosen by a hash of
    `order_col`, and each language keeps its `max_words` most frequent words
    and `max_grams` n-grams, so the model's size does not grow with the table.
    Rows without text or language are not used.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    known = rows.count()
    if known > max_documents:
        rows = rows.where(F.pmod(F.xxhash64(F.col(order_col).cast("string")), F.lit(1_000_000)) < int(1e6 * max_documents / known))
    shape = "lang string, word string, n long"
    words = (rows.select(F.col(lang_col).cast("string"), text_col).mapInArrow(_count_words, shape)
             .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = words.withColumn("rank", rank).where(F.col("rank") <= max_words).drop("rank").collect()
    grams = (words.mapInArrow(_count_grams, shape).groupBy("lang", "word").agg(F.sum("n").alias("n"))
             .withColumn("rank", rank).where(F.col("rank") <= max_grams).drop("rank").collect())
    languages = sorted({r.lang for r in top})
    names, scores = _log_frequencies(top, languages)
    parts: dict[str, np.ndarray] = {}
    for size in range(1, LONGEST + 1):
        parts.update(zip(*_log_frequencies([r for r in grams if len(r.word) == size], languages), strict=True))
    return LanguageModel(languages, names, scores, parts)


class _Scores(dict):
    """Row numbers of words in a growing score table; unseen words are scored when first met."""

    def __init__(self, words: list[str], word_scores: np.ndarray, grams: dict[str, np.ndarray]):
        super().__init__(zip(words, range(len(words)), strict=True))
        self.grams, self.used = grams, len(words)
        self.table = np.concatenate([word_scores, np.zeros((1024, word_scores.shape[1]), np.float32)])

    def __missing__(self, word: str) -> int:
        if self.used == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        for size in range(min(LONGEST, len(word) + 2), 0, -1):
            known = [self.grams[g] for g in _grams(word, size) if g in self.grams]
            if known:
                self.table[self.used] = np.mean(known, axis=0)
                break
        self[word] = self.used
        self.used += 1
        return self.used - 1


def _predict(model, text_at: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    (languages, *known), scores = model.value, None
    for batch in batches:
        names, values = [], []
        for text in batch.column(text_at).to_pylist():
            if scores is None or scores.used > 2_000_000:
                scores = _Scores(*known)  # forget unseen words now and then, to bound memory
            words = Counter(WORD.findall(text.lower())) if text else {}
            if not languages or not any(c.isalpha() for w in words for c in w):
                names.append(UNKNOWN)
                values.append(0.0)
                continue
            rows = np.fromiter(map(scores.__getitem__, words), np.int64, len(words))
            total = np.fromiter(words.values(), np.float64, len(words)) @ scores.table[rows]
            odds = np.exp(total - total.max())
            best = int(odds.argmax())
            names.append(languages[best])
            values.append(float(odds[best] / odds.sum()))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(values, pa.float64())],
                                         [*batch.schema.names, "lang_pred", "score"])


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """`docs` with lang_pred and score, the share of the best language among all (0 to 1).

    A null text, or one without a letter, is `und` with score 0; so is every
    text when no language was learned. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    # plain values, as executors may lack this package and its classes
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.words, model.word_scores, model.grams))
    return docs.mapInArrow(partial(_predict, shared, docs.columns.index(text_col)),
                           extended(docs, "lang_pred string, score double"))
