"""Languages of whole texts by mixture inference over character n-gram likelihoods.

Every language has a distribution of character trigrams, learned from labelled
texts.  A document is a mixture: each of its words comes from one of the
languages, with unknown proportions.  Expectation-maximisation estimates the
proportions; the set of languages is the one with the highest penalised
likelihood, so a second language is only named if it explains more than its
extra parameter costs.  The prediction is the language with the largest share.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.text import Remembered, documents, map_texts

LETTERS = re.compile(r"[^\W\d_]+")
SAMPLE_PER_LANGUAGE = 1000
ROUNDS = 30
PENALTY = 2.0
UNDETERMINED = "und"


def trigrams(word: str) -> list[str]:
    marked = f"<{word}>"
    return [marked[i:i + 3] for i in range(len(marked) - 2)]


@dataclass
class Model:
    """Log-likelihood of each known trigram in each language; ``unseen`` is for all others."""

    languages: list[str]
    grams: dict[str, np.ndarray]
    unseen: np.ndarray

    def word(self, word: str) -> np.ndarray:
        get, unseen = self.grams.get, self.unseen
        return np.add.reduce([get(g, unseen) for g in trigrams(word)])


def build(counts: dict[str, dict[str, int]]) -> Model:
    """A model of smoothed relative frequencies from trigram counts by language."""
    languages = sorted(counts)
    seen = sorted(set().union(*counts.values()))
    table = np.array([[counts[l].get(g, 0) for l in languages] for g in seen], dtype=np.float64).reshape(
        len(seen), len(languages))
    total = np.log(table.sum(axis=0) + 0.5 * (len(seen) + 1))
    logs = np.log(table + 0.5) - total
    return Model(languages, dict(zip(seen, logs)), np.log(0.5) - total)


def proportions(likelihood: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Expectation-maximisation: language shares of words with the given log-likelihoods, and the total's logarithm."""
    top = likelihood.max(axis=1, keepdims=True)
    scaled, share = np.exp(likelihood - top), np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(ROUNDS):
        mixed = scaled @ share
        update = share * ((counts / mixed) @ scaled) / counts.sum()
        moved = np.abs(update - share).max()
        share = update
        if moved < 1e-4:
            break
    return share, float(counts @ (np.log(scaled @ share) + top[:, 0]))


def infer(likelihood: np.ndarray, counts: np.ndarray, penalty: float = PENALTY) -> dict[int, float]:
    """Shares of the languages in the set with the highest penalised likelihood.

    Starting from the best single language, languages join while the gain in
    log-likelihood is more than ``penalty`` times the logarithm of the number of
    words.
    """
    total = counts @ likelihood
    best = int(total.argmax())
    chosen, shares, reached = [best], np.ones(1), float(total[best])
    cost = penalty * np.log(counts.sum() + 1)
    # No mixture explains a word better than the word's own best language does.
    while len(chosen) < likelihood.shape[1] and counts @ likelihood.max(axis=1) - reached > cost:
        tried = [(*proportions(likelihood[:, [*chosen, k]], counts), k)
                 for k in range(likelihood.shape[1]) if k not in chosen]
        share, value, k = max(tried, key=lambda x: x[1])
        if value - reached <= cost:
            break
        chosen, shares, reached = [*chosen, k], share, value
    return dict(zip(chosen, shares.tolist()))


class Identifier:
    """Predicts batches of texts, remembering the likelihoods of frequent words."""

    def __init__(self, model: Model):
        self.model = model
        self.known = Remembered(model.word, 200_000)

    def __call__(self, text: str | None) -> tuple[str, float, dict[str, float]]:
        """Language, score and all shares.  The score is the language's share, counted
        with one more word of which every language holds an equal part."""
        words = Counter(LETTERS.findall(text.lower())) if text else {}
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0, {}
        counts = np.fromiter(words.values(), np.float64, len(words))
        shares = infer(np.array([self.known[w] for w in words]), counts)
        best, share = min(shares.items(), key=lambda x: (-x[1], x[0]))
        n = counts.sum()
        return (self.model.languages[best], float((share * n + 1 / len(self.model.languages)) / (n + 1)),
                {self.model.languages[k]: v for k, v in shares.items()})


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of their id, is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> Model:
    """Learn from about ``per_language`` labelled documents of each language, chosen by a hash of their id.

    NULL labels, NULL texts and held-out documents are left out.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull()
                        & ~held_out(F.col("doc_id")))
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return Model([], {}, np.zeros(0))
    limit = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, int(min(1, per_language / n) * 2 ** 30))])
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(2 ** 30)) < limit[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                grams = found.setdefault(lang, Counter())
                for word, n in Counter(LETTERS.findall(text.lower())).items():
                    for g in trigrams(word):
                        grams[g] += n
        yield pd.DataFrame([(k, g, n) for k, c in found.items() for g, n in c.items()], columns=["lang", "gram", "n"])

    counts: dict[str, dict[str, int]] = {k: {} for k in sizes}
    for r in sample.select("lang", "text").mapInPandas(count, "lang string, gram string, n long").groupBy(
            "lang", "gram").agg(F.sum("n").alias("n")).toLocalIterator():
        counts[r.lang][r.gram] = r.n
    return build(counts)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Rows ``(doc_id, lang_pred, score, shares)``, one per document.

    NULL texts and texts without a letter are ``und`` with score 0, and so is
    everything if there was nothing to learn from.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    known: list[Identifier] = []

    def run(texts: list) -> dict:
        import pyarrow as pa

        if not known:
            known.append(Identifier(shared.value))
        languages, scores, shares = zip(*map(known[0], texts)) if texts else ((), (), ())
        return {"lang_pred": pa.array(languages, pa.string()), "score": pa.array(scores, pa.float64()),
                "shares": pa.array([list(s.items()) for s in shares], pa.map_(pa.string(), pa.float64()))}

    return map_texts(docs, run, "lang_pred string, score double, shares map<string, double>")


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = documents(spark, tables_dir)
    return identify(docs, fit(docs)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
