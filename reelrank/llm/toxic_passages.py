"""Toxic passages as maximum-scoring segments of a text.

Each word has a log-odds score: how much likelier it is in toxic than in other
text, with a Dirichlet prior from all training text that keeps rare words near
zero.  Words of no evidence cost a little, so that a passage must earn its
length.  A linear scan finds all maximal segments, the passages whose score no
extension and no cut improves.  Scores of chance segments follow an
extreme-value law with the length of the text; this turns them into
significances that compare across lengths.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.calibration import fit_logistic, logistic
from reelrank.llm.common import words
from reelrank.llm.labels import held_out, training_documents

#: Labelled documents to learn from, at most.
TRAINING_DOCUMENTS = 20_000
#: Weight of the prior, in documents, and the evidence a word needs, in standard deviations.
PRIOR_DOCUMENTS, MIN_EVIDENCE = 200.0, 2.4
#: The log-odds a word needs.  With many labels even tiny differences of common words are certain, but mark no passage.
MIN_SCORE = 1.6
#: Cost of a word without evidence: at least this, and this many times what words gain on average in other text.
LEAST_GAP, GAP_TIMES = 0.05, 2.0
TOXIC_FROM = 0.3
#: A passage is significant if chance gives one as good in fewer texts than this share.
MAX_CHANCE = 0.01
PUNCTUATION = ".,;:!?\"'()[]{}*#$%&|<>"


class ToxicityModel(NamedTuple):
    """Word scores, the cost of other words, the decay and factor of the extreme-value law, and the calibration."""

    scores: dict[str, float]
    gap: float
    decay: float
    factor: float
    weights: np.ndarray


def maximal_segments(hits: list[tuple[int, float]], gap: float) -> list[tuple[float, int, int]]:
    """``score, first, last`` of all maximal segments of a sequence, in linear time.

    ``hits`` are the places and scores of the positive items in order; every
    other item costs ``gap``.  The scan keeps candidates with the cumulative
    score before and after them, and of each the nearest earlier one that starts
    lower.  A new candidate follows these links to the first that starts lower
    than itself, and takes in all from there on if that one also ends lower.
    """
    found: list[tuple[float, float, int, int, int]] = []
    total, next_at = 0.0, 0
    for at, score in hits:
        low = total - gap * (at - next_at)
        total, next_at, first = low + score, at + 1, at
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][0] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][1] >= total:
                break
            low, _, first, _, before = found[lower]
            del found[lower:]
            lower = before
        found.append((low, total, first, at, lower))
    return [(right - left, first, last) for left, right, first, last, _ in found]


def _hits(text: str | None, scores: dict[str, float]) -> tuple[int, list[tuple[int, float]]]:
    tokens = (text or "").lower().split()
    return len(tokens), [(i, scores[t]) for i, t in enumerate(t.strip(PUNCTUATION) for t in tokens) if t in scores]


def _scored(model: ToxicityModel):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                n, hits = _hits(text, model.scores)
                # The logarithm of the expected number of chance segments of this score in a text of n words.
                chance = [(np.log(model.factor * n) - model.decay * s, a, b) for s, a, b in maximal_segments(hits, model.gap)]
                evidence = [max(-e, 0.0) for e, _, _ in chance]
                passages = [[a, b] for e, a, b in chance if e <= np.log(MAX_CHANCE)]
                rows.append((max(evidence, default=0.0), sum(evidence), passages))
            best, whole, passages = zip(*rows) if rows else ((), (), ())
            features = np.log1p(np.column_stack([best, whole])) if rows else np.zeros((0, 2))
            yield batch.drop(columns="text").assign(
                best=best, whole=whole, passages=passages, score=logistic(features, model.weights))
    return score


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic",
                 limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Word scores from the training documents by counting, then the law and the calibration.

    A word counts once per document.  The scores of chance hits in documents
    that are not toxic give the extreme-value law: its decay solves
    ``E[exp(decay * score)] = 1`` over their words.
    """
    training = training_documents(docs, labels, label, limit)
    token = F.explode(F.array_distinct(F.transform(words(F.lower("text")), lambda w: F.btrim(w, F.lit(PUNCTUATION)))))
    sizes = {r["label"]: r["n"] for r in training.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    counts = (training.select("label", token.alias("word")).where("word <> ''").groupBy("word")
              .agg(F.sum((F.col("label") == 1).cast("int")).alias("t"), F.sum((F.col("label") == 0).cast("int")).alias("o")))
    prior = F.lit(PRIOR_DOCUMENTS) * (F.col("t") + F.col("o")) / max(toxic + other, 1)
    odds = lambda count, size: F.log((F.col(count) + prior) / (size + PRIOR_DOCUMENTS - F.col(count) - prior + 1e-9))
    spread = F.sqrt(1 / (F.col("t") + prior) + 1 / (F.col("o") + prior))
    learned = (counts.withColumn("score", odds("t", toxic) - odds("o", other)).withColumn("evidence", F.col("score") / spread)
               .where((F.col("evidence") >= MIN_EVIDENCE) & (F.col("score") >= MIN_SCORE)).toPandas())
    scores = dict(zip(learned["word"], learned["score"]))
    # How often each scored word stands in other text, against the words there.
    length = training.where("label = 0").agg(F.sum(F.size(words(F.col("text"))))).first()[0] or 1
    rates = (learned["o"].to_numpy(float) + 0.5) / length
    # The law needs words to cost more than they gain on average in other text, however many are scored.
    gap = max(LEAST_GAP, GAP_TIMES * float(rates @ learned["score"].to_numpy(float)))
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        expected = rates @ np.exp(middle * learned["score"].to_numpy(float)) + (1 - rates.sum()) * np.exp(-middle * gap)
        low, high = (middle, high) if expected < 1 else (low, middle)
    model = ToxicityModel(scores, gap, low, max(float(rates.sum()), 1e-9), np.zeros(3))
    seen = (training.select("text", "label").mapInPandas(
        _scored(model), "label int, best double, whole double, passages array<array<int>>, score double")
        .select("label", "best", "whole").toPandas())
    return model._replace(weights=fit_logistic(np.log1p(seen[["best", "whole"]].to_numpy()), seen["label"].to_numpy(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted, passages`` of every document.

    ``passages`` are the first and last word of each significant passage.
    Null and empty texts have none and get the lowest score.
    """
    scored = docs.select("doc_id", "text").mapInPandas(
        _scored(model), "doc_id long, best double, whole double, passages array<array<int>>, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "passages")
