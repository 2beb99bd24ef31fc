"""Text quality from how well dictionaries of good and of bad text compress it.

A document is cut into blocks, so that each is small against the dictionaries
and they keep their effect to the end of a long text.  Every block is
compressed with both.  The difference of the summed sizes, over their sum, says
which kind of text the document resembles; together with the size against the
raw length, which exposes repetition, it is calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.calibration import fit_logistic, logistic
from reelrank.llm.labels import held_out, training_documents

#: Labelled documents to learn from, at most.
TRAINING_DOCUMENTS = 8000
#: Text of one training document that is collected, and size of a dictionary, in bytes.
SAMPLE_BYTES, DICTIONARY_BYTES = 4096, 110_000
BLOCK_BYTES = 2048
GOOD_FROM = 0.7


class QualityModel(NamedTuple):
    """Raw dictionary contents and the weights of the calibration."""

    good: bytes
    bad: bytes
    weights: np.ndarray


def _compressors(model: QualityModel) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in (model.good, model.bad):
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=3)
        made.append(zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_dict_id=False))
    return made


def measures(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, float]:
    """Normalised difference of the compressed sizes, and log of the smaller against the raw size."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return 0.0, 0.0
    blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    with_good, with_bad = (sum(len(c.compress(b)) for b in blocks) for c in (good, bad))
    return (with_bad - with_good) / (with_bad + with_good), float(np.log(min(with_good, with_bad) / len(data)))


def _features(measured: np.ndarray) -> np.ndarray:
    """The difference, the compressed share and its square, so that both extremes can count against a text."""
    difference, share = measured[:, 0], measured[:, 1]
    return np.column_stack([10 * difference, share, share ** 2])


def _measured(model: QualityModel):
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        good, bad = _compressors(model)
        for batch in batches:
            found = [measures(t, good, bad) for t in batch["text"]]
            score = logistic(_features(np.array(found).reshape(-1, 2)), model.weights)
            yield batch.drop(columns="text").assign(difference=[d for d, _ in found], share=[s for _, s in found], score=score)
    return measure


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality",
                limit: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Dictionaries from one half of the training documents, calibration on the other.

    Of each dictionary document one piece of at most ``SAMPLE_BYTES``
    characters comes to the driver, from a place given by a hash.
    """
    training = training_documents(docs, labels, label, limit)
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - SAMPLE_BYTES, F.lit(1))).cast("int") + 1
    pieces = (training.where("fold = 0").select("label", "doc_id", F.substr("text", start, F.lit(SAMPLE_BYTES)).alias("piece"))
              .orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id").toPandas())
    # Later content is cheaper to refer to; either dictionary holds as many pieces as fit.
    contents = ["".join(pieces.loc[pieces["label"] == value, "piece"]).encode("utf-8", "replace")[:DICTIONARY_BYTES]
                or b"nothing known" for value in (1, 0)]
    model = QualityModel(*contents, np.zeros(4))
    measured = (training.where("fold <> 0").select("text", "label")
                .mapInPandas(_measured(model), "label int, difference double, share double, score double").toPandas())
    return model._replace(weights=fit_logistic(_features(measured[["difference", "share"]].to_numpy()),
                                               measured["label"].to_numpy(float)))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, held_out, score, predicted`` of every document; null and empty texts get the score of no evidence."""
    scored = docs.select("doc_id", "text").mapInPandas(
        _measured(model), "doc_id long, difference double, share double, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
