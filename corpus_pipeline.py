"""From raw documents to token ids: filter, deduplicate, pseudonymise, mix, encode.

``run`` applies the stages of ``STAGES`` to the table ``documents``.  Each
stage is written as Parquet to the shared work folder and read again as the
input of the next, so a lost executor costs no more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm.common import read_table, written
from reelrank.llm.mixing import mixed_documents
from reelrank.llm.near_duplicates import without_near_duplicates
from reelrank.llm.pieces import encode_documents
from reelrank.llm.quality_rules import cleaned_documents
from reelrank.llm.surrogates import own_secret, replace_personal_data


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return cleaned_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with surrogates for personal data, keyed by ``SURROGATE_SECRET`` or a random secret."""
    return replace_personal_data(docs, own_secret())


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def piece_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of the documents."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages over the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
