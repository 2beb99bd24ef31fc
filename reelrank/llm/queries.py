"""Jobs over a folder of tables: each reads its tables whole and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (
    compression_quality,
    license_notices,
    mixing,
    near_duplicates,
    pieces,
    quality_rules,
    surrogates,
    token_records,
    toxic_passages,
    vector_search,
)
from reelrank.llm.common import read_table
from reelrank.session import new_work_dir


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"), carry=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition measures and the verdict on every document."""
    judged = quality_rules.judge(read_table(spark, tables_dir, "documents"), carry=["doc_id"])
    return judged.select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents with personal data replaced by surrogates, keyed by ``SURROGATE_SECRET`` or a random secret."""
    return surrogates.replace_personal_data(read_table(spark, tables_dir, "documents"), surrogates.own_secret())


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, checked by decoding them."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.encode_documents(read_table(spark, tables_dir, "documents"), model_file)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, and its toxic passages."""
    docs = read_table(spark, tables_dir, "documents")
    model = toxic_passages.fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxic_passages.score_toxicity(docs, model)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality."""
    docs = read_table(spark, tables_dir, "documents")
    model = compression_quality.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return compression_quality.score_quality(docs, model)


def token_record_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's token ids lie in the record files, read back from these."""
    folder = f"{new_work_dir(spark, 'token-records')}/records"
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_records.write_records(read_table(spark, tables_dir, "documents"), folder, tokenizer_file)
    return token_records.read_index(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")


def stated_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that the documents state."""
    return license_notices.find_notices(read_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
