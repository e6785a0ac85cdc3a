"""Corpus preparation: from raw documents to packed token sequences.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.llm import jobs
from trialspark.llm.language_id import UNDETERMINED, identify_language, language_familiarity
from trialspark.llm.packing import pack_pieces, packing_groups, token_pieces
from trialspark.llm.quality import quality_score
from trialspark.llm.repeated_passages import drop_repeated_passages
from trialspark.llm.simhash import drop_near_duplicates
from trialspark.session import work_root

#: Least share of a text's 3-grams that its language's learning texts must have had; texts in a learned language have nearly all.
FAMILIAR = 0.75


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the folder's labels, scores 0.5 or more."""
    jobs.small_batches(spark)
    model = jobs.quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters whose text is in one of the languages that the corpus is labelled with."""
    jobs.small_batches(spark)
    model = jobs.language_model(docs)
    language = identify_language(F.col("text"), model).language
    return docs.where((language != UNDETERMINED) & (language_familiarity(F.col("text"), model) >= FAMILIAR))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, with three-word shingles and up to two differing bits."""
    jobs.small_batches(spark)
    return drop_near_duplicates(docs, shingle=3, distance=2)


def keep_first_of_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 or more words that stand in an earlier one."""
    jobs.small_batches(spark)
    return drop_repeated_passages(docs, least=50).withColumn("n_chars", F.char_length("text").cast("long"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024 tokens."""
    jobs.small_batches(spark)
    pieces = token_pieces(docs, jobs.tokenizer_file(), capacity=1024)
    return pack_pieces(pieces, packing_groups(docs))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("suffix-array dedup", keep_first_of_repeated_passages),
    ("best-fit packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written to the shared work folder and read again."""
    target = f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
