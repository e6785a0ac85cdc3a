"""Ready-to-run corpus jobs over the tables of one folder.

Each job takes ``(spark, folder)``, where ``folder`` holds ``documents``,
``labels``, ``pages`` and ``embeddings`` as ``<table>.parquet``, applies one
operator with production parameters to the whole table and returns its result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialspark.llm.exact_search import top_inner_products
from trialspark.llm.graph_search import nearest_neighbours
from trialspark.llm.language_id import fit_language_model, identify_language
from trialspark.llm.manifest import folded_root, row_digest, with_witnesses, witness_digest
from trialspark.llm.minhash_forest import near_duplicate_sets
from trialspark.llm.packing import pack_pieces, packing_groups, token_pieces
from trialspark.llm.quality import bounded_sample, fit_quality_model, quality_score
from trialspark.llm.repeated_passages import repeated_spans
from trialspark.llm.segmentation import sampled_encodings
from trialspark.llm.simhash import near_duplicates
from trialspark.llm.url_filter import ALLOW, BLOCK, TRACKING_RULES, UrlRule, judge_urls
from trialspark.llm.vector_shards import usable_vectors
from trialspark.llm.whitening import fit_whitening, identity_error, whitened

QUALITY_SAMPLE = 4000
TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def small_batches(spark: SparkSession) -> None:
    """Hand Python tasks a thousand rows at a time: whole texts are long, and a batch is held in memory twice."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """Which of ``folds`` parts a row falls into, by the checksum of its key's text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def language_model(documents: DataFrame):
    """Language model learned from four fifths of the documents."""
    return fit_language_model(documents.where(_fold("doc_id", 5) != 0))


def quality_model(documents: DataFrame, labels: DataFrame):
    """Quality model learned from a bounded sample of two thirds of the labels."""
    usable = labels.where((_fold("doc_id", 3) != 1) & F.col("quality").isNotNull()).select("doc_id", "quality")
    chosen = bounded_sample(usable, "doc_id", QUALITY_SAMPLE)
    return fit_quality_model(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, with the fifth that the model never saw marked ``held_out``."""
    documents = _table(spark, folder, "documents")
    found = identify_language(F.col("text"), language_model(documents))
    return documents.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with the third that the model never saw marked ``held_out``."""
    documents = _table(spark, folder, "documents")
    model = quality_model(documents, _table(spark, folder, "labels"))
    scored = documents.select(
        "doc_id", (_fold("doc_id", 3) == 1).alias("held_out"), quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest document linked to it by near-equal fingerprints."""
    found = near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=2)
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85% of their three-word shingles with another, grouped, and the one to keep of each group."""
    found = near_duplicate_sets(_table(spark, folder, "documents"), shingle=3, percent=85)
    return found.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"),
    )


def tokenizer_file(name: str = TOKENIZER) -> str:
    """Tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's pieces in sequences of 1024 tokens, with a checksum of their ids."""
    documents = _table(spark, folder, "documents")
    pieces = token_pieces(documents, tokenizer_file(), capacity=1024)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(pieces, packing_groups(documents))


#: Sites whose pages are blocked or allowed; the longest rule that fits decides.
SITE_RULES = (
    UrlRule("net/", BLOCK),
    UrlRule("example.net/en/", ALLOW),
    UrlRule("example.com/de/", BLOCK),
    UrlRule("org/fr/", ALLOW),
)


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's address by the site rules, else by patterns of advertising and tracking."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES + TRACKING_RULES).select("page_id", "host", "path", "rule", "verdict", "pattern")


def find_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every span of 50 or more words that occurs in more than one place, in word positions of its document."""
    return repeated_spans(_table(spark, folder, "documents"), least=50)


def search_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest vectors by cosine for every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def search_products(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty largest integer inner products for every twentieth vector."""
    vectors = _table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 20 == 0), scale=64, k=20)


def sample_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Two distinct sampled segmentations of every document into SentencePiece ids."""
    return sampled_encodings(_table(spark, folder, "documents"), tokenizer_file(PIECE_MODEL), k=2)


def verify_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle manifest of the documents, and whether each is proven by its witness after a trial change.

    The trial takes the line breaks out of half the texts, by the checksum of
    their key; a witness must then lead to another root, unless the text had none.
    """
    documents = _table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars"]
    damaged = F.when(_fold("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = documents.select(
        "doc_id", "source", row_digest([*columns, "text"]).alias("leaf"), row_digest([*columns, damaged]).alias("offered")
    )
    return with_witnesses(leaves).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        witness_digest("witness").alias("proof_sha256"),
        folded_root("offered", "witness").alias("folded_root"),
        (folded_root("offered", "witness") == F.col("root")).alias("verified"),
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 32 whitened components of every vector, a row each, with the fit's share of variance and its error."""
    vectors = usable_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    model = fit_whitening(vectors, "vector", components=32, scale=64, offset=1_000_000)
    found = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None or not model.explained:
        return spark.createDataFrame([], found)
    explained = F.array(*map(F.lit, model.explained))
    rows = vectors.select("id", whitened(F.col("vector"), model).alias("row"))
    return rows.select("id", "row.deviation", F.posexplode("row.components").alias("place", "whitened")).select(
        F.col("id").alias("vec_id"),
        (F.col("place") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(identity_error(vectors, model)).alias("identity_error"),
    )
