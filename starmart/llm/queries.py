"""Ready-made training-data jobs over a folder of tables.

Each function takes a ``SparkSession`` and the folder holding ``documents``,
``labels`` and ``embeddings`` as Parquet, works on the whole table with the
operators' default parameters, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (ann, bpe, importance, lm_scoring, mixing, near_vectors, quality, simhash, substrings,
                          token_counts, token_files)
from starmart.sources.workspace import Workspace

QUERY_EVERY = 20
FOLDS = 5
BROADCAST_KEYS = 1 << 20


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a run over 150% of the corpus takes from each document, in training order."""
    return mixing.mix_report(table(spark, source_dir, "documents"))


def near_duplicate_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    return simhash.near_duplicates(table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return ann.nearest(table(spark, source_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)


def likeness_to_good_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much better each document fits the texts labelled good than the corpus at large."""
    good = (table(spark, source_dir, "labels").where("quality = 1 and doc_id is not null")
            .select("doc_id", F.lit(True).alias("good")).distinct())
    if good.count() <= BROADCAST_KEYS:
        good = F.broadcast(good)  # spares the texts a shuffle
    docs = table(spark, source_dir, "documents").select("doc_id", "text").join(good, "doc_id", "left")
    return lm_scoring.loss_differences(docs, F.col("good"))


def encoding_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return bpe.round_trips(table(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's chance of being good; a fifth of the labels is held out from learning."""
    def fold(key: str):
        return F.crc32(F.col(key).cast("string")) % FOLDS

    scores = quality.score_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "labels"),
                                     learn_from=fold("key") != 0)
    return scores.select("doc_id", F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def line_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of tokens in each line of each document."""
    return token_counts.section_tokens(table(spark, source_dir, "documents"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in passages that occur more than once, and a digest of the rest."""
    return substrings.deduplicated_digest(table(spark, source_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each vector's number of near-duplicates under the same label, and their group."""
    return near_vectors.near_vectors(table(spark, source_dir, "embeddings"))


def token_file_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document lies in files of token ids, and a digest of its ids as read back from them."""
    path = Workspace(spark).table_path("token_files")
    token_files.write_token_files(table(spark, source_dir, "documents"), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def draw_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark texts."""
    ranks = importance.importance_ranks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")
