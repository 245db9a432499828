"""Queries that run each corpus operator with production settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm import bpe, mixing, neighbours, quality, sharding
from starmill.llm.corpus import assign_fold, read_documents, read_labels
from starmill.llm.exact_dedup import find_exact_duplicates
from starmill.llm.jaccard_join import find_near_duplicates
from starmill.llm.language_model import score_likelihood
from starmill.llm.lattice import load_pieces
from starmill.llm.line_dedup import dedup_lines
from starmill.llm.toxicity import score_toxicity

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(tokenizer_dir, filename)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_type: str
) -> DataFrame:
    """Read the training split of the labels. One fifth is held out for evaluation."""
    return read_labels(spark, data_dir, label_type).filter(~_is_held_out())


def lattice_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's subword likelihood and word-count baseline, holding out a seventh."""
    model = load_pieces(tokenizer_path(PIECES_FILE))
    return score_likelihood(
        read_documents(spark, data_dir), model, held_out=assign_fold(7) == 2
    )


def hash_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 shards, and its shard after adding a 17th."""
    tree = sharding.build_uniform_tree(regions=2, racks=2, shards=4)
    expanded_tree = sharding.add_shard(tree, tree[-1].region, tree[-1].rack)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.length(text_bytes).cast("bigint") + 1).alias("size")
    docs = read_documents(spark, data_dir)
    return sharding.assign_shards(
        docs, tree, size, F.crc32(text_bytes).alias("text_crc32")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key(F.col("doc_id"), expanded_tree).alias("grown_shard"),
    )


def pairwise_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on pairs of good and bad documents."""
    preferences = quality.preferences_from_labels(
        read_training_labels(spark, data_dir, "quality")
    )
    scores_df = quality.score_quality(read_documents(spark, data_dir), preferences)
    return _select_predictions(scores_df, "kept")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    vocabulary = bpe.load_byte_bpe(tokenizer_path(BYTE_BPE_FILE))
    encoded_df = bpe.encode_documents(
        read_documents(spark, data_dir), vocabulary, round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pfair_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents into a mixture that weights each source by the square root of its size."""
    docs = read_documents(spark, data_dir)
    return mixing.schedule_documents(docs, mixing.compute_temperature_quotas(docs))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest ``doc_id`` among documents with identical text."""
    groups_df = find_exact_duplicates(read_documents(spark, data_dir), keep="largest")
    return groups_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def weak_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's toxicity score."""
    labels = read_training_labels(spark, data_dir, "toxic")
    return _select_predictions(
        score_toxicity(read_documents(spark, data_dir), labels).scores, "toxic"
    )


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    index = neighbours.build_index(vectors)
    return neighbours.search_index(index, vectors.filter("vec_id % 100 = 0"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicates(read_documents(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    return dedup_lines(read_documents(spark, data_dir))


def _is_held_out() -> Column:
    return assign_fold(5) == 0


def _select_predictions(scores_df: DataFrame, prediction_col: str) -> DataFrame:
    predicted = F.col(prediction_col).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )
