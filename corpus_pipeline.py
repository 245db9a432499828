"""Pipeline from raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes a SparkSession, the output of the previous stage and the data directory. All but
the last preserve the input schema. Rows with a null id are dropped, null text is treated as an
empty string, and empty input produces empty output.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.filesystem import FileSystem
from starmill.llm import bpe, mixing
from starmill.llm.corpus import drop_documents, read_documents
from starmill.llm.exact_dedup import drop_exact_duplicates
from starmill.llm.jaccard_join import find_near_duplicates
from starmill.llm.ordering import with_stored_position
from starmill.llm.queries import BYTE_BPE_FILE, tokenizer_path, read_training_labels
from starmill.llm.toxicity import score_toxicity
from starmill.scratch import IterationCheckpointer, scratch_scope
from starmill.session import build_session

log = logging.getLogger(__name__)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic, along with any other rows that share their id."""
    scores = score_toxicity(docs, read_training_labels(spark, sf_dir, "toxic")).scores
    return drop_documents(docs, scores.filter("toxic"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping a single row with the largest id."""
    return drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates."""
    return drop_documents(
        docs, find_near_duplicates(docs).filter("doc_id != component_id")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources that exceed their temperature-based quota, then interleave all sources."""
    return mixing.mix_sources(docs, mixing.compute_temperature_quotas(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``position`` in the mixture, token ids and decoded-text checksum."""
    vocabulary = bpe.load_byte_bpe(tokenizer_path(BYTE_BPE_FILE))
    ordered = with_stored_position(docs)
    return bpe.encode_documents(
        ordered, vocabulary, round_trip=True, carried=["position"]
    ).select(
        "doc_id",
        "position",
        "ids",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result to shared storage.

    Each checkpoint is deleted once the next is written, so at most two exist at a time.
    """
    docs = read_documents(spark, sf_dir)
    checkpointer = IterationCheckpointer("corpus")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpointer.write(stage(spark, docs, sf_dir))
        log.info("stage %s is written", name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and write the token ids to a new Parquet table."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument(
        "data", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if FileSystem(spark, args.output).exists(args.output):
        parser.error(f"{args.output} exists already")
    with scratch_scope(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    logging.basicConfig()
    log.setLevel(logging.INFO)
    main()
