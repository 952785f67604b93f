"""Pipeline that converts raw documents into shuffled training shards.

    spark-submit corpus_pipeline.py run --sf-dir corpus --output-dir shards

Each stage processes the full output of the previous stage, and its result is checkpointed as Parquet
on shared storage. Every stage except the last preserves the document columns unchanged, and an
empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.cli import main
from courtbook.llm.decontamination import drop_contaminated
from courtbook.llm.jobs import (
    NUM_SHARDS,
    MixtureConfig,
    fit_language_model_on_train_split,
    read_corpus_table,
)
from courtbook.llm.language import drop_unidentified
from courtbook.llm.near_duplicates import drop_near_duplicates
from courtbook.llm.rows import checkpoint_and_free_shuffle
from courtbook.llm.sharding import shuffle_into_shards
from courtbook.runtime.scratch import release


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below 0.5 for every language.

    The language model is trained on the labelled documents. If there are none, all rows are dropped.
    """
    return drop_unidentified(docs, fit_language_model_on_train_split(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated rows and exact or near-duplicate documents, keeping the smallest id per group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mixture config, dropping those with no words.

    A null language or source is weighted like any other value not listed in the config.
    """
    packed_docs = docs.select(
        "doc_id", "text", "lang", "source", F.struct("*").alias("document")
    )
    return MixtureConfig().mix(packed_docs).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a unique (``shard``, ``slot``) pair, overwriting those columns if present."""
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, and return the sharded training mix."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = checkpoint_and_free_shuffle(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


if __name__ == "__main__":
    main(topics={"Corpus pipeline": [run]})
