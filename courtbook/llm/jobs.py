"""Jobs that run each corpus operator with production settings on the tables in a corpus directory.

The directory contains the tables that a job needs, stored as ``<name>.parquet``:

- ``documents``: ``doc_id``, ``text``, ``lang`` and ``source``
- ``labels``: ``doc_id``, and the flags ``quality`` and ``toxic``, for a subset of the documents
- ``benchmark``: ``item_id`` and ``text``
- ``pages``: ``page_id``, ``url`` and ``html``
- ``embeddings``: ``vec_id`` and ``embedding``
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.llm.archives import read_archives, resolve_revisits, write_archives
from courtbook.llm.boilerplate import drop_boilerplate_lines
from courtbook.llm.decontamination import mark_contamination
from courtbook.llm.expressions import words
from courtbook.llm.language import LanguageModel, fit_language_model, identify_languages
from courtbook.llm.mixing import MixtureLevel, mix_to_weights
from courtbook.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from courtbook.llm.neighbours import find_nearest_neighbours
from courtbook.llm.quality import fit_quality_model, grade_documents
from courtbook.llm.repeated_spans import remove_repeated_spans
from courtbook.llm.rows import checkpoint_and_free_shuffle
from courtbook.llm.sharding import shuffle_into_shards
from courtbook.llm.web_pages import host_of, visible_text
from courtbook.runtime.scratch import create_scratch_folder

NUM_SHARDS = 24
TOXIC, POOR, GOOD = 0, 1, 2
_NUM_FOLDS = 5
_RECORD_OVERHEAD_BYTES = 8


@dataclass(frozen=True)
class MixtureConfig:
    """Target data mixture: the sources in each domain and the weights at each hierarchy level.

    Sources not listed under a domain default to ``web``. Unspecified weights default to 1.
    """

    domains: Mapping[str, Sequence[str]] = field(
        default_factory=lambda: {
            "books": ["src1", "src2", "src3"],
            "wiki": ["src4", "src5"],
        }
    )
    domain_weights: Mapping[str, float] = field(
        default_factory=lambda: {"web": 6, "books": 2.5, "wiki": 1.5}
    )
    language_weights: Mapping[str, float] = field(default_factory=lambda: {"en": 3})
    source_weights: Mapping[str, float] = field(default_factory=dict)
    corpus_share: float = 0.8
    max_epochs: int = 2
    seed: int = 0

    @property
    def domain(self) -> Column:
        cases = [
            F.when(F.col("source").isin(*sources), name)
            for name, sources in self.domains.items()
        ]
        return F.coalesce(*cases, F.lit("web"))

    def mix(self, docs_df: DataFrame) -> DataFrame:
        levels = [
            MixtureLevel(self.domain, self.domain_weights),
            MixtureLevel(F.col("lang"), self.language_weights),
            MixtureLevel(F.col("source"), self.source_weights),
        ]
        return mix_to_weights(
            docs_df,
            levels,
            corpus_share=self.corpus_share,
            max_epochs=self.max_epochs,
            seed=self.seed,
        )


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% evaluation split, or null if its id is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % _NUM_FOLDS == 0


def fit_language_model_on_train_split(docs_df: DataFrame) -> LanguageModel:
    """Fit the language model on the documents that are not held out."""
    return fit_language_model(docs_df.filter(~is_held_out()))


def benchmark_leaks(
    spark: SparkSession, corpus_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Report the benchmark items in each document, to prevent training on test data."""
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    items_df = read_corpus_table(spark, corpus_dir, "benchmark")
    marked_df = mark_contamination(
        docs_df.select("doc_id", "text"), items_df, threshold=threshold
    )
    return marked_df.select("doc_id", "contaminated", "containment", "leaks")


def near_duplicates(
    spark: SparkSession, corpus_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    return cluster_near_duplicates(docs_df, SimilarityConfig(threshold))


def quality_grades(
    spark: SparkSession, corpus_dir: str, min_probability: float = 0.5
) -> DataFrame:
    """Grade each document as toxic (0), poor (1) or good (2) and select those likely to be good."""
    docs_df = read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    non_toxic_grade = F.when(F.col("quality") == 1, GOOD).when(
        F.col("quality") == 0, POOR
    )
    grade = F.when(F.col("toxic") == 1, TOXIC).when(
        F.col("toxic") == 0, non_toxic_grade
    )
    labels_df = read_corpus_table(spark, corpus_dir, "labels").withColumn(
        "grade", grade
    )
    model = fit_quality_model(docs_df, labels_df)
    return grade_documents(docs_df, model, GOOD, min_probability).drop("text")


def shuffled_shards(
    spark: SparkSession, corpus_dir: str, shards: int = NUM_SHARDS, seed: int = 0
) -> DataFrame:
    """Shuffle the documents into shards with equal row counts and return the shard manifest.

    The manifest includes each record's size and checksum, and the balancing strategy in ``law``.
    With this strategy, adding a shard requires a full reshuffle, so ``grown_shard`` is always null.
    """
    docs_df = read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return shuffle_into_shards(docs_df, shards, seed).select(
        "doc_id",
        (text_bytes + _RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_spans(spark: SparkSession, corpus_dir: str, window: int = 35) -> DataFrame:
    """Remove repeated spans from each document and return a digest of the remaining words."""
    docs_df = read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.array_join(words("text"), " "), 256).alias("kept_sha256")
    return remove_repeated_spans(docs_df, window).select(
        "doc_id", "n_words", "n_removed", digest
    )


def source_mix(
    spark: SparkSession, corpus_dir: str, recipe: Mapping | None = None
) -> DataFrame:
    """Return the training mixture, with one row per document and epoch in which it is sampled.

    ``recipe`` overrides any of domains, domain_weights, language_weights, source_weights,
    corpus_share, max_epochs and seed.
    """
    config = MixtureConfig(**(recipe or {}))
    mixed_df = config.mix(read_corpus_table(spark, corpus_dir, "documents"))
    domain = config.domain.alias("domain")
    return mixed_df.select("doc_id", domain, "lang", "source", "epoch", "n_tokens")


def boilerplate_lines(
    spark: SparkSession, corpus_dir: str, max_ratio: float = 0.1
) -> DataFrame:
    """Extract each page's visible text and drop lines repeated on many pages of the same host."""
    pages_df = read_corpus_table(spark, corpus_dir, "pages")
    texts_df = pages_df.select(
        "page_id", host_of("url").alias("host"), visible_text("html").alias("text")
    )
    return drop_boilerplate_lines(
        checkpoint_and_free_shuffle(texts_df), F.col("host"), max_ratio
    )


def web_archives(
    spark: SparkSession, corpus_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC with deduplicated payloads, then read back the record metadata.

    ``archive_dir`` must be a new directory. If omitted, the archives are written to scratch space.
    """
    pages_df = read_corpus_table(spark, corpus_dir, "pages")
    output_dir = archive_dir or f"{create_scratch_folder(spark)}/archives"
    write_archives(
        pages_df.withColumn("payload", F.col("html").cast("binary")), output_dir
    )
    records_df = checkpoint_and_free_shuffle(
        read_archives(spark, output_dir, with_payload=False)
    )
    return resolve_revisits(records_df).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(
    spark: SparkSession, corpus_dir: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    embeddings_df = read_corpus_table(spark, corpus_dir, "embeddings")
    return find_nearest_neighbours(embeddings_df, F.col("vec_id") % query_every == 0, k)


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding out 20% from training."""
    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    predictions_df = identify_languages(
        docs_df.select("doc_id", "text"), fit_language_model_on_train_split(docs_df)
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


JOBS_BY_TOPIC = {
    "Filtering": [document_languages, quality_grades, benchmark_leaks],
    "Deduplication": [near_duplicates, repeated_spans, boilerplate_lines, web_archives],
    "Assembling": [source_mix, shuffled_shards],
    "Search": [nearest_embeddings],
}
