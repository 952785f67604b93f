"""Detect benchmark items in documents using size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity with it, so no single signature
length suits all pairs. As in LSH Ensemble (Zhu et al., 2016), documents and items are partitioned
by size, and the search is tuned for each pair of partitions based on their bounds.

A signature consists of the smallest hashes of a text's shingles, with one hash per LSH band. If a
document of at most ``u`` shingles shares ``m`` with an item, its ``k`` smallest hashes miss every
shared shingle with probability at most ``(1 - k / u) ** m``. This bound determines ``k``: short
items need most of a document's hashes, while long items need only a small fraction. Candidate pairs
are then verified against the actual shingles. The implementation uses only DataFrame functions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtbook.llm.expressions import shingles, text_key
from courtbook.llm.rows import pack_columns, checkpoint_and_free_shuffle, unpack_columns
from courtbook.operators.joins import lookup, bloom_semi_join
from courtbook.runtime.scratch import release

# Maximum ratio between the largest and smallest sizes in a partition.
_PARTITION_RATIO = 2**0.25
# Shingles found in more items than this count as template text, too common to identify an item.
_TEMPLATE_ITEMS = 8


def mark_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-6,
) -> DataFrame:
    """Annotate each document with the ``items`` (``item_id``, ``text``) leaked into its ``text``.

    An item has leaked if the document contains at least a ``threshold`` fraction of its distinct
    shingles, ignoring case and punctuation. There are no false positives, and a leak exactly at the
    threshold is missed with probability at most ``false_negative_rate``. Adds the columns
    ``contaminated``, ``leaks`` (each leak's ``item_id`` and ``containment``, sorted by id) and
    ``containment`` (the maximum across leaks, or 0 if there are none).

    Each input row is returned once, and identical texts get identical results. Texts that are null
    or have no words match nothing. An item shorter than one shingle matches only documents with
    exactly the same words. Item rows are deduplicated, and a null item id is treated as a valid id.
    If ``items`` is empty, no document is contaminated.
    Empty input produces empty output, and added columns overwrite input columns of the same name.
    """
    leaks = _find_leaks_by_text(
        docs, items, shingle_size, threshold, false_negative_rate
    )
    docs_with_leaks = lookup(pack_columns(docs, key=text_key("text")), leaks, ["key"])
    return unpack_columns(
        docs_with_leaks,
        contaminated=F.col("leaks").isNotNull(),
        containment=F.coalesce(F.array_max("leaks.containment"), F.lit(0.0)),
        leaks=F.coalesce("leaks", F.array()),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    false_negative_rate: float = 1e-6,
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag and return the rest unchanged."""
    leaks = _find_leaks_by_text(
        docs, items, shingle_size, threshold, false_negative_rate
    )
    return unpack_columns(
        lookup(pack_columns(docs, key=text_key("text")), leaks, ["key"], "anti")
    )


def _find_leaks_by_text(
    docs: DataFrame,
    items: DataFrame,
    shingle_size: int,
    threshold: float,
    false_negative_rate: float,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1")
    texts = docs.select(text_key("text").alias("key"), "text")
    keyed_items = items.select(text_key("text").alias("item"), "item_id", "text")
    distinct_items = keyed_items.select("item", "text").dropDuplicates(["item"])

    item_signatures = checkpoint_and_free_shuffle(
        _build_item_signatures(distinct_items, shingle_size, threshold)
    )
    candidates = checkpoint_and_free_shuffle(
        _find_candidate_pairs(texts, item_signatures, shingle_size, false_negative_rate)
    )
    verified_pairs = _verify_candidates(
        candidates, texts, distinct_items, shingle_size, threshold
    )
    matches = lookup(
        verified_pairs,
        keyed_items.select("item", "item_id").distinct(),
        ["item"],
        "inner",
    )
    sorted_leaks = F.sort_array(F.collect_list(F.struct("item_id", "containment")))
    leaks = checkpoint_and_free_shuffle(
        matches.groupBy("key").agg(sorted_leaks.alias("leaks"))
    )
    release(item_signatures, candidates)
    return leaks


def _min_shared_shingles(shingle_count: Column, threshold: float) -> Column:
    """Return the shingle count needed to meet the threshold, allowing for floating-point error."""
    return F.ceil(shingle_count * threshold - 1e-9)


def _build_item_signatures(
    items: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Return each item's ``minhash`` rows, with its partition's lower bound as ``overlap``.

    A signature has one more hash than the number of shingles a leak may be missing, so it always
    includes the smallest shared hash. Template shingles are ranked last so that a document quoting
    a template does not become a candidate for every item that uses it. The guaranteed minimum
    overlap of a leak is reduced accordingly.
    """
    hashes = items.select(
        "item", F.explode(shingles("text", shingle_size, F.xxhash64)).alias("minhash")
    )
    template_hashes = (
        hashes.groupBy("minhash").count().filter(F.col("count") > _TEMPLATE_ITEMS)
    )
    is_template = F.col("count").isNotNull()
    item_window = Window.partitionBy("item")
    shingle_count = F.count("*").over(item_window)
    min_overlap = F.greatest(
        _min_shared_shingles(shingle_count, threshold)
        - F.count_if(is_template).over(item_window),
        F.lit(1),
    )
    hash_rank = F.row_number().over(item_window.orderBy(is_template, "minhash"))
    ranked = lookup(hashes, template_hashes, ["minhash"]).select(
        "item",
        "minhash",
        F.pow(_PARTITION_RATIO, F.floor(F.log(_PARTITION_RATIO, min_overlap))).alias(
            "overlap"
        ),
        (
            hash_rank
            <= shingle_count - _min_shared_shingles(shingle_count, threshold) + 1
        ).alias("chosen"),
    )
    return ranked.filter("chosen").drop("chosen")


def _find_candidate_pairs(
    texts: DataFrame,
    item_signatures: DataFrame,
    shingle_size: int,
    false_negative_rate: float,
) -> DataFrame:
    """Return the distinct (text ``key``, ``item``) pairs whose signatures collide."""

    def signature_length(overlap: Column) -> Column:
        return F.ceil(
            F.col("size_bound") * (1 - F.pow(false_negative_rate, 1 / overlap))
        ).cast("int")

    (min_overlap,) = item_signatures.agg(
        F.coalesce(F.min("overlap"), F.lit(1.0))
    ).first()
    sorted_hashes = F.sort_array(shingles("text", shingle_size, F.xxhash64))
    size_bound = F.pow(
        _PARTITION_RATIO, F.ceil(F.log(_PARTITION_RATIO, F.size("hashes")))
    )
    signature = F.slice("hashes", 1, signature_length(F.lit(min_overlap)))
    bands = (
        texts.select("key", sorted_hashes.alias("hashes"))
        .withColumn("size_bound", size_bound)
        .select(
            "key", "size_bound", F.posexplode_outer(signature).alias("place", "minhash")
        )
    )
    collisions = bloom_semi_join(bands, item_signatures, "minhash").join(
        item_signatures, "minhash"
    )
    # A non-nullable length stops Spark from recomputing each text's shingles for a null check.
    is_in_signature = F.col("place") < F.coalesce(
        signature_length(F.col("overlap")), F.lit(0)
    )
    return collisions.filter(is_in_signature).select("key", "item").distinct()


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    items: DataFrame,
    shingle_size: int,
    threshold: float,
) -> DataFrame:
    text_shingles = shingles(
        "text", shingle_size, lambda words: F.array_join(words, " ")
    )
    candidate_items = lookup(
        candidates,
        items.select("item", text_shingles.alias("wanted")),
        ["item"],
        "inner",
    )
    candidate_texts = bloom_semi_join(texts, candidates, "key").dropDuplicates(["key"])
    overlap_counts = candidate_items.join(
        candidate_texts.select("key", text_shingles.alias("held")), "key"
    ).select(
        "key",
        "item",
        F.size(F.array_intersect("held", "wanted")).alias("shared"),
        F.size("wanted").alias("size"),
    )
    verified_pairs = overlap_counts.filter(
        F.col("shared") >= _min_shared_shingles(F.col("size"), threshold)
    )
    return verified_pairs.select(
        "key", "item", (F.col("shared") / F.col("size")).alias("containment")
    )
