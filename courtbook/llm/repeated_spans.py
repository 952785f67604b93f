"""Remove long repeated word spans using De Bruijn graph compaction.

1. Each ``k``-gram is an edge from its first ``k - 1`` words to its last ``k - 1``. Edges are counted
   by fingerprint, and consecutive repeated edges in a text form a walk.
2. A node is a junction if walks enter or leave it by different edges, or end there. Joining walks
   to junctions splits them into nonbranching paths. Every occurrence of an edge then belongs to an
   occurrence of the same complete path, so a path of any length takes a single row.
3. Each path is verified against the words at its source offsets. A path whose words occur only
   once is a false positive from a fingerprint collision and is excluded from its walk.
"""

from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbook.llm.batches import Words, iter_batch_slices
from courtbook.llm.counting import BlockConfig, BlockCounts, with_corpus_counts
from courtbook.llm.expressions import text_key
from courtbook.llm.rows import pack_columns, checkpoint_and_free_shuffle, unpack_columns
from courtbook.operators.joins import lookup
from courtbook.runtime.scratch import release

_WALK_SCHEMA = "key binary, copies long, start long, edges long, passage binary"
_VISIT_SCHEMA = "walk long, step long, node long, way long"
_PATH_SCHEMA = "walk long, copies long, first long, last long, digest binary"
_CLEANED_TEXT_SCHEMA = "text string, n_words long, n_removed long"


def remove_repeated_spans(
    docs: DataFrame, window: int = 35, block_config: BlockConfig = BlockConfig()
) -> DataFrame:
    """Remove every word of ``text`` that is part of a repeated sequence of ``window`` words.

    Words are split on ASCII whitespace. All occurrences are removed, including those within one
    text and in duplicate rows. Repeats are detected on the original input, and the remaining text
    keeps its whitespace. Adds the columns ``n_words``, ``n_removed`` and ``spans``, the removed
    word ranges from ``start`` (inclusive) to ``end`` (exclusive). Adjacent spans may overlap.

    Returns one row per input row. A null text stays null and has zero words, and a text shorter
    than the window is unchanged.
    Empty input gives empty output, and new columns overwrite input columns of the same name.
    """
    if window < 2:
        raise ValueError("A window must have at least two words")
    (corpus_bytes,) = docs.agg(F.sum(F.octet_length("text"))).first()
    count_edges = partial(_tally_edges, window=window)
    raw_walks = with_corpus_counts(
        docs, corpus_bytes or 0, count_edges, _WALK_SCHEMA, block_config
    )
    walks = checkpoint_and_free_shuffle(
        raw_walks.withColumn("walk", F.monotonically_increasing_id())
    )
    cuts = checkpoint_and_free_shuffle(_find_junction_cuts(walks, window))
    spans = checkpoint_and_free_shuffle(
        _find_verified_spans(walks, _compact_paths(walks, cuts, window), window)
    )
    release(walks, cuts)

    packed_df = lookup(pack_columns(docs, key=text_key("text")), spans, ["key"])
    packed_df = packed_df.withColumn("spans", F.coalesce("spans", F.array()))
    cleaned = F.arrow_udf(_remove_spans, _CLEANED_TEXT_SCHEMA)("row.text", "spans")
    output_cols = {
        name: F.col("remainder")[name] for name in ("text", "n_words", "n_removed")
    }
    return unpack_columns(
        packed_df.withColumn("remainder", cleaned), **output_cols, spans=F.col("spans")
    )


def _tally_edges(block: pa.Table, window: int) -> BlockCounts:
    words = Words.verbatim(block["text"])
    edges = words.windows(window)
    fingerprints, inverse = np.unique(edges.fingerprints, return_inverse=True)
    copies = block["copies"].to_numpy()

    def build_walks(corpus_counts: np.ndarray) -> pa.Table:
        repeated = np.flatnonzero(corpus_counts[inverse] > 1)
        run_starts = np.flatnonzero(
            (np.diff(repeated, prepend=-2) > 1) | (edges.place[repeated] == 0)
        )
        run_lengths = np.diff(run_starts, append=len(repeated))
        text_idx = edges.text[repeated[run_starts]]
        start = edges.place[repeated[run_starts]]
        first_word = words.first_words[text_idx] + start
        byte_ranges = zip(
            words.starts[first_word],
            words.ends[first_word + run_lengths + window - 2],
            strict=True,
        )
        passages = [
            b" ".join(words.data[begin:end].split()) for begin, end in byte_ranges
        ]
        return pa.table(
            {
                "key": block["key"].take(text_idx),
                "copies": copies[text_idx],
                "start": start,
                "edges": run_lengths,
                "passage": pa.array(passages, pa.binary()),
            }
        )

    return BlockCounts(
        fingerprints,
        np.bincount(inverse, copies[edges.text]).astype(np.int64),
        build_walks,
    )


def _map_passages(
    walks: DataFrame, transform: Callable[[pa.RecordBatch, Words], dict], schema: str
) -> DataFrame:
    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["passage"]):
                yield pa.record_batch(
                    transform(
                        batch[row_slice], Words.verbatim(batch["passage"][row_slice])
                    )
                )

    return walks.mapInArrow(transform_batches, schema)


def _find_junction_cuts(walks: DataFrame, window: int) -> DataFrame:
    """Return the ``cuts`` of each ``walk``: the edge offsets where it passes through a junction."""

    def visit_nodes(batch: pa.RecordBatch, words: Words) -> dict:
        nodes = words.windows(window - 1)
        # An n-gram one word longer than an edge identifies both the incoming and outgoing edge.
        transitions = np.zeros_like(nodes.fingerprints)
        is_interior = (nodes.place > 0) & (
            nodes.place < batch["edges"].to_numpy()[nodes.text]
        )
        transitions[is_interior] = words.windows(window + 1).fingerprints | 1
        return {
            "walk": batch["walk"].to_numpy()[nodes.text],
            "step": nodes.place,
            "node": nodes.fingerprints.view(np.int64),
            "way": transitions.view(np.int64),
        }

    visits = _map_passages(
        walks.select("walk", "edges", "passage"), visit_nodes, _VISIT_SCHEMA
    )
    nodes = visits.groupBy("node").agg((F.min("way") != F.max("way")).alias("branches"))
    junction_visits = lookup(
        visits.filter(F.col("way") != 0), nodes.filter("branches"), ["node"], "semi"
    )
    return junction_visits.groupBy("walk").agg(
        F.sort_array(F.collect_list("step")).alias("cuts")
    )


def _compact_paths(walks: DataFrame, cuts: DataFrame, window: int) -> DataFrame:
    """Split walks into nonbranching paths from node ``first`` to ``last``, and hash their words."""

    def extract_paths(batch: pa.RecordBatch, words: Words) -> dict:
        row_idx = batch["stops"].value_parent_indices().to_numpy()
        boundaries = batch["stops"].flatten().to_numpy()
        path_starts = np.flatnonzero(row_idx[:-1] == row_idx[1:])
        row_idx = row_idx[path_starts]
        first = boundaries[path_starts]
        last = boundaries[path_starts + 1]
        byte_starts = words.starts[words.first_words[row_idx] + first].tolist()
        byte_ends = words.ends[words.first_words[row_idx] + last + window - 2].tolist()
        path_texts = (
            words.data[begin:end]
            for begin, end in zip(byte_starts, byte_ends, strict=True)
        )
        return {
            "walk": batch["walk"].take(row_idx),
            "copies": batch["copies"].take(row_idx),
            "first": first,
            "last": last,
            "digest": [blake2b(path, digest_size=16).digest() for path in path_texts],
        }

    boundaries = F.concat(
        F.array(F.lit(0)), F.coalesce("cuts", F.array()), F.array("edges")
    )
    segmented_walks = walks.join(cuts, "walk", "left").withColumn("stops", boundaries)
    return _map_passages(
        segmented_walks.select("walk", "copies", "passage", "stops"),
        extract_paths,
        _PATH_SCHEMA,
    )


def _find_verified_spans(walks: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """Return the repeated ``spans`` for each text ``key``, excluding false-positive paths."""
    location_aggs = [F.min(name).alias(name) for name in ("walk", "first", "last")]
    path_counts = paths.groupBy("digest").agg(
        F.sum("copies").alias("occurrences"), *location_aggs
    )
    false_positives = (
        path_counts.filter(F.col("occurrences") == 1)
        .groupBy("walk")
        .agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("gaps"))
    )
    segments = F.arrays_zip(
        F.concat(F.array(F.lit(0)), F.coalesce("gaps.last", F.array())).alias("first"),
        F.concat(F.coalesce("gaps.first", F.array()), F.array("edges")).alias("last"),
    )
    verified_df = walks.join(false_positives, "walk", "left").select(
        "key", "start", F.inline(segments)
    )
    span = F.struct(
        (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("last") + window - 1).alias("end"),
    )
    by_text = verified_df.filter(F.col("first") < F.col("last")).groupBy("key")
    return by_text.agg(F.sort_array(F.collect_list(span)).alias("spans"))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_slice(texts[row_slice], spans[row_slice])
            for row_slice in iter_batch_slices(texts)
        ]
    )


def _remove_spans_from_slice(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    """Remove each span along with its trailing whitespace."""
    words = Words.verbatim(texts)
    word_starts = np.append(words.starts, len(words.data))
    cleaned_texts = []
    removed_counts = np.zeros(len(texts), np.int64)
    for row_idx, row_spans in enumerate(spans.to_pylist()):
        row_word_starts = word_starts[words.first_words[row_idx] :]
        segments = []
        byte_offset = words.text_starts[row_idx]
        prev_end = 0
        for span in row_spans:
            segments.append(words.data[byte_offset : row_word_starts[span["start"]]])
            removed_counts[row_idx] += span["end"] - max(span["start"], prev_end)
            byte_offset = row_word_starts[span["end"]]
            prev_end = span["end"]
        segments.append(words.data[byte_offset : words.text_starts[row_idx + 1] - 1])
        cleaned_texts.append(b"".join(segments))
    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    text = pa.array(cleaned_texts, pa.binary(), mask=is_null).view(pa.string())
    fields = {"text": text, "n_words": words.counts, "n_removed": removed_counts}
    return pa.record_batch(fields).to_struct_array()
