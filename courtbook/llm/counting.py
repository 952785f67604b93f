"""Exact corpus-wide n-gram counts, returned to the texts that contain each n-gram.

A corpus has one n-gram per word, so shuffling a row for each would move several times more data
than the text itself. Instead, distinct texts are hash-partitioned into blocks of a few megabytes.
Each block pre-aggregates its fingerprints and sends them in packets, at eight bytes per
fingerprint, to the groups that own them. Those groups sum the counts and respond to each packet
with the totals, in packet order.

A group exchanges packets with at most ``fan_out`` others. With more blocks than that, packets are
routed over several hops and merged at each one. This keeps packets large and bounds skew: no group
receives a fingerprint more than ``fan_out`` times, regardless of its frequency.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbook.llm.expressions import text_key

_PACKET_SCHEMA = "block long, sender long, fingerprints binary, counts binary"
_RESPONSE_SCHEMA = "block long, sender long, counts binary"


class BlockConfig(NamedTuple):
    """Target block size and maximum fan-out of the packet exchange."""

    block_bytes: int = 4 << 20
    fan_out: int = 4096

    def route(self, corpus_bytes: int) -> list[int]:
        """Return the fan-out of each hop. Their product is the number of blocks."""
        num_blocks = max(1, math.ceil(corpus_bytes / self.block_bytes))
        num_hops = math.ceil(math.log(num_blocks, self.fan_out))
        return [math.ceil(num_blocks ** (1 / num_hops)) for _ in range(num_hops)]


class BlockCounts(NamedTuple):
    """A block's distinct fingerprints, their local counts, and a callback for the global totals."""

    fingerprints: np.ndarray
    counts: np.ndarray
    finish: Callable[[np.ndarray], pa.Table]


def with_corpus_counts(
    texts: DataFrame,
    corpus_bytes: int,
    count_block: Callable[[pa.Table], BlockCounts],
    schema: str,
    block_config: BlockConfig,
) -> DataFrame:
    """Deduplicate ``text``, count fingerprints per block, and finish each block with global totals.

    ``count_block`` receives the columns ``key``, ``text`` and ``copies``. It must return the
    fingerprints in ascending order, because it runs once for sending and once for receiving.
    """
    route = block_config.route(corpus_bytes)
    keyed_df = texts.filter(F.col("text").isNotNull()).select(
        text_key("text").alias("key"), "text"
    )
    blocks_df = (
        keyed_df.mapInArrow(
            _deduplicate_batches, "key binary, text string, copies long"
        )
        .withColumn("block", F.pmod(F.xxhash64("key"), F.lit(math.prod(route))))
        .repartition("block")
        .groupBy("block", "key")
        .agg(F.first("text").alias("text"), F.sum("copies").alias("copies"))
    )
    return _exchange_counts(blocks_df, count_block, schema, route, stride=1)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = pc.dictionary_encode(batch["key"]).indices.to_numpy()
        _, first_indices, copies = np.unique(
            codes, return_index=True, return_counts=True
        )
        yield batch.take(first_indices).append_column("copies", pa.array(copies))


def _exchange_counts(
    df: DataFrame,
    count_block: Callable[[pa.Table], BlockCounts],
    schema: str,
    route: list[int],
    stride: int,
) -> DataFrame:
    """Exchange counts recursively. Each hop replaces one block id digit with the fingerprint's."""
    groups = df.groupBy("block")

    def finish_locally(table: pa.Table) -> pa.Table:
        local = count_block(table)
        return local.finish(local.counts)

    if not route:
        return groups.applyInArrow(finish_locally, schema)
    radix = route[0]

    def partition_by_digit(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        digits = (fingerprints // stride % radix).astype(np.min_scalar_type(radix))
        return np.argsort(digits, kind="stable"), np.bincount(digits, minlength=radix)

    def build_packets(table: pa.Table) -> pa.Table:
        local = count_block(table)
        sender = table["block"][0].as_py()
        order, sizes = partition_by_digit(local.fingerprints)
        parts = np.split(order, np.cumsum(sizes)[:-1])
        return pa.table(
            {
                "block": sender
                + (np.arange(radix) - sender // stride % radix) * stride,
                "sender": np.full(radix, sender),
                "fingerprints": [local.fingerprints[part].tobytes() for part in parts],
                "counts": [_compress_counts(local.counts[part]) for part in parts],
            }
        )

    def apply_responses(table: pa.Table, responses: pa.Table) -> pa.Table:
        local = count_block(table)
        totals = np.empty_like(local.counts)
        totals[partition_by_digit(local.fingerprints)[0]] = _decompress_counts(
            responses.sort_by("sender")
        )
        return local.finish(totals)

    packets_df = groups.applyInArrow(build_packets, _PACKET_SCHEMA)
    responses_df = _exchange_counts(
        packets_df, _aggregate_packets, _RESPONSE_SCHEMA, route[1:], stride * radix
    )
    return groups.cogroup(responses_df.groupBy("block")).applyInArrow(
        apply_responses, schema
    )


def _aggregate_packets(packets: pa.Table) -> BlockCounts:
    parts = [
        np.frombuffer(part, np.uint64) for part in packets["fingerprints"].to_pylist()
    ]
    fingerprints, inverse = np.unique(np.concatenate(parts), return_inverse=True)

    def build_responses(totals: np.ndarray) -> pa.Table:
        packet_totals = np.split(
            totals[inverse], np.cumsum([len(part) for part in parts])[:-1]
        )
        counts = [_compress_counts(part) for part in packet_totals]
        return pa.table(
            {"block": packets["sender"], "sender": packets["block"], "counts": counts}
        )

    return BlockCounts(
        fingerprints,
        np.bincount(inverse, _decompress_counts(packets)).astype(np.int64),
        build_responses,
    )


def _compress_counts(counts: np.ndarray) -> bytes:
    return zstandard.compress(counts.tobytes(), 1)


def _decompress_counts(packets: pa.Table) -> np.ndarray:
    parts = map(zstandard.decompress, packets["counts"].to_pylist())
    return np.frombuffer(b"".join(parts), np.int64)
