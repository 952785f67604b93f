"""Write and read deduplicated WARC web archives, and resolve their revisit records.

The record that stores each payload is chosen from the headers alone, shuffled by payload digest.
All I/O uses Spark's built-in readers and writers, so any storage that Spark supports works and task
retries do not produce duplicate records.
"""

import gzip
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from courtbook.llm.batches import iter_batch_slices
from courtbook.llm.rows import pack_columns, checkpoint_and_free_shuffle, unpack_columns
from courtbook.llm.warc import format_record, parse_archive
from courtbook.operators.joins import lookup
from courtbook.operators.ranking import top_k
from courtbook.operators.reshape import union_all
from courtbook.runtime import files
from courtbook.runtime.scratch import release

_CAPTURE_KEY = ["digest", "page_id", "url"]
_HEADER_FIELDS = [
    ("record_id", pa.string()),
    ("record_type", pa.string()),
    ("page_id", pa.int64()),
    ("url", pa.string()),
    ("date", pa.string()),
    ("payload_digest", pa.string()),
    ("payload_bytes", pa.int64()),
]
_BATCH_BYTES = 8 << 20
_COPIES_PER_CHUNK = 10_000


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: datetime | None = None,
    content_type: str = "text/html; charset=utf-8",
    min_revisit_bytes: int = 0,
    records_per_file: int = 10_000,
) -> None:
    """Write one record per (``page_id``, ``url``, binary ``payload``) row to a new ``output_dir``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest
    (page id, URL) becomes the response, and all others, including its exact duplicates, become
    revisits. A null payload is treated as empty, a null id sorts lowest and is omitted from the
    headers, and a missing URL is written as about:blank. All records are timestamped with ``date``
    (default: now). Empty input produces no records. Other columns are ignored regardless of name.
    """
    payload = F.coalesce("payload", F.lit(b""))
    captures = pages.select(
        F.unhex(F.sha1(payload)).alias("digest"),
        F.col("page_id").cast("long"),
        "url",
        F.octet_length(payload).alias("payload_bytes"),
        payload.alias("payload"),
    )
    headers = checkpoint_and_free_shuffle(
        captures.groupBy(*_CAPTURE_KEY, "payload_bytes").count()
    )
    revisit_headers = checkpoint_and_free_shuffle(
        _get_revisit_headers(headers.where(F.col("payload_bytes") >= min_revisit_bytes))
    )
    duplicated_originals = lookup(
        captures, revisit_headers.where("first_copy = 1"), _CAPTURE_KEY, "semi"
    )
    records = union_all(
        [
            lookup(captures, revisit_headers, _CAPTURE_KEY, "anti"),
            duplicated_originals.dropDuplicates(_CAPTURE_KEY),
            _explode_revisits(revisit_headers),
        ]
    )
    record_id = _record_id(F.col("page_id"), F.col("url"), F.coalesce("copy", F.lit(0)))
    timestamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records_with_id = records.withColumn("record_id", record_id)
    _write_records(
        records_with_id, output_dir, timestamp, content_type, records_per_file
    )
    release(headers, revisit_headers)


def read_archives(
    spark: SparkSession, input_dir: str, with_payload: bool = True
) -> DataFrame:
    """Read responses and revisits from the WARC files in ``input_dir``. Fails on corrupt files.

    A response's digest and size are computed from its payload. A revisit has no payload or size
    until it is resolved. Each task holds one file and one batch of its records in memory at a time.
    """
    schema = pa.schema(_HEADER_FIELDS + [("payload", pa.binary())] * with_payload)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            records, buffered_bytes = [], 0
            for record in parse_archive(content.as_py()):
                records.append(record)
                buffered_bytes += 1024 + (record["payload_bytes"] or 0)
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(records, schema)

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return (
        reader.load(input_dir)
        .select("content")
        .mapInArrow(parse_batches, from_arrow_schema(schema))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to responses on payload digest and set ``refers_to`` to the response's page id.

    Each revisit also gets the response's ``payload_bytes`` and, if the column exists, ``payload``.
    If several responses match, the one with the largest page id is used; if none do, all three
    columns stay null. Rewriting the result deduplicates across separately written archives.
    """
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.where(F.col("record_type") == "response").select(
        F.col("payload_digest").alias("digest"),
        F.struct("page_id", *payload_columns).alias("original"),
    )
    originals = top_k(responses, ["digest"], [F.desc("original.page_id")], 1)
    joined = lookup(
        pack_columns(records, digest=F.col("payload_digest")), originals, ["digest"]
    )
    return unpack_columns(
        joined,
        **{
            name: F.coalesce(f"row.{name}", f"original.{name}")
            for name in payload_columns
        },
        refers_to=F.when(
            F.col("row.record_type") == "revisit", F.col("original.page_id")
        ),
    )


def _get_revisit_headers(headers: DataFrame) -> DataFrame:
    """Return headers whose copies from index ``first_copy`` onward are revisits of ``original``."""
    page_key = F.struct("page_id", "url")
    payloads = headers.groupBy("digest").agg(
        F.max(page_key).alias("original"), F.sum("count").alias("n")
    )
    duplicates = lookup(
        headers, payloads.where(F.col("n") > 1).drop("n"), ["digest"], "inner"
    )
    with_first_copy = duplicates.withColumn(
        "first_copy", page_key.eqNullSafe(F.col("original")).cast("long")
    )
    return with_first_copy.where(F.col("first_copy") < F.col("count"))


def _explode_revisits(revisit_headers: DataFrame) -> DataFrame:
    """Explode to one row per revisit, splitting large copy counts across tasks to avoid skew."""
    last_copy = F.col("count") - 1
    chunk_starts = F.explode(
        F.sequence("first_copy", last_copy, F.lit(_COPIES_PER_CHUNK))
    )
    copy_indices = F.sequence(
        "start", F.least(last_copy, F.col("start") + _COPIES_PER_CHUNK - 1)
    )
    original = F.col("original")
    return (
        revisit_headers.withColumn("start", chunk_starts)
        .repartition(*_CAPTURE_KEY, "start")
        .select(
            *_CAPTURE_KEY,
            "payload_bytes",
            F.explode(copy_indices).alias("copy"),
            _record_id(original["page_id"], original["url"], F.lit(0)).alias(
                "original_id"
            ),
            original["url"].alias("original_url"),
        )
    )


def _record_id(page_id: Column, url: Column, copy_index: Column) -> Column:
    """Derive a deterministic version 8 UUID from the record key, so it is stable across retries."""
    record_key = F.struct(
        "digest", page_id.alias("page_id"), url.alias("url"), copy_index.alias("copy")
    )
    uuid_pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(
        F.sha2(F.to_json(record_key), 256), uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _write_records(
    records: DataFrame,
    output_dir: str,
    date: str,
    content_type: str,
    records_per_file: int,
) -> None:
    """Write concatenated gzip members using the text writer, which appends a separator to each row.

    A member under 16 MiB ends in a zero byte, so that byte is stripped and used as the separator.
    A larger member is padded with an empty member, which decompresses to nothing.
    """

    def encode_line(capture: dict) -> bytes:
        member = format_record(capture, date, content_type)
        return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(batch["payload"]):
                lines = pa.array(
                    map(encode_line, batch[row_slice].to_pylist()), pa.binary()
                )
                yield pa.record_batch({"line": lines})

    lines = records.mapInArrow(serialise_batches, "line binary").select(
        F.col("line").cast("string")
    )
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        output_dir, "none", lineSep="\0"
    )
    for path in files.glob_paths(records.sparkSession, f"{output_dir}/part-*.txt"):
        files.rename(records.sparkSession, path, f"{path.removesuffix('.txt')}.warc.gz")
