"""Tests for WARC round trips, the on-disk format, and the job against its reference SQL."""

import gzip
import re
import zlib
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from courtbook.llm import jobs
from courtbook.llm.archives import read_archives, resolve_revisits, write_archives
from courtbook.llm.definitions import WEB_ARCHIVES_SQL
from courtbook.llm.warc import parse_archive
from tests.llm.support import create_df, run_sql
from tests.support.comparison import values

CAPTURE_SCHEMA = "page_id long, url string, payload binary"
# This payload and the URL with a line break are synthetic inputs that mimic WARC syntax.
WARC_LIKE_PAYLOAD = b"\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00\xff\x1f\x8b"


def read_gzip_members(archive_dir):
    for path in archive_dir.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            yield decompressor.decompress(remaining)
            remaining = decompressor.unused_data


def test_payloads_round_trip_and_are_deduplicated_on_disk(spark, tmp_path):
    rows = [
        (i, f"http://a.example/{i}", WARC_LIKE_PAYLOAD * (i % 3)) for i in range(20)
    ]
    rows += [
        (20, "http://a.example/é\r\nWARC-Type: revisit", b"x" * (17 << 20)),
        (21, None, None),
    ]
    pages = create_df(spark, rows + rows[19:20], CAPTURE_SCHEMA).withColumn(
        "digest", F.lit("own")
    )
    archive_dir = tmp_path / "archives"
    date = datetime(2020, 1, 2, tzinfo=timezone.utc)
    write_archives(pages, str(archive_dir), date, records_per_file=4)

    restored = values(
        resolve_revisits(read_archives(spark, str(archive_dir))), "page_id payload"
    )
    assert restored == sorted(
        (page_id, payload or b"") for page_id, _, payload in rows + rows[19:20]
    )
    records = [member for member in read_gzip_members(archive_dir) if member]
    prefixes = [record[:700].decode("latin-1") for record in records]
    headers = [dict(re.findall(r"\n(.+?): (.*)\r", prefix)) for prefix in prefixes]
    response_ids = {
        header["WARC-Record-ID"]
        for header in headers
        if header["WARC-Type"] == "response"
    }
    assert all(record.startswith(b"WARC/1.1\r\n") for record in records)
    assert (
        len({header["WARC-Record-ID"] for header in headers}) == 23
        and len(response_ids) == 4
    )
    assert {
        header["WARC-Refers-To"]
        for header in headers
        if header["WARC-Type"] == "revisit"
    } < response_ids
    assert {header["WARC-Date"] for header in headers} == {"2020-01-02T00:00:00Z"}


def test_small_payloads_are_not_deduplicated_until_rewritten_without_threshold(
    spark, tmp_path
):
    pages = create_df(
        spark,
        [(i, "u", b"tiny" if i < 2 else b"larger") for i in range(4)],
        CAPTURE_SCHEMA,
    )
    write_archives(pages, f"{tmp_path}/first", min_revisit_bytes=5)
    first_df = resolve_revisits(read_archives(spark, f"{tmp_path}/first"))
    assert values(first_df, "page_id refers_to") == [
        (0, None),
        (1, None),
        (2, 3),
        (3, None),
    ]
    write_archives(first_df, f"{tmp_path}/second")
    second_df = resolve_revisits(read_archives(spark, f"{tmp_path}/second"))
    assert values(second_df, "page_id refers_to") == [
        (0, 1),
        (1, None),
        (2, 3),
        (3, None),
    ]


@pytest.mark.parametrize("size", [40, 0])
def test_job_matches_reference_sql(spark, corpus, size):
    rows = [(None, None, "é1"), (-1, "", None), (-2, "u", ""), (None, "u", "own")]
    rows += [(99, "u", "é2")] * 3
    rows += [(i, f"http://a.example/{i}", f"é{min(i, 9)}") for i in range(30)]
    pages = create_df(spark, rows[:size], "page_id long, url string, html string")
    expected = run_sql(WEB_ARCHIVES_SQL, pages=pages.toArrow())
    assert Counter(values(jobs.web_archives(spark, corpus(pages=pages)))) == Counter(
        expected
    )


def test_parses_third_party_records_and_raises_on_corruption():
    # These records are synthetic, and the last two cases corrupt them on purpose.
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    response = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n dns:a.example\r\n"
        b"WARC-Block-Digest: sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5\r\n"
        b"Content-Length: 3\r\n\r\nabc\r\n\r\n"
    )
    (record,) = parse_archive(gzip.compress(warcinfo + response))
    assert (record["url"], record["payload"], record["page_id"]) == (
        "dns:a.example",
        b"abc",
        None,
    )
    for corrupted in (response[:-5], response.replace(b"abc", b"abd")):
        with pytest.raises(ValueError, match="damaged"):
            list(parse_archive(corrupted))
