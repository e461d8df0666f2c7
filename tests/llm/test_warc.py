import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coppice.llm import queries, warc
from coppice.llm.warc_format import labelled_digest, read_records, serialize_record
from coppice.sources.tables import read_table
from tests.llm.support import make_df, sort_rows, random_text

PAGE_SCHEMA = "page_id long, url string, html string"
INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "problem",
)

# Synthetic test pages; one mimics WARC record framing and one attempts header injection through its URL.
EDGE_CASE_PAGES = [
    (1, "https://example.org/é", "<p>héllo</p>"),
    (9, "https://example.org/b", "<p>héllo</p>"),
    (9, "https://example.org/b", "<p>héllo</p>"),
    (None, None, "<p>héllo</p>"),
    (None, "", "nameless"),
    (2, "https://example.org/\r\nPage-ID: 77", None),
    (3, None, ""),
    (4, "https://example.org/c", "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"),
    (5, "https://example.org/long", random_text(0, 200_000)),
    *((key, "https://example.org/same", "the same page") for key in range(100, 400)),
]


def expected_rows(pages, min_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in pages
            if other_id is not None and (other_html or "") == (html or "")
        ]
        canonical_id = max(matching_ids, default=page_id)
        is_revisit = page_id != canonical_id and len(payload) >= min_bytes
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("revisit", canonical_id) if is_revisit else ("response", None)
        ), None


def make_warc_member(payload):
    return serialize_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": labelled_digest(payload)},
        payload,
    )


@pytest.mark.parametrize("min_bytes", [0, 13])
def test_edge_case_pages_round_trip(spark, tmp_path, min_bytes):
    archive_dir = str(tmp_path / "with space %20")
    pages = make_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA).withColumn(
        "payload", F.lit("stale")
    )
    manifest = warc.write_archives(pages, archive_dir, min_revisit_bytes=min_bytes)
    assert sum(row.n_records for row in manifest.collect()) == len(EDGE_CASE_PAGES)

    records = warc.read_archives(spark, archive_dir)
    assert sort_rows(
        warc.build_archive_index(records).select(*INDEX_COLUMNS).collect()
    ) == sort_rows(expected_rows(EDGE_CASE_PAGES, min_bytes))
    payloads = {
        row.payload for row in records.filter("record_type = 'response'").collect()
    }
    assert payloads == {(html or "").encode() for *_, html in EDGE_CASE_PAGES}


def test_writes_standard_gzipped_warc(spark, output):
    page = make_df(spark, [(1, "https://example.org/a b", "hi")], PAGE_SCHEMA)
    warc.write_archives(page, output, captured_at=datetime(2024, 5, 6, tzinfo=UTC))
    [archive] = Path(output).glob("*.warc.gz")
    header, block = gzip.decompress(archive.read_bytes()).split(b"\r\n\r\n", 1)
    expected_lines = {
        "WARC/1.1",
        "WARC-Date: 2024-05-06T00:00:00Z",
        "WARC-Target-URI: https://example.org/a%20b",
    }
    assert expected_lines | {f"Content-Length: {len(block) - 4}"} <= set(
        header.decode().split("\r\n")
    )
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        b"\r\n\r\nhi\r\n\r\n"
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(page, output)


# Records that are deliberately corrupted for the test.
@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (make_warc_member(b"middle")[:-30] + b"\xff" * 30, "damaged gzip member"),
        (
            make_warc_member(random.Random(0).randbytes(50_000))[:20_000],
            "damaged gzip member",
        ),
        (b"noise\x1f\x8b\x08noise" * 2_000, "damaged gzip member"),
        (
            gzip.compress(
                gzip.decompress(make_warc_member(b"middle")).replace(
                    b"middle", b"muddle"
                )
            ),
            "wrong block digest",
        ),
        (
            serialize_record(
                {"WARC-Payload-Digest": labelled_digest(b"other")}, b"middle"
            ),
            "wrong payload digest",
        ),
        (
            gzip.compress(
                gzip.decompress(make_warc_member(b"middle")).replace(
                    b"Length: 6", b"Length: 5"
                )
            ),
            "doesn't end where",
        ),
        (
            gzip.compress(b"WARC/1.1\r\nContent-Length: 99999999999\r\n\r\n"),
            "too large",
        ),
        (gzip.compress(b"WARC/1.1\r\nno colon"), "malformed"),
        (gzip.compress(b"x" * 100_000), "no WARC version"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reports_corrupt_record_without_losing_adjacent_records(damaged, problem):
    first, middle, last = read_records(
        io.BytesIO(make_warc_member(b"first") + damaged + make_warc_member(b"last"))
    )
    assert (first.payload, first.problem, last.payload, last.problem) == (
        b"first",
        None,
        b"last",
        None,
    )
    assert problem in middle.problem
    assert (middle.offset, last.offset) == (
        len(make_warc_member(b"first")),
        len(make_warc_member(b"first") + damaged),
    )


def test_reads_records_incrementally():
    archive = io.BytesIO(
        b"".join(
            make_warc_member(random.Random(seed).randbytes(1_000))
            for seed in range(500)
        )
    )
    next(read_records(archive))
    assert archive.tell() < 20_000


def test_reports_truncated_archive_and_orphaned_revisit(spark, tmp_path):
    revisit = serialize_record(
        {"WARC-Type": "revisit", "WARC-Refers-To": "<urn:uuid:gone>"}, b""
    )
    (tmp_path / "a.warc.gz").write_bytes(revisit + make_warc_member(b"cut")[:-9])
    first, second = (
        warc.build_archive_index(warc.read_archives(spark, str(tmp_path)))
        .orderBy("offset")
        .collect()
    )
    assert (
        first.problem == "the response is missing" and "ends inside" in second.problem
    )


def test_empty_input_returns_no_rows(spark, output):
    assert warc.write_archives(make_df(spark, [], PAGE_SCHEMA), output).collect() == []
    assert warc.build_archive_index(warc.read_archives(spark, output)).collect() == []


def test_query_matches_source_pages(spark, small_tables):
    pages = read_table(spark, small_tables, "pages").collect()
    assert sort_rows(
        queries.warc_round_trip(spark, small_tables).collect()
    ) == sort_rows(expected_rows(pages))
