"""Write web pages to WARC archives with payload deduplication, and read archives into a DataFrame.

Tasks stream ``.warc.gz`` files directly through PyArrow file systems: a shared mount, HDFS, S3 or GCS.
"""

import base64
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coppice.llm.frames import column, store, utf8_bytes
from coppice.llm.warc_format import MAX_BLOCK_BYTES, read_records, serialize_record
from coppice.operators.joins import salted_join
from coppice.sources import filesystem

PAGE_ID_HEADER = "Page-ID"
# Standard WARC profile for a revisit whose payload is identical to that of the record it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
UNKNOWN_URL = "about:blank"
INVALID_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")

BUFFER_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

RECORD_SCHEMA = "archive string, offset long, headers map<string, string>, payload binary, problem string"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write one record per row to a new ``output_dir`` and return a manifest of ``archive`` and ``n_records``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest id is written as a response and the others as revisits of it. Null
    ids sort lowest, and rows tied for the largest id are all responses. A null URL becomes ``about:blank``; spaces
    and control characters in URLs are percent-encoded. Records are timestamped with ``captured_at``, which
    defaults to the current time. Other columns are ignored.

    Each task writes one archive to a hidden temporary file and then renames it, so a retry overwrites the output
    of the previous attempt.
    """
    spark = pages.sparkSession
    filesystem.make_folder(spark, output_dir)
    qualified_dir = filesystem.qualify_path(spark, output_dir)
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    hashed_df = pages.select(
        column(id_column).cast("long").alias("id"),
        F.coalesce(column(url_column).cast("string"), F.lit(UNKNOWN_URL)).alias("url"),
        utf8_bytes(html_column).alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    groups = hashed_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals_df = groups.agg(
        F.max(F.struct("id", "url")).alias("original"), F.count("*").alias("pages")
    )
    duplicated_df = store(originals_df.where("pages > 1").drop("pages"), "originals")

    is_revisit = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(
        F.col("original.id")
    )
    records_df = salted_join(
        hashed_df, duplicated_df, ["content"], ["id", "url"], "left"
    ).select(
        "id",
        "url",
        F.length("payload").alias("length"),
        F.unhex(F.sha1("payload")).alias("digest"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        F.when(is_revisit, F.col("original")).alias("original"),
    )
    written_df = records_df.mapInArrow(
        lambda batches: _write_archive(batches, qualified_dir, date),
        "archive string, n_records long",
    )
    manifest_df = store(written_df, "archives")
    filesystem.write_text(spark, f"{output_dir}/_SUCCESS", "")
    return manifest_df


def read_archives(
    spark: SparkSession, input_dir: str, *, max_block_bytes: int = MAX_BLOCK_BYTES
) -> DataFrame:
    """Read the ``.warc.gz`` files in a directory, one row per record. Each archive is streamed by a single task.

    Columns: ``archive``, ``offset``, ``headers`` (lowercase names), ``payload`` (without HTTP headers; null for
    revisits), ``problem``, and the header-derived ``record_type``, ``record_id``, ``refers_to_record``, ``url``,
    ``page_id`` and ``payload_digest``. Corrupt records don't affect other records; see ``warc_format.read_records``.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            yield from (
                pa.RecordBatch.from_pylist(rows, schema)
                for rows in _read_archive(path, max_block_bytes)
            )

    # Spark lists the files and assigns them to tasks by size. It doesn't open them because content isn't selected.
    paths_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(input_dir)
        .select("path")
    )
    headers = F.col("headers")
    return paths_df.mapInArrow(read_partition, RECORD_SCHEMA).withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "refers_to_record": headers["warc-refers-to"],
            "url": headers["warc-target-uri"],
            "page_id": headers[PAGE_ID_HEADER.lower()].try_cast("long"),
            "payload_digest": F.substring_index(
                headers["warc-payload-digest"], ":", -1
            ),
        }
    )


def build_archive_index(records: DataFrame) -> DataFrame:
    """Index the output of ``read_archives``: drop headers and payloads, and resolve each revisit to its response.

    Adds ``payload_bytes`` (the full payload size) and ``refers_to`` (the response's page id). Revisits whose
    response is missing or corrupt are flagged in ``problem``.
    """
    sized_df = records.withColumn("payload_bytes", F.length("payload").cast("long"))
    metadata_df = store(sized_df.drop("headers", "payload"), "records")
    responses_df = (
        metadata_df.where("record_type = 'response' AND problem IS NULL")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("original_bytes"),
        )
    )
    joined_df = salted_join(
        metadata_df, responses_df, ["refers_to_record"], ["archive", "offset"], "left"
    )
    orphan_error = F.when(
        F.expr("record_type = 'revisit' AND original_bytes IS NULL"),
        F.lit("the response is missing"),
    )
    resolved_columns = {
        "payload_bytes": F.coalesce("payload_bytes", "original_bytes"),
        "problem": F.coalesce("problem", orphan_error),
    }
    return joined_df.withColumns(resolved_columns).select(
        *metadata_df.columns, "refers_to"
    )


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    """Convert a Hadoop-qualified path to a PyArrow file system and path."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def _write_archive(
    batches: Iterator[pa.RecordBatch], output_dir: str, date: str
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(batch.to_pylist() for batch in batches)
    if (first_page := next(pages, None)) is None:
        return
    (arrow_fs, fs_path), task_context = _resolve_path(output_dir), TaskContext.get()
    filename = f"part-{task_context.partitionId():05}.warc.gz"
    temp_path = f"{fs_path}/_{filename}.{task_context.taskAttemptId()}"
    record_count = 0
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as archive:
        for page in chain([first_page], pages):
            archive.write(_serialize_page(page, date))
            record_count += 1
    arrow_fs.move(temp_path, f"{fs_path}/{filename}")
    yield pa.record_batch(
        {"archive": [f"{output_dir}/{filename}"], "n_records": [record_count]}
    )


def _serialize_page(page: dict, date: str) -> bytes:
    def make_record_id(row: dict) -> str:
        name = f"{row['id']} {page['digest'].hex()} {date} {row['url']}"
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"

    def encode_url(row: dict) -> str:
        return INVALID_URL_CHARS.sub(lambda match: quote(match[0]), row["url"])

    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_url(page),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(page["digest"]).decode(),
        PAGE_ID_HEADER: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers["WARC-Profile"] = REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(original)
        headers["WARC-Refers-To-Target-URI"] = encode_url(original)
        headers["WARC-Refers-To-Date"] = date
    return serialize_record(
        headers, HTTP_HEADERS % page["length"] + (page["payload"] or b"")
    )


def _read_archive(path: str, max_block_bytes: int) -> Iterator[list[dict]]:
    arrow_fs, fs_path = _resolve_path(path)
    rows, buffered_bytes = [], 0
    with io.BufferedReader(arrow_fs.open_input_file(fs_path), BUFFER_BYTES) as archive:
        for record in read_records(archive, max_block_bytes):
            rows.append({"archive": path, **record._asdict()})
            buffered_bytes += (
                len(path)
                + len(record.payload or b"")
                + sum(map(len, record.headers.values()))
            )
            if buffered_bytes >= BATCH_BYTES:
                yield rows
                rows, buffered_bytes = [], 0
    yield rows
