"""Write web pages to WARC archives and read archives into a DataFrame, tolerating corruption.

Tasks stream files directly through Arrow file systems: local or mounted directories, HDFS, S3,
GCS and Azure. Spark lists the archives and assigns them to partitions by size.
"""

from __future__ import annotations

import io
import logging
import os
import re
import string
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from parcelproof.functions import derive, project, summarize
from parcelproof.llm.rows import pack_row_struct, unpack_row_struct
from parcelproof.llm.warc_format import (
    BLANK_LINE,
    Gap,
    gzip_member,
    labelled_digest,
    serialize_record,
    recover_records,
)
from parcelproof.operators.joins import lookup_join
from parcelproof.sources.folders import Folder, materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)

_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)
_BUFFER_BYTES = 2**20
_BATCH_BYTES = 2**23


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new folder; return the count.

    Pages with identical HTML of at least ``revisit_bytes`` are deduplicated: the one with the
    largest id is written as a response and the rest as revisits of it. Ties are broken by the
    largest URL, and exact duplicates of that row are also responses, with the same record id.
    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a null id sorts
    lowest and gets no ``Page-ID`` header. Other columns are ignored, and empty input leaves the
    folder empty. Records are timestamped with ``captured_at``, which defaults to now.

    Each task writes one archive, with one gzip member per record, to a temporary file and renames
    it on completion. Retries are therefore idempotent: a rerun task overwrites its own archive.
    """
    if Folder(pages.sparkSession, folder).names():
        raise FileExistsError(f"{folder} is not empty")
    filesystem, path = _resolve_file_system(folder)
    filesystem.create_dir(path)
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_iter = (page for batch in batches for page in batch.to_pylist())
        if (first_page := next(page_iter, None)) is None:
            return
        task = TaskContext.get()
        temp_path = f"{path}/_attempt-{task.taskAttemptId()}"
        count = 0
        with filesystem.open_output_stream(
            temp_path, buffer_size=_BUFFER_BYTES
        ) as archive:
            for count, page in enumerate(chain([first_page], page_iter), 1):
                archive.write(gzip_member(_serialize_page(date, **page)))
        filesystem.move(temp_path, f"{path}/part-{task.partitionId():06}.warc.gz")
        yield pa.record_batch({"records": [count]})

    counts = _with_originals(pages, revisit_bytes).mapInArrow(
        write_partition, "records bigint"
    )
    return counts.selectExpr("ifnull(sum(records), 0)").first()[0]


def read_archives(
    spark: SparkSession, location: str, max_record_bytes: int = 2**29
) -> DataFrame:
    """Read the archives at a path or glob, with one row per valid record or corrupt byte range.

    Every row has ``archive``, ``offset`` and ``length``, and together the rows cover every byte.
    A corrupt range (gap) is logged and quarantined, with the reason in ``problem``. A valid record
    has a null ``problem``, its ``headers`` keyed by lowercase name (the main ones also as columns)
    and its ``payload``. For HTTP messages, ``http_head`` is split off from the payload.

    Archives may be uncompressed, compressed or mixed. Each record's gzip member, version line,
    headers, length and block digest are validated. After a failure the reader scans for the next
    member or version line. A task buffers one member at a time, so members over
    ``max_record_bytes``, such as decompression bombs, are also quarantined. Empty files and folders
    produce no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, buffered_bytes = [], 0
        for archive in (
            path for batch in batches for path in batch["path"].to_pylist()
        ):
            for entry in _read_entries(archive, max_record_bytes):
                entries.append(entry)
                buffered_bytes += entry["length"] + len(entry.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
                    entries, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)

    archives = spark.read.format("binaryFile").load(str(location)).select("path")
    return derive(
        archives.mapInArrow(read_partition, from_arrow_schema(_ENTRY_SCHEMA)),
        record_type="headers['warc-type']",
        record_id="headers['warc-record-id']",
        refers_to="headers['warc-refers-to']",
        url="headers['warc-target-uri']",
        page_id="try_cast(headers['page-id'] AS BIGINT)",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Add or replace ``original`` with the full response row that each revisit refers to.

    The column is null for non-revisits and for revisits whose response is missing. The input must
    have ``record_type``, ``record_id`` and ``refers_to``. It is materialized, so drop unneeded
    columns first.
    """
    response_id_expr = "IF(record_type = 'revisit', refers_to, NULL)"
    packed = materialize(pack_row_struct(records, response_id=response_id_expr))
    responses = project(
        packed.where("row.record_type = 'response'"),
        response_id="row.record_id",
        original="row",
    )
    resolved = lookup_join(
        packed.where("response_id IS NOT NULL"),
        responses.dropDuplicates(["response_id"]),
        ["response_id"],
    )
    passthrough = packed.where("response_id IS NULL")
    return unpack_row_struct(
        resolved.unionByName(passthrough, allowMissingColumns=True), original="original"
    )


def _with_originals(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Return pages with their ``payload`` and, for revisits, the id and URL of the ``original``."""
    payload = "BINARY(ifnull(html, ''))"
    df = project(
        pages, "page_id", "url", payload=payload, content=f"unhex(sha2({payload}, 256))"
    )
    content_groups = summarize(
        df.where(f"octet_length(payload) >= {revisit_bytes}"),
        ["content"],
        original="max(struct(page_id, url))",
        copies="count(*)",
    )
    joined = lookup_join(
        df, materialize(content_groups.where("copies > 1")), ["content"]
    )
    original_expr = "IF(original <=> struct(page_id, url), NULL, original)"
    return project(joined, "page_id", "url", "payload", original=original_expr)


def _serialize_page(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> bytes:
    digest = labelled_digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["Page-ID"] = str(page_id)
    if original:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = _record_id(digest, **original)
        headers["WARC-Refers-To-Target-URI"] = _target_uri(original["url"])
        headers["WARC-Refers-To-Date"] = date
    http_head = _HTTP_HEAD % len(payload) + BLANK_LINE
    return serialize_record(headers, http_head if original else http_head + payload)


def _record_id(digest: str, page_id: int | None, url: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest}').urn}>"


def _target_uri(url: str | None) -> str:
    """Percent-encode spaces, line breaks and non-ASCII characters so the URL is header-safe."""
    return quote(url or "about:blank", safe=string.punctuation)


def _read_entries(archive: str, max_record_bytes: int) -> Iterator[dict]:
    filesystem, path = _resolve_file_system(archive)
    with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as stream:
        for entry in recover_records(stream, max_record_bytes):
            location = {
                "archive": archive,
                "offset": entry.offset,
                "length": entry.length,
            }
            if isinstance(entry, Gap):
                logging.getLogger(__name__).warning(
                    "quarantined in %s: %s", archive, entry
                )
                yield location | {"problem": entry.problem}
            elif entry.headers.get("content-type", "").startswith("application/http"):
                head, _, payload = entry.block.partition(BLANK_LINE)
                yield location | {
                    "headers": entry.headers,
                    "http_head": head,
                    "payload": payload,
                }
            else:
                yield location | {"headers": entry.headers, "payload": entry.block}


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style location (not percent-encoded)."""
    uri_match = re.fullmatch(r"(\w+):(?://([^/]*))?(/.*)", str(location))
    if not uri_match:
        return fs.LocalFileSystem(), os.path.abspath(location)
    scheme, authority, path = uri_match.groups("")
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}{quote(path)}"
    )
