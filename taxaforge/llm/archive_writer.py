"""Write pages as WARC records in ZIP-packaged web archives, following the WACZ layout."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaforge.llm.corpus import attach, join_summaries, text_or_empty
from taxaforge.workspace import checkpoint, to_qualified_uri, ship_package

PAGE_ID_FIELD = "Page-ID"
MANIFEST_SCHEMA = "archive string, n_records long"

_RECORD_COLUMNS = ["sort_key", "url", "sha1", "fields", "block"]
_WARC_NAME = "data.warc.gz"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 256 * 2**20,
    archive_records: int = 100_000,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row and return the archive manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the others as revisit records. Each task streams its partition into
    archives of about ``archive_bytes`` bytes and at most ``archive_records`` records. ``folder``
    must be a new directory on a file system that PyArrow supports.

    The manifest (``archive``, ``n_records``) is saved as Parquet in ``<folder>/manifest``. It lists
    only files from successful tasks, so files left by failed task attempts are never read.

    Null HTML is written as an empty payload, and pages are never truncated. A null URL becomes
    ``about:blank``, and whitespace in a URL becomes ``%20``. Duplicate rows each produce a record.
    A row with a null id is written as a response and is never the target of a revisit. Other
    columns are ignored, and empty input gives an empty manifest.
    """
    spark = pages.sparkSession
    ship_package(spark)
    uri = to_qualified_uri(spark, folder)
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    url = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20]", "%20"
    )
    payloads = pages.select(
        F.col("page_id").cast("long"),
        url.alias("url"),
        text_or_empty("html").cast("binary"),
    ).withColumn("sha1", F.sha1("text"))
    revisits = _find_revisits(payloads.where(F.length("text") >= min_revisit_bytes))
    records = _build_records(
        attach(payloads, revisits, "left", ["page_id", "sha1"]), capture_time
    )
    write_fn = partial(
        _write_partition, uri, capture_time, archive_bytes, archive_records
    )
    records.mapInArrow(write_fn, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Return pages with a duplicate payload, each with the ``original`` page that stores it.

    Payloads are compared by digest, so the payloads themselves are never shuffled.
    """
    digests = checkpoint(payloads.drop("text").dropna())
    groups = digests.groupBy("sha1").agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.min("page_id").alias("lowest"),
        F.count("*").alias("count"),
    )
    duplicate_groups = checkpoint(
        groups.where(F.col("lowest") < F.col("original.page_id"))
    )
    members = join_summaries(digests, duplicate_groups, ["sha1"])
    duplicates = members.where(F.col("page_id") < F.col("original.page_id"))
    return duplicates.select("page_id", "sha1", "original").distinct()


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its original's record id without a lookup."""
    digest = F.md5(F.concat_ws(" ", page_id_col, url_col, "sha1"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_records(pages: DataFrame, moment: datetime) -> DataFrame:
    """Build each record's header ``fields`` and content ``block``. Revisits omit the HTTP body."""
    is_revisit = F.col("original").isNotNull()
    template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    http_header = F.format_string(template, F.length("text")).cast("binary")
    block = F.when(is_revisit, http_header).otherwise(F.concat(http_header, "text"))
    profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "url"),
        "WARC-Date": F.lit(f"{moment:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.col("url"),
        "WARC-Profile": F.when(is_revisit, profile),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id("original.page_id", "original.url")
        ),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        PAGE_ID_FIELD: F.col("page_id").cast("string"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    header_lines = [
        F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()
    ]
    host = F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)
    path = F.regexp_extract("url", r"^(?:\w+://[^/?#]*)?([^#]*)", 1)
    sort_key = F.lower(
        F.concat_ws(")", F.array_join(F.reverse(F.split(host, r"\.")), ","), path)
    )
    columns = [
        sort_key,
        "url",
        F.unhex("sha1"),
        F.concat_ws("\r\n", *header_lines),
        block,
    ]
    return pages.select(*columns).toDF(*_RECORD_COLUMNS)


def _write_partition(
    folder: str, moment: datetime, max_bytes: int, max_records: int, batches: Iterable
) -> Iterator[pa.RecordBatch]:
    file_system, path = FileSystem.from_uri(folder)
    records = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    for first in records:
        name = f"{uuid.uuid4().hex}.wacz"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{name}", buffer_size=2**20
        ) as stream:
            count = _write_archive(
                stream, chain([first], records), moment, max_bytes, max_records
            )
        yield pa.record_batch({"archive": [f"{folder}/{name}"], "n_records": [count]})


def _write_archive(
    stream: pa.NativeFile,
    records: Iterator,
    moment: datetime,
    max_bytes: int,
    max_records: int,
) -> int:
    """Write records until the size or record limit is reached and return the number written.

    Each record is gzipped separately to allow random access.
    """
    entries = []
    n_bytes = 0
    warc_hash = hashlib.sha256()
    timestamp = f"{moment:%Y%m%d%H%M%S}"
    with zipfile.ZipFile(stream, "w") as archive:
        with archive.open(f"archive/{_WARC_NAME}", "w", force_zip64=True) as warc:
            for sort_key, url, sha1, fields, block in records:
                digest = f"sha1:{base64.b32encode(sha1).decode()}"
                header = (
                    f"WARC/1.1\r\n{fields}\r\nWARC-Payload-Digest: {digest}\r\n"
                    f"Content-Length: {len(block)}\r\n\r\n"
                )
                compressed = gzip.compress(
                    header.encode() + block + b"\r\n\r\n", 1, mtime=0
                )
                location = {
                    "filename": _WARC_NAME,
                    "offset": n_bytes,
                    "length": len(compressed),
                }
                entries.append(
                    f"{sort_key} {timestamp} {json.dumps({'url': url} | location)}\n"
                )
                n_bytes += warc.write(compressed)
                warc_hash.update(compressed)
                if n_bytes >= max_bytes or len(entries) >= max_records:
                    break
        index = "".join(sorted(entries)).encode()
        archive.writestr("indexes/index.cdxj", index)
        resources = [
            {
                "path": member.filename,
                "bytes": member.file_size,
                "hash": f"sha256:{checksum.hexdigest()}",
            }
            for member, checksum in zip(
                archive.infolist(), [warc_hash, hashlib.sha256(index)]
            )
        ]
        package = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        archive.writestr("datapackage.json", json.dumps(package))
    return len(entries)
