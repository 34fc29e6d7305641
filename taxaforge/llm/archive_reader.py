"""Read WARC records directly from ZIP-packaged web archives, without extracting them.

The ZIP central directory gives the offset of each uncompressed member, and the CDXJ indexes give
the offset of each record within a member. Records are fetched by byte range, so a large archive
can be read by many tasks in parallel, and fetching a few records takes only a few small reads.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaforge.functions.numeric import floor_div
from taxaforge.llm.archive_writer import PAGE_ID_FIELD
from taxaforge.llm.corpus import flat_map_rows
from taxaforge.llm.zip_directory import DEFLATED, STORED, read_directory
from taxaforge.operators.joins import HotKeys, LookupTable
from taxaforge.workspace import checkpoint, repartition_across_cores, store

# Records that start within the same byte range of this size are fetched with a single read.
RANGE_BYTES = 2**20

_RECORD_SCHEMA = (
    "record_id string, record_type string, url string, refers_to_record string, page_id long, "
    "payload binary, payload_digest string"
)
_FIELDS = ["warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to"]


def read_index(archives: DataFrame) -> DataFrame:
    """Return the ``archive``, ``url``, file offset (``start``) and ``length`` of each record.

    Indexes may be uncompressed, deflated or gzipped. An entry that points to a missing or
    compressed member raises an error, since that record cannot be read by byte range.
    """
    paths = repartition_across_cores(
        archives.select("archive").dropna(), "archive"
    ).distinct()
    schema = "archive string, name string, method int, start long, size long"
    members = checkpoint(flat_map_rows(paths, _list_members, schema))
    indexes = members.where(F.col("name").rlike(r"^indexes/.*\.cdxj?(\.gz)?$"))
    lines = flat_map_rows(
        indexes, _read_index_blocks, "archive string, block binary"
    ).select(
        "archive", F.explode(F.split(F.col("block").cast("string"), "\n")).alias("line")
    )
    entry_schema = "url string, filename string, offset string, length string"
    entry = F.from_json(
        F.regexp_extract("line", r"(?s)^[^ ]* \d+ (\{.*)", 1), entry_schema
    )
    entries = lines.where(F.col("line").rlike(r"^[^!\s]")).select(
        "archive", F.inline(F.array(entry))
    )

    uncompressed = members.where(
        F.col("name").startswith("archive/") & (F.col("method") == STORED)
    )
    warcs = uncompressed.select(
        "archive", F.substring_index("name", "/", -1).alias("filename"), "start"
    )
    error_msg = F.concat(
        F.lit("an index entry points to no stored member in "), "archive"
    )
    start = F.coalesce(
        F.col("start") + F.col("offset").cast("long"), F.raise_error(error_msg)
    )
    joined = LookupTable(warcs, ["archive", "filename"]).onto(entries, "left")
    return joined.select(
        "archive", "url", start.alias("start"), F.col("length").cast("long")
    )


def read_records(entries: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the WARC records referenced by ``entries``, which are rows from ``read_index``.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to_record`` and ``page_id``, plus
    ``payload_bytes`` and the base32 SHA-1 ``payload_digest`` of the payload stored in the record
    itself. The ``payload`` column is included if ``with_payload`` is set. A truncated record, or a
    response that does not match its declared SHA-1, raises an error.
    """
    bucketed = entries.withColumn("range", floor_div(F.col("start"), RANGE_BYTES))
    places = F.sort_array(F.collect_set(F.array("start", "length"))).alias("places")
    reads = (
        repartition_across_cores(bucketed, "archive", "range")
        .groupBy("archive", "range")
        .agg(places)
    )
    records = flat_map_rows(reads.drop("range"), _read_range, _RECORD_SCHEMA)
    with_sizes = records.withColumn("payload_bytes", F.length("payload").cast("long"))
    return with_sizes if with_payload else with_sizes.drop("payload")


def read_pages(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read all response and revisit records, resolving each revisit to its original payload.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``,
    ``payload`` if ``with_payload`` is set, and ``refers_to``, the id of a revisit's original page.
    The payload columns and ``refers_to`` are null if the original is not in any of the archives.
    Archive paths are deduplicated, null paths are ignored, and empty input gives an empty result.
    """
    records = store(read_records(read_index(archives), with_payload))
    payload_cols = [name for name in records.columns if name.startswith("payload")]
    page_cols = ["page_id", "url", "record_type"]
    responses = records.where(_has_record_type("response"))
    revisits = records.where(_has_record_type("revisit")).select(
        *page_cols, "refers_to_record"
    )
    revisit_counts = checkpoint(revisits.groupBy("refers_to_record").count())
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *payload_cols,
    ).join(revisit_counts, "refers_to_record", "left_semi")
    resolved = (
        HotKeys(revisit_counts, ["refers_to_record"])
        .join(revisits, originals.dropDuplicates(["refers_to_record"]), "left")
        .drop("refers_to_record")
    )
    return responses.select(*page_cols, *payload_cols).unionByName(
        resolved, allowMissingColumns=True
    )


def _has_record_type(record_type: str) -> Column:
    return F.col("record_type") == record_type


def _open_archive(archive: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(archive)
    return file_system.open_input_file(path)


def _list_members(archive: str) -> Iterator[tuple]:
    with _open_archive(archive) as file:
        yield from ((archive, *member) for member in read_directory(file))


def _read_index_blocks(
    archive: str, name: str, method: int, start: int, size: int
) -> Iterator[tuple]:
    """Stream an index member as decompressed blocks that end on line boundaries."""
    if method not in (STORED, DEFLATED):
        raise ValueError(
            f"{name} in {archive} uses the unknown compression method {method}"
        )
    with _open_archive(archive) as file:
        member = file.get_stream(start, size)
        chunks = iter(lambda: member.read(RANGE_BYTES), b"")
        if method == DEFLATED:
            chunks = _decompress_chunks(chunks, -zlib.MAX_WBITS)
        if name.endswith(".gz"):
            chunks = _decompress_chunks(chunks, 16 + zlib.MAX_WBITS)
        partial_line = b""
        for chunk in chunks:
            block, _, partial_line = (partial_line + chunk).rpartition(b"\n")
            yield archive, block
        yield archive, partial_line


def _decompress_chunks(chunks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(window_bits)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise ValueError("a compressed index is cut off")


def _read_range(archive: str, places: list[list[int]]) -> Iterator[tuple]:
    range_start = places[0][0]
    range_end = max(map(sum, places))
    with _open_archive(archive) as file:
        data = file.read_at(range_end - range_start, range_start)
    for start, length in places:
        yield _parse_record(data[start - range_start : start - range_start + length])


def _parse_record(data: bytes) -> tuple:
    record = data if data.startswith(b"WARC/") else gzip.decompress(data)
    header, _, body = record.partition(b"\r\n\r\n")
    pairs = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    fields = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    content_length = int(fields["content-length"])
    if len(body) < content_length:
        raise ValueError(f"the record {fields.get('warc-record-id')} is cut off")
    payload = body[:content_length]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    expected = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if (
        fields["warc-type"] == "response"
        and len(expected) == len(digest)
        and expected != digest
    ):
        raise ValueError(
            f"the payload of {fields.get('warc-record-id')} does not match its digest"
        )
    page_id = fields.get(PAGE_ID_FIELD.lower())
    return *map(fields.get, _FIELDS), page_id and int(page_id), payload, digest
