import base64
import gzip
import hashlib
import io
import json
import zipfile
from urllib.parse import urlparse

import pyarrow as pa
import pytest

from taxaforge.llm import archive_reader
from taxaforge.llm.archive_reader import read_index, read_pages, read_records
from taxaforge.llm.archive_writer import write_archives
from taxaforge.llm.zip_directory import read_directory
from taxaforge.operators import joins
from tests.llm.texts import (
    create_pages_df,
    random_text,
    table,
    collect_sorted_tuples,
    sort_rows,
    with_edge_case_rows,
)


def test_round_trip_with_revisits_across_multiple_archives(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive_reader, "RANGE_BYTES", 1000)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 8)
    texts = [
        "<p>é</p>",
        "a\r\n\r\nWARC/1.1\r\n\r\n",
        random_text(300_000, 1),
        *["<p>é</p>"] * 30,
    ]
    urls = ["https://example.org/a b\r\nPage-ID: 0", None, "https://example.org/ü"]
    rows = [(i, urls[(i or 0) % 3], html) for i, html in with_edge_case_rows(texts)]
    archives_df = write_archives(
        create_pages_df(spark, rows), str(tmp_path / "out"), archive_records=5
    )

    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            i
            for i, _, other_html in rows
            if i is not None and (other_html or "") == (html or "")
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None)
            if page_id in (None, canonical_id)
            else ("revisit", canonical_id)
        )
        expected.append((page_id, payload, len(payload), digest, *type_and_reference))
    columns = [
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    assert collect_sorted_tuples(
        read_pages(archives_df.union(archives_df)), *columns
    ) == sort_rows(expected)

    for path, n_records in archives_df.collect():
        with zipfile.ZipFile(urlparse(path).path) as archive:
            assert archive.testzip() is None and n_records <= 5
            warc = gzip.decompress(archive.read("archive/data.warc.gz"))
            assert warc.count(b"\r\nWARC-Record-ID: <urn:uuid:") == n_records
            for resource in json.loads(archive.read("datapackage.json"))["resources"]:
                content = archive.read(resource["path"])
                assert (
                    resource["hash"] == f"sha256:{hashlib.sha256(content).hexdigest()}"
                )


def test_empty_table(spark, tmp_path):
    assert read_pages(
        write_archives(create_pages_df(spark, []), str(tmp_path / "out"))
    ).isEmpty()


@pytest.mark.parametrize("zip64", [False, True])
def test_directory_locates_every_member(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {
        "empty": b"",
        "dir/nämé": b"PK\x05\x06" * 9,
        "small": b"x",
        "last": b"y" * 999,
    }
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        archive.comment = (
            b"a comment with PK\x05\x06 and enough further bytes to pass for a record"
        )
        for name, content in contents.items():
            archive.writestr(name, content)
    data = buffer.getvalue()
    assert (b"PK\x06\x06" in data) == zip64
    members = read_directory(pa.BufferReader(data))
    assert {
        member.name: data[member.start : member.start + member.size]
        for member in members
    } == contents
    # Simulate empty, truncated and corrupted archives.
    for corrupted in (b"", data[:-1], data[:200], data.replace(b"PK\x01\x02", b"????")):
        with pytest.raises(ValueError, match="ZIP file"):
            list(read_directory(pa.BufferReader(corrupted)))


def write_third_party_archive(spark, path, warc_compression=zipfile.ZIP_STORED):
    """Write a WACZ with plain records, a doubly compressed index and a bad second-record digest."""
    warc = b""
    index = gzip.compress(b'!meta 0 {"format": "cdxj"}\n')
    for name, digest_header in (
        ("sound", ""),
        ("corrupt", f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n"),
    ):
        headers = f"warc-type: response\r\nWARC-Target-URI: {name}\r\n{digest_header}Content-Length: 4"
        record = f"WARC/1.0\r\n{headers}\r\n\r\nbody\r\n\r\n".encode()
        entry = {
            "url": name,
            "filename": "x.warc",
            "offset": str(len(warc)),
            "length": len(record),
        }
        index += gzip.compress(f"key 20240101 {json.dumps(entry)}\n".encode())
        warc += record
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("indexes/index.cdx.gz", index, zipfile.ZIP_DEFLATED)
        archive.writestr("archive/x.warc", warc, warc_compression)
    return table(spark, [(str(path),), (None,)], "archive string")


def test_reads_only_selected_records_from_third_party_archive(spark, tmp_path):
    index_df = read_index(write_third_party_archive(spark, tmp_path / "foreign.wacz"))
    selected_df = read_records(index_df.where("url = 'sound'"))
    assert collect_sorted_tuples(selected_df, "url", "payload", "page_id") == [
        ("sound", b"body", None)
    ]
    with pytest.raises(Exception, match="does not match its digest"):
        read_records(index_df).collect()


def test_rejects_compressed_warc_member(spark, tmp_path):
    archives_df = write_third_party_archive(
        spark, tmp_path / "deflated.wacz", zipfile.ZIP_DEFLATED
    )
    with pytest.raises(Exception, match="no stored member"):
        read_index(archives_df).collect()
