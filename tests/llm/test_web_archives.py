"""Web archive round-trip tests, and reader tests against third-party packages."""

import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest

from shoplake.llm import queries, zip_directory
from shoplake.llm.web_archives import (
    list_packages,
    read_index,
    read_records,
    with_originals,
    write_archives,
)
from tests.llm.corpus import make_corpus, random_text, sample_rows
from tests.support import assert_rows_equal, write_rows

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic pages, some of which contain text that looks like WARC headers.
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (
        3,
        "http://example.org/a b\r\nWARC-Type: é",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (4, "http://example.org/long", random_text(4, 300_000)),
    *((n, "http://example.org/short", "x" * 99) for n in (5, 6)),
    *(
        (n, f"http://example.org/{n}", "é" * 50)
        for n in [-7, -7, 8, 8, None, *range(10, 40)]
    ),
]


def expected_records(pages: list[tuple]) -> list[tuple]:
    min_id_by_html = {}
    for page_id, _, html in sorted(page for page in pages if page[0] is not None)[::-1]:
        min_id_by_html[html] = page_id
    records = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        is_revisit = len(payload) >= 100 and min_id_by_html[html] != page_id
        type_fields = (
            ("revisit", min_id_by_html[html]) if is_revisit else ("response", None)
        )
        records.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_fields)
        )
    return records


@pytest.mark.parametrize("kind", ["sample", "odd", "empty"])
def test_all_pages_round_trip(cluster_like, tmp_path, kind):
    sample_pages = [tuple(row.values()) for row in sample_rows("pages")]
    pages = {"sample": sample_pages, "odd": EDGE_CASE_PAGES, "empty": []}[kind]
    write_rows(tmp_path / "pages.parquet", pages, PAGE_SCHEMA)
    assert_rows_equal(
        queries.archived_pages(cluster_like, str(tmp_path)), expected_records(pages)
    )


def test_packages_are_valid_and_orphan_files_are_ignored(spark, tmp_path):
    folder = tmp_path / "web archives"
    manifest = write_archives(
        make_corpus(spark, EDGE_CASE_PAGES, PAGE_SCHEMA), str(folder), package_records=5
    )
    for package_path, record_count in manifest.collect():
        with zipfile.ZipFile(package_path) as package:
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
                assert resource["hash"] == f"sha256:{digest}"
            records = gzip.decompress(package.read("archive/data.warc.gz"))
        assert records.count(b"\r\nWARC-Record-ID: ") == record_count <= 5
    (folder / "left-behind.wacz").write_bytes(Path(package_path).read_bytes())
    records = read_records(read_index(list_packages(spark, str(folder))))
    actual = with_originals(records, "payload").select("page_id", "original.payload")
    assert_rows_equal(
        actual,
        [(page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES],
    )


def make_third_party_package() -> bytes:
    """Build a synthetic package with two archives, a two-member gzip index and corrupt entries."""
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    )
    archives = {
        "plain.warc": record + record[:30],
        "ünï.warc.gz": gzip.compress(record),
    }
    ranges = [
        ("plain.warc", 0, len(record)),
        ("ünï.warc.gz", 0, len(archives["ünï.warc.gz"])),
        ("plain.warc", len(record), 30),
        ("plain.warc", 0, 9_999),
        ("absent.warc", 0, 1),
    ]
    entries = [
        {"filename": name, "offset": str(offset), "length": str(length)}
        for name, offset, length in ranges
    ]
    index = "!meta 0 {}\n" + "\n".join(
        f"key 2026 {json.dumps(entry)}" for entry in entries
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06" + bytes(40)
        compressed_index = gzip.compress(index[:50].encode()) + gzip.compress(
            index[50:].encode()
        )
        package.writestr("indexes/index.cdx.gz", compressed_index, zipfile.ZIP_DEFLATED)
        for name, content in archives.items():
            package.writestr(f"archive/{name}", content)
    return buffer.getvalue()


def test_reads_third_party_packages_and_reports_corruption(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "small.wacz").write_bytes(make_third_party_package())
    (tmp_path / "cut off.wacz").write_bytes(make_third_party_package()[:200])
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    assert b"PK\x06\x06" in make_third_party_package()
    (tmp_path / "zip64.wacz").write_bytes(make_third_party_package())
    records = read_records(read_index(list_packages(spark, str(tmp_path)))).collect()
    actual = [
        (Path(row.package).stem, row.payload, row.error is None) for row in records
    ]
    outcomes = [(b"hello", True)] * 2 + [(None, False)] * 3
    expected = [(name, *outcome) for name in ("small", "zip64") for outcome in outcomes]
    assert_rows_equal(actual, [*expected, ("cut off", None, False)])


def test_reads_zip_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as package:
            package.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        (member,) = zip_directory.list_members(file)
        assert member.header_offset == 5 << 30
        assert b"".join(zip_directory.read_member(file, member)) == b"away"
