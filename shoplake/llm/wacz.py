"""Read and write WACZ packages: WARC records (ISO 28500) in a ZIP file with a CDXJ offset index.

The archive member is stored rather than deflated, and each record in it is a separate gzip stream,
so any record can be read directly as a byte range of the package.
"""

import hashlib
import json
import string
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping
from datetime import datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa

from shoplake.llm import zip_directory
from shoplake.llm.zip_directory import GZIP, STORED, ArchiveError

_ARCHIVE_FOLDER = "archive/"
_ARCHIVE_NAME = "data.warc.gz"
_INDEX_FOLDER = "indexes/"
_INDEX_ENDINGS = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_BLANK_LINE = b"\r\n\r\n"
_GZIP_LEVEL = 3


def write_package(
    file: BinaryIO, pages: Iterable[Mapping], captured_at: datetime
) -> int:
    """Write one record per page and return the record count. Only the index is held in memory.

    Each page has page_id, url, payload and digest. A non-null `original_id` makes the record a
    revisit of that page.
    """
    index_lines = []
    page_entries = [{"format": "json-pages-1.0", "id": "pages"}]
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            url = quote(
                page["url"] or f"urn:page:{page['page_id']}", safe=string.punctuation
            )
            record = zlib.compress(_format_record(page, url, date), _GZIP_LEVEL, GZIP)
            entry = {
                "url": url,
                "filename": _ARCHIVE_NAME,
                "offset": offset,
                "length": len(record),
            }
            index_lines.append(
                f"{_surt_key(url)} {captured_at:%Y%m%d%H%M%S} {json.dumps(entry)}"
            )
            page_entries.append({"url": url, "ts": date})
            offset += len(record)
            yield record

    with zipfile.ZipFile(file, "w") as package:
        resources = [
            _write_member(package, _ARCHIVE_FOLDER + _ARCHIVE_NAME, iter_records()),
            _write_member(
                package,
                _INDEX_FOLDER + "index.cdxj",
                _encode_lines(sorted(index_lines)),
            ),
            _write_member(
                package,
                "pages/pages.jsonl",
                _encode_lines(map(json.dumps, page_entries)),
            ),
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _write_member(
            package, "datapackage.json", _encode_lines([json.dumps(manifest)])
        )
    return len(index_lines)


def iter_index_entries(file: pa.NativeFile) -> Iterator[dict]:
    """Yield each indexed record's url with its `offset` and `length` within the package file."""
    members = zip_directory.list_members(file)
    archives = {
        member.name.removeprefix(_ARCHIVE_FOLDER): (
            member,
            zip_directory.data_offset(file, member),
        )
        for member in members
        if member.name.startswith(_ARCHIVE_FOLDER) and member.method == STORED
    }
    indexes = [
        member
        for member in members
        if member.name.startswith(_INDEX_FOLDER)
        and member.name.endswith(_INDEX_ENDINGS)
    ]
    if not indexes:
        raise ArchiveError("the package has no index")
    for index in indexes:
        blocks = zip_directory.read_member(file, index)
        blocks = (
            zip_directory.inflate(blocks, GZIP)
            if index.name.endswith(".gz")
            else blocks
        )
        for line in _iter_lines(blocks):
            if line.strip() and not line.startswith(b"!"):
                yield _parse_index_line(line, archives)


def parse_record(data: bytes) -> dict:
    """Parse one WARC record, gzipped or not. For an HTTP message, the payload is the body."""
    if not data.startswith(b"WARC/"):
        data = zlib.decompress(data, GZIP)
    raw_headers, _, content = data.partition(_BLANK_LINE)
    version, *lines = raw_headers.decode(errors="replace").split("\r\n")
    headers = {
        name.lower(): value.strip()
        for name, _, value in (s.partition(":") for s in lines)
    }
    size = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= size <= len(content):
        raise ArchiveError("not a whole WARC record")
    is_http = headers.get("content-type", "").startswith("application/http")
    page_id = headers.get("warc-page-id", "")
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "payload": (
            content[:size].partition(_BLANK_LINE)[2] if is_http else content[:size]
        ),
    }


def _format_record(page: Mapping, url: str, date: str) -> bytes:
    is_revisit = page["original_id"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    revisit_headers = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": is_revisit
        and _record_id(page["original_id"], page["digest"]),
    }
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        **(revisit_headers if is_revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", warc_headers) + block + _BLANK_LINE


def _format_headers(start_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic ID, so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{digest}').urn}>"


def _surt_key(url: str) -> str:
    """Return the CDXJ sort key: the URL in SURT form, with its host labels reversed."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return ",".join(reversed(host.removeprefix("www.").split("."))) + ")/" + path


def _write_member(package: zipfile.ZipFile, path: str, blocks: Iterable[bytes]) -> dict:
    info = zipfile.ZipInfo(path)
    info.compress_type = (
        zipfile.ZIP_STORED if path.endswith(".gz") else zipfile.ZIP_DEFLATED
    )
    digest = hashlib.sha256()
    with package.open(info, "w", force_zip64=True) as member:
        for block in blocks:
            member.write(block)
            digest.update(block)
    metadata = {"hash": f"sha256:{digest.hexdigest()}", "bytes": info.file_size}
    return {"name": path.rpartition("/")[2], "path": path, **metadata}


def _encode_lines(lines: Iterable[str]) -> list[bytes]:
    return ["".join(f"{line}\n" for line in lines).encode()]


def _iter_lines(blocks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for block in blocks:
        *lines, remainder = (remainder + block).split(b"\n")
        yield from lines
    yield remainder


def _parse_index_line(
    line: bytes, archives: Mapping[str, tuple[zip_directory.Member, int]]
) -> dict:
    try:
        entry = json.loads(line.split(b" ", 2)[2])
        member, archive_offset = archives[entry["filename"]]
        offset = int(entry["offset"])
        length = int(entry["length"])
    except (LookupError, TypeError, ValueError):
        return {"error": "an index line names no range of a stored archive"}
    if not 0 <= offset <= offset + length <= member.stored_size:
        return {
            "url": entry.get("url"),
            "error": "an index line points beyond its archive",
        }
    return {
        "url": entry.get("url"),
        "offset": archive_offset + offset,
        "length": length,
    }
