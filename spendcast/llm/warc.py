"""Write web archives (WARC 1.1) with deduplicated payloads, and read them by byte range through a capture index."""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import lru_cache, partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.llm.batches import map_rows
from spendcast.llm.capture_index import BLOCK_LINES, search_index, write_index
from spendcast.llm.member_files import MemberReader, MemberWriter, qualify_path
from spendcast.operators.skew import broadcast_if_small, join_lookup
from spendcast.session import checkpoint, get_shuffle_partitions

MIN_REVISIT_BYTES = 100
MAX_FILE_BYTES = 2**28

_LOCATION_COLUMNS = ("file", "offset", "length")
_LOCATION_SCHEMA = "file string, offset long, length long"
_CAPTURE_SCHEMA = f"page_id long, refers_to long, {_LOCATION_SCHEMA}"
_INDEX_ENTRY_SCHEMA = f"{_CAPTURE_SCHEMA}, original struct<{_LOCATION_SCHEMA}>"
_RECORD_SCHEMA = "page_id long, url string, captured_at string, record_type string, refers_to long, payload binary"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"
_READ_BATCH_BYTES = 2**20


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    max_file_bytes: int = MAX_FILE_BYTES,
    block_lines: int = BLOCK_LINES,
) -> None:
    """Write and index one WARC record per (`page_id`, `url`, `html`) row in a new directory. Timestamps are in UTC.

    Among pages with identical payloads of at least `min_revisit_bytes`, the smallest id is stored as a `response` and
    the rest as `revisit` records that refer to it. Each task writes the pages it reads. The index is written last and
    references only files from successful tasks, so its presence marks the archive as complete.

    Null html is stored as an empty payload and a null or blank URL as `about:blank`; long values are not truncated.
    Each id must identify a single page: duplicate rows produce identical records, and a row with a null id is always a
    response. Other columns are ignored, and empty input produces an empty archive.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    flagged = pages.join(
        broadcast_if_small(_find_revisits(pages, min_revisit_bytes)), "page_id", "left"
    )
    records_dir = qualify_path(pages.sparkSession, f"{folder}/records")
    write_partition = partial(
        _write_records, records_dir, f"{captured_at:%Y-%m-%dT%H:%M:%SZ}", max_file_bytes
    )
    captures = checkpoint(
        map_rows(flagged, write_partition, f"url string, {_CAPTURE_SCHEMA}")
    )

    referenced_ids = (
        captures.select(F.col("refers_to").alias("page_id")).dropna().distinct()
    )
    responses = captures.join(referenced_ids, "page_id", "left_semi").groupBy(
        F.col("page_id").alias("refers_to")
    )
    originals = responses.agg(F.min(F.struct(*_LOCATION_COLUMNS)).alias("original"))
    write_index(
        checkpoint(join_lookup(captures, originals, "refers_to", "page_id")),
        f"{folder}/index",
        block_lines,
    )


def find_captures(prefixes: DataFrame, folder: str) -> DataFrame:
    """Return the captures whose index lines start with each `prefix`, without reading records. See `search_index`."""
    return search_index(prefixes, f"{folder}/index", _INDEX_ENTRY_SCHEMA)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read each capture's record as `page_id`, `url`, `captured_at`, `record_type`, `refers_to` and `payload`.

    A revisit resolves to the payload and page id of its original response. The read fails if a payload does not match
    the digest in its record.
    """
    spark = captures.sparkSession
    offset_bucket = F.floor(F.col("offset") / _READ_BATCH_BYTES)
    locations = captures.select(*_LOCATION_COLUMNS, "original").repartition(
        get_shuffle_partitions(spark), "file", offset_bucket
    )
    read_partition = partial(_read_records, qualify_path(spark, f"{folder}/records"))
    return map_rows(
        locations.sortWithinPartitions("file", "offset"), read_partition, _RECORD_SCHEMA
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page with a duplicate payload to the id and URL of the first page with that payload."""
    eligible = pages.filter(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_bytes)
    )
    digests = checkpoint(
        eligible.select("page_id", "url", F.sha2("payload", 256).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("n")
    )
    duplicates = join_lookup(
        digests.drop("url"), groups.filter(F.col("n") > 1), "digest", "page_id", "inner"
    )
    revisits = duplicates.filter(F.col("page_id") != F.col("first.page_id"))
    return revisits.groupBy("page_id").agg(F.min("first").alias("first"))


def _write_records(
    folder: str, date: str, max_file_bytes: int, pages: Iterator[tuple]
) -> Iterator[tuple]:
    page = next(pages, None)
    while page is not None:
        writer, captures = MemberWriter(folder, ".warc.gz"), []
        while page is not None and (writer.size < max_file_bytes or not captures):
            page_id, url, payload, original = page
            location = writer.append(
                _build_record(page_id, url, payload, original, date)
            )
            captures.append(
                ((url, page_id, original and original["page_id"]), location)
            )
            page = next(pages, None)
        file_name = writer.finish()
        yield from ((*capture, file_name, *location) for capture, location in captures)


def _target_uri(url: str | None) -> str:
    return quote((url or "").strip(), _URI_PUNCTUATION) or "about:blank"


def _record_id(page_id: int | None, url: str | None, digest: str, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest} {date}').urn}>"


def _payload_digest(payload: bytes) -> str:
    return f"sha256:{hashlib.sha256(payload).hexdigest()}"


def _build_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    digest = _payload_digest(payload)
    block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": digest,
        "WARC-Page-ID": page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                original["page_id"], original["url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return _BLANK_LINE.join([header.encode(), block, b""])


def _parse_record(record: bytes) -> tuple[dict, int | None, bytes]:
    """Parse a WARC record into its header fields, page id and HTTP response body."""
    header, _, rest = record.partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    page_id = int(fields["WARC-Page-ID"]) if "WARC-Page-ID" in fields else None
    return (
        fields,
        page_id,
        rest[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2],
    )


def _read_records(folder: str, captures: Iterator[tuple]) -> Iterator[tuple]:
    with MemberReader(folder) as record_reader, MemberReader(folder) as response_reader:
        read_response = lru_cache(16)(
            lambda *location: _parse_record(response_reader.read(*location))
        )
        for *location, original in captures:
            (fields, page_id, payload), refers_to = (
                _parse_record(record_reader.read(*location)),
                None,
            )
            if fields["WARC-Type"] == "revisit":
                _, refers_to, payload = read_response(*original.values())
            if _payload_digest(payload) != fields["WARC-Payload-Digest"]:
                raise ValueError(
                    f"the payload of the record at {location} does not match its digest"
                )
            yield page_id, fields["WARC-Target-URI"], fields["WARC-Date"], fields[
                "WARC-Type"
            ], refers_to, payload
