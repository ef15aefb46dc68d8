"""Tests for WARC archives: round trip, on-disk format and capture index lookups. All pages are synthetic."""

import gzip
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from spendcast.llm import sql
from spendcast.llm.capture_index import url_key, url_prefix
from spendcast.llm.member_files import MemberReader, MemberWriter
from spendcast.llm.queries import archive_pages
from spendcast.llm.warc import find_captures, read_records, write_archive
from spendcast.sources.tables import create_small_df
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.llm.corpora import (
    make_random_text,
    collect_sorted_dicts,
    run_sql,
    with_conflicting_columns,
)

NOON = datetime(2025, 7, 1, 12)
EDGE_CASE_PAGES = [
    (None, None),
    ("", ""),
    ("http://odd.example/a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n" * 9),
    ("http://bücher.example/" + "p" * 900, "é" * 50),
    ("http://bücher.example/" + "p" * 901, "é" * 50),
    ("not a url", "x" * 99),
    ("not a url", "x" * 99),
    ("http://long.example", make_random_text(1, 200_000)),
]
PAGES = EDGE_CASE_PAGES + [
    (f"https://{host}example.org/{n}", make_random_text(n % 3 and n))
    for host in ("", "m.")
    for n in range(40)
]


def make_pages_df(spark, rows):
    row_dicts = [
        dict(zip(("page_id", "url", "html"), row, strict=True)) for row in rows
    ]
    return create_small_df(spark, row_dicts, "page_id long, url string, html string")


def find(spark, archive_dir, *prefixes):
    return find_captures(
        create_small_df(
            spark, [{"prefix": prefix} for prefix in prefixes], "prefix string"
        ),
        archive_dir,
    )


@pytest.fixture(scope="module")
def pages(spark):
    return make_pages_df(
        spark, [(page_id, *page) for page_id, page in enumerate(PAGES)]
    )


@pytest.fixture(scope="module")
def archive(pages, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive") / "with space")
    write_archive(
        with_conflicting_columns(pages, "first", "offset"),
        archive_dir,
        NOON,
        max_file_bytes=3000,
        block_lines=4,
    )
    return archive_dir


def test_archived_sample_pages_match_reference_sql(spark, sample):
    assert_same_rows(
        archive_pages(spark, sample).toArrow(),
        run_sql(sample, "pages", sql.ARCHIVED_RECORDS),
    )


def test_all_pages_round_trip_through_index(pages, archive):
    captures_df = find_captures(
        pages.select(url_prefix("url", "page_id").alias("prefix")), archive
    )
    payloads = [(html or "").encode() for _, html in PAGES]
    for row, payload in zip(
        collect_sorted_dicts(read_records(captures_df, archive), "page_id"),
        payloads,
        strict=True,
    ):
        first_page_id = payloads.index(payload)
        expected = (
            ("revisit", first_page_id)
            if len(payload) >= 100 and first_page_id < row["page_id"]
            else ("response", None)
        )
        assert (row["record_type"], row["refers_to"]) == expected and row[
            "payload"
        ] == payload


def test_files_are_standard_gzipped_warc_records(archive):
    record_headers = []
    for path in Path(archive, "records").iterdir():
        with gzip.open(path) as stream:
            while version := stream.readline():
                fields = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                block = stream.read(int(fields["Content-Length"]))
                assert (version, block[:15], stream.read(4)) == (
                    b"WARC/1.1\r\n",
                    b"HTTP/1.1 200 OK",
                    b"\r\n\r\n",
                )
                record_headers.append(fields)
    headers_by_id = {fields["WARC-Record-ID"]: fields for fields in record_headers}
    assert len(headers_by_id) == len(record_headers) == len(PAGES)
    for revisit in (
        fields for fields in record_headers if fields["WARC-Type"] == "revisit"
    ):
        response = headers_by_id[revisit["WARC-Refers-To"]]
        assert (
            response["WARC-Type"] == "response"
            and response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]
        )
        assert int(revisit["Content-Length"]) < 100


def test_url_key_canonicalizes_to_surt_form(spark):
    expected_keys = {
        "https://www.Example.org:443/A?b=2&a=1#c": "org,example)/a?a=1&b=2",
        "http://user@blog.example.org.:8080": "org,example,blog:8080)/",
        "no url": ")/no%20url",
        None: ")/",
    }
    assert (
        dict(
            collect_sorted_tuples(
                make_pages_df(spark, [(0, url, "") for url in expected_keys]).select(
                    "url", url_key("url")
                )
            )
        )
        == expected_keys
    )


def test_prefix_search_matches_full_index_scan(spark, archive):
    contents = (
        gzip.decompress(path.read_bytes()).decode()
        for path in Path(archive, "index/blocks").iterdir()
    )
    lines = [line for content in contents for line in content.split("\n")[:-1]]
    prefixes = [
        "",
        "org,example)",
        "org,example,",
        "org,example)/1 ",
        "example,bücher)/" + "p" * 901,
        "a",
        "zz",
    ]
    expected = [
        (prefix, int(line.split()[1]))
        for prefix in prefixes
        for line in lines
        if line.startswith(prefix)
    ]
    assert collect_sorted_tuples(
        find(spark, archive, *prefixes, "", None).select("prefix", "page_id")
    ) == sorted(expected)
    assert len(expected) == len(PAGES) + 40 + 40 + 1 + 1


def test_reads_only_requested_byte_range_and_detects_corruption(spark, out):
    write_archive(
        make_pages_df(
            spark, [(n, f"http://{n}.example", make_random_text(n)) for n in (1, 2)]
        ).coalesce(1),
        out,
        NOON,
    )
    (corrupt_capture,) = collect_sorted_dicts(find(spark, out, "example,1)"))
    # Deliberately corrupt the first of the file's two records.
    with open(Path(out, "records", corrupt_capture["file"]), "r+b") as file:
        file.seek(corrupt_capture["offset"] + corrupt_capture["length"] // 2)
        file.write(b"damage")
    assert (
        read_records(find(spark, out, "example,2)"), out).first().payload
        == make_random_text(2).encode()
    )
    with pytest.raises(PythonException):
        read_records(find(spark, out, "example,1)"), out).collect()


def test_failed_or_retried_task_leaves_one_visible_file(tmp_path):
    failed_writer, first_writer, retry_writer = (
        MemberWriter(tmp_path.as_uri(), ".gz") for _ in range(3)
    )
    (byte_range,) = {
        writer.append(b"record")
        for writer in (failed_writer, first_writer, retry_writer)
    }
    (file_name,) = {first_writer.finish(), retry_writer.finish()}
    assert [path.name for path in tmp_path.glob("[!.]*")] == [file_name]
    with MemberReader(tmp_path.as_uri()) as reader:
        assert reader.read(file_name, *byte_range) == b"record"


def test_handles_duplicate_rows_and_null_ids(spark, out):
    rows = [
        (page_id, "http://a.example", make_random_text(1))
        for page_id in (1, 1, 2, 2, None)
    ]
    write_archive(make_pages_df(spark, rows), out, NOON)
    records_df = read_records(find(spark, out, ""), out).select("page_id", "refers_to")
    assert collect_sorted_tuples(records_df) == [
        (None, None),
        (1, None),
        (1, None),
        (2, 1),
        (2, 1),
    ]


def test_empty_input_writes_empty_archive(spark, out):
    write_archive(make_pages_df(spark, []), out, NOON)
    assert read_records(find(spark, out, ""), out).count() == 0
