"""Tests for WARC archives: round trips, record format and byte-range reads."""

import base64
import gzip
import hashlib
import re
from datetime import UTC, datetime

import duckdb
import pytest
from pyspark.errors import PythonException

from tests.comparing import assert_same_rows
from tests.llm.corpus import pages, generate_text, with_conflicting_columns
from tests.samples import count_values, records
from trailhouse.llm import runs
from trailhouse.llm.statements import WARC_ROUND_TRIP_SQL
from trailhouse.llm.warc import WarcArchive, coalesce_reads

# Synthetic test data, including a page body and a URL that imitate WARC headers.
EDGE_CASE_PAGES = [
    (1, "http://example.com/a", "<p>même 𝒳</p>"),
    (9, "http://example.com/b", "<p>même 𝒳</p>"),
    (9, "http://example.com/b", "<p>même 𝒳</p>"),
    (None, None, "<p>même 𝒳</p>"),
    (0, "http://example.com/\r\nWARC-Type: revisit", None),
    (-3, "", ""),
    (4, "http://example.com/é", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (4, "http://example.com/long", generate_text(1, 100_000)),
    (None, "http://example.com/nameless", "x"),
]


def run_reference_query(pages_df):
    connection = duckdb.connect().register(
        "pages", pages_df.select("page_id", "html").toArrow()
    )
    return connection.sql(WARC_ROUND_TRIP_SQL).to_arrow_table()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("archive") / "with space"


@pytest.fixture(scope="module")
def archive(spark, folder):
    warc_archive = WarcArchive(spark, str(folder))
    pages_df = with_conflicting_columns(pages(spark, *EDGE_CASE_PAGES))
    warc_archive.write(
        pages_df, file_bytes=900, captured=datetime(2025, 1, 4, tzinfo=UTC)
    )
    return warc_archive


def test_warc_round_trip_run_matches_reference_sql(spark, typical):
    expected = run_reference_query(runs.read_table(spark, typical, "pages"))
    assert_same_rows(runs.warc_round_trip(spark, typical), expected)


def test_edge_case_records_and_index_match_reference_sql(spark, archive):
    expected = run_reference_query(pages(spark, *EDGE_CASE_PAGES))
    for actual in (archive.records(), archive.index()):
        assert_same_rows(actual.select(expected.column_names), expected)


def test_pages_round_trip_with_revisits_resolved(spark, archive):
    expected = count_values(
        pages(spark, *EDGE_CASE_PAGES), "page_id", "url", "coalesce(html, '')"
    )
    assert count_values(archive.pages(), "page_id", "url", "html") == expected
    selected_pages = archive.pages(archive.index().filter("url LIKE '%/a'"))
    assert count_values(selected_pages, "page_id", "html") == {(1, "<p>même 𝒳</p>"): 1}


def test_each_index_offset_points_to_complete_gzipped_record(archive, folder):
    entries = records(archive.index())
    response_ids = {
        entry["record_id"] for entry in entries if entry["record_type"] == "response"
    }
    assert len({entry["record_id"] for entry in entries}) == len(EDGE_CASE_PAGES)
    assert len({entry["file"] for entry in entries}) > 2
    for entry in entries:
        content = (folder / "records" / entry["file"]).read_bytes()
        assert gzip.decompress(content).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )
        record = gzip.decompress(content[entry["offset"] :][: entry["length"]])
        header, block = record.split(b"\r\n\r\n", 1)
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert fields["WARC-Date"] == "2025-01-04T00:00:00Z"
        assert fields["WARC-Type"] == entry["record_type"]
        payload = block[:-4].split(b"\r\n\r\n", 1)[1]
        if entry["record_type"] == "revisit":
            assert not payload and fields["WARC-Refers-To"] in response_ids
        else:
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert fields["WARC-Payload-Digest"] == f"sha1:{digest}"


def test_ignores_orphan_files_from_failed_tasks(archive, folder):
    content = next((folder / "records").glob("*.warc.gz")).read_bytes()
    (folder / "records" / "abandoned.warc.gz").write_bytes(content[:-9])
    assert archive.records().count() == len(EDGE_CASE_PAGES)


def test_rebuilt_index_matches_written_index(spark, tmp_path):
    written = WarcArchive(spark, f"{tmp_path}/with space")
    written.write(pages(spark, *EDGE_CASE_PAGES), file_bytes=900)
    scanned = WarcArchive(
        spark, f"{tmp_path}/scanned", crawl=f"{written.folder}/records"
    )
    scanned.build_index()
    columns = [*written.index().drop("url", "original").columns, "to_json(original)"]
    assert count_values(scanned.index(), *columns) == count_values(
        written.index(), *columns
    )
    assert count_values(scanned.pages(), "page_id", "html") == count_values(
        written.pages(), "page_id", "html"
    )


def make_third_party_record(record_type, url, block, extra_headers=""):
    """Build a synthetic third-party record with an older WARC version and different header casing."""
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-TARGET-URI: {url}\r\n{extra_headers}"
    header += f"Content-Type: application/http\r\ncontent-length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n")


def test_indexes_and_reads_third_party_crawl_in_place(spark, tmp_path):
    body = gzip.compress("café".encode("latin-1"))
    http_headers = b"HTTP/2 200\r\ncontent-encoding: gzip\r\ncontent-type: text/html;charset=latin1\r\n\r\n"
    digest_header = f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(body).digest()).decode()}\r\n"
    crawl_dir = tmp_path / "crawl"
    (crawl_dir / "later").mkdir(parents=True)
    (crawl_dir / "notes.txt").write_text("no archive")
    original_warc = make_third_party_record(
        "request", "a", b"GET /\r\n\r\n"
    ) + make_third_party_record("response", "a", http_headers + body)
    (crawl_dir / "1.warc.gz").write_bytes(original_warc)
    revisit_warc = make_third_party_record(
        "revisit", "b", http_headers, digest_header
    ) + make_third_party_record("revisit", "c", b"HTTP/1.1 304\r\n\r\n")
    (crawl_dir / "later" / "2.warc.gz").write_bytes(revisit_warc)
    archive = WarcArchive(spark, f"{tmp_path}/archive", crawl=str(crawl_dir))
    archive.build_index()
    actual = count_values(archive.pages(), "url", "html")
    assert actual == {("a", "café"): 1, ("b", "café"): 1, ("c", None): 1}
    assert archive.records(archive.index().filter("url = 'a'")).first().payload == body

    (crawl_dir / "3.warc.gz").write_bytes(original_warc + revisit_warc[:20])
    with pytest.raises(
        PythonException, match=f"3.warc.gz at {len(original_warc)}: the file ends"
    ):
        WarcArchive(spark, f"{tmp_path}/again", crawl=str(crawl_dir)).build_index()


def test_empty_crawl_builds_empty_index(spark, tmp_path):
    archive = WarcArchive(spark, f"{tmp_path}/archive", crawl=str(tmp_path))
    archive.build_index()
    assert archive.pages().collect() == []


def test_write_raises_if_archive_exists(spark, archive):
    with pytest.raises(FileExistsError):
        archive.write(pages(spark))


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(
        pages(spark, (1, "", "é"), (2, "", "é"), (3, "", "e"), (4, "", "e")), 2
    )
    actual = count_values(archive.records(), "page_id", "refers_to")
    assert actual == dict.fromkeys([(1, 2), (2, None), (3, None), (4, None)], 1)


def test_corrupt_record_fails_only_reads_that_select_it(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(pages(spark, *((n, "", generate_text(n)) for n in range(5))))
    entry = archive.index().filter("page_id = 2").first()
    with (tmp_path / "records" / entry.file).open("r+b") as file:
        file.seek(entry.offset + entry.length // 2)
        file.write(b"damage")
    assert archive.records(archive.index().filter("page_id != 2")).count() == 4
    with pytest.raises(PythonException, match=f"{entry.file} at {entry.offset}"):
        archive.records().collect()


def test_coalesce_reads_merges_nearby_ranges_up_to_size_limit():
    offsets = [0, 0, 100, 5_000, 1_000_000, *range(2_000_000, 12_000_000, 200_000)]
    groups = coalesce_reads({"offset": offset, "length": 100} for offset in offsets)
    assert [len(group) for group in groups] == [4, 1, 42, 8]
