"""Tests for WARC archive validity and capture index lookups. All pages are synthetic."""

import gzip
import shutil
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from smeltery.llm.capture_index import url_key
from smeltery.llm.queries import archive_round_trip
from smeltery.llm.warc import find_captures, read_captures, write_archive
from smeltery.specification import load_sql
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import sort_rows, generate_text, collect_sorted_rows

LARGE_TEXT = "é" * 500
PAGES = [
    (1, "http://example.com/a", LARGE_TEXT),
    (2, "https://www.Example.com/a#top", LARGE_TEXT),
    (3, "http://blog.example.com/a/b", LARGE_TEXT),
    (4, "http://example.com:81/ab", "x" * 999),
    (5, "http://examples.com/", "x" * 999),
    (6, None, None),
    (7, "", ""),
    (8, "http://odd.test/ü b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (9, "http://example.com/a/long", generate_text(100_000, 1)),
    *((page_id, "http://hot.test/", f"visit {page_id}") for page_id in range(100, 160)),
    *(
        (page_id, f"http://site{page_id % 9}.test/{page_id}", "page")
        for page_id in range(200, 300)
    ),
]
DUPLICATE_PAGES = [
    PAGES[0],
    (3, "http://tie.test/", LARGE_TEXT),
    (None, "http://none.test/", LARGE_TEXT),
]


def make_page_table(pages) -> pa.Table:
    schema = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, page)) for page in pages], schema
    )
    return table.append_column("payload", table["url"]).append_column(
        "content", table["url"]
    )


@pytest.fixture(scope="module")
def archive(cluster, tmp_path_factory):
    folder = tmp_path_factory.mktemp("web archive")
    pages_df = cluster.createDataFrame(make_page_table(PAGES + DUPLICATE_PAGES))
    write_archive(
        pages_df, str(folder), datetime(2025, 1, 2, tzinfo=UTC), lines_per_block=8
    )
    return folder


def make_urls_df(spark, *urls):
    return spark.createDataFrame(pa.table({"url": pa.array(urls, pa.string())}))


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://User@WWW.Example.com:443/A?b=2&a=1#part", "com,example)/a?a=1&b=2"),
        ("http://m.example.org.:8080", "org,example,m:8080)/"),
        ("example.com?q", "com,example)/?q"),
        ("http://192.0.2.1/x y", "192.0.2.1)/x%20y"),
        ("http://[2001:db8::1]:80/", "[2001:db8::1])/"),
    ],
)
def test_url_key_reverses_host_and_canonicalises_url(url, key):
    assert url_key(url) == key


@pytest.mark.parametrize(
    ("url", "match", "page_ids"),
    [
        ("http://example.com/a", "exact", [1, 1, 2]),
        ("http://example.com/a", "prefix", [1, 1, 2, 9]),
        ("example.com", "domain", [1, 1, 2, 3, 4, 9]),
        ("http://hot.test/", "exact", range(100, 160)),
        (None, "exact", [6, 7]),
    ],
)
def test_lookup_returns_exactly_the_matching_captures(
    spark, archive, url, match, page_ids
):
    captures_df = find_captures(
        make_urls_df(spark, url, url, "a.a", "zz.zz"), str(archive), match
    )
    assert sorted(row.page_id for row in captures_df.collect()) == list(page_ids)


def test_reads_all_rows_and_resolves_revisit_payloads(spark, archive):
    pages = PAGES + DUPLICATE_PAGES
    captures_df = find_captures(
        make_urls_df(spark, *(url for _, url, _ in pages)), str(archive)
    )
    expected = (
        (
            page_id,
            url,
            (html or "").encode(),
            3 if html == LARGE_TEXT and page_id != 3 else None,
        )
        for page_id, url, html in pages
    )
    records_df = read_captures(captures_df, str(archive))
    assert collect_sorted_rows(
        records_df, "page_id", "url", "payload", "refers_to"
    ) == sort_rows(expected)


def test_writes_standard_warc_files_and_sorted_index(archive):
    records = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive.glob("records/*.gz")
    )
    assert records.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES + DUPLICATE_PAGES)
    assert (
        records.count(b"WARC-Type: revisit\r\n") == 4
        and records.count(LARGE_TEXT.encode()) == 2
    )
    for cdx_path in archive.glob("index/*.cdx.gz"):
        lines = gzip.decompress(cdx_path.read_bytes()).decode().splitlines()
        block_index = (
            cdx_path.with_suffix("").with_suffix(".idx").read_text().splitlines()
        )
        assert lines == sorted(lines)
        assert [entry.split("\t")[0] for entry in block_index] == lines[::8]


def test_lookup_reads_only_required_byte_ranges_and_detects_corruption(
    spark, archive, tmp_path
):
    archive_copy = shutil.copytree(archive, tmp_path / "copy")
    [corrupt_capture] = find_captures(
        make_urls_df(spark, "http://example.com/a/long"), str(archive_copy)
    ).collect()
    # Deliberately corrupt one record and the last block of each index partition.
    corrupt_locations = [
        (
            archive_copy / "records" / corrupt_capture.record.file,
            corrupt_capture.record.offset + 100,
        )
    ]
    corrupt_locations += [
        (cdx_path, cdx_path.stat().st_size - 20)
        for cdx_path in archive_copy.glob("index/*.cdx.gz")
    ]
    for path, offset in corrupt_locations:
        with path.open("r+b") as file:
            file.seek(offset)
            file.write(bytes(16))

    def read_by_url(url):
        return read_captures(
            find_captures(make_urls_df(spark, url), str(archive_copy)),
            str(archive_copy),
        ).collect()

    assert [row.page_id for row in read_by_url("http://examples.com")] == [5]
    with pytest.raises(PythonException):
        read_by_url(corrupt_capture.url)


def test_existing_archive_is_not_overwritten(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(spark.createDataFrame(make_page_table([])), str(archive))


@pytest.mark.parametrize("pages", [PAGES, []], ids=["some", "none"])
def test_round_trip_matches_reference_sql(spark, tmp_path, pages):
    pq.write_table(make_page_table(pages), tmp_path / "pages.parquet")
    expected = run_sql(tmp_path, load_sql("archived_pages"))
    assert_same_rows(archive_round_trip(spark, str(tmp_path)), expected)
