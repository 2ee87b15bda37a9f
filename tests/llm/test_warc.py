import gzip
from collections import Counter
from datetime import datetime, timedelta
from hashlib import sha256
from itertools import chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from tests.llm.samples import read_parquet_rows, make_partitioned_df
from tillhouse.llm import queries
from tillhouse.llm.capture_index import build_capture_index, merge_sorted_runs, url_key
from tillhouse.llm.warc import read_archives, restore_pages, write_archives

PAGE_SCHEMA = "page_id long, url string, html string"
BASE_URL = "http://example.com/"


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "web archives"


def round_trip_archives(spark, folder, rows, schema=PAGE_SCHEMA, **options):
    write_archives(make_partitioned_df(spark, rows, schema), str(folder), **options)
    return read_archives(spark, str(folder))


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.binary(max_size=2)).map(sorted), max_size=12))
def test_loser_tree_merges_any_number_of_sorted_runs(runs):
    assert list(merge_sorted_runs(runs)) == sorted(chain(*runs))


def test_url_key_canonicalises_urls(spark):
    expected = {
        "https://www.Example.com/A?y=1&x=2#top": "com,example)/a?x=2&y=1",
        "http://me@blog.example.org:80": "org,example,blog)/",
        "http://example.org:8080/a b/@c": "org,example:8080)/a%20b/@c",
        None: ")/",
    }
    urls_df = make_partitioned_df(spark, [(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", url_key(col("url"))).collect()) == expected


def test_round_trip_preserves_edge_case_and_duplicate_pages(spark, folder):
    # The payload that resembles a WARC record is synthetic.
    large = "é" * 50
    small = "a" * 99
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\0"
    rows = [
        (5, BASE_URL, large),
        (3, None, large),
        (None, BASE_URL, large),
        (5, BASE_URL, large),
        (6, BASE_URL, small),
    ]
    rows += [
        (7, BASE_URL, small),
        (8, "", None),
        (9, BASE_URL + "a\r\nb", warc_like),
        (10, BASE_URL, "x" * (17 << 20)),
    ]
    records_df = round_trip_archives(spark, folder, rows)
    assert Counter(
        records_df.select(
            "page_id", "record_type", "refers_to", "payload_bytes"
        ).collect()
    ) == {
        (3, "response", None, 100): 1,
        (5, "revisit", 3, 100): 2,
        (None, "revisit", 3, 100): 1,
        (6, "response", None, 99): 1,
        (7, "response", None, 99): 1,
        (8, "response", None, 0): 1,
        (9, "response", None, len(warc_like)): 1,
        (10, "response", None, 17 << 20): 1,
    }
    expected = [
        (page_id, url and url.replace("\r\n", "%0D%0A"), html or "")
        for page_id, url, html in rows
    ]
    assert Counter(restore_pages(records_df).drop("date").collect()) == Counter(
        expected
    )


def test_record_is_readable_by_offset_and_truncation_raises(spark, folder, tmp_path):
    (record,) = round_trip_archives(
        spark, folder, [(1, BASE_URL, "<p>hello</p>")]
    ).collect()
    content = (folder / record.archive.rpartition("/")[2]).read_bytes()
    text = gzip.decompress(content[record.offset : record.offset + record.length])
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and text.endswith(
        b"<p>hello</p>\r\n\r\n"
    )
    (tmp_path / "cut").mkdir()
    (tmp_path / "cut" / "a.warc.gz").write_bytes(content + content[:-9])
    with pytest.raises(
        PythonException, match=f"Cut-off record in .*a.warc.gz at byte {len(content)}"
    ):
        read_archives(spark, str(tmp_path / "cut")).collect()


def test_reads_complete_records_from_other_crawlers(spark, tmp_path):
    def make_gzip_member(record_type: str, url: str, block: bytes) -> bytes:
        header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Target-URI: {url}\r\nContent-Length: {len(block)}\r\n\r\n"
        return gzip.compress(header.encode() + block + b"\r\n\r\n")

    # These records are synthetic.
    members = [
        make_gzip_member("request", BASE_URL, b"GET / HTTP/1.1\r\n\r\n"),
        make_gzip_member("response", "dns:example.com", b"IN A 192.0.2.1"),
        make_gzip_member("response", f"<{BASE_URL}>", b"HTTP/1.1 200 OK\r\n\r\nhello"),
        make_gzip_member(
            "revisit", BASE_URL, b"HTTP/1.1 200 OK\r\nContent-Length: 5, 5\r\n\r\n"
        ),
    ]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(members))
    records_df = read_archives(spark, str(tmp_path)).select(
        "record_type", "url", "payload", "payload_bytes"
    )
    assert records_df.collect() == [
        ("response", "dns:example.com", b"IN A 192.0.2.1", 14),
        ("response", BASE_URL, b"hello", 5),
        ("revisit", BASE_URL, None, None),
    ]


def test_capture_index_is_globally_sorted_when_a_url_spans_range_partitions(
    spark, folder
):
    start = datetime(2024, 9, 29)
    rows = [
        (n, f"{BASE_URL}{n % 2 and n % 37}", "", start + timedelta(minutes=n * 7 % 250))
        for n in range(600)
    ]
    records_df = round_trip_archives(
        spark, folder, rows, f"{PAGE_SCHEMA}, seen timestamp_ntz", time_col="seen"
    )
    index = sorted(
        build_capture_index(records_df, run_rows=25, range_rows=40).collect()
    )
    assert (
        [row.position for row in index]
        == sorted(row.page_id for row in index)
        == list(range(600))
    )
    keys = sorted(
        (url.replace(BASE_URL, "com,example)/"), f"{seen:%Y%m%d%H%M%S}")
        for _, url, _, seen in rows
    )
    assert [(row.url_key, row.timestamp) for row in index] == keys
    capture_counts = Counter(key for key, _ in keys).values()
    assert [row.capture_no for row in index] == [
        i + 1 for count in capture_counts for i in range(count)
    ]


def test_archived_captures_lists_every_page(spark, data_dir):
    payloads = [
        (page_id, html.encode())
        for page_id, html in read_parquet_rows(data_dir, "pages", "page_id", "html")
    ]
    expected = [
        (page_id, len(payload), sha256(payload).hexdigest())
        for page_id, payload in payloads
    ]
    assert sorted(
        row[:3] for row in queries.archived_captures(spark, data_dir).collect()
    ) == sorted(expected)


def test_empty_input_produces_empty_index(spark, folder):
    assert build_capture_index(round_trip_archives(spark, folder, [])).collect() == []
