import gzip
import random
import re
from pathlib import Path

import duckdb
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from insightmill.crosscheck import load_job_sql
from insightmill.llm import capture_index, jobs
from insightmill.llm.capture_index import (
    build_index,
    find_captures,
    find_site_captures,
    read_pages,
)
from insightmill.llm.warc import read_records, scan_captures, write_warc
from insightmill.operators import joins
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, settings

# Synthetic pages: a third share a URL, a third share a payload, and one mimics a WARC record.
FAKE_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)
PAGES = [
    *((n, f"https://s{n % 7}.example.org/{n}", f"<p>page {n}") for n in range(100)),
    *((n, "https://hot.example.net/", f"<p>version {n}") for n in range(100, 200)),
    *((n, f"http://example.org/copy/{n}", "<p>same") for n in range(200, 300)),
    *(
        (300 + n, f"http://odd.test/{'x' * 600}{n}", text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (400, "http://myexample.org/\u00e9", FAKE_WARC_HEADER),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("an archive"))
    captures = write_warc(create_df(spark, "pages", PAGES), folder, max_file_bytes=5000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        build_index(captures, folder, lines_per_block=4)
    return folder


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_archived_records_match_sql(spark, tmp_path, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "_MOST_BROADCAST_ROWS", broadcast_rows)
    urls = [
        None,
        "",
        "no scheme",
        "http://a/\r\nWARC-Type: x",
        "http://a/\u2028\u0085 \t",
        "://",
    ]
    edge_case_pages = [(-1 - n, url, "x") for n, url in enumerate(urls)]
    folder = write_corpus(tmp_path, pages=PAGES + edge_case_pages)
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW pages AS SELECT * FROM '{folder}/pages.parquet'")
    expected = connection.sql(load_job_sql(jobs.archived_pages)).fetchall()
    assert to_multiset(jobs.archived_pages(spark, folder)) == to_multiset(expected)


def test_files_are_valid_warc_and_revisits_reference_their_response(archive):
    records = []
    for file in Path(archive, "warc").glob("*.warc.gz"):
        data = gzip.decompress(file.read_bytes())
        while data:
            header, rest = data.split(b"\r\n\r\n", 1)
            assert header.startswith(b"WARC/1.1\r\n")
            records.append(dict(re.findall(r"([\w-]+): ([^\r]*)", header.decode())))
            end = int(records[-1]["Content-Length"])
            assert rest[end : end + 4] == b"\r\n\r\n"
            data = rest[end + 4 :]
    records_by_id = {record["WARC-Record-ID"]: record for record in records}
    revisits = [record for record in records if record["WARC-Type"] == "revisit"]
    assert (len(records_by_id), len(revisits)) == (len(PAGES), 100)
    for revisit in revisits:
        response = records_by_id[revisit["WARC-Refers-To"]]
        assert response["WARC-Type"] == "response"
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_all_pages_round_trip_through_index(spark, archive):
    pages = read_pages(
        find_captures(create_df(spark, "pages", PAGES), archive), archive
    )
    assert to_multiset(pages) == to_multiset(
        (page_id, url, html or "") for page_id, url, html in PAGES
    )


def test_lookups_by_url_and_by_site(spark, archive):
    def lookup_page_ids(lookup_fn, column, *values):
        captures = lookup_fn(
            spark.createDataFrame([(v,) for v in values], f"{column} string"), archive
        )
        return sorted(row.page_id for row in read_records(captures, archive).collect())

    assert len(list(Path(archive, "index").glob("*.idx"))) > 4
    assert lookup_page_ids(
        find_captures, "url", "HTTP://www.hot.example.net:80#x"
    ) == list(range(100, 200))
    assert lookup_page_ids(
        find_captures, "url", PAGES[301][1], PAGES[5][1], PAGES[5][1]
    ) == [5, 301]
    assert (
        lookup_page_ids(find_captures, "url", "http://aaa/", "http://zzz/", None) == []
    )
    site_page_ids = lookup_page_ids(
        find_site_captures, "host", "Example.org", "s1.example.org", None
    )
    assert site_page_ids == [*range(100), *range(200, 300)]


def test_lookup_decompresses_only_candidate_blocks(archive, monkeypatch):
    calls, decompress = [], gzip.decompress
    monkeypatch.setattr(
        gzip, "decompress", lambda block: calls.append(1) or decompress(block)
    )
    lines = []
    for index_file in Path(archive, "index").glob("*.idx"):
        calls.clear()
        shard = f"file:{index_file.with_suffix('')}"
        lines += capture_index._search_shard(shard, [b"org,example,s0)/14 "])
        assert len(calls) <= 2
    assert len(lines) == 1


def test_scanned_captures_match_written_captures(spark, archive):
    written_df = spark.read.parquet(f"{archive}/captures")
    assert to_multiset(scan_captures(spark, archive, "warc/*.warc.gz")) == to_multiset(
        written_df
    )


def test_third_party_archive_can_be_indexed_and_searched(spark, tmp_path):
    def build_record(record_type, block):
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Date: 2025-01-01T00:00:00Z\r\n"
        header += (
            f"WARC-Target-URI: http://a.example/\r\nContent-Length:{len(block)}\r\n\r\n"
        )
        return gzip.compress(header.encode() + block + b"\r\n\r\n")

    # A synthetic crawl whose only payload is larger than the read buffer.
    payload = random.Random(0).randbytes(3 << 20)
    members = [
        build_record("warcinfo", b"software: x"),
        build_record("request", b"GET / HTTP/1.1\r\n\r\n"),
    ]
    members.append(
        build_record("response", b"HTTP/1.1 200 OK\r\nX-Odd:\xff\r\n\r\n" + payload)
    )
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    build_index(scan_captures(spark, str(tmp_path)), str(tmp_path))
    captures = find_captures(
        spark.sql("SELECT 'https://a.example' AS url"), str(tmp_path)
    )
    (record,) = read_records(captures, str(tmp_path)).collect()
    assert (record.page_id, record.payload) == (None, payload)


def test_handles_null_ids_duplicate_rows_and_small_payloads(spark, tmp_path):
    pages = [
        (None, "u", "long"),
        (2, "u", "long"),
        (2, "u", "long"),
        (3, "u", "s"),
        (4, "u", "s"),
    ]
    df = with_conflicting_columns(create_df(spark, "pages", pages))
    records = read_records(
        write_warc(df, str(tmp_path), min_revisit_bytes=2), str(tmp_path)
    )
    responses = [(page_id, "response", None) for page_id in (2, 2, 3, 4)]
    expected = [(None, "revisit", 2), *responses]
    assert to_multiset(
        records.select("page_id", "record_type", "refers_to")
    ) == to_multiset(expected)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_warc(df, str(tmp_path))


def test_task_retry_after_partial_write_does_not_duplicate_records(spark, tmp_path):
    @F.udf("string")
    def fail_on_first_attempt(page_id):
        if page_id % 2000 == 1999 and TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")
        return str(page_id)

    pages = spark.range(4000, numPartitions=2).toDF("page_id")
    pages = pages.withColumns(
        {"url": F.lit("u"), "html": fail_on_first_attempt("page_id")}
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        records = read_records(write_warc(pages, str(tmp_path)), str(tmp_path))
    assert sorted(row.page_id for row in records.collect()) == list(range(4000))


def test_reading_corrupt_record_raises(spark, tmp_path):
    captures = write_warc(create_df(spark, "pages", PAGES[:1]), str(tmp_path))
    (file,) = Path(tmp_path, "warc").iterdir()
    # Deliberately corrupt one byte.
    data = bytearray(file.read_bytes())
    data[60] ^= 1
    file.write_bytes(data)
    with pytest.raises(Exception, match="zlib.error"):
        read_records(captures, str(tmp_path)).collect()
