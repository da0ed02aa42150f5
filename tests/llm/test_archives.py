import gzip
import hashlib

import pytest

from bizframe.llm import archives

SCHEMA = "page_id long, url string, html string, id string, digest int"


def check(pages, rows):
    holder = {}
    for page_id, _, html in pages:
        data = (html or "").encode()
        if len(data) >= 1000:
            holder[data] = max(page_id, holder.get(data, page_id))
    want = set()
    for page_id, url, html in pages:
        data = (html or "").encode()
        first = holder.get(data, page_id)
        want.add((page_id, len(data), hashlib.sha1(data).hexdigest(), "response" if first == page_id else "revisit",
                  None if first == page_id else first, url))
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_odd_pages(spark, tmp_path):
    big, marked = "é" * 500, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 40
    pages = [(1, "http://a/b?c", big), (2, "http://a", big), (3, None, big), (4, "x", None), (5, "x", ""), (6, "", "a" * 999),
             (7, "x", "a" * 999), (8, "http://é/ ", marked), (9, "x", marked + "\n"), (10, "x", marked), (-11, "x", "\x00\r\n\r\n"),
             (12, "x", "long " * 400000)]
    df = spark.createDataFrame([(*p, "x", 1) for p in pages], SCHEMA)
    df.write.parquet(f"{tmp_path}/pages.parquet")
    check(pages, archives.archive_pages_job(spark, str(tmp_path)).collect())


def test_rows_without_ids_repeats_and_empty_tables(spark, tmp_path):
    df = spark.createDataFrame([(None, "u", "a", "x", 1), (3, "a\r\nX: y", "b", "x", 1), (3, "a\r\nX: y", "b", "x", 1)], SCHEMA)
    archives.write_archives(df, f"{tmp_path}/a", "2025-01-01T00:00:00Z")
    rows = archives.captures(archives.read_records(spark, f"{tmp_path}/a")).collect()
    assert sorted(r.url for r in rows) == ["a X: y", "u"]
    assert all(r.request and r.response and r.metadata for r in rows)
    assert sorted(bytes(r.response.block).partition(b"\r\n\r\n")[2] for r in rows) == [b"a", b"b"]
    df.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert archives.archive_pages_job(spark, f"{tmp_path}/none").collect() == []


def test_records_in_any_order_from_another_writer(spark, tmp_path):
    def record(kind, own, other, block):
        linked = f"WARC-Concurrent-To: {other}\r\n" if other else ""
        return f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: {own}\r\n{linked}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()

    (tmp_path / "x.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in (
        record("warcinfo", "<i>", None, "software: x"), record("metadata", "<m>", "<q>", "via: y"),
        record("response", "<r>", "<q>", "HTTP/1.1 200 OK\r\n\r\nbody"))))
    (tmp_path / "y.warc").write_bytes(record("request", "<q>", None, "GET / HTTP/1.1\r\n\r\n"))
    row, = archives.captures(archives.read_records(spark, str(tmp_path))).collect()
    assert (row.request.record_id, row.response.record_id, row.metadata.record_id) == ("<q>", "<r>", "<m>")
    assert row.response.payload_digest == hashlib.sha1(b"body").hexdigest()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_table(spark, data_root, folder):
    pages = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/pages.parquet").select("page_id", "url", "html").collect()]
    check(pages, archives.archive_pages_job(spark, f"{data_root}/{folder}").collect())
