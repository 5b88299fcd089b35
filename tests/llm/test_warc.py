"""Web archives: exact round trips, revisits, and files as other tools write them."""

import gzip
import hashlib

from panelcast.llm.hot_keys import join_unique
from panelcast.llm.warc import payload_headers, read_archives, write_archives

PAGES = "id long, url string, payload string, digest string, refers_to string"


def _expected(rows):
    first = {}
    for id_, _, payload, *_ in sorted(rows, key=lambda r: r[0]):
        first.setdefault(payload or "", id_)
    out = []
    for id_, _, payload, *_ in rows:
        data = (payload or "").encode()
        refers = first[payload or ""] if len(data) >= 100 and first[payload or ""] != id_ else None
        digest = hashlib.sha256(data).hexdigest()
        out.append((str(id_), "revisit" if refers is not None else "response", len(data), digest, None if refers is None else str(refers)))
    return sorted(out)


def test_archives_return_every_page(spark, scratch):
    long_page = "<p>é\r\n\r\n</p>" * 200_000
    texts = [None, "", "short", "x" * 99, "y" * 100, long_page, "end\r\n" * 30, "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 9, "WARC/1." * 30]
    rows = [(k * 7, None if k % 5 == 0 else f"http://a.example/{k}\r\nX: y", texts[k % len(texts)], "d", "r") for k in range(60)]
    write_archives(spark.createDataFrame(rows, PAGES).repartition(4), f"{scratch}/out")
    records = read_archives(spark, f"{scratch}/out")
    assert sorted(tuple(r) for r in payload_headers(records).collect()) == _expected(rows)
    stored = {r["id"]: r for r in records.collect()}
    assert stored["35"]["payload"].decode() == long_page and stored["98"]["payload"] is None
    assert stored["7"]["url"] == "http://a.example/1%0D%0AX: y" and stored["0"]["url"] is None
    assert all(r["complete"] for r in stored.values())


def test_bytes_repeated_rows_and_missing_ids(spark, scratch):
    data = bytes(range(256))
    rows = [(3, None, data), (3, None, data), (None, "u", data), (4, None, data)]
    write_archives(spark.createDataFrame(rows, "id long, url string, payload binary"), f"{scratch}/out")
    found = [(r["id"], r["record_type"], r["payload"]) for r in read_archives(spark, f"{scratch}/out").collect()]
    assert sorted(found, key=str) == sorted([("3", "response", data)] * 2 + [(None, "response", data), ("4", "revisit", None)], key=str)
    write_archives(spark.createDataFrame([], PAGES), f"{scratch}/none")
    assert payload_headers(read_archives(spark, f"{scratch}/none")).count() == 0


def test_files_compressed_per_record_and_cut_short(spark, scratch):
    # Records made up for this test, in the form that crawlers write.
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 3\r\n\r\na:b\r\n\r\n"
    page = b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:uuid:2>\r\nContent-Type: application/http\r\nContent-Length: 24\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhello\r\n\r\n"
    lost = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:3>\r\nWARC-Refers-To: <urn:uuid:9>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    with open(f"{scratch}/a.warc.gz", "wb") as file:
        file.write(gzip.compress(info) + gzip.compress(page) + gzip.compress(lost))
    with open(f"{scratch}/b.warc.gz", "wb") as file:
        file.write(gzip.compress(page[:-8]))
    found = read_archives(spark, scratch)
    assert sorted((r["id"], r["payload"], r["complete"]) for r in found.where("record_type != 'revisit'").collect()) == [
        ("urn:uuid:1", b"a:b", True),
        ("urn:uuid:2", b"h", False),
        ("urn:uuid:2", b"hello", True),
    ]
    assert payload_headers(found).where("id = 'urn:uuid:3'").first()["digest"] is None


def test_join_with_a_hot_key(spark):
    rows = spark.createDataFrame([(k, "hot" if k % 3 else str(k)) for k in range(30_000)] + [(-1, None)], "n int, key string")
    lookup = spark.createDataFrame([("hot", 1), ("3", 2), ("unused", 3)], "key string, value int")
    found = join_unique(rows, lookup, "key").groupBy("value").count()
    assert sorted(tuple(r) for r in found.collect()) == [(1, 20_000), (2, 1)]
