"""Web archives (WARC files): written without repeated payloads, read back, and revisits resolved."""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.hot_keys import join_unique
from panelcast.session import materialize, ship_package, work_path

#: Payloads below this many bytes are always stored, as a reference would hardly be shorter.
LEAST_BYTES = 100
#: Every record starts with this and a minor version; readers split files here.
_MARK = b"WARC/1."
_BREAK = "\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:record:"

ARCHIVED = "record_type string, id string, url string, date string, digest string, refers_to string, payload binary, complete boolean"


def payload_digest(payload: Column) -> Column:
    """The SHA-256 of a payload as lower-case hex; a null payload is empty."""
    return F.sha2(F.coalesce(payload.cast("binary"), F.lit("").cast("binary")), 256)


def find_revisits(headers: DataFrame) -> DataFrame:
    """(id, digest, refers_to, refers_url) of every record whose payload another record stores.

    ``headers`` holds id, url, digest and n_bytes per record. Of the records
    with equal payloads of at least 100 bytes, the one with the smallest id
    stores it and the others refer to that one. Null ids can't be referred to
    and don't refer. Only headers are shuffled; a payload that a third of all
    records share is handled like any other.
    """
    known = headers.where((F.col("n_bytes") >= LEAST_BYTES) & F.col("id").isNotNull())
    groups = known.groupBy("digest").agg(F.min(F.struct("id", "url")).alias("first"), F.count("*").alias("records"))
    originals = materialize(groups.where("records > 1").select("digest", "first"), work_path(headers.sparkSession, "originals"))
    repeated = join_unique(known.select("id", "digest"), originals, "digest").where("id != first.id")
    return repeated.select("id", "digest", F.col("first.id").alias("refers_to"), F.col("first.url").alias("refers_url")).distinct()


def _uri(id_: Column) -> Column:
    return F.concat(F.lit(f"<{_ID}"), F.coalesce(F.url_encode(id_.cast("string")), F.lit("")), F.lit(">"))


def _one_line(url: Column) -> Column:
    """An address can't break its header line: line ends are percent-encoded."""
    return F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes one WARC record per row of ``pages`` (id, url, payload) to gzip files in the new folder ``path``.

    Payloads are strings or bytes; a null one is empty. A page whose payload
    another page stores becomes a revisit record: it names that page and
    carries headers but no payload (see ``find_revisits``). All others are
    response records. A null url gives no target address, a null id an empty
    record name. Repeated rows of one id are all written in full. An empty
    table gives a folder without records.

    The payload is hashed in a first pass that keeps only headers, and
    shuffled once, by the id, to meet the decision on its record.
    """
    spark = pages.sparkSession
    body = F.coalesce(F.col("payload").cast("binary"), F.lit("").cast("binary"))
    n_bytes = F.octet_length(body).cast("long")
    headers = materialize(
        pages.select("id", "url", payload_digest(F.col("payload")).alias("digest"), n_bytes.alias("n_bytes")), work_path(spark, "headers")
    )
    decided = pages.select("id", "url", body.alias("body"), payload_digest(F.col("payload")).alias("digest"), n_bytes.alias("n_bytes"))
    decided = decided.join(find_revisits(headers), ["id", "digest"], "left")

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(_BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])), "n_bytes", F.lit(2 * _BREAK)
    )
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("n_bytes"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _uri(F.col("id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), _one_line(F.col("url"))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.lit(f"WARC-Profile: {_SAME_PAYLOAD}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _uri(F.col("refers_to")))),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To-Target-URI: "), _one_line(F.col("refers_url")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length),
    ]
    # concat_ws leaves out null lines. The writer ends each record with one more line break.
    record = F.concat(
        F.concat_ws(_BREAK, *lines), F.lit(2 * _BREAK), http, F.when(revisit, "").otherwise(F.col("body").cast("string")), F.lit(_BREAK)
    )
    decided.select(record.alias("value")).write.option("lineSep", _BREAK).option("compression", "gzip").text(path)


def _parsed(record: bytes, end: int, fields: dict[str, str], size: int) -> tuple:
    """One row from a record's bytes; its block starts behind the blank line at ``end``."""
    block = record[end + 4 : end + 4 + size]
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(b"\r\n\r\n")[2]
    kind = fields.get("warc-type")
    names = [fields.get(name, "").strip("<>").removeprefix(_ID) for name in ("warc-record-id", "warc-refers-to")]
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
    return (
        kind, unquote(names[0]) or None, fields.get("warc-target-uri"), fields.get("warc-date"), digest or None,
        unquote(names[1]) or None, None if kind == "revisit" else bytes(payload), len(block) == size,
    )


def _records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple]:
    """Rows from the pieces between record marks, in file order.

    Content-Length decides where a record ends, so a payload that itself
    contains a record mark is put together again.
    """
    held, held_file, fields, end, size = bytearray(), None, {}, -1, 0
    for file, piece in pieces:
        if held and file != held_file:
            if end >= 0:
                yield _parsed(held, end, fields, size)
            held = bytearray()
        if held:
            held += _MARK + piece
        else:
            held, held_file, end = bytearray(piece), file, -1
        if end < 0:
            end = held.find(b"\r\n\r\n")
            if end < 0:
                continue
            lines = (line.partition(":") for line in held[:end].decode("utf-8", "replace").split(_BREAK)[1:])
            fields = {name.strip().lower(): value.strip() for name, _, value in lines}
            size = int(fields.get("content-length", 0))
        if len(held) >= end + 4 + size:
            yield _parsed(held, end, fields, size)
            held = bytearray()
    if held and end >= 0:
        yield _parsed(held, end, fields, size)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files under ``path``: type, id, url, date, payload digest, refers_to, payload, complete.

    Reads plain files and gzip ones, compressed as a whole or per record. A
    task holds one record at a time, not a file. The payload of an HTTP
    record is what follows its HTTP headers, as it was sent; that of a revisit
    is null. A record cut off by the end of its file isn't ``complete``. Plain
    files may be cut at any record mark, so payloads with such marks are only
    safe in gzip files.
    """
    ship_package(spark)
    names = [c.split()[0] for c in ARCHIVED.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = ((file, piece) for batch in batches for file, piece in zip(batch["file"], batch["piece"], strict=True))
        held, size = [], 0
        for row in _records(pieces):
            held.append(row)
            size += len(row[6] or b"")
            if len(held) == 5000 or size > 2**24:
                yield pd.DataFrame(held, columns=names)
                held, size = [], 0
        if held:
            yield pd.DataFrame(held, columns=names)

    lines = spark.read.option("lineSep", _MARK.decode()).text(path)
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece")).mapInPandas(parse, ARCHIVED)


def payload_headers(records: DataFrame) -> DataFrame:
    """(id, record_type, n_bytes, digest, refers_to) per record, size and digest measured on its full payload.

    A revisit takes both from the record it refers to; one whose original is
    missing gets nulls. ``records`` come from ``read_archives``. The
    payloads are read once and not shuffled.
    """
    spark = records.sparkSession
    measured = materialize(
        records.select(
            "id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("n_bytes"),
            F.when(F.col("payload").isNotNull(), payload_digest(F.col("payload"))).alias("digest"),
        ),
        work_path(spark, "archived"),
    )
    columns = ["id", "record_type", "n_bytes", "digest", "refers_to"]
    stored, revisits = measured.where("record_type != 'revisit'"), measured.where("record_type = 'revisit'")
    originals = stored.where("record_type = 'response'").groupBy(F.col("id").alias("refers_to")).agg(F.first("n_bytes").alias("n_bytes"), F.first("digest").alias("digest"))
    found = join_unique(revisits.select("id", "record_type", "refers_to"), originals, "refers_to")
    lost = revisits.join(originals, "refers_to", "left_anti")
    return stored.select(columns).unionByName(found.select(columns)).unionByName(lost.select(columns))
