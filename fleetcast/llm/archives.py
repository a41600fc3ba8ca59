"""Legacy ARC archives converted to WARC.

ARC files of both versions are parsed by their header lines and declared lengths.
Each record gets an equivalent WARC record: an identifier derived from the record,
an ISO time stamp, a type and a SHA-1 digest of its payload. Of records with equal
payloads one keeps the payload and the others refer to it.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.tables import shared_folder, stored

#: Fields of a header line by the version that the file's first record declares.
ARC_FIELDS = {
    "1": ["url", "ip", "date", "content_type", "length"],
    "2": ["url", "ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"],
}
#: Payloads from this many bytes on are stored once.
LEAST_SHARED_BYTES = 1000
#: Records of one archive file at most, so that a file stays readable as a whole.
FILE_RECORDS = 20_000
END = "\r\n\r\n"
#: HTTP header that carries a page's number through the archives.
NUMBER = "X-Page-Number"


class BadArchive(ValueError):
    """An archive does not follow its format."""


def _opened(content: bytes) -> io.BufferedReader:
    """The archive as a stream, unpacked on the way if it is compressed."""
    raw = io.BytesIO(content)
    return gzip.open(raw) if content[:2] == b"\x1f\x8b" else io.BufferedReader(raw)


def _read(stream, length: int) -> bytes:
    block = stream.read(length)
    if len(block) != length:
        raise BadArchive(f"a record declares {length} bytes, {len(block)} are left")
    return block


def arc_records(content: bytes) -> Iterator[dict]:
    """The records of an ARC file, without its version block.

    A URL may hold spaces, so header lines are cut from the right.
    """
    stream, fields = _opened(content), ARC_FIELDS["1"]
    while line := stream.readline():
        if not line.strip():
            continue
        parts = line.decode("utf-8", "replace").strip().rsplit(" ", len(fields) - 1)
        if line.startswith(b"filedesc:"):
            block = _read(stream, int(parts[-1]))
            version = block.split(b" ", 1)[0].decode()
            if version not in ARC_FIELDS:
                raise BadArchive(f"unknown ARC version {version!r}")
            fields = ARC_FIELDS[version]
            continue
        if len(parts) != len(fields) or not parts[-1].isdigit():
            raise BadArchive(f"not a header line: {line[:200]!r}")
        record = dict(zip(fields, parts))
        yield record | {"block": _read(stream, int(record["length"]))}


def http_parts(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers, with the empty line behind them, and payload. Other blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    ends = [(block.find(e), len(e)) for e in (b"\r\n\r\n", b"\n\n")]
    at, size = min(((i, n) for i, n in ends if i >= 0), default=(len(block), 0))
    return block[:at + size], block[at + size:]


def parsed_arc(files: DataFrame) -> DataFrame:
    """One row per record of ARC ``files`` (path, content)."""
    def parse(frames):
        for rows in frames:
            for path, content in zip(rows["path"], rows["content"]):
                held, size = [], 0
                for number, r in enumerate(arc_records(content)):
                    headers, payload = http_parts(r["block"])
                    held.append((path, number, r["url"], r["ip"], r["date"], r["content_type"], headers, payload))
                    size += len(payload)
                    if size > 1 << 23:
                        yield pd.DataFrame(held, columns=names)
                        held, size = [], 0
                yield pd.DataFrame(held, columns=names)

    names = ["path", "number", "url", "ip", "date", "content_type", "headers", "payload"]
    return files.select("path", "content").mapInPandas(
        parse, "path string, number long, url string, ip string, date string, content_type string, headers binary, payload binary")


def _header_number(headers: Column) -> Column:
    return F.regexp_extract(headers.cast("string"), rf"(?im)^{NUMBER}: *(\d+)", 1).try_cast("long")


def _record_id(digest: Column) -> Column:
    """A UUID of version 8 made of hexadecimal digits."""
    part = [F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), part[0], F.lit("-"), part[1], F.lit("-8"), part[2], F.lit("-8"), part[3], F.lit("-"), part[4], F.lit(">"))


def convert(arc_files: DataFrame) -> str:
    """Write the WARC equivalent of ``arc_files`` and return the new folder.

    Of records with equal payloads of ``LEAST_SHARED_BYTES`` or more, the one with
    the greatest page number (then URL, date, file and place) keeps the payload.
    """
    records = parsed_arc(arc_files).withColumns({
        "digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long"), "page": _header_number(F.col("headers")),
        "record_id": _record_id(F.sha1(F.encode(F.concat_ws(" ", "path", "number", "url", "date"), "UTF-8")))})
    rank = F.struct("page", "url", "date", "record_id")
    index = stored(records.select("record_id", "digest", "size", rank.alias("rank")).where(F.col("size") >= LEAST_SHARED_BYTES), "arc-index")
    keepers = index.groupBy("digest").agg(F.max("rank").alias("keeper"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = index.join(keepers, "digest").where("rank != keeper").select("record_id", "keeper")
    written = records.join(stored(revisits, "revisits"), "record_id", "left")
    again, http = F.col("keeper").isNotNull(), F.octet_length("headers") > 0
    block = F.concat("headers", F.when(again, F.lit(b"")).otherwise(F.col("payload")))
    padded = F.rpad(F.regexp_replace("date", r"\D", ""), 14, "0")
    when = F.regexp_replace(padded, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*", "$1-$2-$3T$4:$5:$6Z")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").when(http, "response").otherwise("resource")),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.concat(F.lit("WARC-Date: "), when),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Refers-To: "), "keeper.record_id"),
        F.concat(F.lit("WARC-Refers-To-Target-URI: "), "keeper.url"),
        F.concat(F.lit("Content-Type: "), F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    record = F.concat(F.encode(F.concat(F.concat_ws("\r\n", *lines), F.lit(END)), "UTF-8"), block)
    folder = shared_folder(arc_files.sparkSession, "warc")
    # the text writer puts bytes down as they are, and the record separator behind each record
    written.select(record.cast("string").alias("value")).write.option("lineSep", END).option("compression", "gzip") \
        .option("maxRecordsPerFile", FILE_RECORDS).option("zlib.compress.level", "BEST_SPEED").text(folder)
    return folder


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of a WARC file."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise BadArchive(f"not a record: {line[:200]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, _read(stream, int(headers["content-length"]))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per WARC record: record_id, record_type, url, date, page (number or NULL),
    payload_bytes, payload_digest, refers_to_id. Size and digest are those of the full
    payload: measured where the record holds it, as declared where it refers to another.
    A size that such a record does not declare is NULL until ``with_referred_pages`` finds it."""
    length, page = (re.compile(rb"(?im)^" + n + rb": *(\d+)") for n in (b"Content-Length", NUMBER.encode()))

    def parse(frames):
        from hashlib import sha1

        for rows in frames:
            for content in rows["content"]:
                out = []
                for h, block in warc_records(content):
                    headers, payload = http_parts(block)
                    digest = sha1(payload).hexdigest()
                    declared = h.get("warc-payload-digest", f"sha1:{digest}").removeprefix("sha1:")
                    size, number = len(payload), page.search(headers)
                    if h["warc-type"] == "revisit":
                        told, digest = length.search(headers), declared
                        size = told and int(told[1])
                    elif digest != declared:
                        raise BadArchive(f"{h['warc-record-id']} does not have the digest that it declares")
                    out.append((h["warc-record-id"], h["warc-type"], h["warc-target-uri"], h["warc-date"], number and int(number[1]), size, digest, h.get("warc-refers-to")))
                yield pd.DataFrame(out, columns=names).astype({"page": "Int64", "payload_bytes": "Int64"})

    names = ["record_id", "record_type", "url", "date", "page", "payload_bytes", "payload_digest", "refers_to_id"]
    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInPandas(parse, "record_id string, record_type string, url string, date string, page long, payload_bytes long, payload_digest string, refers_to_id string")


def with_referred_pages(records: DataFrame) -> DataFrame:
    """``records`` as read from an archive plus ``refers_to``, the page number of the record referred to,
    whose measured size also replaces the one that the referring record declares."""
    records = stored(records, "warc-records")
    referred = records.where("refers_to_id IS NOT NULL").select("refers_to_id").distinct()
    targets = records.select(F.col("record_id").alias("refers_to_id"), F.col("page").alias("refers_to"), F.col("payload_bytes").alias("_measured")).join(referred, "refers_to_id")
    joined = records.join(stored(targets, "referred"), "refers_to_id", "left")
    return joined.withColumn("payload_bytes", F.coalesce("_measured", "payload_bytes")).drop("_measured")
