"""Writing pages to web archives and putting segmented records back together.

Archives are gzip files of WARC records. A page is an HTTP response whose body uses
chunked transfer framing; a response longer than ``SEGMENT_BYTES`` is split into a first
segment and continuation records that name it as their origin. Pages with equal payloads
are stored once, and the others revisit the one with the smallest id.

Reading groups the segments of each origin, orders them by number, checks that none is
missing and that their lengths add up to the declared total, removes the framing, and checks
the payload against the digest it is labelled with. An archive is read as a stream of lines by one task, and holds one record in memory at a time.

Defined results: a NULL payload is empty; records with missing segments, a wrong total or a
changed payload are returned with ``intact`` false; segments may come in any order and from any file.
Records are named by page id and payload, so different payloads under one id stay apart;
a record that is stored repeatedly comes back once, with the number of its ``copies``. A
page without an id is stored like any other.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4_096
NAME = "urn:page:"

RECORD_SCHEMA = (
    "record_id string, type string, origin string, segment int, total_length long,"
    " refers_to string, payload_digest string, content binary"
)


def payload_digest(payload: bytes) -> str:
    """The Base32 SHA-1 that archives label payloads with."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``body`` in chunked transfer framing."""
    parts = [body[i : i + size] for i in range(0, len(body), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The body inside chunked transfer framing; chunk extensions and trailers are ignored."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(framed[end + 2 : end + 2 + size])
        at = end + 4 + size


def http_payload(block: bytes) -> bytes:
    """The payload of an HTTP response block."""
    head, _, body = block.partition(b"\r\n\r\n")
    framed = any(
        line.lower().startswith(b"transfer-encoding:") and b"chunked" in line.lower() for line in head.split(b"\r\n")
    )
    return unchunked(body) if framed else body


def _record(content: bytes, **fields: object) -> bytes:
    lines = [f"{name.replace('_', '-')}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(content)}"])
    return head.encode() + b"\r\n\r\n" + content


def record_name(page_id: object, digest: str, *part: int) -> str:
    """The id of the record, or of one of its later segments, that holds a page's payload."""
    return "<" + NAME + ":".join(map(str, ("" if page_id is None else page_id, digest, *part))) + ">"


def page_id(name: Column) -> Column:
    """The page id, as text, in a record id; NULL if the page had none."""
    return F.nullif(F.regexp_extract(name, rf"^<{NAME}(.*):[A-Z2-7]+>$", 1), F.lit(""))


def page_records(
    page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object, date: str
) -> list[bytes]:
    """The archive records of one page, without the blank lines that end each.

    ``date`` is when the page was stored, as ``yyyy-mm-ddThh:mm:ssZ``.
    """
    name, stored = record_name(page_id, digest), {"WARC_Date": date}
    about = stored | {
        "WARC_Target_URI": " ".join((url or "").split()), "WARC_Payload_Digest": f"sha1:{digest}",
        "Content_Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        head = b"HTTP/1.1 200 OK\r\n\r\n"
        return [_record(head, WARC_Type="revisit", WARC_Record_ID=name, WARC_Refers_To=record_name(refers_to, digest), **about)]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= SEGMENT_BYTES:
        return [_record(block, WARC_Type="response", WARC_Record_ID=name, **about)]
    parts = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    records = [_record(parts[0], WARC_Type="response", WARC_Record_ID=name, WARC_Segment_Number=1, **about)]
    for number, part in enumerate(parts[1:], 2):
        records.append(_record(
            part, WARC_Type="continuation", WARC_Record_ID=record_name(page_id, digest, number), WARC_Segment_Origin_ID=name,
            WARC_Segment_Number=number, WARC_Segment_Total_Length=len(block) if number == len(parts) else None, **stored,
        ))
    return records


def write_archives(pages: DataFrame, path: str, revisit_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, payload) as archives into the new folder ``path``.

    Payloads of at least ``revisit_bytes`` that equal an earlier page's become revisits.
    """
    marked = pages.select(
        "page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"), F.sha1(F.coalesce("payload", F.lit(b""))).alias("sha1")
    )
    long_enough = F.octet_length("payload") >= revisit_bytes
    first = marked.where(long_enough).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeats = first.where("n > 1").select("sha1", "first")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            records = []
            for page_id, url, payload, sha1, refers_to in batch.itertuples(index=False, name=None):
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                records += page_records(page_id, url, payload, digest, refers_to, date)
            yield pd.DataFrame({"record": records})

    refers_to = F.when(long_enough & ~F.col("first").eqNullSafe(F.col("page_id")), F.col("first").cast("string"))
    (
        marked.join(repeats, "sha1", "left")
        .select(F.col("page_id").cast("string"), "url", "payload", "sha1", refers_to.alias("refers_to"))
        .mapInPandas(written, "record binary")
        # The text writer copies bytes as they are, and its separator is the end of a record.
        .select(F.col("record").cast("string"))
        .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
    )


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records from the lines of archives, which arrive in order, file after file."""
    current, head, body, missing = None, [], [], 0
    for batch in batches:
        rows = []
        for path, line in zip(batch["path"], batch["line"]):
            if path != current:
                current, head, body, missing = path, [], [], 0
            if missing:
                body.append(line)
                missing -= len(line) + 1
                if missing <= 0:  # the content and the line end after it
                    rows.append(_row(head, b"\n".join(body)))
                    head, body, missing = [], [], 0
            elif line.strip():
                head.append(line)
            elif head:
                missing = int(_fields(head)["content-length"]) + 2
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD_SCHEMA.split(",")])


def _fields(head: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in head[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _row(head: list[bytes], content: bytes) -> tuple:
    f = _fields(head)
    number = lambda name: int(f[name]) if name in f else None
    return (
        f.get("warc-record-id"), f.get("warc-type"), f.get("warc-segment-origin-id", f.get("warc-record-id")),
        number("warc-segment-number") or 1, number("warc-segment-total-length"), f.get("warc-refers-to"),
        f.get("warc-payload-digest", "").removeprefix("sha1:") or None, content[: int(f["content-length"])],
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzip archives in ``path``, segments as they are stored."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("line")
    ).mapInPandas(_parsed, RECORD_SCHEMA)


@F.pandas_udf(T.BinaryType())
def _payload(blocks: pd.Series, digests: pd.Series) -> pd.Series:
    """The payloads of HTTP blocks; NULL where framing or digest, if there is one, are wrong."""

    def checked(block: bytes | None, digest: str | None) -> bytes | None:
        if block is None:
            return None
        try:
            payload = http_payload(block)
        except ValueError:
            return None
        return payload if digest is None or payload_digest(payload) == digest else None

    return pd.Series(map(checked, blocks, digests), dtype=object)


def reassemble(records: DataFrame) -> DataFrame:
    """Whole records (record_id, type, refers_to, payload_digest, copies, intact, payload).

    ``payload`` is NULL where ``intact`` is false.
    """
    part = F.struct("segment", "total_length", "type", "refers_to", "payload_digest", "content")
    whole = records.groupBy("origin").agg(
        F.sort_array(F.collect_set(part)).alias("parts"), F.count_if(F.col("segment") == 1).alias("copies")
    )
    numbers, first = F.col("parts.segment"), F.col("parts")[0]
    block = F.array_join(F.transform("parts", lambda p: p["content"].cast("string")), "").cast("binary")
    total = F.element_at("parts", -1)["total_length"]
    intact = (numbers == F.sequence(F.lit(1), F.size("parts"))) & F.when(
        F.size("parts") > 1, F.coalesce(total == F.octet_length("block"), F.lit(False))
    ).otherwise(F.lit(True))
    # A revisit is labelled with the digest of the payload that it refers to.
    digest = F.when(F.col("type") != "revisit", F.col("payload_digest"))
    read = whole.withColumn("block", block).select(
        F.col("origin").alias("record_id"), first["type"].alias("type"), first["refers_to"].alias("refers_to"),
        first["payload_digest"].alias("payload_digest"), "copies", F.when(intact, F.col("block")).alias("block"),
    ).withColumn("payload", _payload("block", digest))
    return read.select(
        "record_id", "type", "refers_to", "payload_digest", "copies", F.col("payload").isNotNull().alias("intact"), "payload"
    )
