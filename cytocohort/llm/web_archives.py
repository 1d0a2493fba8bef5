"""WARC archives: writing captures, and assembling them again from records.

A capture is one exchange with a web server: a request record, a response
record and a metadata record that name each other through
``WARC-Concurrent-To``. A response whose payload was stored before becomes a
revisit record that refers to the first one.

Archives are written and read by Spark's own text writer and reader, with the
end of a record as the line separator, so they can lie in any store that Spark
reaches and a lost task is simply run again. Files are compressed, which also
means that each is read from its start by one task, record by record.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import staged

RECORD_END = "\r\n\r\n"
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Attached records in one row; a capture with more goes on in further rows.
ATTACHED = 1000
RECORD_SCHEMA = (
    "record_id string, type string, target_uri string, concurrent_to array<string>, refers_to string, "
    "payload_digest string, headers string, payload binary"
)


def payload_digest(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32."""
    digits = F.sha1(payload)
    # ten hexadecimal digits are eight of base 32, in another alphabet
    parts = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, capture: Column) -> Column:
    digits = F.md5(F.concat(F.lit(kind + ":"), capture.cast("string")))
    uuid = F.concat_ws("-", *[F.substring(digits, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    return F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">"))


def _record(kind: Column, fields: list[tuple[str, Column]], block: Column) -> Column:
    """One record without its end; fields with a null value are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in fields]
    head = F.concat(
        F.lit(f"{VERSION}\r\nWARC-Type: "), kind, F.lit("\r\n"), F.concat_ws("", *lines),
        F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), block)


def write_captures(captures: DataFrame, folder: str, least_revisit_bytes: int = 0) -> None:
    """Write a request, a response or revisit, and a metadata record per capture.

    ``captures`` has capture_id (distinct, not null), target_uri, fetched_at
    (timestamp), request and response (HTTP header lines, each with its line
    end), payload (binary) and metadata (``name: value`` lines). Where one of the
    last four is null, it is empty. Of captures with equal payloads of at least
    ``least_revisit_bytes``, the one with the smallest capture_id keeps it.
    """
    lines = [F.coalesce(name, F.lit("")).alias(name) for name in ("request", "response", "metadata")]
    rows = captures.select("capture_id", "target_uri", "fetched_at", *lines, F.coalesce("payload", F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", payload_digest(F.col("payload")))
    firsts = (
        rows.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest").agg(F.min("capture_id").alias("first_id"))
    )
    rows = rows.join(firsts, "digest", "left")
    revisit = (F.octet_length("payload") >= least_revisit_bytes) & (F.col("first_id") < F.col("capture_id"))
    own = _record_id("response", F.col("capture_id"))
    # line ends cannot stand in a header
    uri = F.regexp_replace("target_uri", "[\r\n]+", "%0A")
    zone = captures.sparkSession.conf.get("spark.sql.session.timeZone")
    common = [("WARC-Target-URI", uri), ("WARC-Date", F.date_format(F.to_utc_timestamp("fetched_at", zone), "yyyy-MM-dd'T'HH:mm:ss'Z'"))]
    http = F.concat("response", F.lit("Content-Length: "), F.octet_length("payload").cast("string"), F.lit("\r\n\r\n")).cast("binary")
    response = _record(
        F.when(revisit, "revisit").otherwise("response"),
        [
            ("WARC-Record-ID", own), *common,
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
            ("WARC-Refers-To", F.when(revisit, _record_id("response", F.col("first_id")))),
            ("Content-Type", F.lit("application/http; msgtype=response")),
        ],
        F.when(revisit, http).otherwise(F.concat(http, "payload")),
    )
    request = _record(
        F.lit("request"),
        [("WARC-Record-ID", _record_id("request", F.col("capture_id"))), *common, ("WARC-Concurrent-To", own),
         ("Content-Type", F.lit("application/http; msgtype=request"))],
        F.concat("request", F.lit("\r\n")).cast("binary"),
    )
    metadata = _record(
        F.lit("metadata"),
        [("WARC-Record-ID", _record_id("metadata", F.col("capture_id"))), *common, ("WARC-Concurrent-To", own),
         ("Content-Type", F.lit("application/warc-fields"))],
        F.col("metadata").cast("binary"),
    )
    # bytes pass through the text writer unchanged
    records = rows.select(F.explode(F.array(*[r.cast("string") for r in (request, response, metadata)])).alias("value"))
    records.write.mode("errorifexists").option("lineSep", RECORD_END).option("compression", "gzip").text(folder)


#: The type of records whose length is not stated.
DAMAGED = "damaged"


class _RecordReader:
    """Cuts the bytes of one archive into records by their stated lengths."""

    def __init__(self) -> None:
        self.pieces: list[bytes] = []
        self.size = self.needed = 0

    def feed(self, data: bytes) -> Iterator[tuple[dict[str, list[str]], bytes]]:
        self.pieces.append(data)
        self.size += len(data)
        if self.size < self.needed:
            return
        held, at = b"".join(self.pieces), 0
        self.needed = 0
        while True:
            while held[at : at + 2] == b"\r\n":
                at += 2
            head_end = held.find(b"\r\n\r\n", at)
            if head_end < 0:
                break
            lines = held[at:head_end].decode("utf-8", "replace").split("\r\n")
            head: dict[str, list[str]] = {}
            for line in lines[1:]:
                name, _, value = line.partition(":")
                head.setdefault(name.strip().lower(), []).append(value.strip())
            length = head.get("content-length", [""])[0]
            if length.isascii() and length.isdigit():
                end = head_end + 4 + int(length)
            else:
                # without its length, a record goes on to where the next one seems to start
                end, head["warc-type"] = len(held), [DAMAGED]
            if end > len(held):
                self.needed = end - at
                break
            yield head, held[head_end + 4 : end]
            at = end
        self.pieces = [held[at:]]
        self.size = len(held) - at


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the compressed archives in a folder (``RECORD_SCHEMA``).

    For HTTP records ``headers`` and ``payload`` are the two parts of the block;
    other records have null headers. A record that does not state its length has
    the type ``damaged``.
    """
    start = f"{RECORD_END}WARC/"

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader = None, _RecordReader()
        for batch in batches:
            rows: list[dict] = []
            for file, value in zip(batch.column(0), batch.column(1), strict=True):
                # what the line reader cut off stands between the pieces of a file
                data = value.as_py()
                if file.as_py() != path:
                    rows += [_row(*r) for r in reader.feed(b"\r\n\r\n")]
                    path, reader = file.as_py(), _RecordReader()
                else:
                    data = start.encode() + data
                rows += [_row(*r) for r in reader.feed(data)]
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)
        yield pa.RecordBatch.from_pylist([_row(*r) for r in reader.feed(b"\r\n\r\n")], schema=_ARROW)

    pieces = spark.read.option("lineSep", start).text(folder)
    return pieces.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(parsed, RECORD_SCHEMA)


_ARROW = pa.schema([
    ("record_id", pa.string()), ("type", pa.string()), ("target_uri", pa.string()), ("concurrent_to", pa.list_(pa.string())),
    ("refers_to", pa.string()), ("payload_digest", pa.string()), ("headers", pa.string()), ("payload", pa.binary()),
])


def _row(head: dict[str, list[str]], block: bytes) -> dict:
    def one(name: str) -> str | None:
        return head.get(name, [None])[0]

    http = (one("content-type") or "").startswith("application/http")
    headers, _, payload = block.partition(b"\r\n\r\n") if http else (None, None, block)
    return {
        "record_id": one("warc-record-id"), "type": one("warc-type"), "target_uri": one("warc-target-uri"),
        "concurrent_to": head.get("warc-concurrent-to", []), "refers_to": one("warc-refers-to"),
        "payload_digest": (one("warc-payload-digest") or "").removeprefix("sha1:") or None,
        "headers": headers.decode("utf-8", "replace") if http else None, "payload": payload,
    }


def assemble_captures(records: DataFrame) -> DataFrame:
    """capture_id, part, response, attached: one nested row per capture.

    ``response`` is the response or revisit record, ``attached`` the request,
    metadata and other records that name it, that it names, or that name a
    record attached to it. A capture with over 1000 attached records goes on in
    further parts, whose response is null. Records that belong to no response
    are rows of their own with a null response.
    """
    is_response = F.col("type").isin("response", "revisit")
    # all but the responses' payloads, which are read once, at the end
    small = F.when(~is_response | F.col("type").isNull(), F.col("payload")).alias("payload")
    links = staged(records.select("record_id", "type", "target_uri", "concurrent_to", "headers", small))
    named = links.select(F.col("record_id").alias("a"), F.explode("concurrent_to").alias("b"))
    either = named.union(named.select("b", "a")).distinct()
    responses = links.where(is_response).select(F.col("record_id").alias("b")).distinct()
    near = either.join(responses, "b").groupBy("a").agg(F.min("b").alias("capture_id"))
    far = (
        either.join(near.select(F.col("a").alias("b"), "capture_id"), "b")
        .groupBy("a").agg(F.min("capture_id").alias("capture_id"))
        .join(near, "a", "left_anti")
    )
    owner = near.union(far).withColumnRenamed("a", "record_id")
    attached = (
        links.where(~is_response | F.col("type").isNull())
        .join(owner, "record_id", "left")
        .withColumn("capture_id", F.coalesce("capture_id", "record_id"))
    )
    place = F.row_number().over(Window.partitionBy("capture_id").orderBy("record_id"))
    grouped = (
        attached.withColumn("part", F.floor((place - 1) / ATTACHED))
        .groupBy("capture_id", "part")
        .agg(F.collect_list(F.struct("record_id", "type", "target_uri", "headers", "payload")).alias("attached"))
    )
    whole = records.where(is_response).select(
        F.col("record_id").alias("capture_id"),
        F.lit(0).cast("long").alias("part"),
        F.struct("type", "target_uri", "refers_to", "payload_digest", "headers", "payload").alias("response"),
    )
    return whole.join(grouped, ["capture_id", "part"], "full")
