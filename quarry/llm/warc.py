"""Write pages as WARC archives, and read archives back.

A reader meets the first line of a record wherever a payload happens to hold
that line too.  Tasks therefore report candidate records with the offset of their
successor, joined into runs of records that follow each other, and pointer jumping
from the start of each archive keeps the runs that can be reached.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import stored

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORD = "archive string, offset long, run long, next long, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a string in base 32: every 5 hex digits give 4 characters."""
    digits = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _record_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page to gzip-compressed archives in the new folder ``path``.

    Of pages whose payloads (the html; null: empty) are equal and have at least
    ``least_bytes`` bytes, the one with the largest page_id is written in full and
    the others as revisits to it.  ``date`` is the capture time of all records.
    """
    page = pages.select(F.col("page_id").cast("long"), F.regexp_replace("url", r"[\r\n]+", "").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    page = page.select("*", F.octet_length("html").alias("bytes"), base32_sha1(F.col("html")).alias("digest"))
    first = page.filter(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("original"))
    page = page.join(first, "digest", "left")
    revisit = (F.col("bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("original"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes"), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    headers = F.concat_ws(
        "\r\n",
        F.concat(F.lit(MAGIC + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_name(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_name(F.col("original")))),
        F.when(revisit, F.lit(f"WARC-Profile: {IDENTICAL}")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    page.select(F.concat(headers, F.lit(END), block).alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


class _Candidate:
    """A record that starts at ``offset``, with its payload digested as it is read."""

    def __init__(self, archive: str, offset: int, text: bytes) -> None:
        head, found, rest = text.partition(END.encode())
        lines = (line.partition(b":") for line in head.split(b"\r\n"))
        self.headers = {key.strip().lower(): value.strip().decode() for key, colon, value in lines if colon}
        size = self.headers.get(b"content-length", "")
        self.valid = bool(found) and size.isdigit()
        if self.valid:
            http, _, payload = rest.partition(END.encode())
            self.archive, self.offset = archive, offset
            self.next = offset + len(MAGIC) + len(head) + len(END) + int(size) + len(END)
            self.at, self.left = offset + len(MAGIC) + len(text), int(size) - len(http) - len(END)
            self.declared = next((int(h[15:]) for h in http.split(b"\r\n") if h.lower().startswith(b"content-length:") and h[15:].strip().isdigit()), None)
            self.bytes, self.digest = 0, hashlib.sha1()
            self._take(payload)

    def _take(self, payload: bytes) -> None:
        part = payload[: max(self.left, 0)]
        self.left -= len(part)
        self.bytes += len(part)
        self.digest.update(part)

    def read_on(self, text: bytes) -> None:
        self._take(MAGIC.encode() + text)
        self.at += len(MAGIC) + len(text)

    def _page(self, header: bytes) -> int | None:
        number = self.headers.get(header, "").strip("<>").rpartition(":")[2]
        return int(number) if number.lstrip("-").isdigit() else None

    def row(self, run: int) -> tuple:
        kind, size, digest = self.headers.get(b"warc-type"), self.bytes, _base32(self.digest.digest())
        if kind == "revisit":
            size, digest = self.declared, self.headers.get(b"warc-payload-digest", "").removeprefix("sha1:")
        return self.archive, self.offset, run, self.next, self._page(b"warc-record-id"), size, digest, kind, self._page(b"warc-refers-to")


def _base32(raw: bytes) -> str:
    number = int.from_bytes(raw)
    return "".join(BASE32[number >> shift & 31] for shift in range(len(raw) * 8 - 5, -1, -5))


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read archives as texts between first lines, and report all records that
    these lines may start.  A record ends in its own text or reads on in the next ones."""
    archive, position, run, joined, unfinished, targets = None, 0, 0, -1, [], set()
    for batch in batches:
        rows = []
        for name, text in zip(batch.column("archive").to_pylist(), batch.column("value").to_pylist()):
            if name != archive:  # what comes before the first record
                archive, position, joined, unfinished, targets = name, len(text), -1, [], set()
                continue
            for earlier, own in unfinished:
                earlier.read_on(text)
                if earlier.at >= earlier.next:
                    rows.append(earlier.row(own))
            unfinished = [(c, own) for c, own in unfinished if c.at < c.next]
            found = _Candidate(archive, position, text)
            if position != joined or position in targets:
                run = position
            joined = -1
            if found.valid:
                if found.at == found.next:
                    joined = found.next
                else:
                    targets.add(found.next)
                if found.at >= found.next:
                    rows.append(found.row(run))
                else:
                    unfinished.append((found, run))
            position += len(MAGIC) + len(text)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 9, [pa.string(), *[pa.int64()] * 5, pa.string(), pa.string(), pa.int64()])],
            names=["archive", "offset", "run", "next", "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
        )


def reachable_runs(runs: DataFrame, steps: DataFrame) -> DataFrame:
    """Pointer jumping: ``runs`` (archive, run) has every run, ``steps`` (archive,
    run, to) the run after each.  Keeps what can be reached from run 0; each round
    doubles the length of the steps."""
    reached = runs.filter("run = 0")
    while not steps.isEmpty():
        further = reached.join(steps, ["archive", "run"]).select("archive", F.col("to").alias("run"))
        reached = stored(reached.union(further).distinct(), "reached")
        doubled = steps.select("archive", F.col("run").alias("from"), F.col("to").alias("run")).join(steps, ["archive", "run"])
        steps = stored(doubled.select("archive", F.col("from").alias("run"), "to"), "steps")
    return reached


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of gzip-compressed archives, one row each.

    An archive is read by one task, as its compression demands, in constant
    memory.  Columns: archive, offset, page_id, payload_bytes, payload_digest
    (base-32 SHA-1), record_type, refers_to.  A revisit has the size and digest of
    the payload it stands for.  What follows a damaged record is left out.
    """
    texts = spark.read.option("lineSep", MAGIC).text(path).select(F.col("_metadata.file_path").alias("archive"), F.col("value").cast("binary").alias("value"))
    records = stored(texts.mapInArrow(_candidates, RECORD), "records")
    runs = records.select("archive", "run").distinct()
    steps = records.join(runs.withColumnRenamed("run", "next"), ["archive", "next"]).select("archive", "run", F.col("next").alias("to"))
    kept = records.join(reachable_runs(runs, stored(steps, "steps")), ["archive", "run"], "left_semi")
    return kept.select("archive", "offset", "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
