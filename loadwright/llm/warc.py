"""WARC archives written and indexed by Spark.

Pages become WARC response and revisit records in text files, written and read by Spark's own file
sources, so archives can lie in any store that Spark reaches. They aren't compressed: the index
names archive, offset and length of each record, which are enough to fetch it alone. Indexing
parses each archive by its Content-Length headers. Every archive yields *runs* of captures, sorted by URL key and
time, one for each range of keys; a merge task reads the runs of its range and merges them
with a loser tree, so that the whole index is in order.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = "\r\n\r\n"
GZIP = b"\x1f\x8b"
FILE_BYTES = 32 << 20  # of payload in one archive, about
SMALLEST_REVISIT = 100  # bytes; smaller payloads are stored again
SAMPLED_KEYS = 10_000  # URL keys from which the ranges of the merge are chosen
CAPTURES_A_PART = 50_000
FIRST_CAPTURE = "2020-01-01 00:00:00"
CAPTURE = "page_id long, url string, url_key string, captured string, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, record_offset long, record_length long"
ARROW_TYPES = {"long": pa.int64(), "string": pa.string()}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """Sort key of a URL: host parts reversed, then the rest, in lower case and without scheme and fragment."""
    bare = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), "^[a-z][a-z0-9+.-]*://(www\\.)?|#.*$", "")
    host = F.regexp_extract(bare, "^[^/?]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, "\\.")), ","), F.lit(")"), F.substr(bare, F.length(host) + 1))


def with_revisits(captures: DataFrame) -> DataFrame:
    """Add ``record_type`` and ``refers_to``: equal payloads revisit the one with the smallest page id."""
    large = captures.where(F.col("payload_bytes") >= SMALLEST_REVISIT)
    first = large.groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    again = (F.col("payload_bytes") >= SMALLEST_REVISIT) & (F.col("first") < F.col("page_id"))
    out = captures.join(first, "payload_digest", "left")
    return out.select(*captures.columns, F.when(again, "revisit").otherwise("response").alias("record_type"), F.when(again, F.col("first")).alias("refers_to"))


def records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html", captured: Column | None = None) -> DataFrame:
    """One WARC record for each page, as ``value``: a response, or a revisit without the payload if an earlier page has it.

    Without ``captured`` (a timestamp), pages count as captured one a second in order of id.
    Null bodies are empty.
    """
    seconds = F.unix_timestamp(F.lit(FIRST_CAPTURE)) + F.coalesce(F.col(id_col), F.lit(0))
    when = F.date_format(captured if captured is not None else F.timestamp_seconds(seconds), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    body = F.coalesce(F.col(body_col).cast("string"), F.lit(""))
    pages = pages.select(F.col(id_col).alias("page_id"), F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), "[\\r\\n]", "").alias("url"), when.alias("captured"), body.alias("body"), F.octet_length(body).alias("payload_bytes"), F.sha2(body, 256).alias("payload_digest"))
    # Only ids and digests are compared; the bodies are joined to the revisits found.
    again = with_revisits(pages.select("page_id", "payload_bytes", "payload_digest")).where("record_type = 'revisit'")
    pages = pages.join(again.select("page_id", "payload_digest", "refers_to").distinct(), ["page_id", "payload_digest"], "left")
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), line("Content-Length", F.col("payload_bytes").cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("body")))
    return pages.select(F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")), line("WARC-Record-ID", urn("page_id")),
        line("WARC-Target-URI", F.col("url")), line("WARC-Date", F.col("captured")), line("WARC-Payload-Digest", F.lit("sha256:"), F.col("payload_digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn("refers_to")), line("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")), line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block,
    ).alias("value"))


def write_archives(pages: DataFrame, path: str, body_col: str = "html", **columns: object) -> None:
    """Write the pages as archives of about ``FILE_BYTES`` payload each."""
    rows, size = pages.agg(F.count("*"), F.sum(F.octet_length(body_col))).first()
    per_file = max(1, int(rows * FILE_BYTES / max(size or 0, FILE_BYTES)))
    writer = records(pages, body_col=body_col, **columns).write.option("lineSep", RECORD_END).option("compression", "none")
    writer.option("maxRecordsPerFile", per_file).text(path)


def parsed(archive: bytes) -> Iterator[tuple[dict[str, str], memoryview, int, int]]:
    """Headers, content block, offset and length of every record of an uncompressed archive."""
    at, view = 0, memoryview(archive)
    while (end := archive.find(b"\r\n\r\n", at)) >= 0:
        lines = archive[at:end].decode("utf-8").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = dict(x.split(": ", 1) for x in lines[1:])
        first, start = at, end + 4
        at = start + int(headers["Content-Length"])
        yield headers, view[start:at], first, at - first
        at += len(RECORD_END)


class LoserTree:
    """Merges sorted runs: each node keeps the loser of its match, the winner goes up.

    Taking the smallest item then replays one path, a comparison for each level.
    """

    def __init__(self, runs: list[Iterator], key: Callable):
        self.runs, self.key, self.n = [iter(r) for r in runs], key, len(runs)
        self.heads = [self.entry(i) for i in range(self.n)]
        self.losers = [-1] * self.n
        for i in range(self.n):
            self.replay(i, filling=True)

    def entry(self, i: int) -> tuple:
        item = next(self.runs[i], None)
        return (1,) if item is None else (0, self.key(item), i, item)

    def replay(self, winner: int, filling: bool = False) -> None:
        node = (winner + self.n) // 2
        while node:
            other = self.losers[node]
            if other < 0 and filling:
                self.losers[node] = winner
                return
            if self.heads[other][:3] < self.heads[winner][:3]:
                self.losers[node], winner = winner, other
            node //= 2
        self.winner = winner

    def __iter__(self) -> Iterator:
        while self.n and self.heads[self.winner][0] == 0:
            yield self.heads[self.winner][3]
            self.heads[self.winner] = self.entry(self.winner)
            self.replay(self.winner)


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the archives in ``path``, as their records state them.

    Columns: ``page_id``, ``url``, ``url_key``, ``captured``, bytes and bare SHA-256 of the
    payload, ``record_type`` and, for revisits, the page that ``refers_to`` names; then the
    ``archive`` that holds the record, and its ``record_offset`` and ``record_length`` there in
    bytes. Archives compressed as a whole can be indexed too; their places count in the
    uncompressed archive.
    """
    files = spark.read.format("binaryFile").load(path)
    columns = [c for c in CAPTURE.split(", ") if c != "url_key string"]
    schema = pa.schema([(name, ARROW_TYPES[kind]) for name, kind in map(str.split, columns)])

    def page(urn: str) -> int | None:
        found = re.search(r"page:(-?\d+)", urn)
        return int(found[1]) if found else None

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows, archive = [], content.as_py()
                for h, block, *place in parsed(zlib.decompress(archive, 47) if archive.startswith(GZIP) else archive):
                    head, _, body = bytes(block).partition(b"\r\n\r\n")
                    size, digest = len(body), hashlib.sha256(body).hexdigest()
                    if h["WARC-Type"] == "revisit":
                        size, digest = int(re.search(rb"\r\nContent-Length: (\d+)", head)[1]), h["WARC-Payload-Digest"].removeprefix("sha256:")
                    rows.append((page(h["WARC-Record-ID"]), h["WARC-Target-URI"], h["WARC-Date"], size, digest, h["WARC-Type"], page(h.get("WARC-Refers-To", "")), path, *place))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(schema), schema.types)], schema=schema)

    found = files.select("path", "content").mapInArrow(captures, ", ".join(columns))
    return found.withColumn("url_key", url_key(F.col("url"))).select(*[c.split()[0] for c in CAPTURE.split(", ")])


def merged_history(captures: DataFrame) -> DataFrame:
    """The captures in global order of URL key, time and id: by ``part``, then by ``position`` in it.

    Each input partition sorts its captures into one run for each key range. The tasks of
    the ranges merge these runs. A URL with very many captures is cut by time as well.
    """
    order = ["url_key", "captured", "page_id"]
    rows = captures.count()
    some = captures.where(F.pmod(F.xxhash64(*order), F.lit(max(1, rows // SAMPLED_KEYS))) == 0).select("url_key", "captured").collect()
    keys = sorted((r[0], r[1]) for r in some)
    parts = max(1, min(len(keys), rows // CAPTURES_A_PART))
    cuts = [keys[len(keys) * i // parts] for i in range(1, parts)]
    kinds = {name: ARROW_TYPES[kind] for name, kind in map(str.split, CAPTURE.split(", "))}
    key = lambda r: (r["url_key"], r["captured"], -1 if r["page_id"] is None else r["page_id"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from bisect import bisect_right

        for batch in batches:
            by_part: dict[int, list] = {}
            for r in sorted(batch.to_pylist(), key=key):
                by_part.setdefault(bisect_right(cuts, key(r)[:2]), []).append(r)
            found = [pa.RecordBatch.from_pylist(r, schema=batch.schema) for r in by_part.values()]
            blobs = []
            for one in found:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, one.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(one)
                blobs.append(sink.getvalue().to_pybytes())
            yield pa.record_batch([pa.array(list(by_part), pa.int32()), pa.array(blobs, pa.binary())], names=["part", "run"])

    def rows_of(blob: pa.Scalar) -> Iterator[dict]:
        for batch in pa.ipc.open_stream(blob.as_buffer()):
            yield from batch.to_pylist()

    def merge(group: tuple, table: pa.Table) -> pa.Table:
        merged = list(LoserTree([rows_of(b) for b in table["run"]], key))
        columns = {name: pa.array([r[name] for r in merged], kind) for name, kind in kinds.items()}
        return pa.table({"part": pa.array([group[0].as_py()] * len(merged), pa.int32()), "position": pa.array(range(len(merged)), pa.int64()), **columns})

    return captures.mapInArrow(runs, "part int, run binary").groupBy("part").applyInArrow(merge, f"part int, position long, {CAPTURE}")
