"""WARC archives of web pages, and their capture index.

Pages are written as WARC 1.1 records by Spark's text writer, one archive per
task and share of rows, to any storage that Spark reaches.  Equal payloads are
stored once: later captures revisit the stored one.  Each archive yields a run
of index entries sorted by URL key and time; runs are merged range by range
with a loser tree into one globally ordered capture history.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.storage import new_folder, save
from kerbside.operators.lookups import sized

REVISIT_BYTES = 1000  # smaller payloads are always stored
RECORDS_PER_ARCHIVE = 1_000
REPEATED_PAYLOADS = 500_000  # so many digests are broadcast at most, about 50 MB
_END = "\r\n\r\n"


def url_key(url: Column) -> Column:
    """The URL with its host's labels reversed, in lower case and without scheme: ``com,example)/path``."""
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rest = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?#]*([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(F.regexp_replace(host, r"^www\.", ""), r"\.")), ","), F.lit(")"), F.lower(rest))


def mark_revisits(rows: DataFrame) -> DataFrame:
    """``rows(page_id, digest, size, ...)`` with ``revisit`` and ``first``, the page that a revisit refers to.

    Only payloads that occur more than once are looked up.  Unless these are
    very many, they are sent to the pages, so that no payload is shuffled.
    """
    large = F.col("size") >= REVISIT_BYTES
    repeated = rows.where(large).groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    repeated = save(repeated, "repeated-payloads")
    marked = rows.join(sized(repeated, repeated.count(), REPEATED_PAYLOADS), "digest", "left")
    return marked.withColumn("revisit", F.coalesce(large & (F.col("page_id") != F.col("first")), F.lit(False)))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a WARC record for every row of ``pages(page_id, url, html, captured)`` into ``folder``.

    Of records with equal payloads of at least ``REVISIT_BYTES`` the one with
    the largest ``page_id`` is a response, the others revisit it.  A null
    payload is empty, a null URL is written as an empty one; line ends in a URL
    are escaped.  Rows without ``page_id`` are always responses.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "%0A").alias("url"), "captured", payload.alias("html"))
    rows = rows.withColumns({"size": F.octet_length("html").cast("long"), "digest": F.sha1("html")})
    marked = mark_revisits(rows)
    body = F.when(F.col("revisit"), "").otherwise(F.col("html"))
    fields = [
        ("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Date", F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Payload-Length", F.col("size").cast("string")),
        ("WARC-Refers-To", F.when(F.col("revisit"), F.concat(F.lit("<urn:page:"), F.col("first"), F.lit(">")))),
        ("Content-Type", F.lit("text/html; charset=utf-8")),
        ("Content-Length", F.octet_length(body).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields]
    record = F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(_END), body)
    marked.select(record.alias("value")).write.option("lineSep", _END).option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(folder)


def parse_archive(raw: bytes) -> Iterator[tuple[dict[str, str], int, int, int]]:
    """The records of an archive: header fields, the record's offset, its payload's offset and size."""
    at, end = 0, _END.encode()
    while at < len(raw):
        stop = raw.index(end, at)
        fields = dict(line.split(": ", 1) for line in raw[at:stop].decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        yield fields, at, stop + 4, size
        at = stop + 4 + size + 4


_ENTRY = "page_id long, url string, captured string, digest string, payload_bytes long, record_type string, refers_to long, file string, position long"


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """One index entry for every record of the archives in ``folder``, checked against its payload."""


    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda s: int(s[len("<urn:page:") : -1]) if s and len(s) > len("<urn:page:>") else None
        schema = pa.schema([(n, pa.int64() if n in ("page_id", "payload_bytes", "refers_to", "position") else pa.string()) for n in
                            ("page_id", "url", "captured", "digest", "payload_bytes", "record_type", "refers_to", "file", "position")])
        for batch in batches:
            for file, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                raw, rows = content.as_py(), []
                for f, at, start, size in parse_archive(raw):
                    digest = f["WARC-Payload-Digest"].removeprefix("sha1:")
                    if f["WARC-Type"] == "response" and hashlib.sha1(raw[start : start + size]).hexdigest() != digest:
                        raise ValueError(f"damaged record at {file}:{at}")
                    rows.append((number(f["WARC-Record-ID"]), f["WARC-Target-URI"], f["WARC-Date"], digest,
                                 int(f["WARC-Payload-Length"]), f["WARC-Type"], number(f.get("WARC-Refers-To")), file, at))
                if rows:
                    yield pa.record_batch([pa.array(c, t.type) for c, t in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("path", "content")
    return files.mapInArrow(entries, _ENTRY)


class LoserTree:
    """Merges sorted runs: each inner node remembers the loser of its match, the root's winner comes next."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        self.losers = [-1] * max(len(runs), 1)
        self.winner = self._build(1) if runs else -1

    def _beats(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and (x, a) <= (y, b))

    def _build(self, node: int) -> int:
        if node >= len(self.runs):
            return node - len(self.runs)
        a, b = self._build(2 * node), self._build(2 * node + 1)
        won, lost = (a, b) if self._beats(a, b) else (b, a)
        self.losers[node] = lost
        return won

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[self.winner]) is not None:
            yield head
            run = self.winner
            self.heads[run] = next(self.runs[run], None)
            node = (run + len(self.runs)) // 2
            while node:
                if self._beats(self.losers[node], run):
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def merge_index(entries: DataFrame) -> DataFrame:
    """All entries in one order by URL key, time and page: adds ``url_key`` and ``part``, the rank of each range.

    Rows are written range by range, so reading the parts in turn gives every
    URL's capture history.  Ranges are cut by all three columns, so a URL
    captured very often is spread over several.
    """
    order = ["url_key", "captured", "page_id"]
    keyed = entries.withColumn("url_key", url_key(F.col("url")))
    ranged = keyed.repartitionByRange(*order).sortWithinPartitions("file", *order)  # the runs of each range, one after another
    names = keyed.columns
    key = [names.index(c) for c in order]
    run = names.index("file")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        columns = [table.column(k).to_pylist() for k in key]
        files, runs = table.column(run).to_pylist(), []
        for i, entry in enumerate(zip(*columns, strict=True)):
            if not i or files[i] != files[i - 1]:
                runs.append([])
            runs[-1].append((*((v is not None, v if v is not None else 0) for v in entry), i))
        order = pa.array([e[-1] for e in LoserTree(runs)])
        yield from table.take(order).to_batches(max_chunksize=10_000)

    return ranged.mapInArrow(merge, keyed.schema).withColumn("part", F.spark_partition_id())


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and return each capture from the merged index."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    # The table has no capture times; pages were captured one a second in the order of their ids.
    pages = pages.withColumn("captured", F.timestamp_seconds(F.lit(1_700_000_000) + F.coalesce("page_id", F.lit(0))))
    folder = new_folder(spark, "archives")
    write_archives(pages, folder)
    index = merge_index(save(read_index(spark, folder), "index-runs"))
    return index.select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to", "url_key", "captured")
