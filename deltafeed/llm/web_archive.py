r"""Writes web pages as WARC archives, reads them back and merges their captures in order.

Records are written and read as Spark text files whose lines are whole records.
Every record begins with the id of its crawl (``WARC-Warcinfo-ID``), which is
made up afresh for each crawl and so cannot stand in a page. The end of one
record and this beginning of the next are where the archives are cut on reading.

Pages with equal payloads are stored once: the page with the least id keeps the
payload, and the others are revisits that refer to it.

The captures read from the archives are sorted locally by URL key and time, in
runs of one batch. The runs are cut at common keys, and every task merges the
pieces between two keys with a tree of losers. The partitions follow each other
in the order of these keys, so they are one history of all captures.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deltafeed.llm.staging import staged
from deltafeed.session import run_dir

# Payloads of at least this many bytes are stored once.
MIN_REVISIT_BYTES = 0

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in base 32, as archives write it."""
    digest = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in range(1, 41, 10)]
    return F.translate(F.concat(*parts), SPARK_DIGITS, BASE32)


RECORD_END = "\r\n\r\n"

# Captures that one task merges.
CAPTURES_PER_TASK = 20_000
SAMPLES_PER_TASK = 30

ORDER = ["url_key", "captured_at", "page_id"]
CAPTURE = (
    "url_key string, captured_at string, page_id bigint, url string, "
    "payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
)


def _beginning(crawl_id: str) -> str:
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{crawl_id}>\r\n"


def with_originals(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add payload, its size and digest, and ``refers_to``: the page that holds an equal payload, or null.

    Only digests and ids are grouped. Pages that share the least id of an equal
    payload all keep it.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"))
    pages = pages.withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": base32_sha1(F.col("payload"))})
    large = F.col("payload_bytes") >= min_bytes
    originals = pages.where(large).groupBy(F.col("payload_digest").alias("digest")).agg(F.min("page_id").alias("original"))
    joined = pages.join(originals.hint("shuffle_hash"), (F.col("payload_digest") == F.col("digest")) & large, "left")
    refers_to = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    return joined.withColumn("refers_to", refers_to).drop("digest", "original")


def record(crawl_id: str, crawl_time: str) -> Column:
    """The record of a page, without the empty lines that end it."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "payload_bytes", F.lit("\r\n\r\n"))
    body = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    name = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")
    return F.concat(
        F.lit(_beginning(crawl_id) + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), "page_id", F.lit(">\r\nWARC-Target-URI: "), name,
        F.lit(f"\r\nWARC-Date: {crawl_time}"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), "payload_digest",
        F.coalesce(F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), "refers_to", F.lit(">")), F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(body), F.lit("\r\n\r\n"), body,
    )


def write_archives(pages: DataFrame, folder: str, crawl_time: str) -> str:
    """Write a record per page under ``folder`` and return the crawl's id, which reading needs.

    ``pages`` has page_id, url and html; null html is an empty payload.
    """
    crawl_id = str(uuid.uuid4())
    records = with_originals(pages).select(record(crawl_id, crawl_time).alias("value"))
    records.write.option("lineSep", RECORD_END).option("compression", "gzip").text(folder)
    return crawl_id


def url_key(url: Column) -> Column:
    """The host's parts from last to first, then the path and query, in lower case; ``com,example)/a?b=1``."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:www[0-9]*[.])?([^/:?#]*)(?::[0-9]*)?([^#]*)"
    lower = F.lower(url)
    host = F.array_join(F.reverse(F.split(F.regexp_extract(lower, pattern, 1), "[.]")), ",")
    return F.concat(host, F.lit(")"), F.regexp_extract(lower, pattern, 2))


def read_archives(spark: SparkSession, folder: str, crawl_id: str) -> DataFrame:
    """The captures in a crawl's archives.

    Size and digest of a response are taken from the payload that was read,
    those of a revisit from its headers.
    """
    beginning = _beginning(crawl_id)
    line = F.regexp_replace("value", "^" + beginning.replace(".", "[.]"), "")
    records = spark.read.text(folder, lineSep=RECORD_END + beginning).select(line.alias("value"))
    headers = F.substring_index("value", RECORD_END, 1)

    def header(name, pattern="([^\r\n]*)"):
        return F.regexp_extract("headers", f"(?:^|\n){name}: {pattern}", 1)

    block = records.select(headers.alias("headers"), F.expr("substring(value, length(headers) + 5)").alias("block"))
    http = F.substring_index("block", RECORD_END, 1)
    size = header("Content-Length").cast("long")
    # The last record of an archive still has its empty lines.
    block = block.withColumn("block", F.when(F.octet_length("block") > size, F.expr("left(block, length(block) - 4)")).otherwise(F.col("block")))
    parts = block.select("headers", http.alias("http"), F.expr("substring(block, length(http) + 5)").alias("payload"))
    response = header("WARC-Type") == "response"
    return parts.select(
        url_key(header("WARC-Target-URI")).alias("url_key"),
        header("WARC-Date").alias("captured_at"),
        header("WARC-Record-ID", "<urn:page:(-?[0-9]+)>").cast("long").alias("page_id"),
        header("WARC-Target-URI").alias("url"),
        F.when(response, F.octet_length("payload").cast("long"))
        .otherwise(F.try_to_number(F.regexp_extract("http", "Content-Length: ([0-9]+)", 1), F.lit("9" * 18)).cast("long"))
        .alias("payload_bytes"),
        F.when(response, base32_sha1(F.col("payload"))).otherwise(header("WARC-Payload-Digest", "sha1:([A-Z2-7]+)")).alias("payload_digest"),
        header("WARC-Type").alias("record_type"),
        F.nullif(header("WARC-Refers-To", "<urn:page:(-?[0-9]+)>"), F.lit("")).cast("long").alias("refers_to"),
    )


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers.

    Each inner node holds the run that lost there, so replacing the winner's
    row takes one comparison per level.
    """
    runs = [iter(run) for run in runs]
    heads = [next(run, None) for run in runs]
    n = len(runs)

    def before(a, b):
        return heads[b] is None or (heads[a] is not None and heads[a] <= heads[b])

    losers = [-1] * n

    def play(run):
        node = (run + n) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if before(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(n):
        winner = max(winner, play(run))
    while n and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        winner = play(winner)


def merge_captures(spark: SparkSession, captures: DataFrame) -> DataFrame:
    """All captures in one order by URL key, time and page: partition after partition, row after row.

    Memory follows CAPTURES_PER_TASK, also if one URL has most captures, since
    runs are also cut between captures of one URL.
    """
    captures = staged(spark, captures, "captures")
    tasks = -(-captures.count() // CAPTURES_PER_TASK)
    cuts = []
    if tasks > 1:
        share = F.lit(int(2**32 * SAMPLES_PER_TASK / CAPTURES_PER_TASK))
        sample = captures.where(F.pmod(F.xxhash64(*ORDER), F.lit(2**32)) < share).select(*ORDER)
        cuts = [tuple(row) for row in sample.orderBy(*ORDER).collect()][SAMPLES_PER_TASK::SAMPLES_PER_TASK]
    names = [part.split()[0] for part in CAPTURE.split(", ")]

    def cut_runs(batches):
        for batch in batches:
            run = pa.Table.from_batches([batch]).sort_by([(c, "ascending") for c in ORDER]).combine_chunks()
            keys = list(zip(*(run.column(c).to_pylist() for c in ORDER)))
            bounds = [0, *(bisect_left(keys, cut) for cut in cuts), len(keys)]
            pieces = []
            for low, high in zip(bounds, bounds[1:]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, run.schema) as writer:
                    writer.write_table(run.slice(low, high - low))
                pieces.append(sink.getvalue().to_pybytes() if high > low else None)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(pieces)), pa.int32()), pa.array(pieces, pa.binary())], names=["part", "piece"])

    def merge(batches):
        pieces = [piece for batch in batches for piece in batch.column(0)]
        if not pieces:
            return
        tables = [pa.ipc.open_stream(piece.as_buffer()).read_all() for piece in pieces]
        schema = tables[0].schema
        # refers_to can be null and is last; ids differ before it matters, or the rows are equal.
        runs = [zip(*(table.column(c).to_pylist() for c in names)) for table in tables]
        rows = merge_runs([((row[:3], k, row) for row in run) for k, run in enumerate(runs)])
        yield pa.RecordBatch.from_arrays([pa.array(c, schema.field(k).type) for k, c in enumerate(zip(*(row[2] for row in rows)))], schema=schema)

    pieces = captures.mapInArrow(cut_runs, "part int, piece binary").where("piece is not null")
    # Each range goes to the partition of its number.
    return pieces.repartitionById(len(cuts) + 1, F.col("part")).select("piece").mapInArrow(merge, CAPTURE)


def run_web_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back and return their captures in order."""
    folder = run_dir(spark, "web-archive")
    crawl_id = write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder, "2024-01-01T00:00:00Z")
    captures = merge_captures(spark, read_archives(spark, folder, crawl_id))
    return captures.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")
