"""WARC archives of crawled pages, the same files for the same pages.

Pages are cut into shards by page id so that each holds about the same number of
payload bytes, sorted by id, and written as gzip members.  A shard goes on in a new
file once the current one has reached a compressed size.  Headers, record ids and
digests are made anew from the page alone.  A payload that occurs more than once is
stored with the largest page id; the other records refer to that one.

Each file is written under a temporary name and moved to its final one when complete.
A shard always gives the same bytes, so a repeated attempt replaces a file by its
equal.  The manifest, a table that Spark commits as a whole, comes last: readers take
the files that it lists.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatline.llm.common import file_system, read, saved, shared_folder

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Ids are counted in so many ranges of equal width before they are cut into shards.
BINS = 10_000


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def base32(sha1_hex: str) -> str:
    return base64.b32encode(bytes.fromhex(sha1_hex)).decode()


def warc_record(page_id: int | None, url: str, payload: bytes, sha1_hex: str,
                refers_to: int | None, date: str) -> bytes:
    """One record: the response with its payload, or a revisit with the HTTP head only."""
    digest = base32(sha1_hex)
    block = HTTP_HEAD.format(len(payload)).encode()
    revisit = refers_to is not None
    if not revisit:
        block += payload
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(url.split()),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base32(hashlib.sha1(block).hexdigest())}",
    }
    if revisit:
        head |= {"WARC-Profile": REVISIT_PROFILE,
                 "WARC-Refers-To": record_id(refers_to, digest)}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def shard_starts(sizes: DataFrame, shard_bytes: int) -> list[int]:
    """First page id of every shard after the first, from at most BINS sums of bytes."""
    low, high = sizes.agg(F.min("page_id"), F.max("page_id")).first()
    if low is None:
        return []
    width = (high - low) // BINS + 1
    bins = (sizes.where("page_id is not null")
            .groupBy(F.floor((F.col("page_id") - low) / width).alias("bin"))
            .agg(F.sum("n_bytes").alias("n_bytes")).orderBy("bin").collect())
    starts, held = [], 0
    for row in bins:
        if held and held + row["n_bytes"] > shard_bytes:
            starts.append(low + row["bin"] * width)
            held = 0
        held += row["n_bytes"]
    return starts


def write_warc(df: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z",
               revisit_bytes: int = 0, shard_bytes: int = 64 << 20,
               file_bytes: int = 32 << 20) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` of every row to the new folder ``folder``.

    Payloads of at least ``revisit_bytes`` that are equal are stored once.  A null html is
    an empty payload, a null url an empty one.  Rows without a page id come first and are
    always stored whole, as are rows that share the largest id of a payload.  Returns the
    manifest: one row for each file.
    """
    pages = df.select(F.col("page_id").cast("long").alias("page_id"),
                      F.coalesce("url", F.lit("")).alias("url"),
                      F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("payload"))
    pages = pages.withColumn("sha1", F.sha1("payload"))
    sizes = saved(pages.select("page_id", "sha1", F.octet_length("payload").alias("n_bytes")),
                  "warc-sizes")
    starts = shard_starts(sizes, shard_bytes)
    stored = (sizes.where((F.col("n_bytes") >= revisit_bytes) & F.col("page_id").isNotNull())
              .groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    # The ids of the stored copies travel as rows of their own, so that only the small
    # table is joined and the payloads are moved once.
    revisits = (sizes.select("page_id", "sha1").distinct().join(stored, "sha1")
                .where("page_id < refers_to"))
    rows = pages.withColumn("refers_to", F.lit(None).cast("long")).unionByName(
        revisits, allowMissingColumns=True)
    shard = F.lit(0)
    if starts:
        shard = F.coalesce(F.size(F.filter(F.lit(starts), lambda s: s <= F.col("page_id"))), F.lit(0))
    fs, path = file_system(folder)
    fs.create_dir(path)

    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, path = file_system(folder)
        current, known, out = None, {}, None
        shard = number = records = size = 0
        name = ""

        def close() -> pd.DataFrame:
            out.close()
            fs.move(f"{path}/{name}.{attempt}", f"{path}/{name}")
            return pd.DataFrame({"shard": [shard], "file": [name], "records": [records],
                                 "n_bytes": [size]})

        attempt = f"{uuid.uuid4().hex}.tmp"
        for batch in batches:
            for part, page, url, payload, sha1, stored_as in zip(
                    batch["shard"], batch["page_id"].astype(object), batch["url"],
                    batch["payload"], batch["sha1"], batch["refers_to"].astype(object)):
                page = None if pd.isna(page) else int(page)
                if payload is None:  # where the copies of the next pages are stored
                    current, known = page, (known if page == current else {}) | {sha1: int(stored_as)}
                    continue
                if out is not None and (part != shard or size >= file_bytes):
                    yield close()
                    number = number + 1 if part == shard else 0
                    out = None
                if out is None:
                    shard, records, size = part, 0, 0
                    name = f"pages-{shard:06d}-{number:04d}.warc.gz"
                    out = fs.open_output_stream(f"{path}/{name}.{attempt}", compression=None)
                squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
                target = known.get(sha1) if page == current else None
                member = squeeze.compress(warc_record(page, url, payload, sha1, target, date))
                member += squeeze.flush()
                out.write(member)
                records, size = records + 1, size + len(member)
        if out is not None:
            yield close()

    (rows.withColumn("shard", shard).repartitionById(len(starts) + 1, "shard")
     .sortWithinPartitions("shard", "page_id", F.col("refers_to").isNull(), "sha1", "url")
     .mapInPandas(archive, "shard int, file string, records long, n_bytes long")
     .write.parquet(f"{folder}/manifest"))
    return df.sparkSession.read.parquet(f"{folder}/manifest")


def parse_warc(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            head[name] = value.strip()
        yield head, stream.read(int(head["Content-Length"]))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the files in the manifest, with the payload of responses."""
    def page_of(urn: str | None) -> int | None:
        return int(urn.split(":")[2]) if urn and urn.split(":")[2] else None

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import gzip

        fs, path = file_system(folder)
        names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes",
                 "payload"]
        for name in (name for batch in batches for name in batch["file"]):
            with fs.open_input_file(f"{path}/{name}") as file, gzip.open(file) as stream:
                rows = []
                for head, block in parse_warc(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    revisit = head["WARC-Type"] == "revisit"
                    rows.append((page_of(head["WARC-Record-ID"]), head["WARC-Target-URI"],
                                 head["WARC-Type"], page_of(head.get("WARC-Refers-To")),
                                 head["WARC-Payload-Digest"].removeprefix("sha1:"), length,
                                 None if revisit else payload))
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=names, dtype=object)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks).mapInPandas(
        records, "page_id long, url string, record_type string, refers_to long, "
                 "payload_digest string, payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write all pages to WARC archives, read them back, and list the records."""
    folder = folder or shared_folder(spark, "warc")
    write_warc(read(spark, base, "pages"), folder)
    return read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
