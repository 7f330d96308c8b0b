"""Web archives (WARC) written by many tasks with the same bytes for the same rows.

Pages are sorted by id and cut into shards of about equal size at bounds that depend on the
ids alone. Each task writes one shard as gzip members, one per record, and starts a new file
when the present one reaches its compressed size. Files get their names only when complete,
and readers follow a manifest that is written last, so a retried or lost task leaves nothing
that is read. Of pages with equal content only the first holds it; the others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winback.llm.texts import batch_of

ID_PREFIX = "<urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long"
RECORD = "page_id long, record_type string, url string, payload_bytes long, payload_digest string, refers_to long, payload binary"
#: Keys whose hashes pick them for the shard bounds; about so many go to the driver.
SAMPLED_KEYS = 20_000


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The store of a folder given as a path or an address such as ``hdfs://`` or ``s3://``."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, repeat: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member; ``refers_to`` makes it a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None or repeat > 0
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"{ID_PREFIX}{'' if page_id is None else page_id}{f'.{repeat}' if repeat else ''}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%~")
    if revisit:
        first = page_id if refers_to is None else refers_to
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"{ID_PREFIX}{'' if first is None else first}>"}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", mtime=0)


def records(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[tuple[int, bytes]]:
    """Shard and compressed record of each page; equal neighbours are numbered as repeats.

    A row without a payload names the page that the next ones with its id and digest repeat.
    """
    last, repeat, repeated, refers_to = None, 0, None, None
    for batch in batches:
        for i in range(batch.num_rows):
            shard, page_id, digest, url, payload, first = (column[i].as_py() for column in batch.columns)
            if payload is None:
                repeated, refers_to = (page_id, digest), first
                continue
            repeat = repeat + 1 if (page_id, digest) == last else 0
            last = page_id, digest
            yield shard, record(page_id, repeat, url, payload, refers_to if last == repeated else None, date)


class ArchiveFile:
    """A file under a temporary name until ``commit``."""

    def __init__(self, folder: str, name: str) -> None:
        self.store, path = file_system(folder)
        self.name, self.path = name, f"{path}/{name}"
        self.temporary = f"{path}/.{name}.{uuid.uuid4().hex}"
        self.stream = self.store.open_output_stream(self.temporary, compression=None)
        self.records = self.bytes = 0

    def write(self, data: bytes) -> None:
        self.stream.write(data)
        self.records += 1
        self.bytes += len(data)

    def commit(self) -> tuple[str, int, int]:
        self.stream.close()
        if self.store.get_file_info(self.path).type == fs.FileType.NotFound:
            self.store.move(self.temporary, self.path)
        else:  # an earlier attempt at this task wrote the same bytes
            self.store.delete_file(self.temporary)
        return self.name, self.records, self.bytes


def shard_bounds(keys: DataFrame, shards: int) -> np.ndarray:
    """Ids that cut the sorted pages into ``shards`` ranges, from a sample chosen by hash."""
    every = max(1, keys.count() // SAMPLED_KEYS)
    sample = keys.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).distinct().toPandas()["page_id"].dropna()
    ordered = np.sort(sample.to_numpy(np.int64))
    return ordered[np.arange(1, shards) * len(ordered) // shards] if len(ordered) else ordered


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    shard_bytes: int = 64 << 20,
    file_bytes: int = 32 << 20,
) -> DataFrame:
    """Archives ``pages`` (``page_id``, ``url``, ``html``) in a new ``folder``; returns its manifest.

    A null ``html`` is an empty payload. Of pages with equal payloads the one with the
    smallest id is the response; a repeated row, or a later id, is a revisit. Pages without
    an id come first. An empty table gives an empty manifest. ``shard_bytes`` is
    uncompressed, ``file_bytes`` compressed.
    """
    spark = pages.sparkSession
    store, path = file_system(folder)
    store.create_dir(path)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    source = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    total = source.agg(F.sum(F.length("payload") + 300)).first()[0] or 0
    shards = int(-(-total // shard_bytes)) or 1
    bounds = shard_bounds(source.select("page_id"), shards)

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.fillna(-(2**63)).to_numpy(np.int64), "right").astype(np.int32))

    digested = source.withColumn("digest", F.sha1("payload"))
    firsts = digested.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Only ids and digests meet here; the payloads move once, to their shards.
    repeats = digested.select("page_id", "digest").join(firsts, "digest").where("not page_id <=> first").distinct()
    sharded = (
        digested.unionByName(repeats, allowMissingColumns=True)
        .select(shard_of("page_id").alias("shard"), "page_id", "digest", "url", "payload", "first")
        .repartitionById(shards, F.col("shard"))
        .sortWithinPartitions("shard", "page_id", "digest", F.col("payload").isNotNull(), "url")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
        done, file, key = [], None, (-1, 0)
        for shard, data in records(batches, date):
            if file is None or shard != key[0] or file.bytes >= file_bytes:
                if file:
                    done.append(file.commit())
                key = shard, key[1] + 1 if shard == key[0] else 0
                file = ArchiveFile(folder, f"pages-{shard:06d}-{key[1]:04d}.warc.gz")
            file.write(data)
        yield batch_of([*done, *([file.commit()] if file else [])], schema)

    sharded.mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def parsed(stream) -> Iterator[tuple]:
    """The records of one archive file as rows of ``RECORD``; payloads are checked against their digests."""
    while stream.readline():
        headers = {}
        for line in iter(stream.readline, b"\r\n"):
            name, _, value = line.decode().rstrip("\r\n").partition(": ")
            headers[name] = value
        block = stream.read(int(headers["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = headers["WARC-Type"] == "revisit"
        if not revisit and sha1(payload) != digest:
            raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
        ids = (headers.get(n, "").removeprefix(ID_PREFIX).rstrip(">").partition(".")[0] for n in ("WARC-Record-ID", "WARC-Refers-To"))
        page_id, refers_to = (int(i) if i else None for i in ids)
        length = int(http.rpartition(b"Content-Length: ")[2])
        yield page_id, headers["WARC-Type"], headers.get("WARC-Target-URI"), length, digest, refers_to, None if revisit else payload


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the archives that ``write_archives`` put in ``folder``.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload, also for revisits,
    which have no ``payload`` themselves. With ``payloads`` off that column stays null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        schema = pa.schema([(part.split()[0], kind) for part, kind in zip(RECORD.split(", "), kinds, strict=True)])
        for name in chain.from_iterable(batch.column(0).to_pylist() for batch in batches):
            rows, held = [], 0
            with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                for row in parsed(stream):
                    rows.append(row if payloads else (*row[:-1], None))
                    held += 500 + (row[3] if payloads else 0)
                    if held > 8 << 20:
                        yield batch_of(rows, schema)
                        rows, held = [], 0
            yield batch_of(rows, schema)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(run, RECORD)
