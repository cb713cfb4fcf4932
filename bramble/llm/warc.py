"""Web pages in WARC archives that are read by byte ranges.

Writing returns an index with every record's file, offset, length, URL and digest. Reading
starts from any selection of the index: ranges are sorted, close ones are read together.
Pages with equal payloads are stored once; the others refer to that record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bramble.llm.storage import open_file, write_file

#: Payloads of fewer bytes are always stored: a reference would take as much room.
REVISIT_BYTES = 1000
#: A file is closed once it holds so many bytes.
FILE_BYTES = 128_000_000
#: Ranges at most this far apart are read together, up to READ_BYTES at once.
GAP_BYTES = 65_536
READ_BYTES = 8_000_000
GZIP_LEVEL = 4
INDEX = "file string, offset long, length long, page_id long, url string, digest string, record_type string"


def _record_id(page_id: str | None) -> str:
    return f"<urn:page:{page_id if page_id is not None else 'unnamed'}>"


def _page_id(record_id: str | None) -> str | None:
    found = (record_id or "").removeprefix("<urn:page:").removesuffix(">")
    return found if found not in ("", "unnamed") else None


def make_record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record, compressed by itself. A revisit keeps the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _record_id(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url is not None else None),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to is not None else None),
        ("WARC-Refers-To", _record_id(refers_to) if refers_to is not None else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", GZIP_LEVEL, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """A record's WARC fields, its payload's full length, and the payload stored in it."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    return fields, length, payload


def _revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of pages whose payload one of larger id holds too."""
    digests = pages.where(F.octet_length("body") >= REVISIT_BYTES).select("page_id", "digest", F.octet_length("body").alias("bytes"))
    largest = digests.groupBy("digest", "bytes").agg(F.max("page_id").alias("refers_to"))
    return digests.join(largest, ["digest", "bytes"]) \
        .where(F.col("refers_to").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("refers_to"))) \
        .select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   date: datetime | None = None) -> DataFrame:
    """Write a record per page and return the stored index (see INDEX), found in ``folder``/index.

    Of pages with equal payloads of at least REVISIT_BYTES bytes the one of largest id is a
    response; the others are revisits of it. A null page counts as empty; pages without an
    id never are what others refer to; rows that repeat both id and payload repeat the record.
    """
    spark = pages.sparkSession
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), body.alias("body"),
                        F.sha1(body).alias("digest"))
    same = _revisits(rows).select(F.col("page_id").alias("of"), F.col("digest").alias("same"), "refers_to")
    rows = rows.join(same.hint("shuffle_hash"), F.col("page_id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("same")), "left") \
        .select(F.col("page_id").cast("string").alias("page_id"), "url", "body", "digest", F.col("refers_to").cast("string").alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, piece, offset = TaskContext.get().partitionId(), 0, 0
        records: list[bytes] = []
        index: list[tuple] = []

        def close() -> pd.DataFrame:
            write_file(folder, name(), records)
            return pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")])

        def name() -> str:
            return f"pages-{part:06d}-{piece:04d}.warc.gz"

        for batch in batches:
            for page, address, text, digest, refers_to in batch.astype(object).where(batch.notna(), None).itertuples(index=False):
                record = make_record(page, address, text.encode("utf-8", "surrogatepass"), digest, refers_to, stamp)
                index.append((name(), offset, len(record), page, address, digest, "revisit" if refers_to is not None else "response"))
                records.append(record)
                offset += len(record)
                if offset >= FILE_BYTES:
                    yield close()
                    records, index, offset, piece = [], [], 0, piece + 1
        if records:
            yield close()

    rows.mapInPandas(write, INDEX.replace("page_id long", "page_id string")) \
        .withColumn("page_id", F.col("page_id").cast("long")).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def _ranges(rows: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Sorted (file, offset, length) rows in groups to be read at once."""
    file, group = None, []
    for name, offset, length in rows:
        if group and (name != file or offset - sum(group[-1]) > GAP_BYTES or offset + length - group[0][0] > READ_BYTES):
            yield file, group
            group = []
        file = name
        group.append((offset, length))
    if group:
        yield file, group


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` selects: page_id, payload_bytes, payload_digest, record_type, refers_to, payload.

    Length and digest are those of the full payload, also for revisits. The payload is null
    for revisits, and for all records without ``with_payload``. Digests of stored payloads are
    checked; a mismatch fails the read.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for name, group in _ranges(batch.itertuples(index=False, name=None)):
                begin = group[0][0]
                with open_file(folder, name) as file:
                    file.seek(begin)
                    data = file.read(sum(group[-1]) - begin)
                for offset, length in group:
                    fields, size, payload = parse_record(data[offset - begin:offset - begin + length])
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    stored = fields["WARC-Type"] == "response"
                    if stored and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"{name} at {offset}: the payload does not match its digest")
                    rows.append((_page_id(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"],
                                 _page_id(fields.get("WARC-Refers-To")), payload if stored and with_payload else None))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    tasks = max(1, min(index.select("file").distinct().count() * 4, 4 * index.sparkSession.sparkContext.defaultParallelism))
    records = index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset") \
        .mapInPandas(read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary")
    return records.withColumn("page_id", F.col("page_id").cast("long")).withColumn("refers_to", F.col("refers_to").cast("long"))
