"""Web page archives (WARC) with a two-level capture index.

Pages are written as gzip-compressed WARC records, one archive per task.  A
capture index maps URL keys (host reversed, so that a site's pages sort
together) to archive, offset and length.  Its sorted lines are stored in
compressed blocks, followed by a sparse directory with the first key of each
block.  A lookup searches the directory, then one block, then reads just the
record's bytes.  All files go through ``pyarrow.fs``, so any storage that it
reaches will do.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.sources.tables import materialize

DEDUPE_BYTES = 1000
BLOCK_LINES = 3000
_CAPTURES = "key string, page_id long, archive string, offset long, length long"
_READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


@lru_cache(maxsize=8)
def _store(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", root))


def url_key(url: str | None) -> str:
    """Sort key of a URL: reversed host, then port, path and query (``org,example)/path?query``)."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:  # not a valid URL: sorted as it is
        return url or ""
    return f"{host}{port}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record.  A revisit keeps the HTTP header, which states the payload's length, but not the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = head.encode() + (payload if refers_to is None else b"")
    kind = "response" if refers_to is None else "revisit"
    target = re.sub(r"[\x00-\x20\x7f]", lambda ch: f"%{ord(ch[0]):02X}", url or "")
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
              ("WARC-Date", date), ("WARC-Target-URI", target), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    header = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return header.encode("utf-8") + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """WARC fields, HTTP header and payload of one record."""
    header, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode("utf-8").split("\r\n")[1:])
    head, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, head, payload


def with_originals(pages: DataFrame) -> DataFrame:
    """``pages`` with their payload ``digest`` and, for repeated large payloads, the ``refers_to`` page.

    The page with the largest id of each group of equal payloads is the original.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    large = F.octet_length("html") >= DEDUPE_BYTES
    groups = (rows.filter(large).groupBy("digest")
              .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
              .filter("copies > 1").drop("copies"))
    return rows.join(groups, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))).drop("original")


def write_archives(pages: DataFrame, root: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write all pages to archives below ``root`` and return the captures' places.

    A retried task writes a new archive; only that of the task that succeeded
    is in the result.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _store(root)
        store.create_dir(folder, recursive=True)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            out = out or store.open_output_stream(f"{folder}/{name}", compression=None)
            places = []
            for row in batch.itertuples(index=False):
                page_id, original = (None if pd.isna(x) else int(x) for x in (row.page_id, row.refers_to))
                data = gzip.compress(record(page_id, row.url, row.html.encode("utf-8"), row.digest, original, date),
                                     compresslevel=6, mtime=0)
                out.write(data)
                places.append((url_key(row.url), page_id, name, offset, len(data)))
                offset += len(data)
            yield pd.DataFrame(places, columns=["key", "page_id", "archive", "offset", "length"]).astype(
                {"page_id": "Int64"})
        if out:
            out.close()

    rows = with_originals(pages).select("page_id", "url", "html", "digest", "refers_to")
    return materialize(rows.mapInPandas(write, _CAPTURES), "captures")


def _sort_key(key: str, page_id: object) -> tuple[str, int]:
    return key, -1 if page_id is None or pd.isna(page_id) else int(page_id)


def write_index(captures: DataFrame, root: str) -> list[tuple[str, int, str]]:
    """Write the capture index below ``root``; first key and file of each of its parts, in order.

    A part per range of keys: compressed blocks of lines, the sparse directory
    of the blocks, and the directory's length in the last 8 bytes.  The returned
    list has one entry per part, not per capture.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _store(root)
        name, directory, lines, out = f"{uuid.uuid4().hex}.idx", [], [], None

        def flush() -> None:
            block = zlib.compress(json.dumps(lines).encode("utf-8"))
            directory.append([*lines[0][:2], out.tell(), len(block)])
            out.write(block)
            lines.clear()

        for batch in batches:
            out = out or store.open_output_stream(f"{folder}/{name}", compression=None)
            for key, page_id, *place in batch.itertuples(index=False):
                lines.append([*_sort_key(key, page_id), *place])
                if len(lines) == BLOCK_LINES:
                    flush()
        if lines:
            flush()
        if directory:
            tail = zlib.compress(json.dumps(directory).encode("utf-8"))
            out.write(tail + len(tail).to_bytes(8, "little"))
            yield pd.DataFrame([(*directory[0][:2], name)], columns=["key", "page_id", "part"])
        if out:
            out.close()

    order = [F.col("key"), F.coalesce("page_id", F.lit(-1))]
    ranges = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = (captures.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
             .mapInPandas(write, "key string, page_id long, part string"))
    return sorted(tuple(row) for row in parts.collect())


class Index:
    """Looks captures up in a written index; keeps the directories and the last block it read."""

    def __init__(self, root: str, parts: list[tuple[str, int, str]]):
        self.store, self.folder = _store(root)
        self.parts, self.starts = parts, [part[:2] for part in parts]
        self.directory = lru_cache(maxsize=4)(self._directory)
        self.block = lru_cache(maxsize=4)(self._block)
        self.file = lru_cache(maxsize=16)(lambda name: self.store.open_input_file(f"{self.folder}/{name}"))

    def _directory(self, part: str) -> list[list]:
        file = self.file(part)
        size = file.size()
        length = int.from_bytes(file.read_at(8, size - 8), "little")
        return json.loads(zlib.decompress(file.read_at(length, size - 8 - length)))

    def _block(self, part: str, offset: int, length: int) -> list[list]:
        return json.loads(zlib.decompress(self.file(part).read_at(length, offset)))

    def find(self, key: str, page_id: object) -> Iterator[bytes]:
        """Every record under a key and page id.  Equal keys may run over several blocks and parts."""
        wanted = _sort_key(key, page_id)
        first = max(bisect_left(self.starts, wanted) - 1, 0)
        for _, _, part in self.parts[first:bisect_right(self.starts, wanted)]:
            directory = self.directory(part)
            starts = [tuple(entry[:2]) for entry in directory]
            for *_, offset, length in directory[max(bisect_left(starts, wanted) - 1, 0):bisect_right(starts, wanted)]:
                lines = self.block(part, offset, length)
                place = bisect_left(lines, list(wanted))
                while place < len(lines) and tuple(lines[place][:2]) == wanted:
                    _, _, archive, at, size = lines[place]
                    yield gzip.decompress(self.file(archive).read_at(size, at))
                    place += 1


def read_captures(spark: SparkSession, wanted: DataFrame, root: str, parts: list[tuple[str, int, str]]) -> DataFrame:
    """Records of the ``wanted`` captures (``key``, ``page_id``), found through the index.

    Requests are sorted like the index, so each task reads neighbouring blocks
    once.  Digest and length of a response are taken from the payload read back,
    those of a revisit from its headers.
    """
    def page(uri: str | None) -> int | None:
        number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = Index(root, parts)
        for batch in batches:
            rows = []
            for key, page_id in batch.itertuples(index=False):
                for data in index.find(key, page_id):
                    fields, head, payload = parse_record(data)
                    kind = fields["WARC-Type"]
                    size = len(payload) if kind == "response" else int(re.search(rb"Content-Length: (\d+)", head)[1])
                    digest = hashlib.sha1(payload).hexdigest() if kind == "response" else \
                        fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((page(fields["WARC-Record-ID"]), size, digest, kind, page(fields.get("WARC-Refers-To"))))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type",
                                              "refers_to"]).astype({"page_id": "Int64", "refers_to": "Int64"})

    order = [F.col("key"), F.coalesce("page_id", F.lit(-1))]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (wanted.select("key", "page_id").distinct().repartitionByRange(ranges, *order)
            .sortWithinPartitions(*order).mapInPandas(read, _READ))


def archive_and_read(pages: DataFrame, root: str) -> DataFrame:
    """Write all pages below ``root``, index them, and read every capture back through the index.

    One row per page.  Null html is an empty payload; pages without a URL share
    an empty key; repeated pages are each written and returned.  Copies that
    share the largest id of their group are all responses.
    """
    captures = write_archives(pages, root)
    return read_captures(pages.sparkSession, captures, root, write_index(captures, root))
