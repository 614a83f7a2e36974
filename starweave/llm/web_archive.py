"""Web pages in WARC archives, found again through a two-level index of their URLs.

Tasks write archives in which every record is a gzip member of its own. The index
sorts captures by their URL with the host reversed, so that a site's pages lie
together, and stores them in compressed blocks. A sparse directory, small enough for
every task, holds where each block starts. To find a URL, a task searches the directory
by bisection, reads that block alone, searches it in turn, and then reads the bytes of
the record.

Archives and index blocks are read and written with Arrow's file systems (local or
mounted, S3, GCS, Azure, HDFS). A task that is run again writes new files; the tables of
captures and blocks name only those of tasks that finished.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.common import broadcast_if_small, shuffle_partitions
from starweave.plans.storage import materialize, new_run_dir

ARCHIVE_BYTES = 1 << 30
OUTPUT_BYTES = 1 << 24
CAPTURES_IN_BLOCK = 3000
MOST_BLOCKS = 1 << 18
KEY_START = 100
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURE = pa.schema([("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
CAPTURE = "key string, file string, offset long, length long"
_RECORD = pa.schema(
    [(c, pa.string()) for c in ("record_id", "url", "record_type", "refers_to", "payload_digest")] + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
)
RECORD = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def capture_key(url: str | None) -> str:
    """A URL without scheme, user, default port and fragment, its host in lower case and reversed.

    ``https://www.Example.org/a?b#c`` gives ``org,example,www)/a?b``. Text that names no
    host is its own key, a null URL gives an empty one.
    """
    url = (url or "").split("#", 1)[0]
    parts = re.match(r"(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?@]*@)?([^/?]*)(.*)", url, re.DOTALL)
    if parts:
        host, port = re.fullmatch(r"(.*?)(:\d*)?", parts[1].lower(), re.DOTALL).groups()
        port = "" if port in (None, ":", ":80", ":443") else port
        url = ",".join(reversed(host.split("."))) + port + ")" + (parts[2] or "/")
    return _one_line(url)


def _one_line(text: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", text)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


class _Members:
    """Appends gzip members to new files of a folder and tells where they went."""

    def __init__(self, folder: str, ending: str):
        self.folder, self.ending, self.out = folder, ending, None

    def add(self, data: bytes) -> tuple[str, int, int]:
        if self.out is None or self.out.tell() >= ARCHIVE_BYTES:
            self.close()
            self.name = f"{uuid.uuid4().hex}{self.ending}"
            store, folder = _store(self.folder)
            store.create_dir(folder)
            self.out = store.open_output_stream(f"{folder}/{self.name}", compression=None)
        offset, member = self.out.tell(), gzip.compress(data, 6, mtime=0)
        self.out.write(member)
        return f"{self.folder}/{self.name}", offset, len(member)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()


class _Reader:
    """Reads gzip members, keeping the file that it read last open."""

    name, file = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self.name:
            store, path = _store(name)
            self.name, self.file = name, store.open_input_file(path)
        return gzip.decompress(self.file.read_at(length, offset))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(v) for v in row if isinstance(v, str | bytes))
        if size > OUTPUT_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield tuple(c[i].as_py() for c in batch.columns)


def _name(record: str | None) -> str:
    return f"<urn:page:{quote(record, safe='')}>" if record is not None else f"<{uuid.uuid4().urn}>"


def warc_record(record: str | None, url: str | None, html: str, refers_to: str | None, date: str) -> bytes:
    """A response record, or a revisit record without payload if ``refers_to`` names another one."""
    payload = html.encode()
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(record),
        "WARC-Target-URI": _one_line(url or ""),
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": _name(refers_to), "WARC-Profile": REVISIT}
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += payload if refers_to is None else b""
    head["Content-Length"] = str(len(block))
    return "".join(["WARC/1.1\r\n", *[f"{k}: {v}\r\n" for k, v in head.items()], "\r\n"]).encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(data: bytes) -> tuple:
    """The columns of ``RECORD``; a response whose payload does not match its digest is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    head = _fields(head)
    http, _, payload = rest[: int(head["Content-Length"])].partition(b"\r\n\r\n")
    size, digest = int(_fields(http)["Content-Length"]), head["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = head["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {head['WARC-Record-ID']}")
    names = [unquote(m[1]) if (m := re.fullmatch("<urn:page:(.*)>", head.get(c, ""))) else None for c in ("WARC-Record-ID", "WARC-Refers-To")]
    return names[0], head["WARC-Target-URI"], head["WARC-Type"], names[1], digest, size, None if revisit else payload


def _write_records(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = _Members(folder, ".warc.gz")
        rows = ((capture_key(url), *archive.add(warc_record(record, url, html, refers_to, date))) for record, url, html, refers_to in _rows(batches))
        yield from _batches(rows, _CAPTURE)
        archive.close()

    return run


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    date: dt.datetime | None = None,
    revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Write every page as a WARC record; returns where each capture lies.

    Of equal payloads of at least ``revisit_bytes`` the page with the least id holds the
    text and the others refer to it. Null html is an empty payload. ``folder`` is a new
    one of the shared work folder unless given, ``date`` the present.
    """
    folder = folder or new_run_dir(pages.sparkSession, "archives")
    date = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_column), F.lit(""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    equal = rows.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    equal = broadcast_if_small(materialize(equal.select("digest", "first"), "archives"))
    refers = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).cast("string")
    rows = rows.join(equal, "digest", "left").select(F.col("id").cast("string"), "url", "html", refers.alias("refers_to"))
    return materialize(rows.mapInArrow(_write_records(folder, date), CAPTURE), "archives")


@dataclass(frozen=True)
class CaptureIndex:
    """Blocks of captures; ``directory`` has the start of each block's first key and where it lies."""

    directory: DataFrame

    @classmethod
    def build(cls, captures: DataFrame, folder: str | None = None) -> CaptureIndex:
        """Sort stored ``captures`` into blocks of 3000, or of more where there would be over 262,144 blocks."""
        folder = folder or new_run_dir(captures.sparkSession, "capture-index")
        in_block = max(CAPTURES_IN_BLOCK, -(-captures.count() // MOST_BLOCKS))

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            index, held = _Members(folder, ".cdx.gz"), []

            def store() -> tuple:
                return held[0][0][:KEY_START], *index.add("".join("\t".join(map(str, c)) + "\n" for c in held).encode())

            for capture in _rows(batches):
                held.append(capture)
                if len(held) == in_block:
                    yield store()
                    held = []
            if held:
                yield store()
            index.close()

        order = ["key", "file", "offset"]
        dealt = captures.repartitionByRange(*order).sortWithinPartitions(*order)
        return cls(materialize(dealt.mapInArrow(lambda b: _batches(blocks(b), _CAPTURE), CAPTURE), "capture-index"))

    def find(self, urls: DataFrame, url_column: str = "url") -> DataFrame:
        """The captures of every URL of a column, each once however often it is asked for."""
        spark = urls.sparkSession
        found = sorted(tuple(r) for r in self.directory.collect())
        directory = spark.sparkContext.broadcast(found)

        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array(map(capture_key, batch.column(0).to_pylist()), pa.string())], ["key"])

        def places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            starts = [b[0] for b in directory.value]
            for (key,) in _rows(batches):
                first = max(bisect_left(starts, key[:KEY_START]) - 1, 0)
                yield from ((key, block) for block in range(first, bisect_right(starts, key)))

        def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            reader, last, lines, held = _Reader(), None, [], []
            for key, block in _rows(batches):
                if block != last:
                    lines = [line.split("\t") for line in reader.read(*directory.value[block][1:]).decode().split("\n")[:-1]]
                    last, held = block, [line[0] for line in lines]
                for _, file, offset, length in lines[bisect_left(held, key) : bisect_right(held, key)]:
                    yield key, file, int(offset), int(length)

        place = pa.schema([("key", pa.string()), ("block", pa.int64())])
        wanted = urls.select(F.col(url_column)).mapInArrow(keys, "key string").distinct()
        located = materialize(wanted.mapInArrow(lambda b: _batches(places(b), place), "key string, block long"), "capture-index")
        dealt = located.repartitionByRange("block", "key").sortWithinPartitions("block", "key")
        return dealt.mapInArrow(lambda b: _batches(captures(b), _CAPTURE), CAPTURE)


def read_records(captures: DataFrame, payload: bool = True) -> DataFrame:
    """The WARC records of captures, each read by itself; ``payload`` false checks payloads but leaves them out."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        reader = _Reader()
        for _, *place in _rows(batches):
            record = parse_record(reader.read(*place))
            yield record if payload else (*record[:-1], None)

    part = F.floor(F.col("offset") / (1 << 22))  # a number of partitions, as Spark would merge them by the size of these rows
    dealt = captures.repartition(shuffle_partitions(captures), "file", part).sortWithinPartitions("file", "offset")
    return dealt.mapInArrow(lambda b: _batches(records(b), _RECORD), RECORD)


def archive_pages(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Archive all pages, look each URL up in the index and tell what its records hold.

    A row per page. Pages without a URL are found under an empty one, pages without an
    id have a null id. Rows that repeat id and html are all responses if the first is.
    """
    captures = write_archives(pages, id_column=id_column, url_column=url_column, html_column=html_column)
    found = read_records(CaptureIndex.build(captures).find(pages, url_column), payload=False)
    kind = pages.select(F.col(id_column)).schema[0].dataType
    return found.select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")
    )
