"""Web pages as WARC archives, and the normaliser that makes archives seekable.

A crawler's archive is often one gzip stream, which can only be read from its start.
The normaliser inflates such a file once, writes every record as a gzip member of
its own, and beside the file an index of the members' offsets, so that any record can
be read alone. Records pass through in pieces; neither a file nor a record need fit in
memory. A file appears under its name only when it is whole, so a task that is
run again replaces it.

Archives lie in a folder that all executors share, given as a path or URI that
``pyarrow.fs`` opens.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themetide.llm.blocks import batch_of, keep, rows_of
from themetide.llm.filters import cells_for, key_filter, with_match

_PIECE = 1 << 20
_HEADER_END = b"\r\n\r\n"
INDEX = "path string, offset long, length long, record_id string, record_type string, refers_to string"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


@contextmanager
def _whole_file(path: str):
    """A stream to a new file that takes its name when it is complete."""
    files, name = _open(path)
    files.create_dir(name.rpartition("/")[0], recursive=True)
    part = f"{name}.{TaskContext.get().taskAttemptId()}.part"
    with files.open_output_stream(part, compression=None) as out:
        yield out
    files.move(part, name)


def _header(fields: list[tuple[str, object]]) -> bytes:
    """A record's header; control characters in a value are percent-encoded."""
    lines = [f"{name}: " + re.sub(r"[\x00-\x1f\x7f]", lambda m: f"%{ord(m[0]):02X}", str(value))
             for name, value in fields if value is not None]
    return "\r\n".join(["WARC/1.1", *lines]).encode() + _HEADER_END


def _urn(record_id) -> str:
    return f"<urn:record:{'' if record_id is None else record_id}>"


def _record(record_id, url: str | None, date: str, payload: bytes | None, size: int, sha1: str, first) -> bytes:
    """One WARC record; ``payload`` None: a revisit of record ``first`` with its HTTP header only."""
    digest = base64.b32encode(bytes.fromhex(sha1)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}".encode() + _HEADER_END
    block = http + (payload or b"")
    revisit = payload is None
    return _header([
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _urn(record_id)), ("WARC-Date", date),
        ("WARC-Target-URI", url), ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Refers-To", _urn(first) if revisit else None),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None),
        ("Content-Type", "application/http;msgtype=response"), ("Content-Length", len(block))]) + block + _HEADER_END


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page into archives of one gzip stream each and return their ``path``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the smallest id (null
    last; one of those that share it) holds the payload and the others are revisits of it.
    A null payload is empty. ``date`` stands in every record, as pages have no capture time.
    """
    payload = F.coalesce(pages[payload_col], F.lit("")).cast("binary")
    rows = keep(pages.select(pages[id_col].alias("id"), pages[url_col].alias("url"), payload.alias("payload"),
                             F.monotonically_increasing_id().alias("row"))
                .withColumns({"sha1": F.sha1("payload"), "size": F.octet_length("payload")}), "pages")
    order = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    firsts = keep(rows.where(F.col("size") >= min_bytes).groupBy("sha1").agg(F.min(order).alias("first"), F.count("*").alias("n"))
                  .where("n > 1").select("sha1", "first"), "repeated-payloads")
    # Payloads that miss the filter occur once; only the others have to meet their first copy.
    cells = cells_for(firsts.count())
    marked = with_match(rows, "sha1", key_filter(firsts, "sha1", cells), cells, "repeated")
    paired = marked.where("repeated").join(firsts, "sha1", "left")
    revisit = F.col("first").isNotNull() & (F.col("first.row") != F.col("row"))
    no_first = F.lit(None).cast(rows.schema["id"].dataType).alias("first")
    records = (marked.where("not repeated").select("id", "url", "payload", "size", "sha1", no_first)
               .unionByName(paired.select("id", "url", F.when(~revisit, F.col("payload")).alias("payload"), "size", "sha1",
                                          F.col("first.id").alias("first"))))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/pages-{TaskContext.get().partitionId():05d}.warc.gz"
        with _whole_file(path) as out:
            stream = zlib.compressobj(6, wbits=31)
            for record_id, url, body, size, sha1, first in rows_of(batches):
                out.write(stream.compress(_record(record_id, url, date, body, size, sha1, first)))
            out.write(stream.flush())
        yield pa.record_batch({"path": [path]})

    return keep(records.mapInArrow(write, "path string"), "archives")


class _Inflated:
    """A gzip file of any number of members, read once from start to end."""

    def __init__(self, stream):
        self._stream, self._inflate, self._held, self._packed = stream, zlib.decompressobj(31), b"", b""

    def _more(self) -> bool:
        packed = self._packed or self._stream.read(_PIECE)
        if not packed:
            return False
        if self._inflate.eof:
            self._inflate = zlib.decompressobj(31)
        self._held += self._inflate.decompress(packed, _PIECE)
        self._packed = self._inflate.unconsumed_tail or self._inflate.unused_data
        return True

    def until(self, mark: bytes) -> bytes:
        """Everything up to and with ``mark``; what is left at the end of the file if it doesn't come."""
        seen = 0
        while (at := self._held.find(mark, max(0, seen - len(mark)))) < 0:
            seen = len(self._held)
            if not self._more():
                at = len(self._held)
                break
        found, self._held = self._held[:at + len(mark)], self._held[at + len(mark):]
        return found

    def pieces(self, size: int) -> Iterator[bytes]:
        while size:
            if not self._held and not self._more():
                raise EOFError("the archive ends within a record")
            piece, self._held = self._held[:size], self._held[size:]
            size -= len(piece)
            yield piece


def _fields(header: bytes) -> dict[str, str]:
    lines = header.decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def _named(urn: str | None) -> str | None:
    return urn.removeprefix("<").removesuffix(">").removeprefix("urn:record:") or None if urn else None


def normalise(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive in ``path`` with a gzip member per record; return the index of all records.

    The new file keeps the archive's name, and ``NAME.index`` beside it has a JSON line per
    record. Index rows hold ``path``, ``offset`` and ``length`` of the member, ``record_id``,
    ``record_type`` and ``refers_to``. An archive without records gives an empty file.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                            ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string())])
        for (source,) in rows_of(batches):
            path, at, held = f"{folder}/{source.rpartition('/')[2]}", 0, []
            files, name = _open(source)
            with (files.open_input_stream(name, compression=None) as stream, _whole_file(path) as out,
                  _whole_file(f"{path}.index") as index):
                archive = _Inflated(stream)
                while header := archive.until(_HEADER_END):
                    if not (header := header.lstrip()):  # blank lines between records
                        continue
                    fields, member = _fields(header), zlib.compressobj(6, wbits=31)
                    size = out.write(member.compress(header))
                    for piece in archive.pieces(int(fields["content-length"]) + len(_HEADER_END)):
                        size += out.write(member.compress(piece))
                    size += out.write(member.flush())
                    row = (path, at, size, _named(fields["warc-record-id"]), fields["warc-type"],
                           _named(fields.get("warc-refers-to")))
                    index.write((json.dumps(dict(zip(schema.names[1:], row[1:]))) + "\n").encode())
                    held.append(row)
                    at += size
                    if len(held) == 5000:
                        yield batch_of(schema, held)
                        held = []
            yield batch_of(schema, held)

    return keep(archives.select("path").mapInArrow(rewrite, INDEX), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the indexed records, each from its own place in its file.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` (base32 SHA-1): computed from the payload where the record holds it,
    and taken from the record's headers for revisits (null if they don't say). The payload of a
    record that isn't a web response, such as ``warcinfo``, is its whole block. A payload that isn't
    the one its header names is an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
        opened, file = None, None
        for batch in batches:
            rows = []
            for path, offset, length, record_id, record_type, refers_to in rows_of([batch]):
                if path != opened:
                    files, name = _open(path)
                    opened, file = path, files.open_input_file(name)
                file.seek(offset)
                header, _, block = zlib.decompress(file.read(length), 31).partition(_HEADER_END)
                named, block = _fields(header).get("warc-payload-digest"), block[:-len(_HEADER_END)]
                if record_type == "revisit":
                    size = _fields(block.partition(_HEADER_END)[0]).get("content-length")
                    size, digest = size and int(size), named and named.removeprefix("sha1:")
                else:
                    payload = block.partition(_HEADER_END)[2] if record_type == "response" else block
                    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    if named and named.startswith("sha1:") and named != f"sha1:{digest}":
                        raise ValueError(f"record {record_id} in {path} is damaged")
                rows.append((record_id, record_type, refers_to, size, digest))
            yield batch_of(schema, rows)

    return index.mapInArrow(read, "record_id string, record_type string, refers_to string, payload_bytes long, "
                                  "payload_digest string")
