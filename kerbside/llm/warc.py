"""Web archives of pages, and a two-level capture index to read single captures from them.

Pages become WARC records, each its own gzip member, so that a record can be read alone by
its offset.  A page whose payload another page holds too becomes a revisit of that one.

The index sorts captures by a key that turns the host round (``org,example)/path``), so the
pages of a site lie together.  Every 1,000 captures form a compressed block.  A small
directory keeps each block's first key and place.  A lookup searches the directory, unpacks
one block, searches that, and reads one range of an archive.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from kerbside.llm.files import new_file, opened
from kerbside.llm.tables import written
from kerbside.llm.words import slices
from kerbside.sources.storage import new_run_dir

BLOCK_CAPTURES = 1000
_CAPTURE = "key string, file string, offset long, length long"
_RECORD = "id string, url string, record_type string, payload_bytes long, payload_digest string, refers_to string, payload string"


def capture_key(url: str | None, id: str | None) -> str:
    """Sort key of a capture: the URL with its host turned round, then the page's id."""
    try:
        parts = urlsplit(url or "")
        host = ",".join(reversed((parts.hostname or "").split("."))) + (f":{parts.port}" if parts.port else "")
        place = f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")
    except ValueError:  # not a URL: it is its own place
        place = url
    return f"{quote(place, safe=',):/?&=%+~@!$*;')} {quote(id or '', safe='')}"


def _packed(data: bytes) -> bytes:
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def record(page: dict, date: str) -> bytes:
    """One WARC record as a gzip member; a revisit leaves the payload out."""
    payload = (page["html"] or "").encode()
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = [
        "WARC/1.1", f"WARC-Type: {'revisit' if page['refers_to'] else 'response'}", f"WARC-Date: {date}",
        f"WARC-Record-ID: <urn:page:{quote(page['id'] or '', safe='')}>",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        "Content-Type: application/http; msgtype=response",
    ]
    if page["url"] is not None:
        lines.append(f"WARC-Target-URI: {page['url'].translate(_ONE_LINE)}")
    if page["refers_to"]:
        lines += [f"WARC-Refers-To: <urn:page:{quote(page['refers_to'], safe='')}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    else:
        answer += payload
    lines.append(f"Content-Length: {len(answer)}")
    return _packed("\r\n".join(lines).encode() + b"\r\n\r\n" + answer + b"\r\n\r\n")


_ONE_LINE = {10: "%0A", 13: "%0D"}  # a line break in a URL would end its header


def parsed(member: bytes) -> dict:
    """The capture of one record; raises ValueError if the payload doesn't fit its digest."""
    data = zlib.decompress(member, 31)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    name = lambda field: unquote(fields[field][len("<urn:page:") : -1]) if field in fields else None
    return {
        "id": name("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"], "payload_bytes": int(answer.rpartition(b": ")[2]), "payload_digest": digest,
        "refers_to": name("WARC-Refers-To"), "payload": payload.decode() if response else None,
    }


def write_archives(
    pages: DataFrame, id: str = "page_id", url: str = "url", html: str = "html", revisit_bytes: int = 0, folder: str | None = None
) -> DataFrame:
    """Write a record per page; return the table of captures: ``key``, ``file``, ``offset``, ``length``.

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the largest
    id is the response and the others revisit it; smaller payloads are all responses.  A null
    payload is empty; a null url is left out; a null id is written as an empty one.  Repeated
    rows each get a record.  Archives lie in ``folder``, by default new in the shared folder.
    """
    folder = folder or new_run_dir(pages.sparkSession, "archives")
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id).alias("number"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("html")).withColumn(
        "digest", F.sha1(F.col("html").cast("binary")))
    shared = rows.where(F.octet_length("html") >= revisit_bytes).groupBy("digest").agg(F.max("number").alias("keeper"), F.count("*").alias("n")).where("n > 1")
    chosen = rows.join(shared, "digest", "left").select(
        F.col("number").cast("string").alias("id"), "url", "html", "digest",
        F.when(~F.col("number").eqNullSafe(F.col("keeper")), F.col("keeper").cast("string")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = slices(batches, "html")
        part = next(parts, None)
        if part is None:
            return
        file, offset = new_file(folder, "warc.gz"), 0
        system, inside = opened(file)
        with system.open_output_stream(inside, compression=None) as out:
            while part is not None:
                found = []
                for page in part.to_pylist():
                    member = record(page, date)
                    out.write(member)
                    found.append({"key": capture_key(page["url"], page["id"]), "file": file, "offset": offset, "length": len(member)})
                    offset += len(member)
                yield pa.RecordBatch.from_pylist(found)
                part = next(parts, None)

    return written(chosen.mapInArrow(write, _CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the two-level index; return its parts: ``first``, ``last``, ``blocks`` and ``directory``.

    ``blocks`` names a part's file of compressed blocks, ``directory`` the file that lists each
    block's first key, offset and length.
    """
    folder = folder or new_run_dir(captures.sparkSession, "capture-index")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines, first, last, offset = [], None, None, 0
        blocks, directory, places = None, None, []

        def flush(out) -> None:
            nonlocal offset, lines
            data = _packed("\n".join(lines).encode())
            places.append(f"{lines[0].split(chr(9), 1)[0]}\t{offset}\t{len(data)}")
            out.write(data)
            offset, lines = offset + len(data), []

        out = None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    blocks, directory, first = new_file(folder, "cdx.gz"), new_file(folder, "idx"), row["key"]
                    out = opened(blocks)[0].open_output_stream(opened(blocks)[1], compression=None)
                lines.append(f"{row['key']}\t{row['offset']}\t{row['length']}\t{row['file']}")
                last = row["key"]
                if len(lines) == BLOCK_CAPTURES:
                    flush(out)
        if out is None:
            return
        if lines:
            flush(out)
        out.close()
        with opened(directory)[0].open_output_stream(opened(directory)[1], compression=None) as listing:
            listing.write("\n".join(places).encode())
        yield pa.RecordBatch.from_pylist([{"first": first, "last": last, "blocks": blocks, "directory": directory}])

    ordered = captures.repartitionByRange("key").sortWithinPartitions("key", "file", "offset")
    return written(ordered.mapInArrow(write, "first string, last string, blocks string, directory string"), "index-parts")


def read_captures(index: DataFrame, wanted: DataFrame, id: str = "page_id", url: str = "url") -> DataFrame:
    """The captures of the pages in ``wanted``, looked up by url and id and read from the archives.

    Columns: ``id`` (text), ``url``, ``record_type``, ``payload_bytes``, ``payload_digest`` (both
    of the full payload), ``refers_to`` and ``payload`` (null for revisits).  Pages without a
    capture are left out; repeated requests count once.
    """
    # one row per file of the index
    parts = sorted((row.first, row.last, row.blocks, row.directory) for row in index.collect())
    shared = index.sparkSession.sparkContext.broadcast(parts)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, lasts = [x[0] for x in shared.value], [x[1] for x in shared.value]
        for batch in batches:
            keys = [capture_key(row["url"], row["id"]) for row in batch.to_pylist()]
            pairs = [(part, key) for key in keys for part in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in pairs], pa.int32()), pa.array([x[1] for x in pairs], pa.string())], ["part", "key"])

    def look_up(keys: list[str], part: int) -> Iterator[tuple[str, int, int]]:
        """File, offset and length of each capture of the sorted keys."""
        _, _, blocks, directory = shared.value[part]
        system, inside = opened(directory)
        with system.open_input_stream(inside) as listing:
            places = [line.split("\t") for line in listing.read().decode().split("\n")]
        firsts, at, lines, names = [x[0] for x in places], None, [], []
        with system.open_input_file(opened(blocks)[1]) as source:
            for key in keys:
                # captures of one key may begin in the block before and reach into the next
                for block in range(max(bisect_left(firsts, key) - 1, 0), bisect_right(firsts, key)):
                    if block != at:
                        lines = [x.split("\t") for x in zlib.decompress(source.read_at(int(places[block][2]), int(places[block][1])), 31).decode().split("\n")]
                        at, names = block, [x[0] for x in lines]
                    for line in lines[bisect_left(names, key) : bisect_right(names, key)]:
                        yield line[3], int(line[1]), int(line[2])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_part: dict[int, list[str]] = {}
        for batch in batches:
            for part, key in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_part.setdefault(part, []).append(key)
        kind = pa.schema([(x.split()[0], pa.int64() if x.endswith("long") else pa.string()) for x in _RECORD.split(", ")])
        found, size, source, name = [], 0, None, None
        places = sorted(x for part, keys in by_part.items() for x in look_up(sorted(keys), part))
        for file, offset, length in places:
            if file != name:
                if source is not None:
                    source.close()
                system, inside = opened(file)
                source, name = system.open_input_file(inside), file
            capture = parsed(source.read_at(length, offset))
            found.append(capture)
            size += len(capture["payload"] or "")
            if size > 4 << 20 or len(found) == 5000:
                yield pa.RecordBatch.from_pylist(found, kind)
                found, size = [], 0
        if source is not None:
            source.close()
        yield pa.RecordBatch.from_pylist(found, kind)

    asked = wanted.select(F.col(id).cast("string").alias("id"), F.col(url).alias("url"))
    # keys are small beside the captures they stand for, so Spark is told how many tasks to read in
    tasks = max(len(parts), index.sparkSession.sparkContext.defaultParallelism)
    return asked.mapInArrow(route, "part int, key string").distinct().repartitionByRange(tasks, "part", "key").mapInArrow(read, _RECORD)
