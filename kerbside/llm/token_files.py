"""Token ids as files of length-delimited records, with an offset index for shuffled reads.

A record is one sequence::

    uint64  bytes of the sequence      uint32  masked checksum of those 8 bytes
    bytes   the ids, little-endian     uint32  masked checksum of the sequence

A checksum is a CRC-32, turned right by 15 bits and raised by a constant, so that checksums
of data that itself holds checksums stay sound.  Beside each data file lies an Arrow file with
the id, offset and number of tokens of every record; a training job can read records in any
order from it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from kerbside.llm.files import new_file, opened
from kerbside.llm.tables import written
from kerbside.llm.tokens import loaded, token_ids
from kerbside.llm.words import slices
from kerbside.sources.storage import new_run_dir

_HEAD, _TAIL = 12, 4  # bytes before and after a sequence
# A task reads files of about this many bytes, or fewer where that keeps all cores busy.
TASK_BYTES = 128 << 20
_READ_BYTES = 8 << 20


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def framed(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return length + struct.pack("<I", masked(length)) + data + struct.pack("<I", masked(data))


def unframed(data: bytes, at: int = 0) -> bytes:
    """The sequence of the record that starts at ``at``; raises ValueError if it is damaged."""
    size, check = struct.unpack_from("<QI", data, at)
    start = at + _HEAD
    sequence = data[start : start + size]
    if masked(data[at : at + 8]) != check or len(sequence) != size or struct.unpack_from("<I", data, start + size)[0] != masked(sequence):
        raise ValueError(f"damaged record at byte {at}")
    return sequence


def write_tokens(
    documents: DataFrame, tokenizer_file: str, end_id: int, id: str = "doc_id", text: str = "text", folder: str | None = None
) -> DataFrame:
    """Write every text's ids and ``end_id``, in ascending order of ``id``; return the table of files.

    Files lie in ``folder``, by default a new one in the shared folder.  A null text counts as
    empty and gives ``end_id`` alone.  Equal ids lie side by side, null ids first; every row
    gets its record.  Other columns are ignored.  The result has one row per file, in order:
    ``part``, ``data``, ``index``, ``width`` (bytes of an id), ``records`` and ``tokens``.
    """
    spark = documents.sparkSession
    folder = folder or new_run_dir(spark, "token-files")
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    width = 2 if max(Tokenizer.from_str(vocabulary.value).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = slices(batches, "text")
        part = next(parts, None)
        if part is None:
            return
        encode = loaded(("ids", width, vocabulary.value), lambda: token_ids(Tokenizer.from_str(vocabulary.value), width))
        end = end_id.to_bytes(width, "little")
        data, index = new_file(folder, "records"), new_file(folder, "index")
        kind = pa.schema([("id", part.schema.field(0).type), ("offset", pa.int64()), ("n_tokens", pa.int64())])
        system, inside = opened(data)
        offset = records = tokens = 0
        with system.open_output_stream(inside) as out, system.open_output_stream(opened(index)[1]) as beside, pa.ipc.new_file(beside, kind) as rows:
            while part is not None:
                frames = [framed(encode(x.as_py() or "") + end) for x in part.column(1)]
                sizes = np.array([len(x) for x in frames], np.int64)
                counts = (sizes - _HEAD - _TAIL) // width
                rows.write_batch(pa.RecordBatch.from_arrays([part.column(0), pa.array(offset + np.cumsum(sizes) - sizes), pa.array(counts)], schema=kind))
                out.write(b"".join(frames))
                offset, records, tokens = offset + int(sizes.sum()), records + len(sizes), tokens + int(counts.sum())
                part = next(parts, None)
        row = {"part": TaskContext.get().partitionId(), "data": data, "index": index, "width": width, "records": records, "tokens": tokens}
        yield pa.RecordBatch.from_pylist([row], pa.schema([("part", pa.int32()), ("data", pa.string()), ("index", pa.string()), ("width", pa.int32()), ("records", pa.int64()), ("tokens", pa.int64())]))

    rows = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    return written(ordered.mapInArrow(write, "part int, data string, index string, width int, records long, tokens long"), "token-file-list")


def read_tokens(files: DataFrame, id_type: str = "long") -> DataFrame:
    """Every record of the files: ``id``, ``start``, ``n_tokens`` and ``tokens``.

    ``start`` counts the ids of all records before it, over all files; ``tokens`` holds the ids
    as little-endian 32-bit numbers.  Checksums are verified.
    """
    # one row per file, however many records they hold
    placed = files.withColumn("before", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            system, inside = opened(file["data"])
            with system.open_input_file(opened(file["index"])[1]) as beside:
                index = pa.ipc.open_file(beside).read_all()
            offsets = np.append(index["offset"].to_numpy(), system.get_file_info(inside).size)
            counts = index["n_tokens"].to_numpy()
            starts = file["before"] + np.cumsum(counts) - counts
            run = offsets[:-1] // _READ_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), len(run)]
            with system.open_input_file(inside) as source:
                for a, b in zip(cuts[:-1], cuts[1:]):
                    data = source.read_at(int(offsets[b] - offsets[a]), int(offsets[a]))
                    tokens = [np.frombuffer(unframed(data, int(x - offsets[a])), f"<u{file['width']}").astype("<u4").tobytes() for x in offsets[a:b]]
                    ids = index["id"].slice(a, b - a).combine_chunks()
                    yield pa.RecordBatch.from_arrays([ids, pa.array(starts[a:b]), pa.array(counts[a:b]), pa.array(tokens, pa.binary())], ["id", "start", "n_tokens", "tokens"])

    # Files are alike in size.  Rows that name them are few and small, so Spark is told how many tasks to read them in.
    size = files.agg(F.count("*").alias("files"), F.sum(F.col("tokens") * F.col("width")).alias("bytes")).first()
    tasks = min(size["files"], max(files.sparkSession.sparkContext.defaultParallelism, (size["bytes"] or 0) // TASK_BYTES))
    return placed.repartition(max(tasks, 1)).mapInArrow(read, f"id {id_type}, start long, n_tokens long, tokens binary")
