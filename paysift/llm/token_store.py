"""Token ids of a corpus in binary files that a trainer can map into memory.

Documents are encoded in ascending order of their ids. A file holds, after a
head of 32 bytes, the token ids of its documents in a row, little-endian and two
bytes wide if the vocabulary allows, then two Elias-Fano codes: where each
document begins, and the documents' ids. A document is read by two look-ups in
the first code, without a table of offsets.

Every attempt of a task writes under names of its own, and the table of files
lists those of the attempts that succeeded; others are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding, Token

from paysift.llm import elias_fano
from paysift.llm.elias_fano import EliasFano
from paysift.llm.pieces import WITHOUT_SPACES, load_tokenizer, worker_cache
from paysift.llm.tables import stored
from paysift.llm.words import text_blocks
from paysift.session import new_run_dir

MAGIC = b"TOKENIDS"
FILE_BYTES = 16 << 20  #: a file is closed once its ids take so much
_HEAD = struct.Struct("<8sQQII")  # magic, ids, documents, documents without an id, bytes an id

_FILES = "part int, place int, path string, n_docs long, n_ids long"
_DOCS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path else (fs.LocalFileSystem(), path)


def _parts(ids: list[bytes], doc_ids: list[int | None], width: int) -> list[bytes]:
    """A file's content, in parts."""
    sizes = np.array([len(x) for x in ids], np.int64) // width
    without = sum(x is None for x in doc_ids)
    return [_HEAD.pack(MAGIC, int(sizes.sum()), len(ids), without, width), *ids,
            elias_fano.encode(np.concatenate([[0], np.cumsum(sizes)])),
            elias_fano.encode(np.array(doc_ids[without:], np.int64))]


class TokenFile:
    """The documents of one file, given its bytes or a memory map of it."""

    def __init__(self, data: bytes | memoryview):
        magic, n_ids, self.n_docs, self.without, width = _HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        self.ids = np.frombuffer(data, f"<u{width}", n_ids, _HEAD.size)
        rest = memoryview(data)[_HEAD.size + n_ids * width:]
        self.bounds = EliasFano(rest)
        self.doc_ids = EliasFano(rest[self.bounds.size:])

    def __getitem__(self, i: int) -> np.ndarray:
        """Token ids of the file's ``i``-th document, with the end id."""
        return self.ids[self.bounds[i]:self.bounds[i + 1]]


def _ids(encoded: Encoding | list[Token]) -> list[int]:
    return encoded.ids if isinstance(encoded, Encoding) else [token.id for token in encoded]


def _two_bytes(encoded: Encoding | list[Token]) -> bytes:
    return array("H", _ids(encoded)).tobytes()


def _four_bytes(encoded: Encoding | list[Token]) -> bytes:
    return array("I", _ids(encoded)).tobytes()


def _write(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, width: int,
           folder: str) -> Iterator[pa.RecordBatch]:
    cache = worker_cache(tokenizer, WITHOUT_SPACES, _two_bytes if width == 2 else _four_bytes, fold=True)
    end = end_id.to_bytes(width, "little")
    part, place = TaskContext.get().partitionId(), 0
    system, root = _open(folder)
    system.create_dir(root, recursive=True)
    ids: list[bytes] = []
    doc_ids: list[int | None] = []
    size = 0

    def close() -> pa.RecordBatch:
        name = f"{part:06d}-{place:04d}-{uuid.uuid4().hex}.ids"
        with system.open_output_stream(f"{root}/{name}", buffer_size=1 << 20) as out:
            for data in _parts(ids, doc_ids, width):
                out.write(data)
        return pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "place": pa.array([place], pa.int32()),
            "path": [f"{folder}/{name}"], "n_docs": [len(ids)], "n_ids": [size // width]})

    for batch in batches:
        texts, batch_ids = batch.column(1), batch.column(0).to_pylist()
        for first, last in text_blocks(texts):
            for doc_id, pieces in zip(batch_ids[first:last], cache.look_up(texts.slice(first, last - first))):
                doc_ids.append(doc_id)
                ids.append(b"".join(pieces) + end)
                size += len(ids[-1])
            if size >= FILE_BYTES:
                yield close()
                ids, doc_ids, size, place = [], [], 0, place + 1
    if ids:
        yield close()


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Write the token ids of ``docs`` (doc_id, text) and return the table of files.

    ``tokenizer`` is the path, readable on every machine, of a file whose
    vocabulary has neither upper case nor white space.
    Columns: path, n_docs, n_ids and start, the ids in all files before. Files
    go to ``folder``, by default a new one under the shared folder. Rows
    without doc_id come first. A null text has the end id alone. Rows with one
    doc_id stand in an order fixed by their texts. An empty table gives no files.
    """
    spark = docs.sparkSession
    width = 2 if max(load_tokenizer(tokenizer).get_vocab_size() - 1, end_id) < 1 << 16 else 4
    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = (rows.repartitionByRange(partitions, order[0]).sortWithinPartitions(*order)
             .mapInArrow(partial(_write, tokenizer=tokenizer, end_id=end_id, width=width,
                                 folder=folder or new_run_dir(spark, "token-files")), _FILES))
    before = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)
    return (stored(files, "token-file-list")
            .select("path", "n_docs", "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start")))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            system, name = _open(path)
            with system.open_input_file(name) as source:
                tokens = TokenFile(source.read())
            bounds = tokens.bounds.all()
            wide = tokens.ids.astype("<u4")
            sums = [zlib.crc32(wide[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            doc_ids = pa.array([None] * tokens.without + tokens.doc_ids.all().tolist(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(start + bounds[:-1]), pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the listed files: doc_id, start, n_tokens and the CRC-32 of its ids.

    ``start`` counts the ids of all documents before it. The checksum is over
    the ids as little-endian unsigned 32-bit integers, whatever their width in the file.
    """
    partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "start").repartition(partitions).mapInArrow(_read, _DOCS)
