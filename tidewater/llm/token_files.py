"""Token ids of a corpus as Arrow files of equal-length sequences, and reading them back.

A file is an Arrow IPC file whose batches have two fixed-size-list columns: ``ids`` (the
smallest unsigned type that holds the vocabulary) and ``mask`` (false where the last sequence
is filled up). A mapped file gives any sequence without copying. The file beside it,
``<name>.docs``, lists the documents in order with their numbers of tokens.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.encode import encoder
from tidewater.plans.output import materialize
from tidewater.session import new_run_dir

BATCH_SEQUENCES = 1024
MANIFEST_SCHEMA = "part long, path string, n_docs long, n_tokens long"


def _fixed(values: np.ndarray, length: int) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(pa.array(values), length)


def _batches(ids: np.ndarray, real: int, length: int) -> Iterator[pa.RecordBatch]:
    """Whole sequences as record batches; ids from ``real`` on are filling."""
    for i in range(0, len(ids), BATCH_SEQUENCES * length):
        some = ids[i : i + BATCH_SEQUENCES * length]
        mask = np.arange(i, i + len(some)) < real
        yield pa.RecordBatch.from_arrays([_fixed(some, length), _fixed(mask, length)], ["ids", "mask"])


def write_token_files(docs: DataFrame, folder: str | None = None, tokenizer: str | None = None, end_id: int = 2, length: int = 2048) -> DataFrame:
    """Write every document's ids and end id in ascending ``doc_id`` order; return the list of files.

    The list has ``part, path, n_docs, n_tokens``, parts in order. Null ids come first, rows that
    repeat an id stand side by side, a null or empty text is its end id alone, and no documents
    make no files. A task that is run again writes files of new names; only listed files count.
    ``folder`` must be reachable from every executor (by default below spark.checkpoint.dir).
    """
    spark = docs.sparkSession
    folder = folder or new_run_dir(spark, "token_files")
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.arrow"
        own, coder, n_docs, n_tokens = None, encoder(tokenizer), 0, 0
        for batch in batches:
            if own is None:
                store, place = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
                store.create_dir(place, recursive=True)
                place = f"{place}/{os.path.basename(path)}"
                files = store.open_output_stream(place), store.open_output_stream(f"{place}.docs")
                kind = pa.from_numpy_dtype(coder.dtype)
                own = pa.ipc.new_file(files[0], pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))]))
                index = pa.ipc.new_file(files[1], pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())]))
                rest = np.zeros(0, coder.dtype)
            ids, bounds = coder.encode(batch.column(1), end_id)
            index.write(pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(bounds))], ["doc_id", "n_tokens"]))
            n_docs, n_tokens = n_docs + batch.num_rows, n_tokens + len(ids)
            rest = np.concatenate([rest, ids])
            whole = len(rest) // length * length
            for out in _batches(rest[:whole], whole, length):
                own.write(out)
            rest = rest[whole:]
        if own is not None:
            if len(rest):
                for out in _batches(np.pad(rest, (0, length - len(rest))), len(rest), length):
                    own.write(out)
            for x in (own, index, *files):
                x.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return materialize(spark, ordered.mapInArrow(run, MANIFEST_SCHEMA), "token_files", "files")


def _open(path: str) -> pa.ipc.RecordBatchFileReader:
    if path.startswith("file:"):
        path = fs.FileSystem.from_uri(path)[1]
    if "://" in path:
        store, place = fs.FileSystem.from_uri(path)
        return pa.ipc.open_file(store.open_input_file(place))
    return pa.ipc.open_file(pa.memory_map(path))


def read_documents(files: DataFrame) -> DataFrame:
    """Each document of the listed files, as the files hold it.

    ``doc_id, start`` (ids of all documents before it), ``n_tokens, ids_crc32`` (of its ids as
    little-endian unsigned 32-bit integers).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                docs = _open(f"{path}.docs").read_all()
                ends = np.cumsum(docs["n_tokens"].to_numpy())
                crc = np.zeros(len(ends), np.int64)
                tokens, at = _open(path), 0
                for i in range(tokens.num_record_batches):
                    some = tokens.get_batch(i)
                    ids = some.column(0).flatten().to_numpy()[: some.column(1).flatten().true_count].astype("<u4")
                    doc = int(np.searchsorted(ends, at, "right"))
                    begin = at
                    while begin < at + len(ids):
                        end = min(int(ends[doc]), at + len(ids))
                        crc[doc] = zlib.crc32(ids[begin - at : end - at], int(crc[doc]))
                        begin, doc = end, doc + 1
                    at += len(ids)
                n = docs["n_tokens"].to_numpy()
                for i in range(0, len(n), 1 << 16):
                    part = slice(i, i + (1 << 16))
                    yield pa.RecordBatch.from_arrays(
                        [docs["doc_id"].slice(i, 1 << 16).combine_chunks(), *map(pa.array, ((before + ends - n)[part], n[part], crc[part]))],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    listed = files.select("path", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("before"))
    tasks = max(1, files.count())
    return listed.repartition(tasks, "path").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
