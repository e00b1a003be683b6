"""Per-partition writers and batched lookups against a store made of files."""

from __future__ import annotations

import json
import os
import uuid

import pyarrow as pa

from tidewater.sources.external import batched_lookup, partition_writer


def test_partition_writer_writes_every_row_once(spark, scratch):
    people = spark.createDataFrame([(i, f"p{i}") for i in range(57)], "person_id bigint, name string")
    folder = scratch

    class FileStore:
        """A stand-in store for the test: one JSON file per written batch in a folder."""

        def __init__(self, folder):
            self.folder = folder

        def put(self, rows):
            with open(os.path.join(self.folder, f"{uuid.uuid4().hex}.json"), "w") as fh:
                json.dump(rows, fh)

        def close(self):
            pass

    def connect():
        return FileStore(folder)

    def write_batch(conn, rows):
        conn.put([[r.person_id, r.name] for r in rows])

    partition_writer(people.repartition(3), connect, write_batch, batch_size=10)
    written = []
    files = os.listdir(folder)
    for name in files:
        with open(os.path.join(folder, name)) as fh:
            batch = json.load(fh)
        assert len(batch) <= 10
        written.extend(tuple(x) for x in batch)
    assert sorted(written) == [(i, f"p{i}") for i in range(57)]
    assert len(files) >= 6


def test_batched_lookup_left_joins_and_batches(spark):
    stored = {b"r1": "one", b"r3": "three"}
    keys = spark.createDataFrame([(i, k) for i, k in enumerate([b"r1", b"r2", b"r3", b"r3", b"r9"] * 50)],
                                 "request_id bigint, row_key binary")

    class Conn:
        def close(self):
            pass

    def fetch(conn, batch):
        assert batch.num_rows <= 100
        rows = batch.to_pydict()
        found = [stored.get(bytes(k)) for k in rows["row_key"]]
        return pa.RecordBatch.from_pydict({"request_id": rows["request_id"], "rendered": found},
                                          schema=pa.schema([("request_id", pa.int64()), ("rendered", pa.string())]))

    got = batched_lookup(keys, Conn, fetch, "request_id bigint, rendered string", batch_size=100).collect()
    assert len(got) == 250
    by_id = {r.request_id: r.rendered for r in got}
    assert by_id[0] == "one" and by_id[1] is None and by_id[2] == "three" and by_id[4] is None
