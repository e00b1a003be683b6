"""Reading plain text files as lines, batch and stream."""

from __future__ import annotations

import os

from tidewater.operators import tokens
from tidewater.sources.text import stream_text_lines, text_lines
from tidewater.streaming import tokens as token_streams


def write_files(folder, contents):
    os.makedirs(folder, exist_ok=True)
    for i, body in enumerate(contents):
        with open(os.path.join(folder, f"part-{i}.csv"), "w", newline="") as fh:
            fh.write(body)


def test_lines_keep_quotes_and_headers(spark, scratch):
    write_files(f"{scratch}/in", ['user,product\n"a,b",x\n\n', "ok,,\n"])
    rows = text_lines(spark, f"{scratch}/in").collect()
    assert sorted(r.value for r in rows) == ["", '"a,b",x', "ok,,", "user,product"]
    got = {r.token: r.n for r in tokens.token_count(text_lines(spark, f"{scratch}/in")).collect()}
    assert got == {"user": 1, "product": 1, '"a': 1, 'b"': 1, "x": 1, "": 1, "ok": 1}


def test_streamed_files_count_like_a_batch(spark, scratch):
    write_files(f"{scratch}/in", ["a,b\n", "b,c,\n", "a\n"])
    token_streams.start_token_counts(stream_text_lines(spark, f"{scratch}/in", 1), f"{scratch}/out", f"{scratch}/ck")
    got = {r.token: r.n for r in token_streams.current_counts(spark, f"{scratch}/out").collect()}
    assert got == {"a": 2, "b": 2, "c": 1}
