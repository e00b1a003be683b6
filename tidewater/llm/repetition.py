"""Quality rules on repetition: how much of a text lies in lines and word runs that it repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import EXACT, mix, scan_words, text_bytes

WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

#: Greatest share of characters that the most frequent run of so many words may cover.
MOST_COMMON = {2: 0.20, 3: 0.18, 4: 0.16}
#: Greatest share of characters in runs of so many words that repeat an earlier run.
REPEATED = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Greatest share of lines, and of characters in lines, that repeat an earlier line.
REPEATED_LINES, REPEATED_LINE_CHARS = 0.30, 0.20

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, dup_line_chars long, top_run_share double, dup_run_share double"
)


def repeated(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where runs are that occur more than once, those of them with an earlier copy, and all places of the most frequent run."""
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    counts = np.diff(first, append=len(runs))
    later = np.ones(len(runs), bool)
    later[first] = False
    top = int(np.argmax(counts))
    return order[np.repeat(counts > 1, counts)], order[later], order[first[top] : first[top] + counts[top]]


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which words lie in a run of ``size`` words from one of the starts."""
    edges = np.bincount(starts, minlength=n_words + 1)[: n_words + 1]
    edges[size:] -= np.bincount(starts, minlength=n_words + 1)[: n_words + 1 - size]
    return np.cumsum(edges)[:n_words] > 0


def measure(text: str, words: np.ndarray, chars: np.ndarray) -> tuple:
    """A text's figures from its words' hashes and lengths, in the order of the schema from n_dup_lines on."""
    lines = [x for x in text.split("\n") if x.strip(WHITE_SPACE)]
    seen, dup_lines, dup_line_chars = set(), 0, 0
    for line in lines:
        if line in seen:
            dup_lines, dup_line_chars = dup_lines + 1, dup_line_chars + len(line)
        seen.add(line)
    n, total = len(words), int(chars.sum())
    repeat_words, top_share, dup_share = 0, 0.0, 0.0
    good = dup_lines <= REPEATED_LINES * len(lines) and dup_line_chars <= REPEATED_LINE_CHARS * len(text)
    runs = mix(words)
    for size in range(2, min(n, max(REPEATED)) + 1):
        runs = mix(runs[:-1] + words[size - 1 :])
        often, again, top = repeated(runs)
        if not len(often):
            break  # longer runs don't repeat either
        if size == 3:
            repeat_words = int(covered(often, size, n).sum())
        if size in MOST_COMMON:
            share = chars[covered(top, size, n)].sum() / total
            top_share, good = max(top_share, share), good and share <= MOST_COMMON[size]
        else:
            share = chars[covered(again, size, n)].sum() / total
            dup_share, good = max(dup_share, share), good and share <= REPEATED[size]
    failed = n < 50 or 100 * repeat_words > 50 * n
    return dup_lines, repeat_words, failed, good and not failed, dup_line_chars, float(top_share), float(dup_share)


def repetition(docs: DataFrame) -> DataFrame:
    """Each document's size and repetition figures and whether the rules keep it.

    Words are runs of characters other than space and ``\\\\t\\\\n\\\\v\\\\f\\\\r``. ``base_failed`` marks texts of
    fewer than 50 words or with more than half of the words in repeated runs of three; ``kept`` also
    needs the limits above. Null and empty texts have no words and fail. Rows are judged each for
    itself, whatever their ids; other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, chars, bounds = scan_words(batch.column(1), EXACT)
            data, edges = text_bytes(batch.column(1))
            rows = []
            for i, text in enumerate(batch.column(1)):
                own = slice(bounds[i], bounds[i + 1])
                symbols = np.count_nonzero(SYMBOLS[data[edges[i] : edges[i + 1]]])
                rows.append((int(bounds[i + 1] - bounds[i]), int(chars[own].sum()), symbols, *measure(text.as_py() or "", words[own], chars[own])))
            names = [x.split()[0] for x in SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, zip(*rows, strict=True))], names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)
