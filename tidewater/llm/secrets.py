"""Secrets in texts: exact formats, and strings too random to be ordinary text.

Passwords and tokens after their names, access keys and long hexadecimal runs are found by format.
Every other long run of letters, digits and signs goes through tests of randomness: how evenly it
uses its alphabet (chi-squared), how often it changes between small letters, capitals and digits
(runs), and how unusual each character is after the one before it (serial correlation).
Each test asks how likely the corpus's own text would look as random as that. The more strings there
are, the more look random by chance, so limits hold the share of false finds, length by length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import slices, text_bytes
from tidewater.plans.output import materialize

KINDS = ("assign", "access", "hex", "random")
Span = tuple[str, int, int]

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: Both take whole runs, so a match too short could not be followed by a longer one in the same run.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_STRING = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")

#: Encodings from the narrowest alphabet to the widest. A string has the first that holds all its characters.
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ALPHABETS = (DIGITS + "abcdef", DIGITS + "ABCDEF", UPPER + "234567", LOWER + DIGITS, LOWER + UPPER + DIGITS + "+/_-")
SYMBOLS = ALPHABETS[-1]
CODE = np.full(256, len(SYMBOLS), np.int64)
CODE[np.frombuffer(SYMBOLS.encode(), np.uint8)] = np.arange(len(SYMBOLS))
#: Small letters, capitals, digits, signs.
CLASS = np.repeat([0, 1, 2, 3], [26, 26, 10, 4])
FOLD = np.where(CLASS == 1, np.arange(len(SYMBOLS)) - 26, np.arange(len(SYMBOLS)))

#: Share of false finds among random strings, and the steps of -log10 p in which p-values are counted.
FALSE_SHARE, STEP, TOP = 0.01, 0.1, 3000


def format_spans(text: str) -> list[Span]:
    """Secrets in known formats, by start and then kind; ends are exclusive."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [("access", *m.span()) for m in _ACCESS.finditer(text)] + [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0])))


def neighbours(docs: DataFrame) -> np.ndarray:
    """How often each symbol follows each other one in all texts."""
    n = len(SYMBOLS) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n * n, np.int64)
        for batch in batches:
            data, bounds = text_bytes(batch.column(0))
            for at, to in slices(data, bounds):
                code = CODE[data[at:to]]
                pairs = code[:-1] * n + code[1:]
                starts = bounds[np.searchsorted(bounds, at, "right") : np.searchsorted(bounds, to, "left")] - at - 1
                total += np.bincount(pairs, minlength=n * n) - np.bincount(pairs[np.unique(starts)], minlength=n * n)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])

    counts = np.zeros(n * n)
    for r in docs.select(F.col("text").cast("string")).mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[r["pair"]] = r["n"]
    return counts.reshape(n, n)[:-1, :-1]


class Battery:
    """Tests of randomness against ordinary text, whose neighbouring symbols were counted."""

    def __init__(self, counts: np.ndarray):
        counts = counts + 0.5 / len(SYMBOLS)
        total = counts.sum()
        # Small letters and capitals count as one here: text in a narrow alphabet is rare, its letters are not.
        folded = np.zeros((len(SYMBOLS), len(SYMBOLS)))
        np.add.at(folded, np.ix_(FOLD, FOLD), counts)
        either = folded[np.ix_(FOLD, FOLD)]
        self.tie = np.log(either / folded.sum(1)[FOLD][:, None])
        self.mean = (counts * self.tie).sum() / total
        self.spread = math.sqrt((counts * (self.tie - self.mean) ** 2).sum() / total)
        inner = CLASS < 3
        self.change = counts[(CLASS[:, None] != CLASS) & inner[:, None] & inner].sum() / counts[inner][:, inner].sum()
        self.even = []
        for alphabet in ALPHABETS:
            own = CODE[np.frombuffer(alphabet.encode(), np.uint8)]
            share = (counts if alphabet == SYMBOLS else either).sum(1)[own]
            share /= share.sum()
            self.even.append(((share**2).sum(), (share**3).sum()))

    def judge(self, string: str) -> tuple[int, int]:
        """The string's encoding, and -log10 of how likely ordinary text looks as random, in steps.

        Two of the three tests have to agree, so half as much again as the middle p-value counts.
        """
        letters = set(string)
        i = next(i for i, alphabet in enumerate(ALPHABETS) if letters <= set(alphabet))
        code = CODE[np.frombuffer(string.encode(), np.uint8)]
        n, (s2, s3) = len(code), self.even[i]
        # The chi-squared statistic rises with the number of equal pairs, whose mean and variance are known.
        equal = float((np.bincount(code).astype(float) ** 2).sum()) - n
        variance = 4.0 * n * (n - 1) * (n - 2) * (s3 - s2 * s2) + 2.0 * n * (n - 1) * (s2 - s2 * s2)
        even = below((equal - n * (n - 1) * s2) / math.sqrt(variance))
        kinds = CLASS[code]
        kinds = kinds[kinds < 3]
        changes = float((kinds[1:] != kinds[:-1]).mean()) if len(kinds) > 1 else 0.0
        tie = below((float(self.tie[code[:-1], code[1:]].mean()) - self.mean) / self.spread * math.sqrt(n - 1))
        middle = sorted((even, often(changes, self.change, len(kinds) - 1), tie))[1]
        return i, max(0, min(TOP, int((middle - math.log10(1.5)) / STEP)))


def below(z: float) -> float:
    """-log10 of the chance that a normal variable lies below z."""
    if z > -30:
        return -math.log10(math.erfc(-z / math.sqrt(2)) / 2)
    return (z * z / 2 + math.log(-z * math.sqrt(2 * math.pi))) / math.log(10)


def often(share: float, usual: float, n: int) -> float:
    """-log10 of a bound for the chance of this share of n events or more, where each is as likely as usual."""
    if share <= usual:
        return 0.0
    rest = (1 - share) * math.log((1 - share) / (1 - usual)) if share < 1 else 0.0
    return n * (share * math.log(share / usual) + rest) / math.log(10)


def scan(docs: DataFrame, battery: Battery) -> DataFrame:
    """Per document ``doc_id, strict, strings``: spans by format, and other strings with ``class`` (encoding
    and length, doubling) and ``level`` (of randomness)."""
    shared = docs.sparkSession.sparkContext.broadcast(battery)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    string = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("class", pa.int32()), ("level", pa.int32())])

    def strings(text: str, strict: list[Span]) -> list[dict]:
        out, ends, i = [], 0, 0
        for m in _STRING.finditer(text):
            while i < len(strict) and strict[i][1] < m.end():
                ends = max(ends, strict[i][2])
                i += 1
            if ends <= m.start():
                encoding, level = shared.value.judge(m.group().rstrip("="))
                length = (m.end() - m.start()).bit_length()
                out.append({"kind": "random", "start": m.start(), "end": m.end(), "class": encoding * 64 + length, "level": level})
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() or "" for x in batch.column(1)]
            strict = [format_spans(x) for x in texts]
            lists = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in y] for y in strict]
            others = [strings(x, y) for x, y in zip(texts, strict, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lists, pa.list_(span)), pa.array(others, pa.list_(string))], ["doc_id", "strict", "strings"])

    fields = "kind:string,start:long,end:long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"doc_id long, strict array<struct<{fields}>>, strings array<struct<{fields},class:int,level:int>>"
    )


def limits(scanned: DataFrame, false_share: float) -> dict[int, int]:
    """For each class of strings the least level from which on few enough are false (Benjamini-Hochberg)."""
    found: dict[int, dict[int, int]] = {}
    for r in scanned.select(F.explode("strings").alias("s")).groupBy("s.class", "s.level").count().collect():
        found.setdefault(r["class"], {})[r["level"]] = r["count"]
    out = {}
    for kind, levels in found.items():
        total, above = sum(levels.values()), 0
        for level in sorted(levels, reverse=True):
            above += levels[level]
            if total * 10 ** (-level * STEP) <= false_share * above:
                out[kind] = level
    return out


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Each document's secrets: ``doc_id, strict, spans``, arrays of (kind, start, end) in code points.

    ``strict`` has those in known formats and ``spans`` also random strings, which overlap none of the
    former, all by start and then kind. Null and empty texts have none. Repeated rows get the same spans
    each. An empty table gives an empty result. The text of a row has to fit in a task's memory.
    """
    scanned = materialize(docs.sparkSession, scan(docs, Battery(neighbours(docs))), "secrets", "scanned")
    least = F.create_map(*[F.lit(x) for kv in limits(scanned, false_share).items() for x in kv], F.lit(-1), F.lit(TOP + 1))
    random = F.filter("strings", lambda x: x["level"] >= F.coalesce(least[x["class"]], F.lit(TOP + 1)))
    plain = F.transform(random, lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    order = {kind: i for i, kind in enumerate(KINDS)}
    ranked = F.create_map(*[F.lit(x) for kv in order.items() for x in kv])
    keyed = F.array_sort(F.transform(F.concat("strict", plain), lambda x: F.struct(x["start"].alias("start"), ranked[x["kind"]].alias("rank"), x.alias("span"))))
    return scanned.select("doc_id", "strict", F.transform(keyed, lambda x: x["span"]).alias("spans"))
