"""Personal data in texts: exact formats, and look-alikes that boosted trees accept.

Spans in a strict format (e-mail and IP addresses, payment cards, international phone numbers)
are always personal data. Looser generators propose further spans, which may overlap: spelled-out
e-mail addresses, phone numbers without the plus sign, short cards. Trees that learned from the
corpus's own strict spans, seen without the mark that makes them strict, judge the rest. Spans that
lack nothing but that mark are no counterexamples: they are left out of the learning.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.boosting import BoostedTrees, by_kind, fit_kinds, into_bins
from tidewater.llm.words import parts
from tidewater.plans.output import materialize

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL_BACKWARDS = re.compile(r"[A-Za-z0-9._%+-]+")
#: Repeated groups don't give back what they took (nothing follows them), so long runs cost no memory.
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
#: A match that fails can't succeed later in the same run of digits, so it is tried at the run's start only.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

#: High-recall proposals by kind. They overlap each other and the strict spans.
GENERATORS = {
    "phone": re.compile(r"(?=(?<![0-9])(\(?[0-9]{1,4}\)?(?:[\x20.-]{0,2}\(?[0-9]{2,5}\)?){1,5})(?![0-9]))"),
    "card": re.compile(r"(?=(?<![0-9])([0-9]{4}(?:[\x20.-]?[0-9]{2,6}){2,4})(?![0-9]))"),
    "email": re.compile(r"(?=(?<![A-Za-z0-9._%+-])([A-Za-z0-9._%+-]{1,64}\x20?(?:@|[\[(]at[\])]|\bat\b)\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[\[(]dot[\])]|\bdot\b)\x20?[A-Za-z0-9-]{2,63}){1,4}))"),
}

_ADDRESS = re.compile(r"([A-Za-z0-9._%+-]+)(\x20?(?:@|[\[(]at[\])]|\bat\b)\x20?)(.+)")
_DOT = re.compile(r"\x20?(?:[\[(]dot[\])]|\bdot\b)\x20?")

#: Least share of true spans among accepted ones, least probability, and the steps in which limits are sought.
PRECISION, LEAST, LEVELS = 0.995, 0.9, 10_000
#: Numbers in a description.
FEATURES = 24
#: Numbers grouped alike are phone numbers with or without the plus sign if it stands before this share of
#: them. Digits in one run are used for much else, so there it has to be the larger part.
MARKED, MARKED_RUN = 0.05, 0.5


def luhn(digits: str) -> bool:
    """Whether the digits end in a valid check digit."""
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(x - 9 if x > 9 else x for x in doubled)) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Personal data in strict formats, by kind and place; ends are exclusive."""
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:
        before = _LOCAL_BACKWARDS.match(text[free:at][::-1])
        host = before and _HOST.match(text, at + 1)
        if host:
            spans.append(("email", at - before.end(), host.end()))
        free = host.end() if host else at + 1
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m.group().split(".")):
            spans.append(("ip", *m.span()))
    for kind, pattern, least, most in (("card", _CARD, 16, 19), ("phone", _PHONE, 8, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m.group())
            if least <= len(digits) <= most and (kind == "phone" or luhn(digits)):
                spans.append((kind, *m.span()))
    return spans


def proposals(text: str) -> list[Span]:
    """What the generators find, overlaps included."""
    out = []
    for kind, pattern in GENERATORS.items():
        if kind == "email" and not re.search(r"@|\bat\b|[\[(]at", text):
            continue
        out += [(kind, *m.span(1)) for m in pattern.finditer(text) if kind == "email" or m.end(1) - m.start(1) >= 9]
    return out


def with_signs(address: str) -> str:
    """A spelled-out e-mail address with its signs. "Us at a.b" stays, as prose has such words too."""
    local, at, host = _ADDRESS.fullmatch(address).groups()
    dotted = _DOT.sub(".", host)
    return address if at.strip() == "at" and dotted == host else f"{local}@{dotted}"


def describe(text: str, span: Span) -> list[float]:
    """Format and context of a proposed span, without the marks that strict formats rest on."""
    kind, start, end = span
    inner = with_signs(text[start:end]) if kind == "email" else text[start:end]
    before, after = text[max(0, start - 24) : start].rstrip("+"), text[end : end + 24]
    groups = [len(x) for x in re.findall(r"[0-9]+", inner)] or [0]
    digits = _NOT_DIGIT.sub("", inner)
    words = re.findall(r"[A-Za-z]+", inner)
    return [
        len(inner), len(digits), len(groups), groups[0], groups[-1], max(groups), min(groups),
        inner.count(" "), inner.count("-"), inner.count("."), inner.count("("),
        float(luhn(digits)) if digits else 0.0, float(inner[0] == "("), float(digits[:1] or -1),
        len(words), max(map(len, words), default=0), len(words[-1]) if words else 0,
        float(before[-1:].isalnum()), float(before[-1:] == " "), float(after[:1].isalnum()), float(after[:1] == " "),
        sum(x.isdigit() for x in before), sum(x.isdigit() for x in after), float(":" in before[-3:]),
    ]


class Detector:
    """Trees and the probability from which each kind's proposals count as personal data."""

    def __init__(self, trees: dict[str, BoostedTrees], limits: dict[str, float]):
        self.trees, self.limits = trees, limits

    def find(self, text: str) -> tuple[list[Span], list[Span]]:
        """Strict spans, and further ones that overlap neither them nor each other, both in order."""
        if not re.search(r"[0-9@]|[\[( ]at[\]) ]", text):
            return [], []
        strict = strict_spans(text)
        taken = sorted((start, end) for _, start, end in strict)
        reach = np.maximum.accumulate([end for _, end in taken]) if taken else []

        def free(start: int, end: int) -> bool:
            i = bisect_left(taken, (end,))
            return not i or reach[i - 1] <= start

        offered = [x for x in proposals(text) if x[0] in self.trees and free(x[1], x[2])]
        judged: list[tuple[float, Span]] = []
        for kind, trees in self.trees.items():
            own = [x for x in offered if x[0] == kind]
            if own:
                p = trees.predict(np.array([describe(text, x) for x in own]))
                judged += [(-p[i], own[i]) for i in np.flatnonzero(p >= self.limits[kind])]
        added: list[Span] = []
        ends: list[tuple[int, int]] = []
        for _, span in sorted(judged, key=lambda x: (x[0], x[1][1] - x[1][2], x[1])):
            i = bisect_left(ends, (span[2],))
            if not i or ends[i - 1][1] <= span[1]:
                ends.insert(i, span[1:])
                added.append(span)
        return strict, added


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1], x[2]))


def _limit(levels: list[tuple[int, int, int]]) -> float:
    """The least probability from which on the wanted share of spans is true; above 1 if there is none.

    ``levels`` has steps of probability with their spans and true spans.
    """
    n = all_true = 0
    found = 2.0
    for level, spans, true in sorted(levels, reverse=True):
        n, all_true = n + spans, all_true + true
        if all_true >= PRECISION * n:
            found = max(LEAST, level / LEVELS)
    return found if all_true >= 20 else 2.0


def _proposed(docs: DataFrame, rows: int) -> DataFrame:
    """Everything the generators find in all documents: ``half, kind, true, form, spelled, features``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, rows):
            found = []
            for number, text in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                if not text or not re.search(r"[0-9@]|[\[( ]at[\]) ]", text):
                    continue
                strict = strict_spans(text)
                true = {(k, s + (text[s] == "+"), e) for k, s, e in strict}
                for x in proposals(text):
                    kind, start, end = x
                    inner = text[start:end]
                    apart = all(end <= s or e <= start for _, s, e in strict)
                    form = re.sub("[0-9]", "0", inner) if kind == "phone" and (apart or x in true) else ""
                    spelled = kind == "email" and apart and with_signs(inner) != inner
                    found.append((number >> 20 & 1, kind, x in true, form, spelled, describe(text, x)))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found, strict=True)], ["half", "kind", "true", "form", "spelled", "features"])

    texts = docs.select(F.xxhash64("doc_id", "text"), F.col("text").cast("string"))
    found = texts.mapInArrow(run, "half long, kind string, true boolean, form string, spelled boolean, features array<double>")
    return materialize(docs.sparkSession, found, "personal_data", "proposed")


def _binned(found: DataFrame, cuts: dict[str, list[np.ndarray]]) -> DataFrame:
    """``half, kind, bins, n, true``: how many proposals are alike in the bins of all features, and how many are true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = batch.column(1).to_numpy(zero_copy_only=False)
            features = batch.column(3).flatten().to_numpy().reshape(len(kinds), -1)
            for kind in set(kinds) & set(cuts):
                own = kinds == kind
                bins = [x.tobytes() for x in into_bins(features[own], cuts[kind])]
                mask = pa.array(own)
                yield pa.RecordBatch.from_arrays([*(batch.column(i).filter(mask) for i in range(3)), pa.array(bins)], ["half", "kind", "true", "bins"])

    binned = found.select("half", "kind", "true", "features").mapInArrow(run, "half long, kind string, true boolean, bins binary")
    return binned.groupBy("half", "kind", "bins").agg(F.count("*").alias("n"), F.count_if("true").alias("true"))


def fit(docs: DataFrame, rows: int = 2000) -> Detector:
    """Learn from the strict spans of all documents, of which a task describes ``rows`` at a time.

    A proposal is true if it covers all digits or the whole of a strict span of its kind. It is left out
    if it lacks only the mark of one: spelled-out e-mail addresses, and numbers grouped like those that
    have a plus sign elsewhere. All others are false. Half of the documents fit the trees, the others set
    each kind's limit. Kinds with few examples in the whole corpus accept nothing.
    """
    found = _proposed(docs, rows)
    least = F.when(F.col("form").rlike("^0+$"), MARKED_RUN).otherwise(MARKED)
    phones = found.where("form <> ''").groupBy("form").agg(F.avg(F.col("true").cast("double")).alias("share")).where(F.col("share") >= least)
    judged = found.join(phones, "form", "left").where(F.col("true") | ~(F.col("spelled") | F.col("share").isNotNull()))

    steps = [i / BoostedTrees.bins for i in range(1, BoostedTrees.bins)]
    values = [F.percentile_approx(F.get("features", F.lit(i)), steps, 1000) for i in range(FEATURES)]
    cuts = {r[0]: [np.unique(x) for x in r[1:]] for r in judged.where("half = 0").groupBy("kind").agg(*values).collect()}
    examples = materialize(docs.sparkSession, _binned(judged, cuts), "personal_data", "examples")
    first, second = examples.where("half = 0"), examples.where("half = 1")
    totals = {r["kind"]: (r["n"], r["true"]) for r in first.groupBy("kind").agg(F.sum("n").alias("n"), F.sum("true").alias("true")).collect()}
    models = fit_kinds(first, totals, FEATURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, bins, n, true in by_kind(batch):
                if kind in models:
                    level = np.floor(models[kind].predict(bins) * LEVELS).astype(int)
                    yield pa.RecordBatch.from_arrays([pa.array([kind] * len(n)), *(pa.array(x.astype(int)) for x in (level, n, true))], ["kind", "level", "n", "true"])

    scored = second.select("kind", "bins", "n", "true").mapInArrow(run, "kind string, level long, n long, true long")
    levels: dict[str, list[tuple[int, int, int]]] = {}
    for kind, *level in scored.groupBy("kind", "level").agg(F.sum("n"), F.sum("true")).collect():
        levels.setdefault(kind, []).append(tuple(level))
    limits = {kind: _limit(levels[kind]) for kind in GENERATORS if kind in levels}
    return Detector({k: models[k].unbinned(cuts[k]) for k, x in limits.items() if x <= 1}, limits)


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Each document's spans: ``doc_id, strict, spans``, arrays of (kind, start, end) in code points.

    ``spans`` has those of ``strict`` and the further ones, by kind and place. Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(detector)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            found = [shared.value.find(x.as_py() or "") for x in batch.column(1)]
            lists = [[[dict(zip(("kind", "start", "end"), x, strict=True)) for x in in_order(y)] for y in z] for z in ([a for a, _ in found], [a + b for a, b in found])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.list_(span)) for x in lists)], ["doc_id", "strict", "spans"])

    schema = "doc_id long, strict array<struct<kind:string,start:long,end:long>>, spans array<struct<kind:string,start:long,end:long>>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """The documents with every span replaced by its kind in angle brackets; all columns stay.

    A null text stays null. ``n_chars``, where there is such a column, follows the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(detector)
    place = docs.columns.index("text")

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        pieces, at = [], 0
        for kind, start, end in sorted((x for y in shared.value.find(text) for x in y), key=lambda x: (x[1], -x[2])):
            if start >= at:
                pieces += [text[at:start], f"<{kind}>"]
            at = max(at, end)
        return "".join(pieces) + text[at:] if pieces else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            texts = pa.array([clean(x.as_py()) for x in batch.column(place)], batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.names[place], texts)

    out = docs.mapInArrow(run, T.StructType(docs.schema.fields))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out

