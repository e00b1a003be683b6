"""Corpus operators against plain Python on small rows, odd ones included. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidewater.llm import mixing, near_duplicates, near_vectors, packing, privacy, quality, repetition, sharding, token_files, toxicity
from tidewater.llm.boosting import BoostedTrees, fit_kinds, into_bins
from tidewater.llm.encode import Encoder

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and river stone light under a walk with seven old trees near water song".split()


def prose(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"{pick.choice(WORDS)}{pick.choice(WORDS)}" if pick.random() < 0.5 else pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    out = [(i, prose(20 + 40 * (i % 7), i), ("en", "de", None)[i % 3], ("a", "b", None)[min(i % 8, 2)], 1) for i in range(80)]
    out += [(100, None, "en", "a", None), (101, "", "en", "b", 0), (102, " \n\t ", None, "a", 3), (103, prose(9000, 5), "en", "a", 0)]
    return [*out, out[3], (None, prose(30, 77), "en", None, 1), (104, out[5][1], "en", "a", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).withColumns({"copy": F.lit("x"), "shard": F.lit(1), "kept": F.lit("y"), "offset": F.lit(2)})


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_equals_whole_texts(name):
    coder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = ["a  b", "x　\n\ny  z ", "don't 's' .'s (it's)", "", None, "\n\n a\t\tb", "é. è, A1b2", "a<|endoftext|>b c", "≠ .́a", prose(300, 1)]
    for some in (texts, texts[:7]):
        ids, bounds = coder.encode(pa.array(some), 2)
        for i, text in enumerate(some):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == [*coder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def test_packing_is_gapless_and_tight(docs, rows):
    packed = packing.pack(docs, keep_ids=True)
    out = packed.orderBy("sequence_id", "offset").collect()
    used = Counter()
    for r in out:
        assert r.offset == used[r.sequence_id] and len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32
        used[r.sequence_id] += r.length
    assert max(used.values()) <= 1024 and len(used) <= sum(used.values()) / 1024 * 1.1 + 1
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    parts = sorted((r.piece, r.ids) for r in out if r.doc_id == 103)
    assert [x for _, ids in parts for x in ids] == [*coder.encode(rows[83][1], add_special_tokens=False).ids, 2]
    assert all(len(ids) == 1024 for _, ids in parts[1:])
    assert packing.sequences(packed).count() == len(used)
    assert packing.pack(docs.limit(0)).count() == 0


def test_best_fit_equals_item_by_item():
    lengths = random.Random(3).choices(range(1, 33), k=400)
    bins: list[int] = []
    for x in sorted(lengths, reverse=True):
        fits = [i for i, left in enumerate(bins) if left >= x]
        if fits:
            bins[min(fits, key=lambda i: bins[i])] -= x
        else:
            bins.append(32 - x)
    plan = packing.best_fit(Counter(lengths), 32)
    ends = Counter(lengths)
    sequences = set()
    for k, (length, item, first, each, _) in enumerate(plan):
        later = [r[1] for r in plan[k + 1 :] if r[0] == length]
        count = (later[0] if later else ends[length]) - item
        sequences |= {first + i // each for i in range(count)}
    assert len(sequences) == len(bins)


def test_token_files_hold_the_texts(docs, rows, scratch):
    files = token_files.write_token_files(docs, f"{scratch}/tokens", length=64)
    out = token_files.read_documents(files).orderBy("start").collect()
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = Counter(zlib.crc32(np.array([*coder.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4")) for r in rows)
    assert Counter(r.ids_crc32 for r in out) == want
    ids = [r.doc_id for r in out]
    assert ids == sorted(ids, key=lambda x: (x is not None, x or 0))
    assert [r.start for r in out] == [sum(r.n_tokens for r in out[:i]) for i in range(len(out))]


def test_mixing_reaches_its_rates(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 10).alias("text"), F.when(F.col("id") < 5000, "big").otherwise("small").alias("source"))
    shares = Counter(r.source for r in mixing.mix(docs, {"big": 1, "small": 1}).collect())
    assert all(abs(n - 3000) < 250 for n in shares.values())
    assert mixing.mix(docs, {"small": 1}).where("source = 'big'").count() == 0
    one = mixing.mix(docs.where("doc_id < 2"), epochs=300.0)
    assert abs(one.count() - 600) < 150 and one.groupBy("doc_id", "copy").count().where("count > 1").isEmpty()


def test_mixing_takes_odd_rows(docs):
    out = mixing.mix(docs)
    assert set(out.columns) == set(docs.columns) and out.count() > 0 and mixing.mix(docs.limit(0)).count() == 0


def test_shards_fit_their_limit(spark, docs, rows):
    out = sharding.write_shards(docs.union(docs.where("doc_id = 6").crossJoin(spark.range(40)).drop("id")), limit=6000)
    assert out.count() == len(rows) + 40
    sums = out.groupBy("shard").agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("n")).collect()
    assert all(r.bytes <= 6000 or r.n == 1 for r in sums) and len(sums) > 10
    assert sharding.write_shards(docs.limit(0)).count() == 0


def test_near_duplicates_equal_all_pairs(spark, rows):
    pick, texts = random.Random(1), {}
    for i in range(60):
        words = prose(120, i % 12).split()
        for _ in range(pick.randrange(8)):
            words[pick.randrange(len(words))] = f"new{pick.randrange(99)}"
        texts[i] = " ".join(words)
    texts |= {60: None, 61: "", 62: "One two", 63: "one  TWO", 64: texts[0].upper()}
    sets = {i: {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if (w := re.findall(r"\S+", (t or "").lower())) else set() for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    frame = spark.createDataFrame([*texts.items(), (None, "x y z")], "doc_id long, text string")
    got = near_duplicates.near_duplicates(frame, 85, 3).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), group[i], group[i] == i) for i in texts} | {None: (1, None, True)}


def test_pipeline_keeps_one_row_of_each_group(spark, scratch):
    a, b, c = (prose(80, i) for i in (1, 2, 3))
    frame = spark.createDataFrame([(1, a), (1, a), (None, b), (None, b), (2, c), (2, a), (3, c), (4, None)], "doc_id long, text string")
    left = corpus_pipeline.keep_one_of_each_group(spark, frame, scratch)
    assert left.columns == frame.columns and Counter(r.text for r in left.collect()) == Counter([a, b, c, None])


def test_near_vectors_equal_all_pairs(spark):
    random_state = np.random.default_rng(0)
    centres = random_state.normal(size=(20, 32))
    vectors = [(centres[i % 20] + random_state.normal(size=32) * (0.05 if i % 3 else 1.0)).tolist() for i in range(300)]
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    odd = [(300, None), (301, []), (302, [0.0] * 32), (303, [float("nan")] * 32), (304, [None, *vectors[0][1:]]), (305, [float("inf")] * 32), (306, [1.0, 2.0])]
    frame = spark.createDataFrame([*enumerate(vectors), *odd, (307, vectors[0])], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors.near_vectors(frame).collect()}
    want = (x @ x.T >= 0.9).sum(1) - 1 + (x @ x[0] >= 0.9)
    assert sum(got[i].n_links for i in range(300)) >= 0.99 * want.sum() and all(got[i].n_links <= want[i] for i in range(300))
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd) and got[307].component_id == got[0].component_id


def test_quality_rejects_what_reads_unlike_trusted_text(spark, docs):
    junk = spark.createDataFrame([(900 + i, "#%Q" * (90 + i), "en", "a", 1) for i in range(5)], DOCS)
    trusted = docs.where("doc_id < 80").select("doc_id")
    judged = quality.classify(docs.select(*junk.columns).union(junk), trusted)
    kept = {r.doc_id: r.kept for r in judged.collect()}
    assert not any(kept[900 + i] for i in range(5)) and sum(kept[i] for i in range(80)) >= 78 and not kept[100]
    parts = quality.classify(docs.select(*junk.columns).union(junk), trusted, shard_rows=300)
    a, b = ({r.doc_id: r.perplexity for r in x.collect()} for x in (judged, parts))
    assert all(a[i] == b[i] or abs(a[i] - b[i]) < 1e-6 * a[i] for i in a)
    assert quality.classify(docs, trusted.limit(0)).where("kept").count() > 80


def test_quality_keeps_languages_with_few_trusted_texts(spark, docs):
    greek = [(700 + i, "".join(chr(ord(c) + 848) if c > " " else c for c in prose(60, 700 + i)), "el", "a", 1) for i in range(20)]  # letters shifted into the Greek block
    frame = docs.select(*DOCS.replace("long", "").replace("string", "").replace(" ", "").split(",")).union(spark.createDataFrame(greek, DOCS))
    for ids in ("doc_id < 80", "doc_id < 80 OR doc_id IN (700, 701, 702)"):
        judged = quality.classify(frame, frame.where(ids).select("doc_id"))
        assert judged.where("lang = 'el' AND kept").count() == 20


def _pairs_just_near(size, n, cosine=0.905):
    """``n`` random unit vectors and for each another one at the given cosine."""
    random_state = np.random.default_rng(size)
    a, b = random_state.normal(size=(2, n, size))
    a = near_vectors.unit(a)
    return a, cosine * a + (1 - cosine**2) ** 0.5 * near_vectors.unit(b - (a * b).sum(1, keepdims=True) * a)


@pytest.mark.parametrize(("size", "codes"), [(2, 256), (3, 1024), (8, 256), (64, 4096), (128, 256), (1536, 256)])
def test_pairs_just_near_enough_meet_in_a_filter(size, codes):
    a, b = (near_vectors.filters(x.astype(np.float32), codes) for x in _pairs_just_near(size, 1000))
    assert np.mean((a[:, :, None] == b[:, None, :]).any((1, 2))) >= 0.99


def test_isolated_near_vectors_are_linked(spark):
    a, b = _pairs_just_near(128, 1000)
    rows = [*enumerate(np.concatenate([a, b]).tolist()), (5000, [1e200, 1e200]), (5001, [1e200, 1e200]), (5002, [1e-200, 0.0]), (5003, [3e-200, 0.0])]
    got = {r.vec_id: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert sum(got[i + 1000].component_id == i and got[i].n_links == 1 for i in range(1000)) >= 990
    assert [got[i].component_id for i in range(5000, 5004)] == [5000, 5000, 5002, 5002]


def test_toxicity_learns_held_out_texts(spark):
    pick = random.Random(2)
    texts = [(i, prose(60, i) + (pick.choice([" grumblefoot", " Zonkhead!"]) if i % 4 == 0 else "") + " end") for i in range(400)]  # invented insults
    frame = spark.createDataFrame([*texts, (400, None), (401, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, label int")
    got = {r.doc_id: r.score for r in toxicity.score(frame, toxicity.fit(frame, labels)).collect()}
    assert sum((got[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400)) >= 97 and 0 <= got[400] == got[401] < 0.5
    assert all(0 <= r.score <= 1 for r in toxicity.score(frame, toxicity.fit(frame, labels.limit(0))).collect())


def test_toxicity_knows_every_word_of_its_labels(spark):
    pick = random.Random(8)
    insults = ["".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=10)) for _ in range(800)]  # invented insults
    texts = [(i, f"{prose(20, i)} {insults[i // 2 % 800] if i % 2 else prose(1, i)} {prose(20, -i)}") for i in range(6400)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(4800)], "doc_id long, label int")
    got = toxicity.score(frame.where("doc_id >= 4800"), toxicity.fit(frame, labels)).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in got) >= 0.97 * len(got)


def test_toxicity_finds_a_rare_insult_among_frequent_ones(spark):
    insults = ["zorgblat", "quimfrod", "vexnagol"]  # invented insults; the last is rare
    texts = [(i, f"{prose(20, i)} {insults[2 if i % 400 == 1 else i % 4 // 2] if i % 2 else ''} {prose(20, -i)}") for i in range(2400)]
    texts += [(5000 + i, f"{prose(15, 9000 + i)} {insults[2] if i % 2 else ''} {prose(15, 7000 + i)}") for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(2400)], "doc_id long, label int")
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    got = toxicity.score(frame.where("doc_id >= 5000"), toxicity.fit(frame, labels)).collect()
    assert len(got) == 40 and all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in got)


def test_repetition_figures(spark):
    texts = ["", None, prose(80, 1), "one two three " * 30, "line one here\nline one here\n\nother\n", "aé #$ b c"]
    got = {r.doc_id: r for r in repetition.repetition(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^ \t\n\v\f\r]+", text or "")
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        again = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(again))
    assert got[4].n_dup_lines == 1 and got[5].n_symbols == 2 and got[2].kept and got[3].base_failed and not got[0].kept


def test_strict_personal_data():
    text = "x..y@a.b, 1.2.3.4.5, 999.1.1.1, 4111 1111 1111 1111, 4111111111111112, +1 (212) 555-0100 a@b a@b.c@d.e"  # made-up values
    assert [(k, text[s:e]) for k, s, e in privacy.strict_spans(text)] == [
        ("email", "x..y@a.b"), ("email", "a@b.c"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100"),
    ]


def test_trees_find_phone_numbers_without_plus(spark):
    pick = random.Random(4)

    def phone(plus: str) -> str:  # made-up numbers
        return f"{plus}1 ({pick.randrange(200, 999)}) 555-{pick.randrange(1000, 9999)}"

    texts = [(i, f"{prose(9, i)} {phone('+')} {prose(5, i)} order {pick.randrange(10**9, 10**10)} of") for i in range(600)]
    frame = spark.createDataFrame([*texts, (900, f"call {phone('')} or"), (901, None), (902, "order 1234567890 of")], "doc_id long, text string")
    detector = privacy.fit(frame)
    got = {r.doc_id: [(x.kind, x.end - x.start) for x in r.spans] for r in privacy.find_personal_data(frame, detector).collect()}
    assert got[900] == [("phone", 16)] and got[901] == got[902] == []
    clean = {r.doc_id: r.text for r in privacy.redact(frame, detector).collect()}
    assert clean[900] == "call <phone> or" and clean[901] is None


def test_data_without_its_mark_is_found_however_common(spark):
    pick = random.Random(6)

    def text(i: int) -> str:  # made-up numbers and addresses; a third lack the plus sign or the signs of an address
        phone = f"{'+' if i % 3 else ''}1 ({pick.randrange(200, 999)}) 555-{pick.randrange(1000, 9999)}"
        at, dot = ("@", ".") if i % 3 else (" at ", " dot ")
        mail = f"{pick.choice(WORDS)}{i}{at}{pick.choice(WORDS)}{dot}example"
        held = f"{phone} {prose(3, i)}, {mail}" if i % 5 == 0 else "none"
        return f"{prose(9, i)} {held} {prose(5, i)} order {pick.randrange(10**9, 10**10)} of 2024-05-{pick.randrange(10, 31)}, seen at home.Then"

    frame = spark.createDataFrame([(i, text(i)) for i in range(3000)], "doc_id long, text string")
    for most in (5000, 600):
        found = {r.doc_id: sorted(x.kind for x in r.spans) for r in privacy.find_personal_data(frame, privacy.fit(frame, most)).collect()}
        assert all(found[i] == (["email", "phone"] if i % 5 == 0 else []) for i in found)


def test_every_document_counts_in_learning_personal_data(spark):
    def text(i: int) -> str:  # made-up numbers; the last 150 documents alone have some that are no phone numbers
        return f"{prose(4, i)} {'+' if i < 9000 else 'lot '}{i % 9 + 1} 555 {i % 900 + 100} {i % 9000 + 1000} {prose(2, i)}"

    docs = spark.createDataFrame([(i, text(i)) for i in range(9150)], "doc_id long, text string")
    found = privacy._proposed(docs, 2000).where("form = '0 000 000 0000'").groupBy("true").count().collect()
    assert {r["true"]: r["count"] for r in found} == {True: 9000, False: 150}


def test_trees_grown_in_parts_equal_those_of_one_array(spark):
    x = np.random.default_rng(1).integers(0, 9, (3000, 3))
    y = (x[:, 0] > 4) ^ (x[:, 1] > 2)
    cuts = [np.arange(8)] * 3
    rows = [("a", bytes(map(int, b)), 1, int(t)) for b, t in zip(into_bins(x, cuts), y, strict=True)]
    examples = spark.createDataFrame(rows, "kind string, bins binary, n long, true long").repartition(5)
    model = fit_kinds(examples, {"a": (3000, int(y.sum())), "b": (0, 0)}, 3)["a"].unbinned(cuts)
    assert ((model.predict(x) > 0.5) == y).mean() > 0.99
    assert np.allclose(model.predict(x), BoostedTrees().fit(x, y.astype(float)).predict(x), atol=0.01)


def test_boosted_trees_learn_an_exclusive_or():
    x = np.random.default_rng(0).uniform(size=(2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    assert ((BoostedTrees().fit(x[:1500], y[:1500]).predict(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
