"""Quality rules, importance resampling and vector codes against plain versions, on small made-up rows with odd ones."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from scriptorium.llm import importance, quality_rules, vector_codes

DOCS = "doc_id long, text string, failed string, rank int"
WORD = re.compile("[^\x20\x09-\x0d]+")
PLAIN_WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(texts)], DOCS)


def words(seed, n):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 300, n))


PASSAGE = "one two three four five six seven eight"
ODD_TEXTS = [
    None,
    "",
    " \n\t ",
    words(1, 40),
    f"{PASSAGE} and {PASSAGE}\n{words(2, 9)}",
    f"{PASSAGE} {PASSAGE} {PASSAGE}",
    "é " * 30 + "\x85   #$",
    "same line\nsame line\n\n\nsame line \n" * 5,
    words(3, 30_000),
    "LOUD WORDS " * 15,
    "a | b | c | d | e | f | g | h | i | j | k | l",
]


def plain_measures(text):
    found = WORD.findall(text or "")
    runs = Counter(tuple(found[k : k + 8]) for k in range(len(found) - 7))
    held = {k + j for k in range(len(found) - 7) if runs[tuple(found[k : k + 8])] > 1 for j in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(held)


def test_ledger_equals_plain_measures(spark):
    docs = documents(spark, ODD_TEXTS)
    rows = quality_rules.ledger(docs.unionByName(docs.where("doc_id = 4"))).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        measured = row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words
        assert measured == plain_measures(ODD_TEXTS[row.doc_id])
    assert quality_rules.ledger(docs.limit(0)).count() == 0


@pytest.mark.parametrize("width", [1, 2, 3, 7, 8])
def test_repeated_words_of_any_width(width):
    rng = np.random.default_rng(width)
    for n in (0, 1, width, width + 1, 40, 200):
        text = [b"%d" % x for x in rng.integers(0, 3, n)]
        runs = Counter(tuple(text[k : k + width]) for k in range(n - width + 1))
        held = {k + j for k in range(n - width + 1) if runs[tuple(text[k : k + width])] > 1 for j in range(width)}
        assert quality_rules.repeated_words(text, width) == len(held)


def test_policies_and_ablations_read_the_ledger_only(spark):
    entries = spark.createDataFrame([(0b0, 5), (0b1, 7), (0b11, 9), (0b10, 11), (0b10, 13), (0b100, 1)], "failed long, n_words long")
    rules = [quality_rules.Rule(name, "false") for name in ("a", "b", "c")]
    policy = quality_rules.Policy(3, ("b", "a"))
    assert entries.where(quality_rules.breaks(policy, rules) == 0).count() == 2
    rows = {r.rule: tuple(r)[1:] for r in quality_rules.ablations(entries, policy, rules).collect()}
    assert rows == {"a": (2, 1, 7), "b": (3, 2, 24)}


def test_clean_text_is_kept_and_each_kind_of_junk_is_not(spark):
    clean = "The committee met on Tuesday and agreed that the bridge, which opened last year, needs 3 more lamps before winter comes."
    junk = [clean.upper(), clean.replace(" ", "### "), "\n".join([clean] * 4), " | ".join(clean.split()), "zz " * 40, clean.replace(" ", "xxxxxxxx ")]
    rows = quality_rules.ledger(documents(spark, [clean, *junk])).where(quality_rules.breaks(quality_rules.FULL) == 0)
    assert [r.doc_id for r in rows.collect()] == [0]


def plain_buckets(text, longest, buckets):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = PLAIN_WORD.findall(lower)
    runs = [" ".join(found[k : k + n]) for n in range(1, longest + 1) for k in range(len(found) - n + 1)]
    return len(found), [zlib.crc32(run.encode()) % buckets for run in runs]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_version(spark, longest):
    texts = [*ODD_TEXTS, "Été ÉTÉ-eté_x" * 9, "x" * 70_000 + " y", *[words(i, 25) for i in range(60)]]
    target = [words(5, 40), None, "Same line"]
    docs = documents(spark, texts).unionByName(spark.createDataFrame([(None, words(8, 30), "x", 7)], DOCS))
    source, wanted = Counter(), Counter()
    coded = {i: plain_buckets(t, longest, 500) for i, t in enumerate(texts)}
    for _, found in [*coded.values(), plain_buckets(words(8, 30), longest, 500)]:
        source.update(found)
    for text in target:
        wanted.update(plain_buckets(text, longest, 500)[1])
    n_source, n_wanted = sum(source.values()), sum(wanted.values())
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * (n_source + 500) / ((source[b] + 1) * (n_wanted + 500)))) for b in range(500)]
    expected = {}
    for i, (_, found) in coded.items():
        weight = sum(gains[b] for b in found)
        h = int(hashlib.sha256(f"3:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((i for i in expected if coded[i][0] >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(order[: 30 * len(order) // 100], 1):
        expected[i][3] = rank
    table = spark.createDataFrame([(t,) for t in target], "text string")
    rows = importance.resample(docs, table, percent=30, longest=longest, buckets=500, seed=3).collect()
    found = {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in rows}
    assert found.pop(None)[2:] == [None, None]
    assert found == expected
    assert importance.resample(docs.limit(0), table, percent=30).count() == 0


def test_composed_checksums():
    for first, second in [(b"a", b"b"), (b"", b"xyz"), (b"left ", b"r" * 70_001), (b"\xff", b"")]:
        crcs = [np.array([zlib.crc32(x)], np.uint32) for x in (first, second)]
        assert importance.composed(*crcs, np.array([len(second)])).tolist() == [zlib.crc32(first + second)]


def plain_codes(vectors, parts, entries, rounds):
    x = np.floor(256 * np.array(vectors)).astype(int).reshape(len(vectors), parts, -1)
    books = x[:entries].copy()
    for turn in range(rounds + 1):
        distance = ((x[:, None] - books[None]) ** 2).sum(axis=-1)
        code = distance.argmin(axis=1)
        if turn < rounds:
            for e in range(len(books)):
                for p in range(parts):
                    if (code[:, p] == e).any():
                        books[e, p] = x[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()
    return code, distance.min(axis=1).sum(axis=1), books


@pytest.mark.parametrize("width", [1, 3, 4])
def test_vector_codes_equal_a_plain_version(spark, width):
    rng = np.random.default_rng(width)
    x = rng.normal(size=(300, 4 * width)).round(1)
    x[50:90] = x[50]
    odd = [(900, None, 1), (901, [1.0, None], 1), (902, [float("nan")] * 4 * width, 1), (903, [float("inf")] * 4 * width, None), (904, [1.0] * 7, 2)]
    rows = [(i, v.tolist(), [None, 1, 2][i % 3]) for i, v in enumerate(x)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>, label int")
    code, error, books = plain_codes(x, 4, 20, 2)
    digest = hashlib.sha256(",".join(map(str, books.transpose(1, 0, 2).ravel())).encode()).hexdigest()
    found = {r.vec_id: tuple(r)[1:] for r in vector_codes.compress(table, parts=4, entries=20).collect()}
    expected = {i: ("".join(f"{c:02x}" for c in code[i]), error[i], error[i % 3 :: 3].sum(), digest) for i in range(300)}
    assert found == expected
    assert vector_codes.compress(table.limit(0)).count() == 0


def test_nearest_entry_of_far_and_equal_parts():
    parts = np.array([[2**25 - 1] * 4, [-(2**25)] * 4, [0, 0, 0, 0]])
    index, distance = vector_codes.nearest(parts, np.array([[1, 0, 0, 0], [0, 1, 0, 0], [-(2**25)] * 4]))
    assert index.tolist() == [0, 2, 0] and distance.tolist() == [(2**25 - 2) ** 2 + 3 * (2**25 - 1) ** 2, 0, 1]
