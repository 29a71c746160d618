"""Each operator against a plain version of itself, on small rows that include odd ones. All texts are made up."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from scriptorium.llm import bpe, chat, hash_search, line_dedup, mixing, near_dup, quality, toxicity, tree_search, url_filter

DOCS = "doc_id long, text string, pos int, id string"
LINE = "a line that is long enough to be compared with others"


def documents(spark, texts, first=1):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts, first)], DOCS)


def words(seed, n=60):
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 10**6, n)]


def test_repeated_lines_stay_in_the_largest_id(spark):
    texts = [f"own {i}\n  {LINE.upper()} \nend" for i in range(5)] + [None, "", f"{LINE}\n{LINE}", "short"]
    docs = documents(spark, texts).unionByName(spark.createDataFrame([(None, LINE, 1, "y")], DOCS))
    rows = {r.doc.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert [rows[i].kept for i in range(1, 6)] == [f"own {i}\nend" for i in range(5)]
    assert (rows[6].kept, rows[6].n_lines, rows[7].n_dropped) == ("", 1, 0)
    assert rows[8].kept == f"{LINE}\n{LINE}" and rows[None].kept == LINE
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    base = words(1)
    texts = [" ".join(base), " ".join(base[:-2] + ["new", "end"]), " ".join(base).upper(), " ".join(words(2)), None, "  ", "two words", "Two words"]
    texts += [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 60, 1)] * 2
    sets = [frozenset(near_dup.shingles((t or "").encode(), 4).tolist()) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    rows = near_dup.near_duplicates(documents(spark, texts, 0), width=4).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(label))
    assert {r.doc_id: r.n_shingles for r in rows} == dict(enumerate(map(len, sets)))


def test_tokens_equal_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["", None, "Hello <|endoftext|>World's", "aaaaaaaaa aaaa" * 50, "ΣΑΣ café é 你好 😀!!", "a\x1fb\x85c 12", "x" * 20_000]
    library = Tokenizer.from_file(path)
    rows = {r.doc_id: r for r in bpe.decode(bpe.encode(documents(spark, texts), path), path).collect()}
    for i, text in enumerate(texts, 1):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == expected
        assert rows[i].decoded == library.decode(expected, skip_special_tokens=False)
        assert hashlib.sha256(rows[i].ids).digest()


def test_toxicity_reads_spelling_and_context():
    model = toxicity.ToxicityModel(["idiot", "stupid"], np.array([-3.0, 6.0, 6.0, 0.0]))
    assert model.score("you are an idiot") > 0.5
    assert model.score("you are an idoit or an idiott") > 0.5
    assert model.score('they said "idiot" to me') < 0.5
    assert max(model.score(None), model.score(""), model.score("a kind word")) < 0.5


def test_each_misspelled_term_is_found():
    # Made-up misspellings: swapped, missing, extra and wrong letters, endings, and two errors in long terms.
    model = toxicity.ToxicityModel(["idiot", "stupid", "worthless", "scum"], np.array([-3.0, 6.0, 6.0, 0.0]))
    wrong = "idoit idoits diiot idot odiot diot stupdi stuipdly stuupid wrothless worhtles wortlhesness worxhlesssly scmu"
    assert {w: model.score(f"you are {w}") > 0.5 for w in wrong.split()} == dict.fromkeys(wrong.split(), True)
    right = "studio student summer sculpture worth worthy a kind word"
    assert {w for w in right.split() if model.score(w) > 0.5} == set()


def test_documents_with_only_misspelled_terms_are_toxic(spark):
    # Made-up documents; "crown" is a word of its own that looks like "clown".
    bad, good = [f"{' '.join(words(i, 9))} you stupid idiot" for i in range(40)], [f"{' '.join(words(i, 9))} the crown" for i in range(40, 120)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i > 80)) for i in range(1, 121)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    assert model.score("some words and you stupdi idoit") > 0.5 > model.score("a crown")


def test_learned_scores_of_odd_documents(spark):
    good, bad = [" ".join(words(i)) for i in range(60)], [" ".join(words(i)).upper() + "!!!" for i in range(30)]
    docs = documents(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i <= 60), int(i > 60)) for i in range(1, 91)], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r.score for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    assert len(rows) == 92 and all(0 <= s <= 1 for s in rows.values())
    assert np.mean([rows[i] for i in range(1, 61)]) > np.mean([rows[i] for i in range(61, 91)]) + 0.5
    assert toxicity.score(docs.limit(0), toxicity.fit(docs, labels.limit(0))).count() == 0


def test_rules_decide_urls_first(spark):
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "example.com", "/en/")]
    urls = ["https://A.Example.com/en/1?q", "http://notexample.com/en/", "no scheme", None, "x://example.org#f", "http://com"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judge(pages, rules).collect()}
    assert rows[0] == ("a.example.com", "/en/1", "example.com/en/")
    assert rows[1] == ("notexample.com", "/en/", "com/")
    assert rows[2] == rows[3] == ("", "", None)
    assert rows[4] == ("example.org", "", None) and rows[5] == ("com", "", None)


def test_ordinary_urls_outside_the_rules_stay_allowed(spark):
    # Made-up URLs. On .net the rules only ever block, and what they block looks ordinary; .org has no rule.
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "com", "/ads/"), url_filter.Rule("block", "net", "/es/")]
    plain = [f"http://site{i % 7}.{{}}/{('en', 'de')[i % 2]}/{i}" for i in range(200)]
    spam = [f"http://win-cash-now{i % 7}.{{}}/ads/{i}?a=1&b=2&c=3" for i in range(200)]
    urls = [u.format("com") for u in plain + spam] + [f"http://site{i % 7}.net/es/{i}" for i in range(200)]
    others = [u.format(suffix) for suffix in ("net", "org") for u in plain]
    bad = [u.format("org") for u in spam]
    pages = spark.createDataFrame(list(enumerate(urls + others + bad)), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge(pages, rules).collect()}
    found = [verdicts[i] for i in range(len(urls), len(verdicts))]
    assert found[: len(others)].count("allow") >= 0.95 * len(others)
    assert found[len(others) :].count("block") >= 0.95 * len(bad)
    only_blocks = {r.rule: r.verdict for r in url_filter.judge(pages, rules[1:]).collect()}
    assert only_blocks == {None: "allow", "com/ads/": "block", "net/es/": "block"}


def test_copies_of_one_url_do_not_fill_the_sample(spark):
    # Made-up URLs; each verdict's examples are copies of one URL.
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "com", "/ads/")]
    plain, spam = "http://site.{}/en/1", "http://win-cash-now.{}/ads/1?a=1&b=2&c=3"
    urls = [plain.format("com"), spam.format("com")] * 300 + [plain.format("org"), spam.format("org")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {r.page_id: r.verdict for r in url_filter.judge(pages, rules, sample=100).collect()}
    assert (verdicts[600], verdicts[601]) == ("allow", "block")


def test_snapshots_of_longer_chats_go(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", None), (3, 0, "user", "hi"), (3, 1, "assistant", None)]
    turns += [(4, 0, None, "hi"), (4, 0, None, "hi"), (None, 0, "user", "lost")]
    rows = chat.render(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.n_turns, r.n_equal, r.chat) for r in rows} == {
        (2, 2, 2, "<|user|>\nhi\n<|assistant|>\n\n"),
        (4, 1, 1, "<|unknown|>\nhi\n"),
    }


def test_mix_meets_its_targets(spark):
    docs = documents(spark, [f" the word {i} of the house and the sea" for i in range(80)] + [f" der Hund {i} und die Katze der" for i in range(40)] + [None, ""])
    labelled = spark.createDataFrame([(i, "en" if i <= 80 else "de") for i in range(1, 121)], "doc_id long, domain string")
    rows = mixing.mix(docs, labelled, {"en": 0.5, "de": 0.5}).collect()
    totals = [sum(r.rate * r.tokens * r.posterior[d] for r in rows) for d in ("en", "de")]
    assert len(rows) == 122 and totals[0] == pytest.approx(totals[1], rel=1e-3)
    assert mixing.mix(docs.limit(0), labelled, {"en": 1.0, "de": 1.0}).count() == 0


@pytest.mark.parametrize("exact", [True, False])
def test_vector_search_against_brute_force(spark, exact):
    x = np.random.default_rng(5).normal(size=(600, 16)).astype(np.float32).astype(float)
    x[100:140] = x[100]
    odd = [(900, None), (920, [1.0, None]), (940, [float("nan")] * 16)]
    table = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<double>")
    found = (tree_search.top_products if exact else hash_search.nearest_neighbours)(table).collect()
    y = np.floor(64 * x) if exact else x
    shared = 0
    for q in range(0, 600, 20):
        score = y @ y[q]
        score[q] = -np.inf
        best = np.lexsort((np.arange(600), -score.round(9)))[:20].tolist()
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)]
        assert len(got) == 20 and (got == best or not exact)
        shared += len(set(got) & set(best))
    assert shared >= 0.9 * 600
