import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from layerlens.llm import language, quality_model, quality_rules

WORDS = {"en": "the house and river with water under bridge where people walk", "de": "das haus und der fluss mit wasser unter brücke wo menschen gehen",
         "es": "la casa y el río con agua debajo del puente donde la gente camina"}


def sentence(rng, lang, n=30):
    return " ".join(rng.choices(WORDS[lang].split(), k=n))


def plain_probability(texts, context, letter):
    """Interpolated Kneser-Ney by its definition, for texts of single-spaced lower-case words."""
    counts = [Counter(run[i:i + 4] for run in (f"  {t} " for t in texts) for i in range(len(run) - 3))]
    for k in (3, 2, 1):
        counts.insert(0, Counter(s[-k:] for s in counts[0]))
    p = 2.0**-16
    for k, n in enumerate(counts):
        before = context[3 - k:]
        after = {s: c for s, c in n.items() if s[:-1] == before}
        once, twice = (sum(c == x for c in n.values()) for x in (1, 2))
        discount = once / (once + 2 * twice) if once else 0.5
        if after:
            p = (max(after.get(before + letter, 0) - discount, 0) + discount * len(after) * p) / sum(after.values())
    return p


def test_character_model_matches_its_definition():
    texts = ["the cat sat", "a hat", "и вода", "the hat", "x"]
    hashes, counts = np.unique(language.sequences(texts)[0], return_counts=True)
    model = language.kneser_ney(hashes, counts)
    for context in ("the", " ca", "  t", "zzz", "вод", "zat"):
        at = sum(ord(c) << 16 * (3 - i) for i, c in enumerate(context))
        p = np.exp(model.log_probability(np.arange(at, at + 65536, dtype=np.uint64)))
        assert p.sum() == pytest.approx(1, rel=1e-5)
        assert all(p[ord(c)] == pytest.approx(plain_probability(texts, context, c), rel=1e-5) for c in "aeht иz漢")


def test_sequences_of_a_text_do_not_depend_on_its_neighbours():
    texts = ["", "a", "Ab,  c!", "12", " İz ", "words and words", "漢字 𠀀", "\x00"]
    hashes, owner = language.sequences(texts)
    for i, text in enumerate(texts):
        assert hashes[owner == i].tolist() == language.sequences([text])[0].tolist()
    runs = ["  ab", " ab ", "ab c", "b c "]
    assert language.sequences(["Ab,  c!"])[0].tolist() == [sum(ord(c) << 16 * (3 - i) for i, c in enumerate(run)) for run in runs]
    assert not len(language.sequences(["12"])[0])


def test_long_texts_are_scored_whole(monkeypatch):
    model = language._learnt(pd.DataFrame({"lang": "en", "sequence": np.unique(language.sequences([WORDS["en"]])[0]).view(np.int64), "n": 1}))
    text = WORDS["en"] + " zzzz" * 50
    whole = model.cross_entropy([text])[0, 0]
    monkeypatch.setattr(language, "SLICE", len(WORDS["en"]))
    assert model.cross_entropy(["x", text, None])[1, 0] == pytest.approx(whole, rel=0.1)
    assert model.cross_entropy([text[:len(WORDS["en"])]])[0, 0] < whole / 2


def test_languages_of_one_script_on_unseen_words(spark, docs):
    # Made-up texts: words are built from syllables, and no word of a test text occurs in the texts learnt from.
    rng = random.Random(11)
    syllables = {"ru": "ство ный ого при рас ить ова щий ешь быт".split(), "uk": "ськ ння ої під роз ити ува ючи їх буд".split()}
    made = {lang: ["".join(rng.choices(parts, k=rng.randint(2, 4))) for _ in range(4000)] for lang, parts in syllables.items()}
    learnt = {lang: [w for w in words if sum(map(ord, w)) % 5] for lang, words in made.items()}
    unseen = {lang: sorted({w for w in words if sum(map(ord, w)) % 5 == 0}) for lang, words in made.items()}
    train = spark.createDataFrame([(" ".join(rng.choices(learnt[lang], k=8)), lang) for lang in made for _ in range(300)], "text string, lang string")
    tests = [(i, " ".join(rng.choices(unseen[lang], k=5)), lang) for i, lang in enumerate(["ru", "uk"] * 300)]
    got = {r["doc_id"]: r for r in language.identify(docs([t[:2] for t in tests]), language.fit(train)).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in tests)
    assert sum(not r["accepted"] for r in got.values()) <= 0.01 * len(tests)


def test_languages_of_held_out_texts(spark, docs):
    rng = random.Random(3)
    train = spark.createDataFrame([(sentence(rng, lang), lang) for lang in WORDS for _ in range(60)] + [(None, "en"), ("x", None)], "text string, lang string")
    model = language.fit(train)
    tests = [(i, sentence(rng, lang)) for i, lang in enumerate(list(WORDS) * 10)] + [(100, None), (101, ""), (102, "12 !? 3"), (103, "zqx jjkw vvq xzz qqk")]
    got = {r["doc_id"]: r for r in language.identify(docs(tests), model).collect()}
    assert all(got[i]["lang_pred"] == lang and got[i]["score"] > 0.9 for i, lang in enumerate(list(WORDS) * 10))
    assert [got[i]["lang_pred"] for i in (100, 101, 102)] == ["und"] * 3
    assert not got[103]["accepted"] and got[103]["lang_pred"] in WORDS
    nothing = language.fit(train.limit(0))
    assert {r["lang_pred"] for r in language.identify(docs(tests[:3]), nothing).collect()} == {"und"}


def test_limits_cover_every_text_of_a_rare_language(spark, docs):
    rng = random.Random(4)
    rare = [(i, sentence(rng, "de", 3 + i % 9)) for i in range(40)]
    train = spark.createDataFrame([(sentence(rng, "en", 4), "en") for _ in range(30_000)] + [(t, "de") for _, t in rare], "text string, lang string")
    got = language.identify(docs(rare), language.fit(train)).collect()
    assert all(r["accepted"] for r in got if r["lang_pred"] == "de") and sum(r["lang_pred"] == "de" for r in got) > 30


@pytest.mark.parametrize(("k", "n", "p"), [(0, 1, 0.3), (0, 400, 0.01), (3, 400, 0.01), (9, 400, 0.01), (40, 60, 0.5), (5, 5, 0.2)])
def test_binomial_tail(k, n, p):
    assert quality_rules.binomial_tail(k, n, p) == pytest.approx(sum(math.comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1)), rel=1e-9)


def test_measures_match_plain_counting():
    rng = random.Random(5)
    for n in [0, 1, 2, 3, 4, *range(5, 60)]:
        words = rng.choices(["a", "b", "c", "dé"], k=n)
        text = "".join(w + rng.choice(" \n") for w in words)
        runs = [tuple(words[i:i + 3]) for i in range(n - 2)]
        inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.split()]
        assert quality_rules.measure(text) == (n, sum(map(len, words)), 0, len(lines), len(lines) - len(set(lines)), len(inside))
    assert quality_rules.measure(None) == (0,) * 6


def test_cutoffs_reject_bad_documents_and_few_good_ones(spark, docs):
    rng = random.Random(7)
    good = [(i, sentence(rng, "en")) for i in range(1500)]
    bad = [(i, "*** ".join(sentence(rng, "en").split())) for i in range(2000, 2020)]
    labels = spark.createDataFrame([(i, 1, "x") for i, _ in good] + [(i, 0, "x") for i, _ in bad] + [(None, 1, "x")], "doc_id bigint, quality int, text string")
    passed = {r["doc_id"]: r["passed"] for r in quality_rules.judge(docs(good + bad + [(5000, None)]), labels, risk=0.02).collect()}
    assert not any(passed[i] for i, _ in bad) and passed[5000]
    assert sum(not passed[i] for i, _ in good) <= 0.02 * len(good)
    assert all(r["passed"] for r in quality_rules.judge(docs(good[:5] + bad), labels.limit(0)).collect())
    assert quality_rules.judge(docs([]), labels).count() == 0


def test_labels_meet_numbers_and_no_texts(spark, docs, monkeypatch):
    plans, keep = {}, quality_rules.keep

    def seen(df, job):
        plans[job] = df._jdf.queryExecution().optimizedPlan().toString()
        return keep(df, job)

    monkeypatch.setattr(quality_rules, "keep", seen)
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id bigint, quality int")
    assert quality_rules.judge(docs([(1, "one two"), (2, "three")]), labels).count() == 2
    assert "text#" in plans["measures"] and "Join" not in plans["measures"]
    assert "Join" in plans["fingerprints"] and "text#" not in plans["fingerprints"]


def test_copies_of_labelled_documents_prove_nothing(spark, docs):
    # Made-up documents: few good ones, each stored many times, some with another last word.
    rng = random.Random(8)
    good = [(i, sentence(rng, "en", 200)) for i in range(30)]
    copies = [(1000 + 30 * k + i, text + (" end" if k % 2 else "")) for k in range(60) for i, text in good] + good * 3
    bad = [(9000, "*** ".join(sentence(rng, "en").split()))]
    labels = spark.createDataFrame([(i, 1) for i, _ in good + copies], "doc_id bigint, quality int")
    for rows in (good + bad, good + copies + bad):
        assert all(r["passed"] for r in quality_rules.judge(docs(rows), labels).collect())


def test_chosen_cutoffs_keep_to_the_risk():
    rng, risk, broken = np.random.default_rng(1), 0.05, 0
    for _ in range(400):
        steps = np.minimum(rng.geometric(0.15, size=800), quality_rules.STEPS)
        above = len(steps) - np.bincount(steps, minlength=quality_rules.STEPS + 1).cumsum()
        cutoff = round(quality_rules.strictest_cutoff(above, len(steps), risk, error=0.1) * quality_rules.STEPS)
        broken += 0.85**cutoff > risk and cutoff < quality_rules.STEPS
    assert broken <= 0.1 * 400 + 3 * 6


def test_factorisation_machine_scores_all_pairs():
    rng = np.random.default_rng(2)
    n = 12
    model = quality_model.FactorisationMachine(0.1, rng.normal(size=n), rng.normal(size=(n, 3)), np.zeros(n), np.ones(n))
    slots, x = np.array([1, 4, 7, 9]), np.array([0.5, -1.0, 0.3, 0.8])
    pairs = sum(model.factors[a] @ model.factors[b] * x[i] * x[j] for i, a in enumerate(slots) for j, b in enumerate(slots) if i < j)
    assert model.probability(slots, x) == pytest.approx(1 / (1 + math.exp(-(0.1 + x @ model.weights[slots] + pairs))))


def test_quality_of_held_out_texts(spark, docs):
    rng = random.Random(9)
    texts = [(i, sentence(rng, "en") if i % 3 else sentence(rng, "en", 5).upper() + "!! $$$") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(3, None)], "doc_id bigint, quality int")
    model = quality_model.fit(docs(texts), labels)
    scores = {r["doc_id"]: r["score"] for r in quality_model.score(docs(texts + [(900, None), (901, "")]), model).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(300, 400)]) > 0.95
    assert scores[900] == scores[901] and 0 <= scores[900] <= 1
    assert quality_model.score(docs([]), quality_model.fit(docs([]), labels)).count() == 0
