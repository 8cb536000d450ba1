import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from layerlens.llm import simhash
from layerlens.llm.components import connected_components
from layerlens.llm.simhash import fingerprint, near_duplicates, trie_links


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "one TWO", "Élan vital ÉTÉ a b c d", "a b c " * 50])
def test_fingerprint(text):
    assert fingerprint(text) == plain_fingerprint(text)


@pytest.mark.parametrize("shared", [1, 4, 21])
def test_trie_join_finds_every_close_pair(shared):
    rng = random.Random(shared)
    centres = [rng.getrandbits(64) for _ in range(40)]
    keys = np.array(sorted({c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(30)}), dtype=np.uint64)
    found = {tuple(sorted(p)) for i, j in trie_links(keys, shared, 2) for p in zip(i.tolist(), j.tolist())}
    ints = [int(k) for k in keys]
    expected = {(i, j) for i in range(len(ints)) for j in range(i + 1, len(ints))
                if (ints[i] ^ ints[j]).bit_count() <= 2 and ints[i] >> 64 - shared == ints[j] >> 64 - shared}
    assert found == expected


def test_groups_do_not_depend_on_when_links_are_merged(monkeypatch):
    rng = random.Random(8)
    links = [(np.array([rng.randrange(300)]), np.array([rng.randrange(300)])) for _ in range(200)]
    at_once = simhash._groups(300, iter(links))
    monkeypatch.setattr(simhash, "SLICE", 7)
    assert (simhash._groups(300, iter(links)) == at_once).all()
    assert all(at_once[i[0]] == at_once[j[0]] for i, j in links) and len(set(at_once)) >= 100


def test_components_of_a_chain_and_a_star(spark):
    links = [(i + 1, i) for i in range(40)] + [(i, 100) for i in range(101, 140)] + [(101, 100)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "high bigint, low bigint")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_groups_of_copies_empty_texts_and_missing_ids(docs):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(7, text), (3, text.upper()), (3, text), (9, None), (8, ""), (1, "quite another text here"), (None, "no id at all")]
    got = [(r["doc_id"], r["component_id"]) for r in near_duplicates(docs(rows)).collect()]
    assert sorted(got, key=str) == sorted([(7, 3), (3, 3), (3, 3), (9, 8), (8, 8), (1, 1), (None, None)], key=str)
    assert near_duplicates(docs([])).count() == 0


def test_every_close_pair_meets_in_a_group_of_bounded_size(spark):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(12)] + [0, 2**64 - 1]
    keys = sorted({c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(12)})
    signed = np.array(keys, dtype=np.uint64).view(np.int64).tolist()
    rows = spark.createDataFrame([(n, 0, 0, k) for n, k in enumerate(signed)], "node bigint, way int, shared int, key bigint")
    for _ in range(simhash.AGREEING_BLOCKS):
        rows = simhash._by_agreement(rows, 3)
    met, ones = {}, set()
    for r in rows.collect():
        key = r["key"] % 2**64
        met.setdefault((r["way"], key >> 64 - r["shared"]), set()).add(r["node"])
        ones.add((r["node"], key.bit_count()))
        assert r["shared"] >= 44
    assert ones == {(n, k.bit_count()) for n, k in enumerate(keys)}
    pairs = {(i, j) for group in met.values() for i in group for j in group if i < j}
    close = {(i, j) for i in range(len(keys)) for j in range(i + 1, len(keys)) if (keys[i] ^ keys[j]).bit_count() <= 2}
    assert close and close <= pairs


def test_components_equal_those_of_all_close_pairs(docs):
    # Made-up texts: each family repeats one text with another last word.
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefghijklmnop") * 3 for _ in range(80)) for _ in range(8)]
    rows = [(i, f"{texts[i % 8]} {rng.choice('uvwxyz')}{i % 5}") for i in range(120)]
    prints, component = [plain_fingerprint(t) for _, t in rows], list(range(len(rows)))
    for _ in rows:
        component = [min(component[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(rows))]
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in near_duplicates(docs(rows)).collect()}
    assert got == {i: (prints[i], component[i]) for i in range(len(rows))}


def test_a_row_without_an_id_links_its_neighbours(spark, docs, monkeypatch):
    # Made-up fingerprints: 3 and 12 differ in four bits, 0 in two from each.
    prints = F.udf(lambda text: int(text), "bigint")
    monkeypatch.setattr(simhash, "_fingerprints", lambda shingle_words: prints)
    far = 2**62 + 2**40 - 1
    got = near_duplicates(docs([(5, "3"), (None, "0"), (9, "12"), (4, str(far)), (None, str(far - 1)), (None, str(-far))])).collect()
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in got) == [("4", "4"), ("5", "5"), ("9", "5"), ("None", "4"), ("None", "5"), ("None", "None")]


def test_groups_stay_whole_across_batches():
    rng = np.random.default_rng(5)
    for n in (0, 1, 9, 60):
        rows = pd.DataFrame({"way": rng.integers(0, 3, n), "prefix": rng.integers(0, 4, n), "node": np.arange(n)}).sort_values(["way", "prefix"])
        cuts = np.sort(rng.integers(0, n + 1, 12))
        frames = list(simhash.whole_groups((rows[a:b] for a, b in zip([0, *cuts], [*cuts, n])), ["way", "prefix"]))
        assert [x for f in frames for x in f["node"]] == rows["node"].tolist()
        groups = [g for f in frames for g in set(zip(f["way"], f["prefix"]))]
        assert len(groups) == len(set(groups))
