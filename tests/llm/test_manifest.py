from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from layerlens.llm import manifest
from layerlens.llm.tables import numbered


def digest(text):
    return sha256(text.encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest("".join(found[-1][i:i + 16])) for i in range(0, len(found[-1]), 16)])
    return found


def siblings(found, i):
    out = []
    for nodes in found[:-1]:
        run = i // 16 * 16
        out.append((nodes[run:i], nodes[i + 1:run + 16]))
        i //= 16
    return out


def plain_proofs(rows):
    """(id, source, subroot, root, proof, folded root) for each (id, source, leaf, presented)."""
    order = lambda r: (r[0] is not None, r[0] or 0, r[2], r[3])
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[1] == s), key=order) for s in sources}
    trees = {s: levels([r[2] for r in members[s]]) for s in sources}
    top = levels([trees[s][-1][0] for s in sources])
    for n, s in enumerate(sources):
        for i, (key, _, _, folded) in enumerate(members[s]):
            path = siblings(trees[s], i) + siblings(top, n)
            for left, right in path:
                folded = digest("".join([*left, folded, *right]))
            yield key, s, trees[s][-1][0], top[-1][0], "".join("".join(left + right) for left, right in path), folded


def made_rows(sizes):
    rows = [(i, s, digest(f"{s}{i}"), digest(f"{s}{i}" if i % 3 else "other")) for s, n in sizes.items() for i in range(n)]
    return rows + [(None, "b", digest("no id"), digest("no id")), (1, "b", digest("again"), digest("again")), (1, "b", digest("again"), digest("again"))]


@pytest.mark.parametrize("sizes", [{None: 3, "a": 1, "b": 300, "é": 17, "": 16} | {f"s{i}": 2 for i in range(20)}, {"b": manifest.BLOCK + 900, "c": manifest.BLOCK},
                                   {f"s{i}": 1 for i in range(manifest.BLOCK + 1)}])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rows = made_rows(sizes)
    table = spark.createDataFrame(rows, "doc_id bigint, source string, leaf string, presented string").withColumn("proof", F.lit("old"))
    got = manifest.prove(table).collect()
    assert sorted([tuple(r[c] for c in ("doc_id", "source", "subroot", "root", "proof", "folded_root")) for r in got], key=str) == sorted(plain_proofs(rows), key=str)
    assert all(r["verified"] == (r["folded_root"] == r["root"]) for r in got) and {r["verified"] for r in got} == {True, False}


def test_one_row_and_no_row(spark):
    schema = "doc_id bigint, source string, leaf string, presented string"
    row = manifest.prove(spark.createDataFrame([(5, "a", "x", "x")], schema)).first()
    assert (row["subroot"], row["root"], row["proof"], row["folded_root"], row["verified"], row["place"]) == ("x", "x", "", "x", True, 0)
    assert manifest.prove(spark.createDataFrame([], schema)).count() == 0


def test_row_digests_tell_nulls_and_bounds_apart(spark):
    rows = spark.createDataFrame([("a", "bc", 1), ("ab", "c", 1), (None, "bc", 1), ("-", "bc", None), ("é" * 100_000, "", 1)], "x string, y string, n bigint")
    got = [r[0] for r in rows.select(manifest.row_digest(F.col("x"), F.col("y"), F.col("n"))).collect()]
    assert got == [digest("1:a2:bc1:1"), digest("2:ab1:c1:1"), digest("-2:bc1:1"), digest("1:-2:bc-"), digest(f"200000:{'é' * 100_000}0:1:1")]


def test_places_are_gapless_in_each_group(spark):
    rows = spark.createDataFrame([("ab"[i % 7 == 0], i * 37 % 101) for i in range(400)], "g string, x bigint").repartition(5)
    got = sorted((r["g"], r["at"], r["x"]) for r in numbered(rows, "g", [F.desc("x")]).collect())
    for g in "ab":
        places, values = zip(*[(at, x) for name, at, x in got if name == g])
        assert list(places) == list(range(len(places))) and list(values) == sorted(values, reverse=True)
