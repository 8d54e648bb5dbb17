"""Merkle manifests against a tree built level by level, on made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from estateflow.llm import merkle


def plain_tree(nodes):
    """Root of the nodes, and for each the siblings beside its way up."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        upper, under = [], []
        for k in range(0, len(nodes), 8):
            run = nodes[k : k + 8]
            for j, rows in enumerate(below[k : k + 8]):
                for i in rows:
                    siblings[i].append(("".join(run[:j]), "".join(run[j + 1 :])))
            upper.append(hashlib.sha256("".join(run).encode()).hexdigest())
            under.append([i for rows in below[k : k + 8] for i in rows])
        nodes, below = upper, under
    return nodes[0], siblings


@pytest.mark.parametrize("count", [1, 2, 7, 8, 9, 63, 64, 65, 513])
def test_appended_digests_give_the_same_root_and_witnesses(count):
    nodes = [merkle.digest(str(i)) for i in range(count)]
    assert merkle.grow(nodes, merkle.height_of(count)) == plain_tree(nodes)


def test_witness_grows_with_later_appends():
    tree = merkle.OpenTree()
    for i in range(8):
        assert tree.witness[:1] in ([], [[]])
        tree.append(merkle.digest(str(i)))
    assert len(tree.witness[0]) == 1
    for i in range(8, 64):
        tree.append(merkle.digest(str(i)))
    assert len(tree.witness[0]) == 2 == len(tree.witness[63])


def listed(rows, spark, **options):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root string, witness string, copy string")
    leaf, copy = merkle.record_digest(["doc_id", "lang", "text"]), merkle.record_digest(["doc_id", "lang", "copy"])
    found = merkle.manifest(docs.repartition(5), "lang", "doc_id", leaf, copy, **options)
    return found.withColumn("folded", merkle.fold()).withColumn("kept", merkle.fold("leaf")).withColumn("beside", merkle.witness_digest()).collect()


@pytest.mark.parametrize("levels", [1, 2, 4])
def test_manifest_of_odd_rows(spark, levels):
    rng = random.Random(3)
    texts = [None, "", "é\n", "same", "A" * 100_000]
    rows = [(i, rng.choice([None, "", "de", "en", "en", "en", "en"]), rng.choice(texts), "own", "own") for i in range(700)]
    rows += [(900, "zh", "alone", "", ""), rows[5], rows[5], (None, "de", None, None, None)]
    # Copies of every fifth text were altered for this test.
    rows = [(*r, r[2] if i % 5 else "altered") for i, r in enumerate(rows)]

    def leaf(i, lang, text):
        return merkle.digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, lang, text)))

    subroots, expected = [], []
    for lang in [None, "", "de", "en", "zh"]:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0))
        subroot, siblings = plain_tree([leaf(*r[:3]) for r in own])
        subroots.append(subroot)
        expected.append([(r, subroot, s) for r, s in zip(own, siblings)])
    root, top = plain_tree(subroots)
    wanted = []
    for part, above in zip(expected, top):
        for (i, lang, text, *_, copy), subroot, siblings in part:
            beside = merkle.digest("".join(a + b for a, b in siblings + above))
            wanted.append((i, leaf(i, lang, text), leaf(i, lang, copy), subroot, root, beside, copy == text))
    found = listed(rows, spark, block_levels=levels)
    assert all(r.kept == r.root for r in found)
    assert sorted(((r.doc_id, r.leaf, r.seen, r.subroot, r.root, r.beside, r.folded == r.root) for r in found), key=str) == sorted(wanted, key=str)


def test_manifest_of_one_row_and_of_none(spark):
    (one,) = listed([(1, None, "x", "", "", "x")], spark)
    assert one.leaf == one.subroot == one.root == one.folded and one.witness == []
    assert listed([], spark) == []


def test_record_digest_tells_null_from_text(spark):
    rows = spark.createDataFrame([(None, "a"), ("-", "a"), ("", "a")], "x string, y string")
    assert rows.select(merkle.record_digest(["x", "y"])).distinct().count() == 3
    assert rows.select(F.count(merkle.record_digest(["x"]))).first()[0] == 3
