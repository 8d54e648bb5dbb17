"""Filters of the Jaccard join never lose a link; made-up shingle sets."""

import numpy as np
import pytest

from estateflow.llm import jaccard


def joined(sets, percent):
    """Pairs of sets that a shared key and the filters connect."""
    at = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    shingles = np.concatenate(sets)
    of_doc, size, sketch, keys, of_part = jaccard.part_prefixes(shingles, at, (shingles % np.uint64(7)).astype(np.int64), percent)
    part = np.repeat(np.arange(len(size)), np.diff(of_part))
    order = np.argsort(keys, kind="stable")
    a, b = jaccard.alike_parts(keys[order], size[part[order]], sketch.view(np.uint64)[part[order]], percent)
    doc = np.repeat(np.arange(len(sets)), np.diff(of_doc))[part[order]]
    root = np.arange(len(sets))
    for x, y in zip(doc[a], doc[b]):
        root[root == root[y]] = root[x]
    return root


@pytest.mark.parametrize("percent", [80, 90])
def test_alike_sets_stay_connected_and_unlike_ones_apart(percent):
    rng = np.random.default_rng(percent)
    sets, pairs = [], []
    for size in [1, 2, 5, 9, 10, 40, 150, 350, 365, 370, 500, 730, 1500, 3000, 6000] * 4:
        base = rng.integers(0, 1 << 63, size, np.uint64)
        gone = int(size * (100 - percent) / 100 * rng.random())
        # Of the two sets, one lacks some shingles of the other.
        sets += [np.unique(base), np.unique(base[gone:])]
        pairs.append((len(sets) - 2, len(sets) - 1))
    root = joined(sets, percent)
    assert all(root[a] == root[b] for a, b in pairs) and len(set(root.tolist())) == len(pairs)


def test_large_groups_are_linked_through_their_members():
    rng = np.random.default_rng(1)
    common = rng.integers(0, 1 << 63, 300, np.uint64)
    near = [np.unique(np.append(common, rng.integers(0, 1 << 63, 10, np.uint64))) for _ in range(60)]
    other = [np.unique(np.append(common[:150], rng.integers(0, 1 << 63, 150, np.uint64))) for _ in range(20)]
    root = joined(near + other, 90)
    assert len(set(root[:60].tolist())) == 1 and len(set(root.tolist())) == 21


def test_keys_are_read_and_shuffled_once(spark):
    sketch = bytes(jaccard.SKETCH_BITS // 8)
    # Documents 1 to 3 share keys, 3 comes twice, and 4 has a key of its own.
    rows = [(i, [(10, sketch, keys)]) for i, keys in ((1, [5, 6]), (2, [6, 7]), (3, [7]), (3, [7]), (4, [8]))]
    leaders = spark.createDataFrame(rows, "id long, parts array<struct<size: long, sketch: binary, keys: array<long>>>")
    links = jaccard.alike_groups(leaders, 80)
    assert {(r["a"], r["b"]) for r in links.collect()} == {(1, 2), (2, 3)}
    # The links start from the stored rows of shared keys, not from all keys again.
    assert ".keys" not in links._jdf.queryExecution().optimizedPlan().toString()
