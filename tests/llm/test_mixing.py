"""Mixtures of sources against plain versions of the seat rule, and on odd rows."""

import random
import re

import numpy as np

from estateflow.llm.mixing import apportion, draw_blocks, mix_sources, source_targets

DOCS = "doc_id long, source string, text string, size long, target string"


def one_by_one(weights, seats, limits):
    given = [0] * len(weights)
    for _ in range(min(seats, sum(limits))):
        i = max((i for i in range(len(weights)) if given[i] < limits[i]), key=lambda i: (weights[i] / (2 * given[i] + 1), -i))
        given[i] += 1
    return given


def test_seats_go_to_the_highest_quotients():
    rng = random.Random(2)
    for _ in range(300):
        weights = [rng.choice([1, 2, 3, 10, rng.random() * 50]) for _ in range(rng.randint(1, 9))]
        limits = [rng.randint(0, 40) if rng.random() < 0.3 else 1000 for _ in weights]
        seats = rng.randint(0, 90)
        assert apportion(weights, seats, limits) == one_by_one(weights, seats, limits)
    assert apportion([], 5, []) == [] and apportion([0.0, 0.0], 5, [9, 9]) == [0, 0]


def test_targets_share_what_small_sources_cannot_take():
    assert source_targets([10, 1000, 90], [5, 2, 1], 3) == [30.0, 800.0, 270.0]
    assert source_targets([0, 50], [5, 1], 3) == [0.0, 50.0]
    assert source_targets([], [], 3) == []


def test_drawn_passages_hold_as_many_words_as_the_seats():
    rng = np.random.default_rng(4)
    for seats in range(0, 95):
        sizes = rng.integers(0, 90, 25)
        whole, doc, first, end = draw_blocks(sizes, seats, 32, 3, np.random.default_rng(1))
        taken = np.full(len(sizes), whole) * sizes
        np.add.at(taken, doc, end - first)
        wanted = min(seats * 32, 3 * sizes.sum())
        assert (first < end).all() and (end <= sizes[doc]).all() and (taken <= 3 * sizes).all() and abs(taken.sum() - wanted) <= 32


def test_mix_of_odd_documents(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", "", "ä", None]), rng.choice([None, "", " \n", "x " * rng.randint(1, 3000), "one two three"]), 5, "own") for i in range(400)]
    rows += [rows[0], (None, "a", "two words", 1, None), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = mix_sources(docs, [5, 2, 1]).collect()
    assert sorted(((r.doc_id, r.source, r.size) for r in found), key=str) == sorted(
        ((i, s, len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, s, t, *_ in rows), key=str
    )
    total = 0
    for source in ("a", "b", "", "ä", None):
        own = [r for r in found if r.source == source]
        taken = sum(r.repeats * r.size + sum(s.end - s.first for s in r.spans) for r in own)
        assert abs(taken - own[0].target) <= 64 and own[0].source_size == sum(r.size for r in own)
        total += own[0].target
    assert abs(total - sum(r.size for r in found)) < 1e-6
    again = mix_sources(docs.repartition(7), [5, 2, 1]).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_mix_of_nothing(spark):
    assert mix_sources(spark.createDataFrame([], DOCS), [5, 2, 1]).collect() == []
    assert [r.repeats for r in mix_sources(spark.createDataFrame([(1, "a", None, 0, "")], DOCS), [1]).collect()] == [0]
