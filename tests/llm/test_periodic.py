"""Periodic runs against a plain search of all periods. All texts are made up for the tests."""

import hashlib

import numpy as np
import pytest

from shoplake.llm.periodic import find_runs, periodic_runs, run_digests

LONG = "over and " * 400_000


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            smaller = any(words[start + q:start + length] == words[start:start + length - q] for q in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_plain_search():
    random = np.random.default_rng(0)
    seen = 0
    for _ in range(1500):
        words = []
        for _ in range(random.integers(1, 5)):
            words += random.integers(0, random.integers(1, 5), random.integers(1, 14)).tolist() * int(random.integers(1, 8))
        expected = plain_runs(words)
        assert find_runs(np.array(words)) == expected
        seen += len(expected)
    assert seen > 1000


ROWS = [(1, "a b " * 4 + "end"), (2, None), (3, ""), (4, " \t\n"), (5, "x " * 5), (6, "x " * 6), (6, "x " * 6), (7, LONG), (None, "É é " * 9), (8, "a b c d e f g")]


@pytest.fixture(scope="module")
def found(spark):
    # The extra columns are named like the operator's own.
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in ROWS], "doc_id long, text string, runs long, periodic string")
    return periodic_runs(docs)


def test_texts_of_every_kind(found):
    got = {r.doc_id: ([tuple(x) for x in r.periodic.runs], r.periodic.collapsed) for r in found.collect()}
    assert got == {1: ([(0, 8, 2)], "a b end"), 2: ([], ""), 3: ([], ""), 4: ([], ""), 5: ([], "x x x x x"), 6: ([(0, 6, 1)], "x"),
                   7: ([(0, 800_000, 2)], "over and"), None: ([(0, 9, 1)], "É é"), 8: ([], "a b c d e f g")}
    assert found.count() == len(ROWS)


def test_digests(found):
    got = {r.doc_id: r for r in run_digests(found).collect()}
    assert tuple(got[1])[1:6] == (1, 0, 8, 2, 4000)
    assert got[1].runs_sha256 == hashlib.sha256(b"0,8,2\n").hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(b"a b end").hexdigest()
    assert tuple(got[2])[1:] == (0, None, None, None, None, hashlib.sha256(b"").hexdigest(), hashlib.sha256(b"").hexdigest())


def test_empty_table(found):
    assert run_digests(found.limit(0)).count() == 0
