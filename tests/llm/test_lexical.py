"""Ranked search against plain scoring of all pairs. All texts are made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from shoplake.llm.lexical import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(UPPER))


def plain_ranking(docs, queries, top):
    docs = [(i, terms(t)) for i, t in docs if i is not None]
    documents, total = sum(bool(t) for _, t in docs), sum(len(t) for _, t in docs)
    holding = Counter(x for _, t in docs for x in set(t))
    found = []
    for item, text in queries:
        scores = []
        for i, words in docs:
            norm, counts = 50 + 50 * len(words) * documents // max(1, total), Counter(words)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[x] + 1)))
                        * (10 ** 9 * counts[x] // (1000 * counts[x] + 20 * norm)) for x in set(terms(text)) if counts[x])
            scores += [(-score, i)] * (score > 0)
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(3)
    words = [f"w{i}" for i in range(300)] + ["Éa", "éa", "B2", "b2"]
    texts = [" ".join(random.choice(words, random.integers(1, 60), p=None)) for _ in range(3000)]
    docs = [*enumerate(texts), (5000, None), (5001, ""), (5002, " -- "), (5003, texts[7]), (5003, texts[7]), (None, texts[7]), (5004, "w1 " * 200_000)]
    return docs, [(i, " ".join(random.choice(words, 12))) for i in range(20)] + [(90, None), (91, "unknown"), (92, texts[7] + " " + texts[7])]


@pytest.mark.parametrize("block", [500, 9])
def test_matches_scoring_of_all_pairs(spark, rows, block):
    docs, queries = rows
    # The extra columns are named like the operator's own.
    got = rank_documents(spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id long, text string, score long, terms long").repartition(3),
                         spark.createDataFrame(queries, "item_id int, text string"), top=10, block=block)
    assert got.dtypes == [("item_id", "int"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, got.collect())) == plain_ranking(docs, queries, 10)


def test_empty_tables(spark, rows):
    docs, queries = (spark.createDataFrame(r, f"{i} long, text string") for r, i in zip(rows, ("doc_id", "item_id"), strict=True))
    assert rank_documents(docs.limit(0), queries).count() == 0
    assert rank_documents(docs, queries.limit(0)).count() == 0
    assert rank_documents(docs, queries.where("text is null")).count() == 0
