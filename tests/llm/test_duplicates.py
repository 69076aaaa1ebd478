"""Exact and near duplicates against plain versions, on texts made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash

from shoplake.llm.exact import drop_exact_duplicates, exact_duplicates
from shoplake.llm.simhash import VantageForest, dealt_rows, fingerprint, links_within, near_duplicates

LONG = "long text " * 5000
#: Null, empty, long and repeated texts, a repeated row, a row without an id.
ROWS = [(1, "same"), (2, "same"), (3, None), (4, ""), (5, LONG), (6, LONG), (7, LONG + "x"), (8, "Same"), (9, "é" * 9000), (9, "é" * 9000),
        (None, "same"), (None, "alone"), (10, "a" * 8192), (11, "a" * 8193)]
#: Extra columns named like the operators' own.
SCHEMA = "doc_id long, text string, row long, name string, id string"


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame([(i, t, 1, "n", "i") for i, t in ROWS], SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


def test_exact_duplicates_match_grouping_by_text(docs):
    groups = defaultdict(list)
    for i, text in ROWS:
        groups[text or ""].append(i)
    got = exact_duplicates(docs).collect()
    assert len(got) == len(ROWS)
    by_hash = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    for row in got:
        ids = by_hash[row.text_sha256]
        assert row.group_size == len(ids)
        assert row.keep_id == max((i for i in ids if i is not None), default=None)
    assert sum(row.kept for row in got) == len(groups)


def test_dropping_exact_duplicates_keeps_one_row_per_text(docs):
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 0, 2, 4, 6, 7, 8, 9, 10, 11]


def test_empty_table(docs):
    assert exact_duplicates(docs.limit(0)).count() == 0
    assert near_duplicates(docs.limit(0)).count() == 0


def plain_fingerprint(text, size):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \t\n", "One", "a b c", "A b C d É é x y", "word " * 3, " ".join(map(str, range(700)))])
def test_fingerprint_counts_bits_of_shingles(text):
    assert fingerprint(text.encode(), 4) == plain_fingerprint(text, 4)


def test_near_duplicates_link_close_fingerprints(spark):
    base = [f"w{i}" for i in range(900)]
    texts = {10: " ".join(base), 3: " ".join([*base[:-1], "other"]), 7: " ".join(reversed(base)), 20: None, 21: "", 22: "  "}
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {i: r.component_id for i, r in got.items()} == {10: 3, 3: 3, 7: 7, 20: 20, 21: 20, 22: 20}
    assert all(r.fingerprint == f"{plain_fingerprint(texts[i] or '', 4):016x}" for i, r in got.items())


def test_every_close_pair_meets_in_a_shard():
    random = np.random.default_rng(1)
    centres = random.integers(0, 2 ** 63, 3000, dtype=np.uint64)
    flips = [np.bitwise_or.reduce(np.uint64(1) << random.integers(0, 64, 4).astype(np.uint64)) for _ in centres]
    prints = np.concatenate([centres, centres ^ np.array(flips, np.uint64)])
    met = np.zeros(len(centres), bool)
    sizes = []
    for at, _ in VantageForest(prints[::3], 3.0, 4, shard_rows=200).deal(prints):
        inside = np.zeros(len(prints), bool)
        inside[at] = True
        met |= inside[:len(centres)] & inside[len(centres):]
        sizes.append(len(at))
    assert met.all()
    assert max(sizes) < len(prints) / 4


def test_fingerprints_are_dealt_out_in_few_frames():
    prints = np.random.default_rng(3).integers(0, 2 ** 63, 4000, dtype=np.uint64)
    forest = VantageForest(prints, 1.0, 4, shard_rows=50)
    batch = pd.DataFrame({"fingerprint": prints.view(np.int64), "id": np.arange(4000)})
    expected = sorted((task, i) for at, task in forest.deal(prints) for i in at.tolist())
    frames = list(dealt_rows(batch, forest))
    rows = pd.concat(frames)
    assert sorted(zip(rows["task"].tolist(), rows["id"].tolist(), strict=True)) == expected
    assert (prints[rows["id"]].view(np.int64) == rows["fingerprint"]).all()
    assert forest.shards > 300 and len(frames) <= len(expected) / len(batch) + 1
    assert max(map(len, frames)) < 2 * len(batch)
    assert not list(dealt_rows(batch[:0], forest))


def test_links_within_a_shard_match_all_pairs():
    random = np.random.default_rng(2)
    prints = np.unique(random.integers(0, 2 ** 12, 300, dtype=np.uint64) << np.uint64(7))
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 1
    reach = np.eye(len(prints), dtype=bool) | near
    for _ in range(10):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    to = links_within(prints, 1)
    assert ((to[:, None] == to[None, :]) == reach).all()


def test_lone_linked_and_repeated_fingerprints_in_one_shard():
    lone = np.random.default_rng(4).integers(0, 2 ** 63, 50, dtype=np.uint64)
    # 0, 3 and 15 form a chain; 0 and 15 alone are too far apart.
    prints = np.concatenate([lone[:20], np.array([0, 15, 3], np.uint64), lone[20:], lone[:5]])
    to = links_within(prints, 2)
    assert len(set(to[20:23].tolist())) == 1
    assert (to[:5] == to[-5:]).all()
    assert len(set(to.tolist())) == 51
    assert not len(links_within(prints[:0], 2))
