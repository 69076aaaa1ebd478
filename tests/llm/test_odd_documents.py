"""Operators over a whole table of documents with odd rows, each against a plain version of its
definition, and all pipeline stages on rows made up for the tests."""

import hashlib
import re
from collections import Counter
from itertools import combinations

import corpus_pipeline
import pytest
import xxhash

from shoplake.llm.queries import document_quality, document_secrets, near_duplicate_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def test_quality_counts(spark, folder, texts):
    def plain(text):
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
                len(words) < 50 or 100 * len(repeated) > 50 * len(words))

    got = {r.doc_id: r for r in document_quality(spark, folder).collect()}
    assert {i: tuple(r)[1:7] for i, r in got.items()} == {i: plain(t) for i, t in texts.items()}
    assert not any(r.kept and r.base_failed for r in got.values())


def test_secret_spans(spark, folder, texts):
    kinds = [("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
             ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]

    def plain(text):
        found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern, group, least) in enumerate(kinds)
                 for m in re.finditer(pattern, text) if len(m[group]) >= least]
        count = Counter(order for _, order, _ in found)
        return count[0], count[1], count[2], hashlib.sha256(",".join(x for *_, x in sorted(found)).encode()).hexdigest()

    got = {r.doc_id: tuple(r)[1:5] for r in document_secrets(spark, folder).collect()}
    assert got == {i: plain(t) for i, t in texts.items()}


def test_fingerprints_and_components(spark, folder, texts):
    def fingerprint(text):
        words = WORD.findall(text.translate(UPPER))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    component = {i: i for i in prints}
    pairs = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    before = None
    while before != component:
        before = dict(component)
        for a, b in pairs:
            component[a] = component[b] = min(component[a], component[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_documents(spark, folder).collect()}
    assert got == {i: (f"{prints[i]:016x}", component[i]) for i in prints}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_and_empty_tables(spark, folder, tmp_path, name, stage):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(1, good, None, None, None), (1, good, None, None, None), (2, None, "en", "x", 0), (3, "", None, "x", 0), (None, good + " end", "en", None, 7),
            (4, "long text " * 100_000, "en", "x", 1_000_000)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    assert stage(spark, docs.where("doc_id > 100"), folder).count() == 0
    result = stage(spark, docs, folder)
    kept = result.collect()
    if name != "pack":
        assert result.columns == docs.columns
        assert {tuple(r) for r in kept} <= set(rows)
