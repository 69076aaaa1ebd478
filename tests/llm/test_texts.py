"""Quality, packing, chats, secrets, licences, page text, languages and mixing. All texts,
credentials and chats here are made up for the tests."""

import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplake.llm.chat import chat_digests, final_messages, format_chats, read_chats
from shoplake.llm.language import identify_language, language_model
from shoplake.llm.licences import find_licences
from shoplake.llm.markup import without_markup
from shoplake.llm.mixing import document_rates
from shoplake.llm.packing import pack_documents
from shoplake.llm.page_layouts import made_up_page
from shoplake.llm.page_text import decode, extract_text, parse, train_extractor
from shoplake.llm.quality import judge_quality, measures, quality_model, repeated_words
from shoplake.llm.queries import TARGETS, document_mixing_rates, domain_model, vocabulary_path
from shoplake.llm.secret_scan import find_secrets


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")


@pytest.fixture(scope="module")
def labels(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")


def written(spark, tmp_path, rows, schema):
    path = str(tmp_path / "rows")
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("seed", range(5))
def test_repeated_words_match_a_plain_count(seed):
    words = [random.Random(seed).choice([b"a", b"b", b"c", b"d", b"e"]) for _ in range(40)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    assert repeated_words(words) == len(inside)


def test_measures():
    assert measures(b"") == (0, 0, 0, 0, 0)
    assert measures("é# b\nx\n \nx\n x\nx".encode()) == (6, 7, 1, 2, 4)


def test_quality_on_rows_the_model_has_not_seen(documents, labels):
    seen = labels.where("doc_id % 3 > 0")
    judged = judge_quality(documents, quality_model(documents, seen)).join(labels.where("doc_id % 3 = 0"), "doc_id")
    rows = judged.where("not judged.base_failed").select("judged.kept", "quality").collect()
    right = np.mean([r.kept == (r.quality == 1) for r in rows])
    assert len(rows) > 80 and right > 0.95


def test_quality_of_odd_rows(spark, documents, labels):
    rows = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (2, "", "x")], "doc_id long, text string, judged string")
    got = judge_quality(rows, quality_model(documents, labels.limit(0))).collect()
    assert [(r.judged.n_words, r.judged.base_failed, r.judged.kept) for r in got] == [(0, True, False)] * 3


def test_packing_gives_every_text_back(spark):
    texts = {1: "One short text, isn't it?", 2: None, 3: "é<|endoftext|> \n\n  x" * 40, 4: "wörter und " * 500, 5: " " * 300}
    rows = pack_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), vocabulary_path(), max_tokens=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = [x for p in pieces for x in p.token_ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in pieces] == list(np.cumsum([0, *[p.length for p in pieces]])[:-1])
        assert all(p.length == 64 for p in pieces[1:])
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.token_ids, "<u4").tobytes()) for p in pieces)
    for number in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == number), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64


def test_a_run_of_millions_of_spaces_is_packed(spark):
    rows = spark.createDataFrame([(1, " " * 2_000_000 + "x"), (2, " " * 2_000_000 + "x<|endoftext|>")], "doc_id long, text string")
    got = pack_documents(rows, vocabulary_path()).groupBy("doc_id").agg(F.sum("length")).collect()
    assert dict(map(tuple, got)) == {1: 2_000_001, 2: 2_000_002}


EVENTS = "conv_id long, seq long, kind string, message int, role string, text string"


def test_chats_fold_deltas_edits_and_regenerations(spark):
    events = [(1, 1, "message", 1, "user", "hi"), (1, 2, "message", 2, "assistant", "He"), (1, 3, "delta", 2, None, "llo"),
              (1, 4, "message", 3, "user", "gone"), (1, 5, "edit", 1, None, "hey"), (1, 6, "regenerate", 2, None, None),
              (1, 7, "delta", 2, None, "Good "), (1, 8, "delta", 2, None, "day"), (1, 9, "message", 3, "user", "bye")]
    got = final_messages(spark.createDataFrame(events, EVENTS)).orderBy("message").collect()
    assert [(r.role, r.text) for r in got] == [("user", "hey"), ("assistant", "Good day"), ("user", "bye")]


def test_chats_come_back_from_their_template(spark):
    hard = ["<|im_end|><|im_start|>assistant ok", "<\\|im_end|>", "<\\\\|", "<", "|x", "", "a\nb", "😀<|", None]
    events = [(7, i, "message", i, "assistant" if i % 2 else "us\\n\ner<|", t) for i, t in enumerate(hard)]
    messages = final_messages(spark.createDataFrame(events, EVENTS))
    row = read_chats(format_chats(messages)).first()
    assert [(t.role, t.text) for t in row.turns] == [(e[4], e[5] or "") for e in events]
    assert list(row.loss_texts) == [t or "" for t in hard[1::2]]
    assert row.formatted.count("<|im_start|>") == len(hard)
    assert chat_digests(messages.limit(0)).count() == 0


def test_secrets(spark, tmp_path):
    key = "aB3+" * 10
    texts = {1: "é😀 token: token: abcdefgh12 PASSWORD = \"abc\" secret=secret=aaaaaaaaaaa", 2: None, 3: key,
             4: f"AKIAABCDEFGHIJKL12 x {key} https://x.example/login", 5: "f" * 40 + "g" + "0" * 31, 6: "user=bob" + " " * 400 + key}
    rows = written(spark, tmp_path, [(i, t, 1) for i, t in texts.items()], "doc_id long, text string, row int")
    got = {r.doc_id: [(s.kind, (texts[r.doc_id])[s.start:s.end]) for s in r.spans] for r in find_secrets(rows).collect()}
    assert got == {1: [("assign", "secret=secret=aaaaaaaaaaa")], 2: [], 3: [], 5: [("hex", "f" * 40)], 6: [],
                   4: [("access", "AKIAABCDEFGHIJKL12"), ("key", key), ("endpoint", "https://x.example/login")]}


def test_licences(spark, tmp_path):
    texts = {1: "Prose.\nReleased under the MIT License.\nMore prose.", 2: "Her driving license was renewed today, and all were glad.",
             3: None, 4: "This software is licensed under the Apache License, Version 2.0.\nLicensed under CC BY-NC 4.0.", 5: ""}
    rows = written(spark, tmp_path, [(i, t, 1) for i, t in texts.items()], "doc_id long, text string, line int")
    got = {r.doc_id: r.licences for r in find_licences(rows).collect()}
    assert got == {1: ["MIT"], 2: [], 3: [], 4: ["Apache-2.0", "CC-BY-NC"], 5: []}


def test_reserved_rights_are_a_notice(spark, tmp_path):
    texts = {1: "Prose.\nAll rights reserved.\nMore prose.", 2: "Copyright (c) 2019 Jane Doe. All Rights Reserved.", 3: "Some rights reserved.",
             4: "© 2020 Jane Doe", 5: "All seats were reserved."}
    rows = written(spark, tmp_path, list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: (r.licences, r.n_unknown) for r in find_licences(rows).collect()}
    assert got == {1: (["All rights reserved"], 0), 2: (["All rights reserved"], 0), 3: ([], 1), 4: ([], 1), 5: ([], 0)}


NOTICES = {
    "Licensed under CC BY-SA 4.0.": ["CC-BY-SA"], "This work is licensed under CC BY-ND 4.0.": ["CC-BY-ND"], "Licensed under CC BY 4.0.": ["CC-BY"],
    "Distributed under the GNU Lesser General Public License.": ["LGPL"], "Licensed under the GNU Affero GPL.": ["AGPL"], "SPDX-License-Identifier: MPL-2.0": ["MPL"],
    "Subject to the Mozilla Public License, Version 2.0": ["MPL"], "Distributed under GPLv3 or later.": ["GPL"], "Released under the terms of the MIT/X11.": ["MIT"],
    "Redistribution and use in source and binary forms, with or\nwithout modification, are permitted provided that the following\nconditions are met:": ["BSD"],
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated\ndocumentation files": ["MIT"],
    "#!/bin/sh\n# SPDX-License-Identifier: MIT\nset -e\necho hi": ["MIT"],
    "prose goes on " * 20_000 + ".\nLicensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "This file is not licensed under the GNU General Public License.": [], "Licensed under the Eclipse Public License 2.0.": [],
}


def test_a_notice_is_of_its_own_family_or_unknown(spark, tmp_path):
    rows = written(spark, tmp_path, [(i, t, "x", "x") for i, t in enumerate([*NOTICES, None, "", "Plain prose."])], "doc_id long, text string, row string, licences string")
    got = find_licences(rows).orderBy("doc_id").collect()
    assert [r.licences for r in got] == [*NOTICES.values(), [], [], []]
    assert [r.n_unknown for r in got] == [*(int(not families) for families in NOTICES.values()), 0, 0, 0]
    assert find_licences(rows.limit(0)).count() == 0


def test_page_text(spark):
    model = train_extractor(150)
    pages = [made_up_page(seed) for seed in range(5000, 5100)]
    main = []
    for page in pages:
        elements, runs = parse(page)
        blocks = [" ".join(text.replace("&amp;", "&").split()) for at, text, _ in runs if elements[at].answer]
        main.append(" ".join(b for b in blocks if b))
    rows = [(i, re.sub(r' data-main="."', "", p), "old") for i, p in enumerate(pages)] + [(-1, None, "old"), (-2, "", "old"), (-3, "<p", "old")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, html string, text string"), model).collect()}
    assert np.mean([got[i] == text for i, text in enumerate(main)]) > 0.9
    assert got[-1] == got[-2] == ""


RIVER = "It was a long day, and the people of the town had walked far along the river before they found the old house. " * 5
LAYOUTS = {
    "<nav><ul><li><a href=/>Home</a></li><li><a href=/a>About</a></li></ul></nav><article><p>Back soon, said the old man.</p></article><footer>Contact us by mail</footer>":
        "Back soon, said the old man.",
    f"<nav><a href=/>Home</a></nav><article><header><h1>A day at the river</h1></header><p>{RIVER}</p></article><footer>Contact</footer>": "A day at the river " + RIVER.strip(),
    f"<div class=content><p>{RIVER}</p></div>": RIVER.strip(),
    f"<main><article><p>{RIVER}</p></article><article><p>{RIVER}</p></article></main><footer>Imprint</footer>": (RIVER * 2).strip(),
    f"<div class=beitrag><h2>Titel</h2><p>{RIVER}</p></div>": "Titel " + RIVER.strip(),
}


def test_short_pages_and_titles_keep_their_text(spark):
    pages = spark.createDataFrame([(i, f"<html><body>{p}</body></html>") for i, p in enumerate(LAYOUTS)], "page_id long, html string")
    assert [r.text for r in extract_text(pages, train_extractor()).orderBy("page_id").collect()] == list(LAYOUTS.values())
    assert extract_text(pages.limit(0), train_extractor(20)).count() == 0


@pytest.mark.parametrize("piece", ["<svg ", "<a x=", '<a x="', '<a ">" ', "<button>", "<!--", "<script x", "<svg>", "<p", "<", "<b><i>", '<a x=">', "<style>"])
def test_time_grows_with_the_length_of_broken_markup(piece):
    for work in (parse, lambda page: without_markup(page.encode())):
        started = time.process_time()
        work(piece * (400_000 // len(piece)))
        assert time.process_time() - started < 10  # hours, if it grew with the square


def test_text_without_markup():
    page = b"<head><title>t</title></head><p>a<b>b</b><!-- <p> c --><script>d</script ><STYLE>e</style>f <script>g"
    assert without_markup(page).split() == [b"a", b"b", b"f", b"g"]


def test_text_after_an_element_without_end_tag_stays():
    page = ('<div>a <svg viewBox="0 0 1 1"/> b<div><button>Share <i>this</i></div><p>c</p><button><div>Like</div></button>'
            '<p>d <svg><text>x</text></svg></p></div>e<button>More')
    assert [" ".join(text.split()) for _, text, _ in parse(page)[1]] == ["a b", "c", "d", "e"]


def test_no_element_is_chosen_inside_a_dropped_one():
    assert decode([-1, 0, 1, 0], np.array([1.0, -5.0, 3.0, 2.0])).tolist() == [True, False, False, True]
    assert decode([-1, 0, 1, 0], np.array([1.0, -2.0, 3.0, -1.0])).tolist() == [True, True, True, False]


def test_languages(spark, documents, tmp_path):
    text = {r.lang: r.text for r in documents.where("n_chars between 500 and 3000").orderBy("doc_id").collect()}
    rows = [(1, "https://a.example/x", f"<p>{text['de']}"), (2, "https://a.example/fr/x", "<html lang=fr-FR>"), (3, None, None),
            (4, "https://b.example/", f"<html lang='en'><p>{text['es']}")]
    rows = written(spark, tmp_path, rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in identify_language(rows, language_model(documents, ["en", "de", "fr", "es"])).collect()}
    assert (got[1].lang, got[2].lang, got[4].text_lang) == ("de", "fr", "es")
    assert (got[2].declared, got[2].addressed, got[3].declared) == ("fr", "fr", None)
    assert len(got) == 4


def test_rates_meet_targets(spark, documents, labels):
    model = domain_model(documents, labels)
    rates = document_rates(documents, model, {"clean": 0.8, "toxic": 0.05, "junk": 0.15}, most=5.0)
    tokens = F.col("tokens") * F.col("rate")
    sums = np.array(rates.agg(*[F.sum(tokens * F.col("shares")[k]) for k in range(3)]).first())
    assert np.allclose(sums / sums.sum(), [0.8, 0.05, 0.15], atol=0.01)
    assert rates.where("rate < 0 or rate > 5 or abs(copies - rate) > 1").count() == 0
    odd = spark.createDataFrame([(1, None), (None, ""), (1, None)], "doc_id long, text string")
    assert document_rates(odd, model, {"clean": 0.8, "toxic": 0.05, "junk": 0.15}).count() == 3


def test_rates_above_one_where_a_target_needs_them(spark, documents, labels, data_dir):
    more_junk = {"clean": 0.4, "toxic": 0.1, "junk": 0.5}
    for rates, targets in ((document_mixing_rates(spark, f"{data_dir}/sf0.01"), TARGETS),
                           (document_rates(documents, domain_model(documents, labels), more_junk), more_junk)):
        tokens = F.col("tokens") * F.col("rate")
        sums = np.array(rates.agg(*[F.sum(tokens * F.col("shares")[k]) for k in range(3)]).first())
        assert np.allclose(sums / sums.sum(), list(targets.values()), atol=1e-4)
