"""Licence notices against a search of whole texts without candidates.
All texts are made up."""

from __future__ import annotations

import random
import re

import regex

from crawlframe.llm.license_notices import NAMES, NOTICES, find_notices

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = {c: c + 32 for c in range(65, 91)}
PARTS = [
    "mit", "license", "MIT License", "apache", "General", "Public", "é", "漢", "license.", "x", "9", "_", "ſ", "relicensed",
    "Licensed under CC BY-NC 4.0.", "Releasd under the MIT Licence.", "licensed under the GNU Genral\nPublic License,", "Licensed under the Apache License, Version 2.0",
]


def test_places_match_a_full_search(spark):
    rng = random.Random(8)
    texts = ["".join(rng.choice(PARTS) + rng.choice([" ", "", "\n", ", "]) for _ in range(rng.randint(0, 30))) for _ in range(600)]
    texts += ["", " \n", "mit license", "MIT-LICENSE", "smit license", "x " * 100_000 + "apache license", None]
    frame = spark.createDataFrame([(k, t, "a", 1) for k, t in enumerate(texts)] + [(None, "mit license", "a", 1)], "doc_id long, text string, found string, n_words int")
    rows = find_notices(frame.repartition(3)).collect()
    assert len(rows) == len(texts)
    fuzzy = 0
    for row in rows:
        text = texts[row.doc_id] or ""
        words = WORDS.findall(text.translate(LOWER))
        assert row.n_words == len(words)
        exact = [(k, x.label) for x in NAMES for k in range(len(words)) if words[k : k + len(x.words.split())] == x.words.split()]
        assert sorted((f.first_word, f.label) for f in row.found if f.allowed == 0) == sorted(exact)
        for notice in NOTICES if len(words) < 1000 else []:
            near = regex.search(r"(?<!\S)(?:%s){e<=%d}(?!\S)" % (notice.words, notice.errors), " ".join(words))
            assert any(f.notice == notice.words for f in row.found) == bool(near)
            fuzzy += bool(near)
        for f in row.found:
            assert f.errors <= f.allowed and (f.errors or " ".join(WORDS.findall(text[f.start : f.end].translate(LOWER))) == f.notice)
    assert fuzzy > 100


def test_empty_table(spark):
    assert find_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0
