"""Licence scan: fixed phrases against a plain search, and how rules suppress each other."""

from __future__ import annotations

import re

import pytest

from sample_texts import ODD_TEXTS, documents, lower, prose
from voltaic.llm.license_rules import PHRASES, signatures
from voltaic.llm.licenses import WORD, Rules, license_report, scan_licenses, standing


def phrases_in(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    places = [(i, label) for label, phrase in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fixed_phrases_on_given_documents(spark, data_root, folder):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
    rows = license_report(spark, f"{data_root}/{folder}").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == phrases_in(texts[r["doc_id"]])
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def detections(spark, texts: list) -> list[list[str]]:
    return [[d["label"] for d in r["detections"]] for r in scan_licenses(documents(spark, texts)).orderBy("doc_id").collect()]


def test_rules_find_what_texts_declare(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: GPL-3.0-or-later", f"{prose(50, 1)} MIT license {prose(50, 2)}", "CC BY-SA 4.0",
        "Permission is hereby granted, free of charge, to any person obtaining a copy", "A permit, a licence plate and an apache helicopter", "GNU General Public License version 2 and the MPL 2.0",
    ]
    assert detections(spark, texts) == [["Apache-2.0"], ["GPL-3.0"], ["MIT"], ["CC-BY-SA-4.0"], ["MIT"], [], ["GPL-2.0", "MPL-2.0"]]


@pytest.mark.parametrize("text, label", [
    ("Apache-2.0", "Apache-2.0"), ("MPL 2.0", "MPL-2.0"), ("LGPL 2.1", "LGPL-2.1"), ("AGPLv3", "AGPL-3.0"), ("GPLv2+", "GPL-2.0"), ("MIT licensed", "MIT"), ("a BSD license", "BSD"),
    ("License: MIT", "MIT"), ('"license": "BSD-3-Clause"', "BSD-3-Clause"), ("License :: OSI Approved :: MIT License", "MIT"), ("released under the 3-clause BSD license", "BSD-3-Clause"),
    ("CC BY-SA 3.0", "CC-BY-SA-3.0"), ("https://creativecommons.org/licenses/by/4.0/", "CC-BY-4.0"), ("GNU Lesser General Public License v2.1", "LGPL-2.1"),
])
def test_common_wordings(text, label):
    assert {d[0] for d in standing(Rules().detect(WORD.findall(text.lower().encode())))} == {label}


def test_odd_rows(spark):
    rows = scan_licenses(documents(spark, ODD_TEXTS)).collect()
    assert len(rows) == len(ODD_TEXTS) and not any(r["detections"] for r in rows)
    assert scan_licenses(documents(spark, [])).count() == 0


def spellings(parts) -> list[str]:
    """Every text that a parsed rule matches."""
    texts = [""]
    for kind, value in parts:
        match str(kind):
            case "LITERAL":
                ends = [chr(value)]
            case "IN":
                ends = [chr(c) for _, c in value]
            case "BRANCH":
                ends = [text for branch in value[1] for text in spellings(branch)]
            case "SUBPATTERN":
                ends = spellings(value[3])
            case "MAX_REPEAT":
                ends = ["", *spellings(value[2])]
        texts = [text + end for text in texts for end in ends]
    return texts


def test_keywords_hide_no_match():
    rules = Rules()
    assert len(rules.all) > 200
    for label, priority, _, pattern, confidence in signatures():
        assert 0 <= priority <= 3 and 0 < confidence <= 1, label
        for text in spellings(re._parser.parse(pattern)):
            words = text.encode().split(b" ")
            found = rules.detect(words)
            assert found == rules.matches(words, range(len(rules.all))), text
            assert (label, priority, 0, len(words) - 1, confidence) in found, text
