from __future__ import annotations

import re

from ledgerlens.llm import license_scan
from ledgerlens.llm.queries import LICENSE_PHRASES

TEXTS = [
    None, "", "no rights", "All Rights Reserved.", "all rights, reserved all-rights\nreserved", "cc by cc by-sa CC-BY 4.0", "éall rights reserved",
    "Licensed under the Apache License, Version 2.0.", "GNU Lesser General Public License", "the GNU General Public License, version 3, all rights reserved",
    "SPDX-License-Identifier: MIT", "x " * 30000 + "cc by", "\U0001f600 cc \U0001f600 by", "Permission is hereby granted, free of charge, to any person obtaining a copy",
]


def test_phrases_match_a_plain_loop_and_signatures_add_labels(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs, LICENSE_PHRASES).collect()}
    for i, text in enumerate(TEXTS):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = sorted(
            (start, label) for phrase, label in LICENSE_PHRASES.items() for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split())
        assert got[i].n_words == len(words)
        assert sorted((d.first_word, d.label) for d in got[i].detections if d.phrase) == places
    labels = {i: {d.label for d in r.detections if not d.phrase} for i, r in got.items()}
    assert labels[2] == set() and labels[7] == {"apache-2.0"} and labels[8] == {"lgpl"}
    assert labels[9] == {"gpl-3.0", "reserved"} and labels[10] == {"mit"} and labels[13] == {"mit"}
    assert 200 <= len(license_scan.default_signatures())


def _labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = license_scan.scan_licenses(docs, {}).collect()
    return [{d.label for d in r.detections} for r in sorted(found, key=lambda r: r.doc_id)]


def test_names_and_short_forms_are_found_alone(spark):
    expected = {
        "Open Database License": "odbl", "Creative Commons Zero": "cc0", "Simplified BSD": "bsd-2-clause", "3-clause BSD": "bsd-3-clause",
        "GPLv3": "gpl-3.0", "Apache-2.0": "apache-2.0", "LGPL-2.1": "lgpl-2.1", "released under the MIT licence": "mit", "Mozilla Public License, v. 2.0": "mpl-2.0",
    }
    assert _labels(spark, list(expected)) == [{label} for label in expected.values()]


def test_every_wording_of_every_notice_is_found_alone(spark):
    wanted = [(w, label) for label, notices in license_scan.NOTICES.items() for n in notices.split("; ") for w in license_scan.wordings(n)]
    got = _labels(spark, [w for w, _ in wanted])
    assert [(w, found) for (w, label), found in zip(wanted, got) if found != {label}] == []


def test_suppression_equals_a_search_of_all_accepted_spans():
    # Made-up rules that match nested, equal and overlapping stretches.
    phrases = ["a b", "b c d", "a b c", "c", "d a", "b c", "d a b c d", "a b c d"]
    gated = {b" ": [(i, str(i), re.compile(f" {p}(?= )".encode())) for i, p in enumerate(phrases)]}
    line = (" a b c d a b c c d b a b d a b c d" * 3 + " ").encode()
    hits = sorted((i, m.start(), m.end(), label) for i, label, p in gated[b" "] for m in p.finditer(line))
    accepted = []
    for _, start, end, label in hits:
        if not any(a <= start and end <= b for a, b, _ in accepted):
            accepted.append((start, end, label))
    expected = [(line.count(b" ", 0, start), label) for start, _, label in sorted(accepted)]
    assert [(d["first_word"], d["label"]) for d in license_scan._detect(line, [], gated)] == expected


def test_many_notices_in_one_text_take_time_in_proportion(spark):
    text = "Licensed under the Apache License, Version 2.0. All rights reserved. MIT License. " * 12000
    row = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id int, text string"), {}).first()
    assert len(row.detections) == 36000
