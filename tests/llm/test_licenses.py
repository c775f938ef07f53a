"""Licence notices planted in made-up texts."""

import random
import re

from metaharvest.llm.licenses import TEMPLATES, LicenceScanner, scan_licences


def noise(rng, n):
    return " ".join("".join(rng.choices("aeinorst", k=rng.randrange(2, 9))) for _ in range(n))


def test_every_template_is_found_in_long_texts():
    rng, scanner = random.Random(1), LicenceScanner()
    for name, wording in TEMPLATES:
        for text in (wording, f"{noise(rng, 500)}\n{wording.upper()}\n{noise(rng, 500)}", noise(rng, 3000) + " " + wording.replace(" ", "\n", 2)):
            found = scanner.scan(text)
            assert [f["licence"] for f in found] == [name], text[:80]
            assert not found[0]["missing"] and not found[0]["added"]
            assert text[found[0]["start"] : found[0]["end"]].split()[0].lower() == wording.split()[0].lower()


def test_wording_differences_decide():
    scanner = LicenceScanner()
    assert scanner.scan("Licensed under the Apache License, Version 3.0.") == []
    assert scanner.scan("The driver lost a licence; all our rights are reserved.") == []
    long = next(w for n, w in TEMPLATES if n == "BSD")
    changed = scanner.scan(long.replace("source and binary", "source or binary"))
    assert [(f["licence"], f["missing"], f["added"]) for f in changed] == [("BSD", ["and"], ["or"])]
    assert [f["licence"] for f in scanner.scan("All rights reserved.\nReleased under the MIT License.")] == ["all-rights-reserved", "MIT"]


def test_notices_in_comments():
    """Made-up comment blocks: every template is found whatever marks and blanks its lines begin with."""
    scanner = LicenceScanner()
    assert [f["licence"] for f in scanner.scan("# Licensed under the\n#           MIT License.")] == ["MIT"]
    for name, wording in TEMPLATES:
        words = wording.split(" ")
        for mark in ("\n#        ", "\n   *  ", "\r\n// "):
            lines = mark.join(" ".join(words[k : k + 4]) for k in range(0, len(words), 4))
            assert [f["licence"] for f in scanner.scan(f"x = 1{mark}{lines}\n\ny = 2")] == [name], wording


def test_against_comparing_every_place():
    """A template is found exactly if its words stand somewhere in the text, one after another."""
    rng, scanner = random.Random(4), LicenceScanner(max_changed=0)
    short = [t for t in TEMPLATES if len(t[1].split()) < 15]
    plain = lambda text: "".join(f" {w} " for w in re.findall(r"\w+(?:[.-]\w+)*", text.lower()))
    for _ in range(150):
        parts = [" ".join(rng.choice(short)[1].split()[rng.choice([0, 0, 1]) :]) for _ in range(3)]
        text = f" {noise(rng, 6)} ".join(parts)
        want = {name for name, wording in short if plain(wording) in plain(text)}
        assert {f["licence"] for f in scanner.scan(text)} == want, text


def test_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "All rights reserved.", "c"), (3, "All rights reserved.", "c"), (None, "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, notices string")
    got = scan_licences(docs).collect()
    assert sorted((r.row.notices or "", len(r.notices)) for r in got) == [("", 0), ("a", 0), ("b", 0), ("c", 1), ("c", 1)]
    assert scan_licences(docs.limit(0)).count() == 0
