"""Text counts against plain loops, boilerplate removal on made-up hosts."""

import random
import re

import pytest

from metaharvest.llm import quality

WORD = r"[^\x20\x09-\x0D]+"


def plain_counts(text):
    words = re.findall(WORD, text or "")
    windows = {}
    for i in range(len(words) - 7):
        windows.setdefault(tuple(words[i : i + 8]), []).append(i)
    inside = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(x in lines[:i] for i, x in enumerate(lines)), "n_repeat_words": len(inside),
    }


def test_counts():
    rng = random.Random(1)
    texts = [None, "", " \n\t", "a", "\x85  x\x1cy", "a b c d e f g h " * 3, "x\n" * 20, "é#*\r\n|<é>"]
    texts += ["".join(rng.choice([" ", "\n", "a", "b", "ab", "é#", " "]) for _ in range(rng.randrange(400))) for _ in range(200)]
    for text in texts:
        assert quality.text_counts(text) == plain_counts(text)


def rows():
    rng = random.Random(3)
    sentence = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    out = []
    for host in ("h", None):
        for i in range(60):
            out.append((len(out), f"Menu  {i} home\n{sentence(30)}\n{sentence(9)}", host, "clean"))
        for i in range(30):
            out.append((len(out), f"menu 7 HOME\n{sentence(3)}\n" + "\n".join(["menu 1 home"] * 12), host, "depleted"))
    copied = [sentence(12) for _ in range(6)]
    for i in range(300):  # near copies of one clean page are no boilerplate
        lines = list(copied)
        lines[i % 6] += f" {sentence(1)}"
        out.append((len(out), "\n".join(lines), "h", "clean"))
    out += [(900, "menu 7 home " * 3 + sentence(40), "other", "clean"), (901, None, "h", "short"), (902, "", None, "short"), (None, None, None, None)]
    return out + [out[0]]


@pytest.mark.parametrize("held_lines", [10, 0])
def test_boilerplate_goes_and_clean_documents_stay(spark, held_lines):
    data = rows()
    docs = spark.createDataFrame(data, "doc_id long, text string, source string, kept string")
    judged = quality.judge_quality(docs, held_lines=held_lines)
    got = judged.collect()
    assert len(got) == len(data)
    assert {(r.row.kept, r.kept) for r in got} == {("clean", True), ("depleted", False), ("short", False), (None, False)}
    kept = quality.keep_good(judged, docs.columns)
    assert kept.schema == docs.schema
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert "Menu" not in texts[0] and texts[0] == data[0][1].split("\n", 1)[1] and texts[900] == data[-5][1]


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))


def removed(spark, texts):
    """Made-up lines that go from texts of one host."""
    docs = spark.createDataFrame([("h", t) for t in texts], "host string, text string")
    gone = {r.line for r in quality.boilerplate_lines(docs, quality.Limits()).collect()}
    return {x for t in texts for x in t.split("\n") if quality.line_key(x, quality.host_seed("h")) in gone}


def test_documents_that_share_a_long_passage_count_in_full(spark):
    rng = random.Random(5)
    notice = words(rng, 70)
    texts = [f"{notice}\n{words(rng, 20)}" for _ in range(30)] + [words(rng, 40) for _ in range(170)]
    assert removed(spark, texts) == {notice}


def test_copies_do_not_raise_the_bar(spark):
    rng = random.Random(6)
    menu, page = words(rng, 5), words(rng, 80)
    texts = [f"{menu}\n{words(rng, 40)}" for _ in range(30)] + [words(rng, 40) for _ in range(10)]
    texts += [page] * 300 + [f"{page} {words(rng, 1)}" for _ in range(300)]
    assert removed(spark, texts) == {menu}


def test_many_documents_suffice_in_a_large_host(spark):
    rng = random.Random(7)
    menu, rare = words(rng, 5), words(rng, 5)
    texts = [f"{menu}\n{words(rng, 30)}" for _ in range(60)] + [f"{rare}\n{words(rng, 30)}" for _ in range(30)]
    assert removed(spark, texts + [words(rng, 30) for _ in range(900)]) == {menu}


def test_too_few_words_stay(spark):
    rng = random.Random(8)
    menu = words(rng, 14)
    data = [(n, f"{menu}\n{words(rng, n)}", "h") for n in [7, 19, 20] + [30] * 30]
    docs = spark.createDataFrame(data, "own int, text string, source string")
    assert {(r.row.own, r.n_left, r.kept) for r in quality.judge_quality(docs).collect()} == {
        (7, 7, False), (19, 19, False), (20, 20, True), (30, 30, True)
    }


@pytest.mark.parametrize("own", [5, 8, 12, 20])
def test_pages_of_a_notice_and_few_words_go_and_near_copies_stay(spark, own):
    rng = random.Random(own)
    notice, page = words(rng, 70), [words(rng, 60), words(rng, 15)]
    data = [(f"{notice}\n{words(rng, own)}", "notice") for _ in range(250)] + [(words(rng, 40), "other") for _ in range(450)]
    for i in range(300):  # copies of a page of two lines with one word changed in either
        lines = [line.split() for line in page]
        lines[i % 2][rng.randrange(15)] = words(rng, 1)
        data.append(("\n".join(map(" ".join, lines)), "copy"))
    docs = spark.createDataFrame([(t, kind, "h") for t, kind in data], "text string, kind string, source string")
    got = {(r.row.kind, r.n_left, r.kept) for r in quality.judge_quality(docs).collect()}
    assert got == {("notice", own, own >= 20 and own * 3 >= 70 + own), ("other", 40, True), ("copy", 75, True)}


def test_verdicts_equal_a_plain_count_of_documents(spark):
    """Without near copies each different text of a host counts once."""
    rng = random.Random(11)
    shared = [words(rng, n) for n in (3, 6, 12, 25, 40)]
    data = []
    for host, n in (("a", 300), ("b", 60), (None, 25)):
        for _ in range(n):
            lines = [words(rng, rng.randrange(15, 40))] + [x for k, x in enumerate(shared) if rng.random() < 0.5 / (k + 1)]
            rng.shuffle(lines)
            data.append((len(data), "\n".join(lines), host))
    data += [(len(data) + i, *row[1:]) for i, row in enumerate(data[:40])]
    limits = quality.Limits()
    texts = {(host, text) for _, text, host in data}
    expected = {}
    for key, text, host in data:
        others = [t.split("\n") for h, t in texts if h == host]
        stay = 0
        for line in text.split("\n"):
            n = sum(line in other for other in others)
            gone = n > limits.line_documents and (n > limits.line_share * len(others) or n > limits.any_share_documents)
            stay += 0 if gone else len(line.split())
        n_words = len(text.split())
        expected[key] = (stay, n_words >= 20 and stay >= max(limits.min_words, limits.min_left * n_words))
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    assert {r.row.doc_id: (r.n_left, r.kept) for r in quality.judge_quality(docs).collect()} == expected
    assert {kept for _, kept in expected.values()} == {True, False}


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert quality.judge_quality(docs).count() == 0
