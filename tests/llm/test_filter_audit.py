"""The audit against running every order of the filters document by document."""

import random
import re
from itertools import permutations

from metaharvest.llm import filter_audit

COLUMNS = "doc_id long, text string, lang string, mask string, part int"


def failures(rows):
    """The letters each row fails, worked out text by text."""
    first = {}
    for number, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        first.setdefault(text or "", number)
    out = []
    for number, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": number != first[text],
        }
        out.append({k for k, v in fails.items() if v})
    return out


def brute_force(rows, labels):
    want, fails = {}, failures(rows)
    for part in {r[2] or "" for r in rows}:
        own = [(r, f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        removed = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                out = [r for r, f in left if letter in f]
                left = [(r, f) for r, f in left if letter not in f]
                failing = sum(letter in f for _, f in own)
                removed[letter] += len(out)
                good, toxic = (sum(labels.get(r[0], (0, 0))[k] == 1 for r in out) for k in (0, 1))
                want[part, "".join(order), step] = [len(left), len(out), failing - len(out), sum(f == {letter} for _, f in own), good, toxic]
        for (p, order, step), row in want.items():
            if p == part:
                row.append(removed[order[step - 1]])
    return want


def test_every_order_equals_running_it(spark):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)] + ["é\x85x", "ÀB", "NASA", "日本"]
    texts = [None, "", " \t ", "A", "#", "x" * 50_000] + [" ".join(rng.choices(words[: rng.choice([30, 404])], k=rng.randrange(80, 130))) for _ in range(30)]
    texts += [t.upper() for t in texts[8:14]] + [t + " 5%" for t in texts[10:20]]
    rows = [(k, rng.choice(texts), rng.choice(["en", "de", None, ""]), "own", 7) for k in range(300)]
    labels = {k: (rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 330, 2)}
    docs = spark.createDataFrame(rows, COLUMNS)
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] * 2, "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs.repartition(5), marks).collect()
    want = brute_force(rows, labels)
    assert len(got) == len(want) == 3 * 600
    for r in got:
        assert want[r.part, r.filter_order, r.step] == [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley]


def test_repeated_rows_rows_without_id_and_no_rows(spark):
    text = " ".join(f"word{k}" for k in range(120))
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(4, text, "en", "", 0), (4, text, "en", "", 0), (None, text, "en", "", 0)], COLUMNS)
    last = filter_audit.audit_filters(docs, marks).filter("step = 5 and filter_order = 'ABCDE'").first()
    assert (last.kept, last.removed, last.shapley) == (1, 2, 240)
    assert filter_audit.audit_filters(docs.limit(0), marks).count() == 0
