"""Judge urls by host rules and by a weighted vocabulary.

A rule blocks or allows a host, all its subdomains and the paths below a
prefix; the longest rule that fits decides. Other urls are searched for the
vocabulary in one pass of an Aho-Corasick automaton. A term counts where no
letter or digit touches it (``sex`` in ``/sex-shop`` but not in ``essex``).
One strict term blocks a url; soft terms block it once several different ones
occur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRICT_TERMS = (
    "camgirl", "camgirls", "escorts", "hardcore", "hentai", "milf", "porn", "porno", "pornhub", "redtube",
    "sexcam", "sexcams", "xhamster", "xnxx", "xvideos", "xxx",
)
SOFT_TERMS = (
    "adult", "babes", "bet", "betting", "casino", "cialis", "crack", "dating", "erotic", "free", "gambling", "girls",
    "jackpot", "keygen", "lingerie", "naked", "nude", "poker", "sex", "sexy", "slots", "torrent", "viagra", "warez", "webcam",
)


@dataclass(frozen=True)
class Rule:
    """``verdict`` for ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    end = min((i for i in map(rest.find, "/?#") if i >= 0), default=len(rest))
    path = rest[end:].partition("?")[0].partition("#")[0]
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end]), path


def matching_rule(host: str, path: str, rules: dict[str, list[Rule]]) -> Rule | None:
    """The longest rule that fits; ``rules`` holds them by host."""
    labels = host.split(".")
    fits = (r for k in range(len(labels)) for r in rules.get(".".join(labels[k:]), ()) if path.startswith(r.path))
    return max(fits, key=lambda r: (len(r.text), r.text), default=None)


def vocabulary(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    """An automaton of all terms; a term in both lists is strict."""
    found = ahocorasick.Automaton()
    for kind, terms in (("soft", soft), ("strict", strict)):
        for term in terms:
            found.add_word(term.lower(), (kind, term.lower()))
    found.make_automaton()
    return found


def terms_in(url: str, automaton: ahocorasick.Automaton) -> tuple[list[str], list[str]]:
    """The different strict and soft terms of a url, sorted."""
    text = url.lower()
    found: dict[str, set[str]] = {"strict": set(), "soft": set()}
    for end, (kind, term) in automaton.iter(text):
        before, after = text[end - len(term) : end - len(term) + 1] if end >= len(term) else "", text[end + 1 : end + 2]
        if not before.isalnum() and not after.isalnum():
            found[kind].add(term)
    return sorted(found["strict"]), sorted(found["soft"])


def judge_urls(
    pages: DataFrame,
    rules: list[Rule],
    url_col: str = "url",
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    soft_limit: int = 3,
) -> DataFrame:
    """Each row of ``pages`` as struct ``row``, with the verdict on its url.

    Adds ``host``, ``path``, ``rule`` (text of the rule that decided, or
    NULL), ``strict_terms``, ``soft_terms`` and ``verdict`` (``allow`` or
    ``block``). ``soft_limit`` different soft terms block a url. A NULL url
    has empty host and path and is allowed. Rows keep their number and order.
    """
    if not strict and not soft:
        raise ValueError("the vocabulary is empty")
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)

    def judge(url: str | None, automaton: ahocorasick.Automaton) -> dict:
        host, path = split_url(url)
        rule = matching_rule(host, path, by_host)
        hard, mild = terms_in(url or "", automaton)
        blocked = bool(hard) or len(mild) >= soft_limit
        return {
            "host": host, "path": path, "rule": rule and rule.text, "strict_terms": hard, "soft_terms": mild,
            "verdict": rule.verdict if rule else "block" if blocked else "allow",
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = vocabulary(strict, soft)
        for batch in batches:
            judged = pa.array([judge(u, automaton) for u in batch.column("url").to_pylist()], verdict_type)
            yield pa.RecordBatch.from_arrays([batch.column("row"), *judged.flatten()], ["row", *fields])

    fields = ["host", "path", "rule", "strict_terms", "soft_terms", "verdict"]
    kinds = ["array<string>" if f.endswith("terms") else "string" for f in fields]
    verdict_type = pa.struct([(f, pa.list_(pa.string()) if f.endswith("terms") else pa.string()) for f in fields])
    packed = pages.select(
        F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("row"), F.col(f"`{url_col}`").alias("url")
    )
    row_type = packed.schema["row"].dataType.simpleString()
    return packed.mapInArrow(run, f"row {row_type}, " + ", ".join(f"{f} {k}" for f, k in zip(fields, kinds)))
