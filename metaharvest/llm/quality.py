"""Quality rules: counts inside a text, and lines that a host repeats everywhere.

Menus, notices and other boilerplate are lines that many documents of one host
share. Normalised lines are hashed together with their host, the different
documents of each are counted, lines above the limits are removed, and
documents that lose most of their words that way are rejected, as are those
that are too short or repeat themselves.

Copies of one document share all their lines but are no boilerplate, so a
group of copies should count as about one document. Equal texts count once. A
text of which nearly all word runs are also in ``n`` texts of the host counts
as ``1 / n``; one with more words of its own counts in full, however long the
passages that it shares with others. A line that makes up most of a text is
judged by what the text holds beside it: copies agree there, pages that consist
of a notice and a few words of their own do not, and each of those counts.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaharvest.workspace import store

SYMBOLS = "#*$%&|<>"
WINDOW = 8
# A text is compared by this many of its word runs, and is a near copy if at most this share is its own.
SKETCH = 64
OWN_SHARE = 1 / 8
# What a text holds beside its main line is compared by this many pairs of words; copies share at least a quarter.
BESIDE = 16
# Line hashes of 8 bytes that every task may hold; beyond it documents are joined with theirs.
HELD_LINES = 1_000_000
_SPACE = " \t\n\r\x0b\x0c"
_MIX = [pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) | 1 for k in range(WINDOW)]


@dataclass(frozen=True)
class Limits:
    """When a line is boilerplate and a document is rejected.

    A line goes once more than ``line_documents`` different documents of a
    host have it and they are over ``line_share`` of the host's different
    documents, or over ``any_share_documents`` however large the host is. A
    document is depleted if fewer than ``min_words`` words or less than
    ``min_left`` of its words stay.
    """

    line_documents: int = 20
    line_share: float = 0.1
    any_share_documents: int = 40
    min_words: int = 20
    min_left: float = 1 / 3
    max_repeated_percent: int = 30


def _runs(codes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words."""
    out = np.zeros(max(0, len(codes) - length + 1), np.uint64)
    for k in range(length):
        out += codes[k : k + len(out)] * np.uint64(_MIX[k])
    return out ^ (out >> np.uint64(29))


def _word_codes(words: list[bytes]) -> np.ndarray:
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    return (codes + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)


def repeated_words(words: list[bytes]) -> int:
    """Words inside a run of 8 words that the text has at least twice."""
    runs = _runs(_word_codes(words), WINDOW)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    # equal hashes are settled by the words themselves
    again: dict[tuple[bytes, ...], int] = {}
    marks = np.zeros(len(words) + 1, np.int64)
    for at in np.sort(order[np.append(same, False) | np.append(False, same)]).tolist():
        first = again.setdefault(tuple(words[at : at + WINDOW]), at)
        if first != at:
            for start in (first, at):
                marks[start] += 1
                marks[start + WINDOW] -= 1
    return int((np.cumsum(marks) > 0).sum())


def text_counts(text: str | None) -> dict[str, int]:
    """``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` of a text."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(_SPACE)]
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(map(text.count, _SPACE)),
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated_words(words),
    }


def line_key(line: str, host: int) -> int:
    """Signed 64-bit key of a normalised line of a host; 0 for a line without words."""
    plain = re.sub(r"\d+", "0", " ".join(line.lower().split()))
    return xxhash.xxh64_intdigest(plain.encode(), host) - (1 << 63) if plain else 0


def host_seed(host: str | None) -> int:
    return xxhash.xxh64_intdigest(b"" if host is None else b"=" + host.encode())


def _sketch(text: str, length: int, size: int, seed: int) -> np.ndarray:
    """The ``size`` smallest hashes of the text's runs of ``length`` words (of all words if it has fewer)."""
    codes = _word_codes(text.lower().encode().split())
    runs = np.unique(_runs(codes, min(length, len(codes))))[:size] if len(codes) else np.zeros(0, np.uint64)
    return (runs ^ np.uint64(seed)).view(np.int64)


def _main_line(text: str, seed: int) -> tuple[int | None, np.ndarray]:
    """Key of the line that makes up over half of a text, and a sketch of the other lines; None and nothing without one."""
    lines = text.split("\n")
    longest = max(lines, key=len)
    main = line_key(longest, seed) if 2 * len(longest) > len(text) else 0
    if not main:
        return None, np.zeros(0, np.int64)
    return main, _sketch("\n".join(x for x in lines if x != longest), 2, BESIDE, main + (1 << 63))


def host_texts(docs: DataFrame) -> DataFrame:
    """Each different text of (``host``, ``text``).

    Columns: its hash ``document``, its line keys ``lines``, its sketch
    ``runs``, the key ``main`` of the line that makes up over half of it, and a
    sketch ``beside`` of the rest. All keys differ between hosts, those of
    ``beside`` between main lines too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, documents, lines, runs, mains, besides = [], [], [], [], [], []
            for host, text in zip(batch.column("host").to_pylist(), batch.column("text").to_pylist()):
                seed, text = host_seed(host), text or ""
                hosts.append(seed - (1 << 63))
                documents.append(xxhash.xxh64_intdigest(text.encode(), seed) - (1 << 63))
                lines.append(list({line_key(line, seed) for line in text.split("\n")} - {0}))
                runs.append(_sketch(text, 4, SKETCH, seed))
                main, beside = _main_line(text, seed)
                mains.append(main)
                besides.append(beside)
            keys = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(hosts, pa.int64()), pa.array(documents, pa.int64()), pa.array(lines, keys),
                    pa.array(runs, keys), pa.array(mains, pa.int64()), pa.array(besides, keys),
                ],
                ["host", "document", "lines", "runs", "main", "beside"],
            )

    found = docs.mapInArrow(
        run, "host long, document long, lines array<long>, runs array<long>, main long, beside array<long>"
    )
    return found.dropDuplicates(["document"])


def copy_weights(texts: DataFrame) -> DataFrame:
    """(``document``, ``weight``) of the near copies among :func:`host_texts`; the weights of a group add up to about 1."""
    runs = texts.select("document", F.size("runs").alias("n"), F.explode("runs").alias("run"))
    shared = store(runs.groupBy("run").agg(F.count("*").alias("texts")).filter("texts > 1"), "shared-runs")
    # how many texts have each run, in rising order, without the leading ones of the text's own runs
    spare = F.floor(F.col("n") * OWN_SHARE) - (F.col("n") - F.size("texts"))
    return (
        runs.join(shared, "run").groupBy("document", "n").agg(F.sort_array(F.collect_list("texts")).alias("texts"))
        .filter(spare >= 0)
        .select("document", (1 / F.get("texts", spare.cast("int"))).alias("weight"))
    )


def main_line_weights(copies: DataFrame) -> DataFrame:
    """(``document``, ``main_weight``) of near copies (``document``, ``beside``) that agree beside their main line.

    The weight is 1 divided by the number of texts with the same main line
    that share a quarter of what stands beside it; texts that share nothing
    there are left out.
    """
    pairs = copies.select("document", F.size("beside").alias("n"), F.explode("beside").alias("pair"))
    shared = pairs.groupBy("pair").agg(F.count("*").alias("texts")).filter("texts > 1")
    # position of the upper quartile among the shared pairs, which follow the text's own ones
    at = F.floor(F.col("n") * 3 / 4) - (F.col("n") - F.size("texts"))
    return (
        pairs.join(shared, "pair").groupBy("document", "n").agg(F.sort_array(F.collect_list("texts")).alias("texts"))
        .filter(at >= 0)
        .select("document", (1 / F.get("texts", at.cast("int"))).alias("main_weight"))
    )


def boilerplate_lines(docs: DataFrame, limits: Limits) -> DataFrame:
    """(``line``): keys of the lines above the limits, over all rows of (``host``, ``text``)."""
    texts = store(host_texts(docs), "host-texts")
    copies = texts.select("document", "beside").join(copy_weights(texts), "document")
    copies = store(copies.withColumn("alone", F.size("beside") == 0), "near-copies")
    judged = copies.drop("beside").join(main_line_weights(copies.filter("not alone")), "document", "left")
    # a text that is nothing but its main line has nothing beside it to tell it from a copy
    judged = judged.withColumn("main_weight", F.when(F.col("alone"), F.col("weight")).otherwise(F.coalesce("main_weight", F.lit(1.0))))
    weighed = texts.select("host", "document", "lines", "main").join(judged, "document", "left")
    weighed = weighed.fillna(1.0, ["weight", "main_weight"]).select("host", "lines", "main", "weight", "main_weight")
    weighed = store(weighed, "weighed-texts")
    documents = F.round(F.sum("weight"), 6)
    sizes = weighed.groupBy("host").agg(documents.alias("size"))
    counted = (
        weighed.select("host", "main", "weight", "main_weight", F.explode("lines").alias("line"))
        .withColumn("weight", F.when(F.col("line") == F.col("main"), F.greatest("weight", "main_weight")).otherwise(F.col("weight")))
        .groupBy("host", "line").agg(documents.alias("documents"))
        .filter(F.col("documents") > limits.line_documents)
    )
    common = (F.col("documents") > limits.line_share * F.col("size")) | (F.col("documents") > limits.any_share_documents)
    return counted.join(sizes, "host").filter(common).select("line")


def _judge(limits: Limits, held: frozenset[int] | None) -> Callable:
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def one(host: str | None, text: str | None, gone: frozenset[int] | set[int]) -> tuple:
        found = text_counts(text)
        n = found["n_words"]
        failed = n < limits.min_words or 100 * found["n_repeat_words"] > limits.max_repeated_percent * n
        left = n
        if text and gone:
            seed = host_seed(host)
            lines = text.split("\n")
            stay = [line for line in lines if line_key(line, seed) not in gone]
            if len(stay) < len(lines):
                text = "\n".join(stay)
                left = len(text.encode().split())
        kept = not failed and left >= max(limits.min_words, limits.min_left * n)
        return (text, *(found[c] for c in counts), failed, left, kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            gone = [held] * batch.num_rows if held is not None else [set(x or ()) for x in batch.column("gone").to_pylist()]
            rows = [one(*x) for x in zip(batch.column("host").to_pylist(), batch.column("text").to_pylist(), gone)]
            kinds = [pa.string(), *[pa.int64()] * 5, pa.bool_(), pa.int64(), pa.bool_()]
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["row", "text", *counts, "failed", "n_left", "kept"],
            )

    return run


def judge_quality(
    docs: DataFrame,
    text_col: str = "text",
    host_col: str = "source",
    limits: Limits = Limits(),
    held_lines: int = HELD_LINES,
) -> DataFrame:
    """Each row of ``docs`` with its counts and the verdict on it.

    Columns: ``row`` (struct of all columns but the text), ``text`` without
    boilerplate lines, the counts of :func:`text_counts` on the whole text,
    ``failed`` (too short or repetitive by itself), ``n_left`` (words after
    removal) and ``kept``. A NULL or empty text has no words and fails; NULL
    is a host like any other; repeated rows are judged alike.
    """
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in others)).alias("row"),
        F.col(f"`{host_col}`").alias("host"),
        F.col(f"`{text_col}`").alias("text"),
    )
    plain = rows.select("host", "text")
    lines = store(boilerplate_lines(plain, limits), "boilerplate")
    result = f"row {rows.schema['row'].dataType.simpleString()}, text string, n_words long, word_chars long, " \
        "n_symbols long, n_dup_lines long, n_repeat_words long, failed boolean, n_left long, kept boolean"
    if lines.count() <= held_lines:
        return rows.mapInArrow(_judge(limits, frozenset(r.line for r in lines.collect())), result)
    same_text = F.xxhash64("host", "text")
    per_text = (
        _lines_by_text(rows.select(same_text.alias("same"), "host", "text"))
        .join(lines, "line").groupBy("same").agg(F.collect_set("line").alias("gone"))
    )
    joined = rows.withColumn("same", same_text).join(per_text, "same", "left").drop("same")
    return joined.mapInArrow(_judge(limits, None), result)


def _lines_by_text(docs: DataFrame) -> DataFrame:
    """(``same``, ``line``): the different line keys of each different text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, lines = [], []
            for key, host, text in zip(*(batch.column(c).to_pylist() for c in ("same", "host", "text"))):
                own = {line_key(line, host_seed(host)) for line in (text or "").split("\n")} - {0}
                same += [key] * len(own)
                lines += own
            yield pa.RecordBatch.from_arrays([pa.array(same, pa.int64()), pa.array(lines, pa.int64())], ["same", "line"])

    return docs.mapInArrow(run, "same long, line long").distinct()


def keep_good(judged: DataFrame, columns: list[str], text_col: str = "text") -> DataFrame:
    """The kept rows with the columns of the judged table, boilerplate removed from the text."""
    return judged.filter("kept").select(
        *(F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in columns)
    )
