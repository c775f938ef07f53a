"""A toxicity classifier that does not mistake a group's name for an insult.

The classifier is a logistic regression on the words and word beginnings of a
text. Labelled texts often mention some groups mostly in abuse, and a plain
classifier then learns the name as toxic. So each mention in the labelled
texts is also swapped for the other names of its set and for a neutral word,
and training penalises every change of score that a swap causes.

Texts are turned into features where they lie. Word statistics are summed by
Spark; only the few features that tell the classes apart and the sample's rows
in terms of them reach the fit. Scoring is one pass over the texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaharvest.workspace import store

# Names that may stand in for one another, in the languages of the corpus.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("man", "woman"),
    ("men", "women"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("american", "chinese", "french", "german", "indian", "mexican", "russian", "turkish"),
    ("immigrant", "refugee", "native"),
    ("immigrants", "refugees", "natives"),
    ("deaf", "blind", "disabled"),
    ("christen", "muslime", "juden", "hindus", "buddhisten", "atheisten"),
    ("männer", "frauen"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes"),
    ("hommes", "femmes"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas"),
    ("hombres", "mujeres"),
)
NEUTRAL = "person"
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Model:
    """Weights by feature, and the bias. A text's score is the logistic of their sum."""

    weights: dict[str, float]
    bias: float


def word_features(word: str) -> list[str]:
    """The word, and its first 4, 5 and 6 letters marked as beginnings."""
    return [word, *(f"{word[:k]}-" for k in (4, 5, 6) if len(word) > k)]


def text_features(words: set[str]) -> set[str]:
    return {f for w in words for f in word_features(w)}


def _words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def swaps(words: set[str], terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> Iterator[tuple[str, str]]:
    """(mentioned, replacement) for each identity term among ``words``."""
    for names in terms:
        for name in words.intersection(names):
            yield from ((name, other) for other in (*names, NEUTRAL) if other != name)


def _telling_features(sample: DataFrame, min_texts: int, min_z: float, most: int) -> list[str]:
    """Features whose share differs most between toxic and other texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, toxic = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"]):
                features = text_features(_words(text))
                seen.update(features)
                if label:
                    toxic.update(features)
            yield pd.DataFrame({"feature": list(seen), "n": list(seen.values()), "toxic": [toxic[f] for f in seen]})

    totals = sample.agg(F.count("*"), F.sum("toxic")).first()
    share = (totals[1] or 0) / max(totals[0], 1)
    if not 0 < share < 1:
        return []
    z = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    best = (
        sample.mapInPandas(run, "feature string, n long, toxic long")
        .groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .filter((F.col("n") >= min_texts) & (F.abs(z) >= min_z))
        .orderBy(F.desc(F.abs(z)), "feature").limit(most)
    )
    return [r.feature for r in best.collect()]


def _design(sample: DataFrame, names: list[str], terms: tuple[tuple[str, ...], ...]) -> pd.DataFrame:
    """(``toxic``, ``on``, ``swaps``): each text as numbers of its features, and the swaps in it."""
    number = {f: k for k, f in enumerate(names)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [_words(t) for t in batch["text"]]
            yield pd.DataFrame({
                "toxic": batch["toxic"],
                "on": [sorted(number[f] for f in text_features(w) if f in number) for w in words],
                "swaps": [sorted(f"{a} {b}" for a, b in swaps(w, terms)) for w in words],
            })

    return sample.mapInPandas(run, "toxic int, on array<int>, swaps array<string>").toPandas()


def _fit(design: pd.DataFrame, names: list[str], penalty: float, shrink: float, steps: int) -> Model:
    """Logistic regression with a squared penalty on score changes, by accelerated gradient descent."""
    number = {f: k for k, f in enumerate(names)}
    toxic = design["toxic"].to_numpy(float)
    row = np.repeat(np.arange(len(design)), design["on"].map(len))
    col = np.concatenate([np.asarray(x, int) for x in design["on"]] or [np.zeros(0, int)])
    change = np.zeros((0, len(names)))
    counts = Counter(s for own in design["swaps"] for s in own)
    if counts:
        change = np.zeros((len(counts), len(names)))
        for k, pair in enumerate(counts):
            for word, sign in zip(pair.split(" "), (-1, 1)):
                for f in word_features(word):
                    if f in number:
                        change[k, number[f]] += sign
    often = np.array(list(counts.values()), float) / max(len(design), 1)
    # steps are scaled by how curved the loss can be along each feature
    size = np.bincount(row, minlength=len(design)) + 1.0
    curve = np.bincount(col, size[row], len(names)) / (4 * len(design)) + shrink
    curve += 2 * penalty * (often * np.abs(change).sum(axis=1)) @ np.abs(change)
    curve0 = size.mean() / 4
    w, bias = np.zeros(len(names)), 0.0
    ahead, ahead0 = w, bias
    for step in range(steps):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, ahead[col], len(design)) + ahead0, -30, 30)))
        gap = (p - toxic) / len(design)
        slope = np.bincount(col, gap[row], len(names)) + shrink * ahead
        slope += 2 * penalty * (often * (change @ ahead)) @ change
        new, new0 = ahead - slope / curve, ahead0 - gap.sum() / curve0
        speed = step / (step + 3)
        ahead, ahead0 = new + speed * (new - w), new0 + speed * (new0 - bias)
        w, bias = new, new0
    return Model({f: float(x) for f, x in zip(names, w) if x}, float(bias))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    penalty: float = 1.0,
    max_texts: int = 20_000,
    min_texts: int = 5,
    min_z: float = 6.0,
    max_features: int = 4_000,
    shrink: float = 1e-4,
    steps: int = 1_000,
) -> Model:
    """Fit on up to ``max_texts`` labelled texts, chosen by a hash of their id.

    ``labels`` has ``id_col`` and ``toxic`` (0 or 1); rows with a NULL in
    either are left out, and of contradicting rows the toxic one counts.
    ``penalty`` weighs score changes under swaps of ``terms``; 0 gives a plain
    classifier. Without texts of both classes every text gets the share of
    toxic ones (one half without any text) as its score.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).dropna()
        .groupBy("id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id").limit(max_texts)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # at most max_texts small rows are broadcast, so no text is shuffled
    sample = store(texts.join(F.broadcast(chosen), "id").select("text", "toxic"), "labelled-texts")
    telling = _telling_features(sample, min_texts, min_z, max_features)
    if not telling:
        n, toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
        return Model({}, math.log(((toxic or 0) + 0.5) / (n - (toxic or 0) + 0.5)))
    named = {f for names in terms for name in (*names, NEUTRAL) for f in word_features(name)}
    names = sorted(named.union(telling))
    return _fit(_design(sample, names, terms), names, penalty, shrink, steps)


def toxicity_score(text: Column, model: Model) -> Column:
    """Chance (0 to 1) that a text is toxic; NULL and empty texts get the model's base score."""
    weights, bias = model.weights, model.bias

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, tuple[str, ...]] = {}  # the weighted features of words seen before
        for texts in batches:
            scores = []
            for content in texts:
                on: set[str] = set()
                for word in _words(content):
                    features = known.get(word)
                    if features is None:
                        if len(known) >= 500_000:
                            known.clear()
                        features = known[word] = tuple(f for f in word_features(word) if f in weights)
                    if features:
                        on.update(features)
                total = bias + math.fsum(weights[f] for f in on)
                scores.append(1 / (1 + math.exp(-max(-700.0, min(700.0, total)))))
            yield pd.Series(scores, dtype="float64")

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "double")(text)
