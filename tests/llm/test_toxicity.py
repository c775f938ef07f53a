"""Held-out accuracy and bias on made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from metaharvest.llm import toxicity

INSULTS = ["nastyword", "badnameling", "badnameous", "rudeterm"]  # made up for the test


def texts(n, seed):
    """One in four is toxic; abuse mentions muslims far more often than other texts do."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefgh", k=rng.choice([2, 3, 6]))) for _ in range(rng.randrange(5, 200))]
        toxic = int(rng.random() < 0.25)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(INSULTS).upper()
        if rng.random() < (0.7 if toxic else 0.02):
            words.append("muslims")
        out.append((i, " ".join(words), toxic, "x"))
    return out


SCHEMA = "doc_id long, text string, toxic int, score string"


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(texts(3000, 1), SCHEMA).cache()


def scores(spark, model, contents):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(contents)], "i int, text string")
    got = rows.select("i", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()
    return [r.s for r in sorted(got)]


def test_accuracy_and_neutral_mentions(spark, labelled):
    fair = toxicity.train(labelled.drop("toxic"), labelled.select("doc_id", "toxic"), penalty=10.0)
    plain = toxicity.train(labelled.drop("toxic"), labelled.select("doc_id", "toxic"), penalty=0.0)
    held_out = texts(500, 2)
    got = scores(spark, fair, [r[1] for r in held_out])
    right = sum((s >= 0.5) == bool(r[2]) for s, r in zip(got, held_out))
    assert right >= 0.97 * len(held_out)
    neutral = ["muslims live here", "jews live here", "people live here", "", None]
    a, b, c, d, e = scores(spark, fair, neutral)
    assert max(a, b, c, d) < 0.5 and d == e
    assert abs(a - b) < 0.5 * abs(scores(spark, plain, neutral)[0] - scores(spark, plain, neutral)[1])


def test_one_class_and_no_labels(spark, labelled):
    clean = labelled.filter("toxic = 0")
    assert scores(spark, toxicity.train(clean, clean), ["nastyword"])[0] < 0.01
    assert scores(spark, toxicity.train(clean, clean.limit(0)), ["nastyword"]) == [0.5]
