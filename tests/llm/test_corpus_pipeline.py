"""All stages over made-up documents: what goes, what stays, and the ids at the end."""

import os
import random

import sentencepiece

import corpus_pipeline

ABUSE = ["nastyword", "badnameling"]  # made up for the test
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def text(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.choice([2, 4, 7]))) for _ in range(n))


def made_documents():
    """(rows, labels, ids that must stay, groups of copies of which one must stay)."""
    rng = random.Random(4)
    rows, labels, clean = [], [], set()
    for i in range(600):
        words, toxic = text(rng, 60).split(), i % 4 == 0
        if toxic:
            words[rng.randrange(60)] = ABUSE[i % 8 // 4]
        else:
            clean.add(i)
        rows.append((i, " ".join(words)))
        if i % 7:  # the others are judged without a label
            labels.append((i, 1, int(toxic)))
    menu = text(rng, 6)
    for i in range(600, 660):
        clean.add(i)
        rows.append((i, f"{menu}\n{text(rng, 50)}"))
    page = text(rng, 80)
    copies = set(range(700, 730))
    rows += [(i, page.upper() if i % 2 else page) for i in copies]
    rows += [(800, None), (801, ""), (802, "too short"), (803, "same words come again and again here now " * 20)]
    return rows, labels, clean, copies, menu


def test_stages_drop_what_they_should_and_encode_the_rest(spark, tmp_path):
    rows, labels, clean, copies, menu = made_documents()
    table = [(i, t, "en", "site", None if t is None else len(t)) for i, t in rows]
    spark.createDataFrame(table, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    got = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        assert got.setdefault(r.doc_id, r.ids) == r.ids and r.n_ids == len(r.ids)
    assert len(copies & set(got)) == 1
    assert set(got) - copies == clean
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for i, content in rows:
        if i in got:
            assert list(got[i]) == library.encode(content.removeprefix(f"{menu}\n"))


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
