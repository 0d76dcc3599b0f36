"""The corpus pipeline over small made-up documents, stage by stage."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

KEPT, COPY, PASSAGE, SECRET, JUNK = "kept", "copy", "passage", "secret", "junk"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of documents, labels and benchmark items, and what each document is."""
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghilmnoprstu") for _ in range(rng.randint(3, 8))) for _ in range(4000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    item = prose(30)
    texts = [(KEPT, prose(rng.randint(60, 200))) for _ in range(200)]
    texts += [(JUNK, " ".join(str(rng.randrange(10**4)) + "!!" for _ in range(rng.randint(60, 200)))) for _ in range(200)]
    texts += [(COPY, texts[3][1]), (COPY, texts[4][1] + " again"), (PASSAGE, f"{prose(80)} {item} {prose(80)}"), (KEPT, prose(100_000))]
    # Made-up credentials; one stands at the end of a text of more than half a megabyte.
    texts += [(SECRET, f"{prose(n)} password: hunter2hunter2") for n in (50, 100_000)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, text, f"s{i % 3}", i, "x", 0.5) for i, (_, text) in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, name long, tag string, score double")
    documents.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(kind != JUNK)) for i, (kind, _) in enumerate(texts[:400]) if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, [kind for kind, _ in texts]


@pytest.mark.parametrize(("stage", "gone"), [("quality", JUNK), ("near duplicates", COPY), ("benchmark passages", PASSAGE), ("secrets", SECRET)])
def test_a_stage_drops_its_own_kind_alone(spark, corpus, stage, gone):
    folder, kinds = corpus
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    kept = dict(corpus_pipeline.STAGES)[stage](spark, documents, folder)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, kind in enumerate(kinds) if kind != gone}


def test_the_mix_holds_what_all_stages_keep(spark, corpus):
    folder, kinds = corpus
    mix = corpus_pipeline.run(spark, folder)
    assert mix.columns == ["doc_id", "text", "source", "name", "tag", "score", "slot", "start"]
    found = {r["doc_id"] for r in mix.select("doc_id").distinct().collect()}
    kept = {i for i, kind in enumerate(kinds) if kind == KEPT}
    assert found <= kept and len(found) > len(kept) / 2
