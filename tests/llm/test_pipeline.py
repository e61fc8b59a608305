"""The cleaning pipeline, stage by stage, on small invented documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gantry.llm import toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, key string, text_key string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijkl", k=draw.randint(2, 7))) for _ in range(n))


def documents(spark, texts):
    """Rows with columns whose names also occur inside the stages."""
    return spark.createDataFrame([(i, t, "en", "x", len(t or ""), 0.5, "k", "t") for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A corpus in which the made-up word ``zzvile`` marks toxic texts."""
    at, draw = str(tmp_path_factory.mktemp("corpus")), random.Random(5)
    texts, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        words = prose(i, 40).split()
        if toxic:
            words[draw.randrange(40)] = "zzvile"
        texts.append((i, " ".join(words)))
        labels.append((i, 1, int(toxic)))
    item = prose(9001, 30)
    near = prose(9002, 200)
    texts += [
        (1000, "Same clean text " + prose(9003, 30)), (1001, "same CLEAN text " + prose(9003, 30)),
        (1001, "same CLEAN text " + prose(9003, 30)),  # delivered twice
        (1002, near), (1003, near + " end"), (1004, item), (1005, None), (1006, ""), (None, prose(9004, 50)), (2**53 + 1, prose(9005, 50)),
    ]
    documents(spark, texts).write.parquet(f"{at}/documents.parquet")
    spark.createDataFrame([*labels, (None, 1, 1), (5, 1, None)], "doc_id long, quality int, toxic int").write.parquet(f"{at}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{at}/benchmark.parquet")
    return at


def test_every_stage_drops_what_it_should_and_nothing_else(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, after = docs, stage(spark, docs, folder)
        assert after.columns == before.columns, name
        kept = sorted((r.doc_id is None, r.doc_id or 0) for r in after.select("doc_id").collect())
        ids = {i for null, i in kept if not null}
        if name == "toxicity":
            toxic = before.filter("text like '%zzvile%'").count()
            assert after.filter("text like '%zzvile%'").count() <= 0.1 * toxic
            assert after.filter("text not like '%zzvile%' or text is null").count() >= 0.98 * before.filter("text not like '%zzvile%' or text is null").count()
            docs = before.filter("doc_id >= 1000 or doc_id is null or doc_id < 40")  # the later stages are judged on their own input
        else:
            docs = after
        if name == "exact duplicates":
            assert len(kept) == before.count() - 3 and {1001, 1006, 2**53 + 1} <= ids and not {1000, 1005} & ids
        if name == "near duplicates":
            assert len(kept) == before.count() - 1 and 1002 in ids and 1003 not in ids
        if name == "benchmark contamination":
            assert len(kept) == before.count() - 1 and 1004 not in ids and (True, 0) in kept
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == docs.count()


def test_no_documents_pass_every_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


def test_scores_of_held_out_and_odd_documents(spark, folder):
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    got = toxicity.toxicity_scores(docs, labels)
    assert got.count() == docs.count() and got.filter("score is null or score < 0 or score > 1").isEmpty()
    marked = got.filter("held_out").join(docs.select("doc_id", F.col("text").like("%zzvile%").alias("toxic")), "doc_id")
    assert marked.filter(F.col("toxic") == (F.col("predicted") == 1)).count() >= 0.95 * marked.count()
