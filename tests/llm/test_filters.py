"""Toxicity, language and benchmark search on made-up sentences, and the pipeline on the sample tables."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest

import corpus_pipeline
from conftest import tables
from zonalyst.llm import benchmark_leaks, language, queries, token_lengths, toxicity

NEUTRAL = "the committee met on monday and agreed a plan for the new bridge near school with much care".split()


def _sentence(draw, *extra):
    words = draw.choices(NEUTRAL, k=12) + list(extra)
    draw.shuffle(words)
    return " ".join(words) + "."


def test_toxicity_ignores_which_group_a_sentence_names(spark):
    """Made-up labels in which one group stands next to most insults."""
    draw = random.Random(1)
    docs, labels = [], []
    for i in range(600):
        toxic = i % 3 == 0
        group = "muslims" if toxic and i % 2 else "christians" if i % 5 == 0 else "people"
        docs.append((i, _sentence(draw, group, *(["worthless"] if toxic else []))))
        labels.append((i, int(toxic)))
    docs += [(1000, _sentence(draw, "muslims")), (1001, _sentence(draw, "worthless")), (1002, None), (1003, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    model = toxicity.train(frame, spark.createDataFrame([*labels, (5000, None)], "doc_id long, toxic int"))
    score = {r.doc_id: r.score for r in toxicity.scores(frame, model).collect()}
    assert len(score) == len(docs) and all(0 <= s <= 1 for s in score.values())
    assert score[1000] < 0.3 < score[1001] and score[1002] == score[1003] < 0.3
    assert toxicity.below(frame, model, 0.3).where("doc_id >= 1000").count() == 3


def test_toxicity_without_labels(spark):
    frame = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = toxicity.train(frame, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.scores(frame, model).first().score < 0.3


def test_language_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(tables("sf0.01"), "documents.parquet"))
    model = language.train(docs.where("doc_id % 4 != 0"))
    got = language.predict(docs.where("doc_id % 4 = 0"), model).join(docs, "doc_id")
    assert got.where("lang_pred = lang").count() >= 0.97 * got.count()
    odd = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 !?", None)], "doc_id long, text string, lang string")
    assert {(r.lang_pred, r.score) for r in language.predict(odd, model).collect()} == {("und", 0.0)}
    assert language.train(odd) is None and language.predict(odd, None).count() == 3


def test_language_mix_counts_every_document_and_token(spark):
    docs = spark.read.parquet(os.path.join(tables("odd"), "documents.parquet"))
    model = language.train(docs)
    mix = language.language_mix(docs, model, queries.tokenizer_file())
    pred, tokens = language.predict(docs, model), token_lengths.token_lengths(docs, queries.tokenizer_file())
    sources = {r.doc_id: r.source for r in docs.collect()}
    n_tokens = {r.doc_id: r.n_tokens for r in tokens.collect()}
    expected = defaultdict(lambda: [0, 0])
    for r in pred.collect():
        cell = expected[r.lang_pred, sources[r.doc_id]]
        cell[0] += 1
        cell[1] += n_tokens[r.doc_id]
    assert {(r.language, r.source): [r.documents, r.tokens] for r in mix.collect()} == expected


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.6), ("sf0.1", 0.85)])
def test_toxic_documents_that_were_not_learned_from(spark, scale, least):
    """With few labels, documents stay unnoticed whose toxic words no labelled document holds."""
    found = queries.toxicity_scores(spark, tables(scale)).where("held_out")
    labels = spark.read.parquet(os.path.join(tables(scale), "labels.parquet"))
    rows = found.join(labels, "doc_id").where("toxic is not null").select("toxic", "predicted").collect()
    toxic, clean = ([r.predicted for r in rows if r.toxic == k] for k in (1, 0))
    assert sum(toxic) >= least * len(toxic) and sum(clean) <= 0.02 * len(clean)


def _distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        above, row = row, [i]
        for j, t in enumerate(text, 1):
            row.append(min(above[j - 1] + (p != t), above[j] + 1, row[-1] + 1))
    return min(row)


def test_least_distance():
    draw = random.Random(6)
    for _ in range(400):
        a, b = ("".join(draw.choices("abc", k=draw.randint(1, 80))) for _ in range(2))
        assert benchmark_leaks.least_distance(a, b)[0] == _distance(a, b)


def test_benchmark_items_are_found_with_edits(spark):
    item = "Which of the following rivers flows through the old town and ends in the northern sea?"
    edited = item.replace("rivers", "river").replace("old", "odd").upper().replace(" ", "\n ")
    texts = [(1, f"intro {item} outro"), (2, f"x {edited} y"), (3, item[:50]), (4, None), (5, ""), (6, item)]
    docs = spark.createDataFrame([(t, i, "k") for i, t in texts], "text string, doc_id long, item_id string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, "quite another question about stones")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in benchmark_leaks.benchmark_matches(docs, benchmark).collect()}
    assert got == {(1, 7): 0, (2, 7): 2, (6, 7): 0}
    assert {r.doc_id for r in benchmark_leaks.without_matches(docs, benchmark).collect()} == {3, 4, 5}
    assert benchmark_leaks.benchmark_matches(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_pipeline_stages_keep_columns_and_only_remove_rows(spark, scale):
    docs = queries.documents(spark, tables(scale))
    before = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.written(stage(spark, docs, tables(scale)), "stage")
        if stage is not corpus_pipeline.encode:
            assert after.schema == docs.schema
        ids = [r.doc_id for r in after.select("doc_id").collect()]
        assert len(ids) == len(set(ids)) and set(ids) <= before, name
        docs, before = after, set(ids)
    assert before
