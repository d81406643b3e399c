import random

import pytest
from pyspark.sql import functions as F

from groupstats.llm import queries
from groupstats.llm.embedding_classifier import train_text_classifier
from groupstats.llm.labels import labelled_sample
from groupstats.llm.tables import read
from groupstats.llm.toxicity import TermAutomaton, ToxicityModel, allowed_edits, train_toxicity_model

SAMPLE = "text string, label int"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, left = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(left[j] + 1, row[-1] + 1, left[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distances():
    rng = random.Random(4)
    terms = ["abcab", "bca", "cabbacabba", "abcabc", "aabbcc"]
    automaton = TermAutomaton(terms)
    for _ in range(4000):
        word = "".join(rng.choices("abcd", k=rng.randint(0, 12)))
        near = [(distance(word, t), t) for t in terms]
        near = [x for x in near if x[0] <= allowed_edits(x[1])]
        assert automaton.find(word) == (min(near)[::-1] if near else None), word


def test_quoted_and_reported_terms_count_less():
    # Invented sentences with a mild stand-in for a toxic term.
    model = ToxicityModel(["blockhead"])
    direct, quoted, told, spelled, clean = model.evidence(
        ["you blockhead", 'a "blockhead" is', "he said blockhead", "you blockhed", "you there"])
    assert direct[0] == 1 and quoted[0] == told[0] == 0.25 and spelled[:2] == (0, 1) and clean == (0, 0, 0)


def test_terms_disguised_at_the_first_letter_are_found():
    # Invented misspellings of a mild stand-in for a toxic term.
    model = ToxicityModel(["blockhead"])
    assert [e[:2] for e in model.evidence(["you plockhead", "you lockhead", "you xblockhead"])] == [(0, 1)] * 3


@pytest.mark.parametrize("query, label", [("toxicity_scores", "toxic"), ("quality_scores", "quality")])
def test_held_out_accuracy(spark, data_root, query, label):
    folder = f"{data_root}/sf0.1"
    scores = getattr(queries, query)(spark, folder)
    rows = scores.join(read(spark, folder, "labels"), "doc_id").where("held_out").select("predicted", label).collect()
    assert len(rows) > 500
    assert sum(r[0] == r[1] for r in rows) / len(rows) >= 0.97
    assert all(any(r[0] == r[1] == value for r in rows) for value in (0, 1))


@pytest.mark.parametrize("train", [train_text_classifier, train_toxicity_model])
def test_odd_texts_and_samples(spark, train):
    texts = spark.createDataFrame([(None, 1), ("", 2), ("x" * 300000, 3), ("a b " * 50000, 4)], "text string, label long")
    for rows in ([], [("good words here", 1)], [("good words here", 1), ("", 0), ("!!! ###", 0)] * 3):
        model = train(spark.createDataFrame(rows, SAMPLE))
        scores = texts.select(model.score(F.col("text")).alias("s")).collect()
        assert len(scores) == 4 and all(0 <= r.s <= 1 for r in scores)
    assert texts.limit(0).select(model.score(F.col("text"))).count() == 0


def test_sample_skips_conflicts_and_nulls(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (None, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, 0), (3, 1), (None, 1)], "doc_id long, quality int")
    rows = labelled_sample(docs, labels, "quality", 5).collect()
    assert sorted(map(tuple, rows)) == [("", 0), ("a", 1)]
