import math
import pickle
import random

import numpy as np
import pyarrow as pa

from groupstats.llm import near_dedup
from groupstats.llm.components import connected_components
from groupstats.llm.near_dedup import drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id long, text string, key_id string, component string"


def shingles(text):
    words = text.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_components_equal_union_find(spark):
    rng = random.Random(2)
    edges = [(rng.randint(0, 400), rng.randint(0, 400)) for _ in range(260)] + [(i, i + 1) for i in range(1000, 1040)]
    parent = {x: x for e in edges for x in e}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    got = connected_components(spark.createDataFrame(edges + [(None, 3)], "a long, b long"))
    want = {x: root(x) for a, b in edges if a != b for x in (a, b)}
    assert {r.node: r.component for r in got.collect()} == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_follow_brute_force_similarity(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = []
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.randint(120, 400))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 3)):
            copy = list(base)
            for i in rng.sample(range(len(copy)), rng.choice([0, 1, 2, 60])):
                copy[i] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) / len(a | sets[j]) >= 0.8:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    assert got == dict(enumerate(group))
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == sorted(set(group))


def test_much_repeated_lines_count_by_their_weight(spark):
    # Texts that share one line many times over, each with a few words of its own.
    rows = [(i, "the same line on and on " * 400 + " ".join(f"own{i}x{j}" for j in range(20)), "x", "y")
            for i in range(12)]
    rows += [(100 + i, " ".join(f"other{i}x{j}" for j in range(50)), "x", "y") for i in range(12)]
    groups = {r.doc_id: r.group_id for r in near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert groups == {i: 0 if i < 100 else i for i, *_ in rows}


def test_chains_inside_one_bucket_are_followed(spark):
    # Each text replaces a few more words of the last one, so its far relatives are no near duplicates.
    words = [f"w{i}" for i in range(600)]
    rows = []
    for i in range(40):
        rows.append((i, " ".join(words), "x", "y"))
        for j in range(4):
            words[(i * 4 + j) * 3 % 600] = f"new{i}x{j}"
    groups = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.group_id for r in groups} == {0}


def one_bucket(k, weights):
    def run(batches):
        for batch in batches:
            key = batch.column("text_key")
            yield pa.RecordBatch.from_arrays([pa.array([0] * len(key), pa.int64()), key], ["bucket", "text_key"])
    return run


def test_every_pair_of_a_mixed_bucket_is_found(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "_buckets", one_bucket)
    # No centres are drawn anew, so that chance finds nothing.
    monkeypatch.setattr(near_dedup, "_new_pairs", lambda open_, group, turn: group.toDF("a", "b").limit(0))
    rows = [(i, " ".join(f"own{i // 2}x{j}" for j in range(100)) + f" end{i}", "x", "y") for i in range(400)]
    groups = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.group_id for r in groups} == {i: i // 2 * 2 for i in range(400)}


def test_many_groups_in_a_bucket_take_no_more_passes(spark, monkeypatch):
    passes = []

    def counted(edges, job):
        passes.append(job)
        return connected_components(edges, job)
    monkeypatch.setattr(near_dedup, "_buckets", one_bucket)
    monkeypatch.setattr(near_dedup, "connected_components", counted)
    rows = [(i, " ".join(f"own{i // 2}x{j}" for j in range(100)) + f" end{i}", "x", "y") for i in range(40)]
    groups = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.group_id for r in groups} == {i: i // 2 * 2 for i in range(40)}
    assert len(passes) <= 3


def test_tasks_get_weights_of_a_few_megabytes():
    counts = np.arange(near_dedup.COUNTERS)
    weights = near_dedup.Weights(counts, 10**6, 0.01)
    assert len(pickle.dumps(weights)) < 5_000_000
    ids = np.array([0, 5, 20_000, 1_000_000], dtype=np.uint64)
    assert weights.of(ids).tolist() == np.log1p([100, 100, 50, 1]).tolist()
    many = near_dedup.Weights(counts * 10**6, 10**12, 0.01)
    assert many.of(ids).tolist() == np.log1p([100, 100, 50, 1]).tolist()


def test_odd_rows(spark):
    long_text = " ".join(f"x{i}" for i in range(30000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "one two"), (6, "one"), (None, "one"), (7, long_text),
            (8, long_text + " end"), (9, "same row"), (9, "same row"), (2, "")]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)
    groups = near_duplicate_groups(docs).collect()
    assert len(groups) == len(rows)
    assert {(r.doc_id, r.group_id) for r in groups} == {
        (1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (6, -1), (None, -1), (7, 7), (8, 7), (9, 9)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "")[:2] for r in kept.collect() if r.doc_id != 7) == [
        (0, "one"), (1, ""), (2, ""), (2, ""), (3, " \n"), (4, "one two"), (9, "same row")]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_common_shingles_weigh_less(spark):
    """Weighted similarity by hand, with document frequencies of one to half of all texts."""
    rng = random.Random(14)
    footers = [" ".join(f"f{i}x{j}" for j in range(60)) for i in range(3)]
    texts = []
    for i in range(60):
        own = [f"own{i // 2}x{j}" for j in range(80)]
        for j in rng.sample(range(80), rng.choice([0, 1, 2, 3])):
            own[j] = f"new{i}x{j}"
        texts.append(" ".join(own) + " " + " ".join(f for n, f in enumerate(footers) if rng.random() < 0.5 / (n + 1)))
    sets = [shingles(t) for t in texts]
    held = {}
    for x in sets:
        for s in x:
            held[s] = held.get(s, 0) + 1
    weight = lambda part: sum(math.log1p(min(len(texts) / held[s], 100)) for s in part)
    group, near = list(range(len(texts))), 0
    for i, a in enumerate(sets):
        for j in range(i):
            similar = weight(a & sets[j]) / weight(a | sets[j])
            near += 0.79 < similar < 0.81
            if similar >= 0.8:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    plain = {i for i, a in enumerate(sets) for j in range(i) if len(a & sets[j]) / len(a | sets[j]) >= 0.8}
    assert plain != {i for i, g in enumerate(group) if i != g} and not near     # the weights decide
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()} == dict(enumerate(group))
