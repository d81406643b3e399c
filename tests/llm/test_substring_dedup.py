import hashlib
import random
import re
from collections import Counter

from groupstats.llm.substring_dedup import remove_repeats

SCHEMA = "text string, doc_id long, key_id string, covers int"


def brute(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i:i + window])] > 1:
                gone.update(range(i, i + window))
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        out.append((len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    return out


def run(spark, texts, ids=None, **args):
    rows = [(t, i if ids is None else ids[i], "x", 1) for i, t in enumerate(texts)]
    return remove_repeats(spark.createDataFrame(rows, SCHEMA), **args).collect()


def made_up_texts(rng, n, vocabulary):
    passages = [" ".join(rng.choices(vocabulary, k=rng.randint(5, 60))) for _ in range(6)]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(0, 5)):
            parts.append(rng.choice(passages) if rng.random() < 0.4 else
                         rng.choice(["\n", "\t ", " ", " "]).join(rng.choices(vocabulary, k=rng.randint(1, 40))))
        texts.append(rng.choice([" ", "\n\n", "\x0b"]).join(parts))
    return texts


def test_equals_brute_force(spark):
    rng = random.Random(5)
    for vocabulary, window, anchor in ((["a", "b", "é"], 7, 3), ([f"w{i}" for i in range(300)], 12, 5),
                                       (["the", "of", "and", "日本", "x," * 9], 9, 9)):
        texts = made_up_texts(rng, 60, vocabulary) + [None, "", "  ", "a " * 400, "end"]
        texts += texts[:3]
        got = run(spark, texts, window=window, anchor_words=anchor)
        want = brute(texts, window)
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256, r.kept_text) for r in got} == dict(enumerate(want))


def test_default_window_boundary_and_odd_ids(spark):
    shared = " ".join(f"s{i}" for i in range(35))
    texts = [f"a {shared} b", f"c {shared[4:]} {shared} d", " ".join(f"s{i}" for i in range(34)), shared, shared]
    got = run(spark, texts, ids=[None, 7, 7, 9, 9])
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_removed, r.kept_text) for r in got) == sorted([
        (True, 0, 35, "a b"), (False, 7, 35, f"c {' '.join(shared[4:].split())} d"),
        (False, 7, 0, texts[2]), (False, 9, 35, ""), (False, 9, 35, "")])


def test_empty_table(spark):
    assert run(spark, []) == []
