import random
import re

from groupstats.llm.license_scan import NOTICES, PHRASES, Notice, scan_licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text):
    found = words(text)
    places = [(i, x.label) for x in PHRASES for i in range(len(found)) if found[i:i + len(words(x.text))] == words(x.text)]
    starts = [i for i, _ in places]
    return (len(found), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_equal_brute_force(spark):
    rng = random.Random(12)
    parts = ["under", "the MIT", "License", "mit", "Apache-License,", "version 2", "CC BY", "NC", "cc by nc", "é", "K",
             "under the\nMIT license", "apache license version 2.0", "version", "2"]
    texts = [None, "", " ", "cc by nc", "cc by nc " * 5000, "CC BY-NC cc by nc", "-- under the mit license --"]
    texts += [" ".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(None, "cc by nc", "x", 1)] * 2,
                                 "doc_id long, text string, words string, share int")
    got = scan_licenses(docs.unionAll(docs)).collect()
    want = dict(enumerate(map(by_hand, texts))) | {None: by_hand("cc by nc")}
    assert len(got) == 2 * len(texts) + 4
    assert all(tuple(r)[1:6] == want[r.doc_id] for r in got)
    assert scan_licenses(docs.limit(0)).count() == 0


def test_reworded_notices(spark):
    gpl = next(x.text for x in NOTICES if x.label == "gpl-3")
    permission = next(x.text for x in NOTICES if x.label == "mit").split()
    grown = " ".join(permission[:12] + ["and", "forever"] + permission[12:])
    changed = " ".join(permission[:9] + ["somebody"] + permission[10:])
    texts = {"whole": (f"x {gpl} y", "gpl-3", 1.0), "grown": (f"x y {grown}", "mit", 1.0), "changed": (changed, "mit", None),
             "half": (" ".join(permission[:14]), "", 0.0), "apart": (" ".join(permission[:14] + ["x"] * 90 + permission[14:]), "", 0.0)}
    docs = spark.createDataFrame([(i, v[0]) for i, v in enumerate(texts.values())], "doc_id long, text string")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, (name, (_, labels, score)) in enumerate(texts.items()):
        assert (got[i].labels, got[i].n_base) == (labels, 0), name
        assert got[i].score == score or (score is None and 0.8 <= got[i].score < 1), name


def test_own_notices(spark):
    docs = spark.createDataFrame([(1, "Free for all uses, forever")], "doc_id long, text string")
    notices = [Notice("free", "free for all", exact=True), Notice("short", "free")]
    assert scan_licenses(docs, notices).first().labels == "free"
