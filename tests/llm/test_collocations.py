import random
import re
from collections import Counter

from groupstats.llm.collocations import mine_collocations


def by_hand(rows, min_count, top):
    places, words = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in range(1, 5):
                for i in range(len(found) - k + 1):
                    places.setdefault(lang, Counter())[tuple(found[i:i + k])] += 1
    out = []
    for lang, count in places.items():
        known = [p for p in count if len(p) > 1 and count[p] >= min_count]
        outer = Counter()
        for p in known:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    outer[p[i:i + k]] = max(outer[p[i:i + k]], count[p])
        ranked = []
        for p in known:
            if 100 * outer[p] < 80 * count[p]:
                score, k = min((2000000 * count[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


def test_phrases_equal_brute_force(spark):
    rng = random.Random(11)
    words = ["a", "b", "C", "é", "É", "new", "York", "city", "\x0b", "x.y", "…"]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", " New York city "])
                           for _ in range(rng.randint(0, 60)))
    rows = [(rng.choice(["en", "en", "de", None]), text()) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("fr", " .. "), ("en", "a b " * 20000), ("de", "one very long word" * 9)] + rows[:20]
    docs = spark.createDataFrame([(i, t, lang, "x") for i, (lang, t) in enumerate(rows)],
                                 "count long, text string, lang string, phrase string")
    for bits, top in ((26, 2000), (6, 2000), (26, 5)):     # a filter of 64 bits lets nearly all pass
        got = mine_collocations(docs, min_count=9, top=top, filter_bits=bits).collect()
        assert sorted(map(tuple, got)) == by_hand(rows, 9, top)
    assert mine_collocations(docs.limit(0)).count() == 0
