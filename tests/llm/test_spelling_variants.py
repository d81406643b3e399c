import random

from groupstats.llm.spelling_variants import group_variants, vocabulary


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_hand(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v)) for w in counts if near[w]}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word
    return {w: (form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in counts}


def test_groups_equal_brute_force(spark):
    rng = random.Random(13)
    count = lambda: rng.choice([1, 2, 10, 30, 100, 1000, 1000])
    counts = {"".join(rng.choices("abé", k=rng.randint(1, 8))): count() for _ in range(300)}
    counts |= {"prefix" * 5 + "".join(rng.choices("abc", k=3)): count() for _ in range(20)}
    counts |= {"a" * 3000: 5, "a" * 3001: 50, "a" * 3002: 500, "\U0001d41axy": 3, "\U0001d41bxy": 30}
    words = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 5, "x")],
                                  "word string, n long, form string")
    want = by_hand(counts)
    for file_words in (4, 2000):    # the first splits files down to single letters
        got = group_variants(words, file_words=file_words).collect()
        assert len(got) == len(counts) and {r.word: tuple(r)[1:] for r in got} == want
    assert group_variants(words.limit(0)).count() == 0


def test_vocabulary(spark):
    words = spark.createDataFrame([("seventh",)] * 2 + [("once upon",), ("six", ), ("six", ), (None,), (None,)], "word string")
    assert [tuple(r) for r in vocabulary(words).collect()] == [("seventh", 2)]
