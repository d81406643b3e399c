"""Quality rules: text statistics and a decision list learned over them.

Statistics and verdicts are Spark column expressions. The list is learned by
sequential covering: conditions are added to a rule while they raise its gain,
taken away again while that doesn't hurt on rows kept aside, and the texts that
the rule covers are set aside before the next rule is grown.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame, functions as F

from groupstats.llm.tables import BLANK_RUN, BLANKS

SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 3
LEAST_WORDS, MOST_REPEATED = 50, 0.5


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the statistics of a text column; a null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals``, ``n_exclamations``, ``n_dup_lines`` (lines with a word that
    equal an earlier line) and ``n_repeat_words`` (words inside three-word
    sequences that occur twice or more in the text, first occurrence included).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = F.trim(F.regexp_replace(text, BLANK_RUN, " "))
    solid = F.length(F.translate(text, BLANKS, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    triples = F.regexp_extract_all(F.col("__plain"), F.lit(r"(?<![^ ])(?=([^ ]++(?: [^ ]++){2}))"), F.lit(1))
    behind = lambda name: F.slice(name, F.lit(2), F.greatest(F.size(name), F.lit(0)))
    return (
        docs.withColumn("__plain", plain).withColumn("__lines", lines)
        .withColumn("__triples", F.transform(triples, lambda t: F.xxhash64(t)))
        # Sorted with their places, equal sequences are neighbours. Most texts have none and skip this.
        .withColumn("__sorted", F.when(
            F.size(F.array_distinct("__triples")) < F.size("__triples"),
            F.sort_array(F.transform("__triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn("__places", F.sort_array(F.array_distinct(F.flatten(F.zip_with(
            "__sorted", behind("__sorted"),
            lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>")))))))
        .withColumn("n_words", F.when(solid > 0, F.length("__plain") - solid + 1).otherwise(0).cast("long"))
        .withColumn("word_chars", solid.cast("long"))
        .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
        .withColumn("n_capitals", (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).cast("long"))
        .withColumn("n_exclamations", (F.length(text) - F.length(F.translate(text, "!", ""))).cast("long"))
        .withColumn("n_dup_lines", (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(
            F.zip_with("__places", behind("__places"), lambda p, q: F.least(F.lit(REPEAT_WORDS), q - p)),
            F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long")))
        .drop("__plain", "__lines", "__triples", "__sorted", "__places"))


def base_failed() -> Column:
    """Too few words, or too many of them in repeated sequences."""
    return (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


# Ratios that conditions may test, over the statistics above.
MEASURES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}

Condition = tuple[str, str, float]     # measure, ">" or "<=", threshold


@dataclass
class DecisionList:
    """Ordered rules that reject a text; a text that none of them covers is kept."""

    rules: list[list[Condition]]

    def keeps(self) -> Column:
        """The list as one conditional expression over the statistics."""
        verdict = None
        for rule in self.rules:
            covers = F.expr(" and ".join(f"{MEASURES[m]} {op} {limit!r}D" for m, op, limit in rule))
            verdict = F.when(covers, F.lit(False)) if verdict is None else verdict.when(covers, F.lit(False))
        return F.lit(True) if verdict is None else verdict.otherwise(F.lit(True))


def _covered(rows: list[dict], rule: list[Condition]) -> list[dict]:
    return [r for r in rows if all((r[m] > limit) == (op == ">") for m, op, limit in rule)]


def _precision(rows: list[dict], rule: list[Condition]) -> float:
    covered = _covered(rows, rule)
    return (sum(1 - r["label"] for r in covered) + 1) / (len(covered) + 2)


def _best_condition(rows: list[dict]) -> tuple[float, Condition | None]:
    """The threshold with the highest information gain for rejected texts."""
    bad = sum(1 - r["label"] for r in rows)
    before, best = log2((bad + 1) / (len(rows) + 2)), (0.0, None)
    for measure in MEASURES:
        ordered = sorted(rows, key=lambda r: r[measure])
        low_bad = 0
        for n, (row, following) in enumerate(zip(ordered, ordered[1:]), 1):
            low_bad += 1 - row["label"]
            if row[measure] == following[measure]:
                continue
            limit = (row[measure] + following[measure]) / 2
            for op, hit, size in (("<=", low_bad, n), (">", bad - low_bad, len(rows) - n)):
                gain = hit * (log2((hit + 1) / (size + 2)) - before)
                if gain > best[0] + 1e-9:
                    best = gain, (measure, op, limit)
    return best


def learn_decision_list(sample: DataFrame, least_precision: float = 0.9, most_rules: int = 12,
                        most_conditions: int = 4) -> DecisionList:
    """Learn which texts to reject from a bounded sample with ``text`` and ``label`` (0 rejects).

    Texts that fail the base rules take no part, since those rules decide about
    them. A sample without rejected or without kept texts gives no rules.
    """
    # Filtered here, since Spark would work out the statistics once more for a filter.
    rows = [r.asDict() for r in with_statistics(sample).select(
        "label", base_failed().alias("failed"),
        *(F.expr(e).cast("double").alias(m) for m, e in MEASURES.items())).collect() if not r.failed]
    rows.sort(key=lambda r: tuple(r.values()))
    grow, aside = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    rules: list[list[Condition]] = []
    while len(rules) < most_rules and any(r["label"] == 0 for r in grow) and any(r["label"] for r in grow):
        rule, left = [], grow
        while len(rule) < most_conditions and any(r["label"] for r in left):
            condition = _best_condition(left)[1]
            if condition is None:
                break
            rule.append(condition)
            left = _covered(left, [condition])
        while len(rule) > 1 and _precision(aside, rule[:-1]) >= _precision(aside, rule):
            rule = rule[:-1]
        if not rule or _precision(grow, rule) < least_precision:
            break
        rules.append(rule)
        for part in (grow, aside):
            covered = {id(r) for r in _covered(part, rule)}
            part[:] = [r for r in part if id(r) not in covered]
    return DecisionList(rules)
