"""Toxicity scores from a learned lexicon, misspellings and context included.

The lexicon is learned from labelled texts: terms that toxic texts use in many
different surroundings and other texts hardly ever. It is kept as a trie. A
Levenshtein automaton runs over the whole trie at once, so one pass over a word
finds the term it misspells; the combined automaton is built lazily and each
distinct word is looked up once. The words around a match decide how much it
counts: quoted or reported terms count less than terms thrown at a reader.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

_WORD = re.compile(r"\w+")
QUOTES = frozenset("\"'“”„‚‘’«»‹›`")
REPORTING = frozenset("said says called quoted quote wrote term word slur insult sagte nannte zitat wort "
                      "dit appelé citation mot dijo llamó cita palabra".split())
CONTEXT_WORDS = 5       # words on each side that can mark a match as reported
REPORTED_WEIGHT = 0.25  # what is left of a quoted or reported match
_KNOWN_WORDS = 300_000  # words a task remembers before it starts anew; results don't depend on it


def allowed_edits(term: str) -> int:
    """Edits within which a word counts as a misspelling of a term; short terms have to match exactly."""
    return 0 if len(term) < 5 else 1 if len(term) < 10 else 2


class TermAutomaton:
    """A Levenshtein automaton intersected with the trie of all terms.

    A state is a set of (trie node, edits so far). ``find`` returns the term
    with the fewest edits, or None.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.limit = [0]
        for term in terms:
            node = 0
            for letter in term:
                self.limit[node] = max(self.limit[node], allowed_edits(term))
                node = self.children[node].setdefault(letter, len(self.term))
                if node == len(self.term):
                    self.children.append({})
                    self.term.append(None)
                    self.limit.append(0)
            self.limit[node] = max(self.limit[node], allowed_edits(term))
            self.term[node] = term
        self.start = self._reach({(0, 0)})
        self.steps: dict[frozenset, dict[str, frozenset]] = {}

    def _reach(self, places: set[tuple[int, int]]) -> frozenset:
        """Add the places behind letters that the word leaves out."""
        todo = list(places)
        while todo:
            node, edits = todo.pop()
            for child in self.children[node].values():
                if edits < self.limit[child] and (child, edits + 1) not in places:
                    places.add((child, edits + 1))
                    todo.append((child, edits + 1))
        return frozenset(places)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in state:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if edits < self.limit[node]:
                after.add((node, edits + 1))
                after.update((c, edits + 1) for c in self.children[node].values() if edits < self.limit[c])
        return self._reach(after)

    def find(self, word: str) -> tuple[str, int] | None:
        state = self.start
        for letter in word:
            steps = self.steps.setdefault(state, {})
            if letter not in steps:
                steps[letter] = self._step(state, letter)
            state = steps[letter]
            if not state:
                return None
        ends = [(edits, self.term[node]) for node, edits in state
                if self.term[node] is not None and edits <= allowed_edits(self.term[node])]
        return min(ends)[::-1] if ends else None


@dataclass
class ToxicityModel:
    """Lexicon, words known to be harmless although they resemble a term, and the weights of the evidence."""

    terms: list[str]
    harmless: frozenset[str] = frozenset()
    weights: np.ndarray = field(default_factory=lambda: np.array([-4.0, 3.0, 1.5, 0.5]))

    def evidence(self, texts: Iterator[str | None]) -> Iterator[tuple[float, float, float]]:
        """For each text: exact matches, misspelled matches (both weighted by context), and matches for each 100 words."""
        automaton = TermAutomaton(self.terms)
        seen: set[str] = set()
        found: dict[str, int] = {}
        for text in texts:
            text = (text or "").lower()
            words = set(_WORD.findall(text))
            for word in words - seen:
                match = automaton.find(word)
                if match and not (match[1] and word in self.harmless):
                    found[word] = match[1]
            seen |= words
            hits = words & found.keys()
            yield self._in_context(text, hits, found) if hits else (0.0, 0.0, 0.0)
            if len(seen) > _KNOWN_WORDS:
                seen, found = set(), {}
                automaton.steps.clear()

    @staticmethod
    def _in_context(text: str, hits: set[str], found: dict[str, int]) -> tuple[float, float, float]:
        places = list(_WORD.finditer(text))
        words = [m[0] for m in places]
        exact = near = 0.0
        for i, word in enumerate(words):
            if word in hits:
                start, end = places[i].span()
                quoted = text[start - 1:start] in QUOTES and text[end:end + 1] in QUOTES
                around = words[max(0, i - CONTEXT_WORDS):i] + words[i + 1:i + 1 + CONTEXT_WORDS]
                weight = REPORTED_WEIGHT if quoted or not REPORTING.isdisjoint(around) else 1.0
                if found[word]:
                    near += weight
                else:
                    exact += weight
        return exact, near, 100 * (exact + near) / len(words)

    def probabilities(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[0] + np.log1p(evidence) @ self.weights[1:]).clip(-50, 50)))

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic; null counts as an empty text."""
        model = self

        @F.arrow_udf("double")
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # One generator over all batches, so that a task looks each word up once.
            sizes: list[int] = []

            def texts() -> Iterator[str | None]:
                for batch in batches:
                    sizes.append(len(batch))
                    for first in range(0, len(batch), 500):
                        yield from batch[first:first + 500].to_pylist()
            rows: list[tuple[float, float, float]] = []
            done = 0
            for row in model.evidence(texts()):
                rows.append(row)
                while done < len(sizes) and len(rows) == sizes[done]:
                    yield pa.array(model.probabilities(np.array(rows).reshape(-1, 3)))
                    rows, done = [], done + 1
            for size in sizes[done:]:
                yield pa.array(np.zeros(size))
        return probability(text)


def _uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct word of a labelled text with the word before its first use."""
    for batch in batches:
        terms, before, labels = [], [], []
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            words = _WORD.findall(text.lower())
            first = {w: words[i - 1] if i else "" for i, w in reversed(list(enumerate(words)))}
            terms += first.keys()
            before += first.values()
            labels += [label] * len(first)
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms, pa.string()), pa.array(before, pa.string()), pa.array(labels, pa.int32())],
            ["term", "before", "label"])


def learn_lexicon(sample: DataFrame, least_uses: int = 3, least_share: float = 0.01, ratio: float = 20.0,
                  most_terms: int = 5000) -> tuple[list[str], DataFrame]:
    """Terms that mark toxic texts, and the words of all other texts in the sample.

    A term has to follow different words in at least ``least_uses`` toxic texts
    and in a share of ``least_share`` of them (copies of one text don't count
    again), and to be ``ratio`` times as frequent there as elsewhere. At most the ``most_terms`` most used terms are taken.
    """
    uses = sample.mapInArrow(_uses, "term string, before string, label int")
    size = {r.label: r.n for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, other = size.get(1, 0) + 1, size.get(0, 0) + 1
    counts = (uses.groupBy("term", "before").agg(F.max("label").alias("toxic"),
                                                 F.sum(1 - F.col("label")).alias("others"))
              .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others")))
    terms = (counts.where((F.length("term") > 2) & (F.col("toxic") >= max(least_uses, least_share * toxic))
                          & ((F.col("toxic") + 0.5) / toxic >= ratio * (F.col("others") + 0.5) / other))
             .orderBy(F.desc("toxic"), "term").limit(most_terms))
    return [r.term for r in terms.collect()], uses.where("label = 0").select("term").distinct()


def train_toxicity_model(sample: DataFrame) -> ToxicityModel:
    """Learn lexicon, harmless look-alikes and evidence weights from a bounded sample (``text``, ``label``).

    Without toxic texts in the sample the lexicon is empty and every score low.
    """
    terms, others = learn_lexicon(sample)
    draft = ToxicityModel(terms)

    def resembling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TermAutomaton(terms)
        for batch in batches:
            words = [w for w in batch.column("term").to_pylist() if automaton.find(w)]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string())], ["term"])
    draft.harmless = frozenset(r.term for r in others.mapInArrow(resembling, "term string").collect())

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(list(draft.evidence(batch.column("text").to_pylist()))).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[:, 0]), pa.array(rows[:, 1]), pa.array(rows[:, 2]), batch.column("label")],
                ["exact", "near", "density", "label"])
    rows = np.array([tuple(r) for r in sample.mapInArrow(
        features, "exact double, near double, density double, label int").collect()]).reshape(-1, 4)
    if len(rows) and 0 < rows[:, 3].sum() < len(rows):
        x, y = np.c_[np.ones(len(rows)), np.log1p(rows[:, :3])], rows[:, 3]
        prior = draft.weights.copy()
        w = prior.copy()
        for _ in range(50):     # Newton steps of a logistic regression drawn towards the default weights
            p = 1 / (1 + np.exp(-(x @ w).clip(-30, 30)))
            slope = x.T @ (p - y) + 0.5 * (w - prior)
            curve = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(4)
            w = w - np.linalg.solve(curve, slope)
        draft.weights = w
    return draft
