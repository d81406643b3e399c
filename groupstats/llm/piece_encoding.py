"""SentencePiece encoding and decoding with states shared between words.

Texts are cut into marked words: a run of blanks with the letters or the
punctuation behind it. No piece reaches across such a cut, so each distinct
word is encoded once. For
every prefix of a word the forward pass keeps the last piece of that prefix's
encoding; like a Viterbi pass it extends earlier prefixes by one piece. Sorted
words are visited as a depth-first walk of their trie, so words with a common
prefix share its states.

The forward pass follows the byte-pair rule of the vocabulary: a piece may
follow another one only if merging both from single characters gives the same
two pieces. The ids therefore equal those of the original merges, which a pass
that adds up piece scores would not reproduce.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

MARK = "▁"     # stands for a blank in the vocabulary
DEFAULT_MODEL = "piece_bpe_32k.model"
_CUT = re.compile(f" *[^\\W_²]+| *(?:[^\\w \n{MARK}]|[_²])+|\n|{MARK}| +")
# Words, and pairs of pieces or letters, that a task remembers before it starts anew; results don't depend on them.
_KNOWN_WORDS, _KNOWN_PAIRS = 250_000, 250_000


class _State(dict):
    """The longest end of a word so far that begins some piece.

    Maps each next letter to the state behind it and to the pieces that may end
    there, longest first. A piece comes as its text, length and ids, and with the
    pieces before it that are known to fit or not.
    """

    __slots__ = ("tail",)

    def __init__(self, tail: str):
        self.tail = tail


class PieceVocabulary:
    """Pieces of a byte-pair SentencePiece model with byte fallback and no text normalisation."""

    def __init__(self, pieces: list[str], scores: list[float], byte_ids: list[int], special: list[int]):
        # With blanks for marks, as in the texts; most pieces then take one byte a letter.
        self.pieces, self.byte_ids = [p.replace(MARK, " ") for p in pieces], byte_ids
        skip = set(byte_ids) | set(special)
        self.ids = {p: i for i, p in enumerate(self.pieces) if i not in skip}
        self.rank = {p: scores[i] for p, i in self.ids.items()}
        if any(len(_CUT.findall(p)) > 1 for p in self.ids):
            raise ValueError("pieces that reach across words are not supported")
        self.beginnings = {p[:n] for p in self.ids for n in range(1, len(p) + 1)}
        self.states: dict[str, _State] = {}
        self.ends: dict[str, tuple[str, int, tuple[int, ...], dict[str, bool]]] = {}
        self.growth: dict[str, tuple[bool, list[tuple[float, str, str]]]] = {}
        self.pairs = 0

    @classmethod
    def load(cls, path: str | None = None) -> PieceVocabulary:
        """Read a model file, by default the one in the folder that TOKENIZER_DIR names."""
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(
            model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        size = range(model.get_piece_size())
        byte_ids = [i for i in size if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError("the model has no byte fallback")
        return cls([model.id_to_piece(i) for i in size], [model.get_score(i) for i in size], byte_ids,
                   [i for i in size if model.is_control(i) or model.is_unknown(i)])

    def _growth(self, piece: str) -> tuple[bool, list[tuple[float, str, str]]]:
        """How a piece grows from single characters, always merging the best pair, leftmost first.

        Returns whether one piece comes out, and for each state the score of the
        merge that ends it, and its first and last part.
        """
        known = self.growth.get(piece)
        if known is None:
            parts, states = list(piece), []
            while True:
                scores = [self.rank.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
                best = max(scores, default=-np.inf)
                states.append((best, parts[0], parts[-1]))
                if best == -np.inf:
                    break
                i = scores.index(best)
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            known = self.growth[piece] = len(parts) == 1, states
        return known

    def _fits(self, before: str, piece: str) -> bool:
        """Whether merging both from single characters gives the same two pieces.

        Both grow side by side, the better merge first, unless a merge across
        their border is better still.
        """
        whole, right = self._growth(piece)
        if before + piece in self.ids and before:
            whole = False
        elif whole and before:
            whole, left = self._growth(before)
            i = j = 0
            while whole:
                mine, next_ = left[i][0], right[j][0]
                across = self.rank.get(left[i][2] + right[j][1], -np.inf)
                if across > mine and across >= next_:
                    whole = False
                elif mine == next_ == -np.inf:
                    break
                elif mine >= next_:
                    i += 1
                else:
                    j += 1
        return whole

    def _remember(self, known: dict, key: str, value) -> None:
        """Keep what follows a piece or state, and forget all such pairs when there are too many."""
        if self.pairs >= _KNOWN_PAIRS:
            for one in (*self.states.values(), *(end[3] for end in self.ends.values())):
                one.clear()
            self.states.clear()
            self.ends.clear()
            self.pairs = 0
        known[key] = value
        self.pairs += 1

    def _end(self, piece: str) -> tuple[str, int, tuple[int, ...], dict[str, bool]]:
        found = self.ends.get(piece)
        if found is None:
            own = (self.ids[piece],) if piece in self.ids else tuple(self.byte_ids[b] for b in piece.encode())
            found = self.ends[piece] = piece, len(piece), own, {}
        return found

    def _step(self, state: _State, letter: str) -> tuple[_State, list[tuple[str, int, tuple[int, ...], dict[str, bool]]]]:
        """The state behind the next letter of a word and the pieces that may end there.

        A single letter always counts as a piece.
        """
        new = state.tail + letter
        while new and new not in self.beginnings:
            new = new[1:]
        ends = [new[i:] for i in range(len(new) - 1) if new[i:] in self.ids] + [letter]
        found = self.states.setdefault(new, _State(new)), [self._end(p) for p in ends]
        self._remember(state, letter, found)
        return found

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Ids of each distinct word, in sorted order."""
        # For each prefix of the word before: its state, its last piece and that piece's ids.
        states, last, ids = [_State("")], [""], [()]
        previous = ""
        for word in sorted(words):
            shared, most = 0, min(len(previous), len(word))
            while shared < most and previous[shared] == word[shared]:
                shared += 1
            del states[shared + 1:], last[shared + 1:], ids[shared + 1:]
            state = states[-1]
            for end, letter in enumerate(word[shared:], shared + 1):
                state, pieces = state.get(letter) or self._step(state, letter)
                for piece, size, own, known in pieces:     # exactly one of them fits
                    before = last[end - size]
                    fit = known.get(before)
                    if fit is None:
                        fit = self._fits(before, piece)
                        self._remember(known, before, fit)
                    if fit:
                        break
                else:
                    raise ValueError(f"no encoding of {word!r}")
                states.append(state)
                last.append(piece)
                ids.append(own)
            previous = word
            parts, end = [], len(word)
            while end:
                parts.append(ids[end])
                end -= len(last[end])
            parts.reverse()
            yield word, list(chain.from_iterable(parts))

    def encode(self, text: Column) -> Column:
        """Ids of a text column. Null gives null and an empty text no ids.

        A literal mark character is written as bytes, so that decoding returns it.
        """
        vocabulary = self

        @F.arrow_udf("array<int>")
        def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = _Words(vocabulary)
            for batch in batches:
                yield known.encode(batch)
        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The text that a column of ids stands for; null gives null.

        Looked up by Spark itself, so that no second set of Python workers runs
        beside the one that encodes. Bytes are joined as hexadecimal digits.
        """
        own = {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        written = F.split(F.lit(",".join(own.get(i, p.encode()).hex() for i, p in enumerate(self.pieces))), ",")
        joined = F.unhex(F.array_join(F.transform(ids, lambda i: written[i]), ""))
        return F.make_valid_utf8(F.substring(joined, 2, 2**31 - 1).cast("string"))


class _Words:
    """Encodes batches of texts and remembers the words seen so far."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = defaultdict(count().__next__)      # numbers new words as they are looked up
        self.ids = array("i")       # of all words, one after the other
        self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int32)

    def learn(self) -> None:
        """Encode the words that were numbered since the last call."""
        first = len(self.starts)
        new = len(self.index) - first
        self.starts, self.sizes = (np.r_[known, np.zeros(new, np.int32)] for known in (self.starts, self.sizes))
        words = list(islice(self.index, first, None))
        if MARK in words:
            words.remove(MARK)
            self._add(MARK, [self.vocabulary.byte_ids[b] for b in MARK.encode()])
        for word, ids in self.vocabulary.encode_words(words):
            self._add(word, ids)

    def _add(self, word: str, ids: list[int]) -> None:
        number = self.index[word]
        self.starts[number], self.sizes[number] = len(self.ids), len(ids)
        self.ids.extend(ids)

    def encode(self, texts: pa.Array) -> pa.Array:
        values, lengths = [], []
        for first in range(0, len(texts), 1000):
            if len(self.index) > _KNOWN_WORDS:
                self.forget()
            # Numbers take the place of the words at once, so that only distinct words stay in memory.
            part = []
            for text in texts[first:first + 1000]:
                words = _CUT.findall(" " + text.as_py()) if text.is_valid and len(text.as_buffer()) else []
                part.append(np.fromiter(map(self.index.__getitem__, words), np.int32, len(words)))
            self.learn()
            pool = np.array(self.ids, np.int32)
            for at in part:
                n = self.sizes[at]
                inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                values.append(pool[np.repeat(self.starts[at], n) + inside])
                lengths.append(len(values[-1]))
        offsets = np.r_[0, np.cumsum(lengths)].astype(np.int32)
        flat = np.concatenate(values) if values else np.zeros(0, np.int32)
        missing = texts.is_null()
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat), mask=missing) if len(texts) else \
            pa.array([], pa.list_(pa.int32()))
