"""SentencePiece encoding and decoding with a BPE model's vocabulary.

Pieces never cross from a letter to a space mark or sign, nor over a line feed, so a text is
encoded word by word; a model whose pieces do is refused.  The distinct marked words of a batch are sorted, which lays them out as a
depth-first walk of their trie.  A forward pass keeps the last piece of the best encoding of each
prefix; the next word starts from the prefix that it shares with the one before.

A BPE model's scores rank merges and do not add up, so a piece may follow another not by its score
but if merging the two pieces' characters gives back these two.  One piece always can, and the
result is the model library's own encoding.  Characters without a piece become bytes.
Null texts give null, empty texts no ids.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARK = "▁"
# No piece goes on after a letter with anything but letters.
_OTHERS = rf"(?:[^\w{MARK}\n]|[\d_²³¹¼½¾])"
_LETTERS = r"[^\W\d_²³¹¼½¾]"
_WORDS = re.compile(rf"{MARK}*{_LETTERS}+|{MARK}*{_OTHERS}+{_LETTERS}*|{MARK}+|\n+")
# Words, and pairs of pieces, that a process remembers.
_MOST_WORDS, _MOST_PAIRS = 150_000, 200_000


@dataclass
class PieceModel:
    """A model's pieces and scores by id.  ``byte_ids`` are the ids of the 256 single bytes."""

    pieces: list[str]
    scores: list[float]
    byte_ids: list[int]
    controls: frozenset[int]

    @staticmethod
    def load(path: str) -> PieceModel:
        """Read a model file with byte fallback.  Only the vocabulary is kept."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i))
        return PieceModel([model.id_to_piece(i) for i in ids], [model.get_score(i) for i in ids],
                          [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], special)

    @property
    def encoder(self) -> PieceEncoder:
        """This process's encoder for the model, so that a task goes on with what others learned."""
        key = hash((tuple(self.pieces), tuple(self.scores)))
        if key not in _ENCODERS:
            _ENCODERS[key] = PieceEncoder(self)
        return _ENCODERS[key]

    @cached_property
    def plain(self) -> list[bytes]:
        """What each id stands for in a text."""
        found = [b"" if i in self.controls else p.replace(MARK, " ").encode()
                 for i, p in enumerate(self.pieces)]
        for b, i in enumerate(self.byte_ids):
            found[i] = bytes([b])
        return found

    def decode(self, ids) -> str:
        """The text of a row of ids; control ids have none."""
        return b"".join(map(self.plain.__getitem__, ids)).decode("utf-8", "replace") \
            .removeprefix(" ")


_ENCODERS: dict[int, PieceEncoder] = {}


class PieceEncoder:
    """Encodes words and remembers them, and what it learned of their pieces, up to a fixed number."""

    def __init__(self, model: PieceModel) -> None:
        other = {*model.byte_ids, *model.controls}
        self.model = model
        self.ids = {p: i for i, p in enumerate(model.pieces) if i not in other}
        if crossing := [p for p in self.ids if not _WORDS.fullmatch(p)]:
            raise ValueError(f"pieces that go beyond a word: {crossing[:5]}")
        self.prefixes = {p[:k] for p in self.ids for k in range(1, len(p) + 1)}
        # by piece: how late it is merged, and the two pieces that it is merged from
        self.ranks = {p: -model.scores[i] for p, i in self.ids.items()}
        self.halves: dict[str, tuple[float, str, str] | None] = {}
        self.forget()

    def forget(self) -> None:
        """Start anew, so that memory does not grow with the texts."""
        self.known: dict[str, bytes] = {}
        self.codes: dict[str, bytes] = {}
        self.shorter: dict[str, str] = {}
        self.follows: dict[tuple[str, str], bool] = {}
        # the longest piece start that ends a prefix, as a state with a step for each next character
        self.states = {"": 0}
        self.starts, self.steps, self.ending = [""], [{}], [""]

    def encode(self, texts) -> list[np.ndarray | None]:
        found: list[np.ndarray | None] = []
        for lo in range(0, len(texts), 500):
            words = [None if t is None else _WORDS.findall(MARK + t.replace(" ", MARK)) if t else []
                     for t in texts[lo:lo + 500]]
            new = {w for ws in words if ws for w in ws if w not in self.known}
            if len(self.known) + len(new) > _MOST_WORDS or len(self.follows) > _MOST_PAIRS:
                self.forget()
                new = {w for ws in words if ws for w in ws}
            self.add(sorted(new))
            found += [None if ws is None else np.frombuffer(
                b"".join(map(self.known.__getitem__, ws)), np.int32) for ws in words]
        return found

    def add(self, ordered: list[str]) -> None:
        """Encode sorted words, keeping for each prefix of the current one its last piece and ids."""
        steps, ending, follows = self.steps, self.ending, self.follows
        shorter, codes = self.shorter, self.codes
        last, coded, path, before = [""], [b""], [0], ""
        for word in ordered:
            shared = len(before)
            while not word.startswith(before[:shared]):
                shared -= 1
            del last[shared + 1:], coded[shared + 1:], path[shared + 1:]
            state, end = path[shared], shared
            for letter in word[shared:]:
                end += 1
                state = steps[state].get(letter) or self._step(state, letter)
                piece = ending[state] or letter
                start = end - len(piece)
                while start < end - 1:
                    pair = last[start], piece
                    fits = follows.get(pair)
                    if fits is None:
                        fits = follows[pair] = not pair[0] or self._fits(*pair)
                    if fits:
                        break
                    piece = shorter.get(piece) or self._shorten(piece)
                    start = end - len(piece)
                path.append(state)
                last.append(piece)
                coded.append(coded[start] + (codes.get(piece) or self._code(piece)))
            self.known[word] = coded[-1]
            before = word

    def _step(self, state: int, letter: str) -> int:
        text = self.starts[state] + letter
        while text and text not in self.prefixes:
            text = text[1:]
        if text not in self.states:
            self.states[text] = len(self.starts)
            self.starts.append(text)
            self.steps.append({})
            self.ending.append(self._piece_ending(text))
        self.steps[state][letter] = self.states[text]
        return self.states[text]

    def _piece_ending(self, text: str) -> str:
        """The longest piece that ends ``text``, or nothing."""
        while text and text not in self.ids:
            text = text[1:]
        return text

    def _shorten(self, piece: str) -> str:
        self.shorter[piece] = self._piece_ending(piece[1:]) or piece[-1]
        return self.shorter[piece]

    def _code(self, piece: str) -> bytes:
        ids = [self.ids[piece]] if piece in self.ids else \
            [self.model.byte_ids[b] for b in piece.encode("utf-8", "replace")]
        self.codes[piece] = np.array(ids, np.int32).tobytes()
        return self.codes[piece]

    def _halves(self, piece: str) -> tuple[float, str, str] | None:
        """The rank of a piece and the two last merged into it; a single character has none.

        None if merging does not make the piece, or makes a part of it after the whole's rank.
        """
        if piece not in self.halves:
            found = None
            if len(piece) == 1:
                found = -math.inf, "", ""
            elif piece in self.ranks:
                rank = self.ranks[piece]
                for cut in range(1, len(piece)):
                    left, right = self._halves(piece[:cut]), self._halves(piece[cut:])
                    if (left and right and max(left[0], right[0]) < rank
                            and self._apart(piece[:cut], piece[cut:], rank)):
                        found = rank, piece[:cut], piece[cut:]
                        break
            self.halves[piece] = found
        return self.halves[piece]

    def _apart(self, left: str, right: str, until: float) -> bool:
        """Whether no merge joins the border of two pieces before the rank ``until``.

        Goes back through the merges of both, the latest first, and looks at each pair that lay
        at the border.  Of equal ranks the merge further left comes first.
        """
        ranks, halves, equal = self.ranks, self.halves, False
        while True:
            joint = ranks.get(left + right)
            if joint is not None and (joint < until or equal and joint == until):
                return False
            a, b = halves[left], halves[right]
            equal = a[0] <= b[0]
            if equal:
                until, right = b[0], b[1]
            else:
                until, left = a[0], a[2]
            if until == -math.inf:
                return True

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging the characters of both ends with these two."""
        if self._halves(left) and self._halves(right):
            return self._apart(left, right, math.inf)
        return self._merged(left, right)

    def _merged(self, left: str, right: str) -> bool:
        """Whether merging the characters of both, best pieces first, ends with these two."""
        parts, scores = list(left + right), self.model.scores
        cut = len(left)  # parts before the border
        while True:
            pairs = [(-scores[self.ids[a + b]], k)
                     for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                     if a + b in self.ids]
            if not pairs:
                return parts == [left, right]
            k = min(pairs)[1]
            if k == cut - 1:
                return False
            cut -= k < cut
            parts[k:k + 2] = [parts[k] + parts[k + 1]]


def encode_texts(docs: DataFrame, model: PieceModel, text: str = "text",
                 id: str = "doc_id") -> DataFrame:
    """``id``, ``ids`` and ``restored``, whether decoding the ids gives the text again.

    It does but for space marks in the text itself, which come back as spaces.
    """
    def run(batches):
        encoder = model.encoder
        for batch in batches:
            for lo in range(0, len(batch), 250):
                rows = batch.iloc[lo:lo + 250]
                texts = [None if t is None else t for t in rows["text"]]
                found = encoder.encode(texts)
                yield pd.DataFrame({
                    "id": rows["id"], "ids": pd.Series(found, rows.index, dtype=object),
                    "restored": [t is None if x is None else model.decode(x.tolist()) == t
                                 for x, t in zip(found, texts, strict=True)]})

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInPandas(
        run, "id long, ids array<int>, restored boolean").withColumnRenamed("id", id)


def decode(model: PieceModel, ids: Column) -> Column:
    """The text of an array of ids."""
    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        return pd.Series([None if r is None else model.decode(r.tolist()) for r in rows],
                         dtype=object)

    return text(ids)
