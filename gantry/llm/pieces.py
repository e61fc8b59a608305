"""Encoding of texts into the pieces of a SentencePiece vocabulary, and decoding back."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, groupby, pairwise

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StructType

from gantry.llm.text import Kept

SPACE = "▁"
#: Encodings of words and checks of piece pairs that a worker keeps.
CACHE_SIZE = 250_000
DOCS_AT_ONCE = 500
ENCODED = StructType().add("n_tokens", "long").add("ids", ArrayType(IntegerType())).add("restored", BooleanType())


@dataclass(frozen=True)
class Vocabulary:
    """Pieces and scores by id. ``merges`` tells a merge-ranked (BPE) model from a unigram model."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]
    hidden_ids: frozenset[int]
    unknown_id: int
    merges: bool


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model. It must leave texts as they are but for the leading space."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    probe = " ﬁ  Ａ x "
    if model.normalize(probe) != (SPACE + probe).replace(" ", SPACE):
        raise ValueError(f"{model_file} rewrites texts before encoding them")
    ids = range(model.get_piece_size())
    named = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
    scores = tuple(model.get_score(i) for i in ids)
    return Vocabulary(
        tuple(model.id_to_piece(i) for i in ids), scores, tuple(named[f"<0x{b:02X}>"] for b in range(256)) if named else (),
        frozenset(i for i in ids if model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)),
        model.unk_id(), all(s == int(s) for s in scores))


#: Stand for the start of a word, and for a position that no piece has reached.
START, OPEN = -1, -2


class _Follows(dict):
    """Whether merging keeps a piece apart from the one before it, by the id of that one."""

    def __init__(self, piece: str, coder: "PieceCoder"):
        super().__init__({START: True, OPEN: False})
        self.piece, self.coder = piece, coder

    def __missing__(self, before: int) -> bool:
        self.coder.count_pair()
        left = self.coder.v.pieces[before]
        apart = self[before] = self.coder.merged(left + self.piece) == [left, self.piece]
        return apart

    def forget(self) -> None:
        self.clear()
        self[START], self[OPEN] = True, False


class PieceCoder:
    """Encoder and decoder over an Aho-Corasick automaton of the vocabulary.

    One pass over a word finds, at each position, every piece that ends there
    and extends the best path to its start. In a unigram model the best path
    has the highest sum of scores. In a merge-ranked model the path to each
    position is the one that merging by rank would leave; a piece extends it
    if merging keeps the path's last piece and this one apart.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.v, self.pairs = vocabulary, 0
        self.ids = {p: i for i, p in enumerate(vocabulary.pieces) if i not in vocabulary.hidden_ids}
        self.sizes = [len(p) for p in vocabulary.pieces]
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if not vocabulary.merges or self.merged(piece) == [piece]:
                self.automaton.add_word(piece, (i, len(piece), _Follows(piece, self)))
        self.automaton.make_automaton()
        self.words = Kept(lambda word: self._encode_part(SPACE + word), CACHE_SIZE)
        byte_values = {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
        self.data = [byte_values.get(i, b"" if i in vocabulary.hidden_ids else p.replace(SPACE, " ").encode()) for i, p in enumerate(vocabulary.pieces)]
        self.data[vocabulary.unknown_id] = " ⁇ ".encode()
        # Where no piece holds a line break, or a space after a letter, texts can be encoded in parts.
        self.by_line = not any("\n" in p for p in self.ids)
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.ids)

    def count_pair(self) -> None:
        """Forget all checked pairs once there are too many."""
        self.pairs += 1
        if self.pairs > CACHE_SIZE:
            self.pairs = 0
            for _, _, follows in self.automaton.values():
                follows.forget()

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, until none form a piece."""
        parts, ids, scores = list(text), self.ids, self.v.scores
        while True:
            pairs = [ids.get(a + b) for a, b in pairwise(parts)]
            ranked = [(scores[i], -at) for at, i in enumerate(pairs) if i is not None]
            if not ranked:
                return parts
            at = -max(ranked)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _encode_part(self, text: str) -> tuple[int, ...]:
        """Ids of a part of a text that no piece reaches beyond."""
        if self.by_line and "\n" in text and len(text) > 1:
            lines = [self._encode_part(line) if line else () for line in text.split("\n")]
            feed = self._encode_part("\n")
            return tuple(chain(lines[0], *((*feed, *line) for line in lines[1:])))
        if not self.v.merges:
            return self._by_score(text)
        last = [OPEN] * len(text)
        last.append(START)  # also at index -1, before the first character
        for end, (piece, size, follows) in self.automaton.iter(text):
            if last[end] == OPEN and follows[last[end - size]]:
                last[end] = piece
        if OPEN in last:
            return self._with_unknown(text)
        at, out, sizes = len(text) - 1, [], self.sizes
        while at >= 0:
            out.append(last[at])
            at -= sizes[last[at]]
        return tuple(reversed(out))

    def _with_unknown(self, text: str) -> tuple[int, ...]:
        """Merge a text with characters that are no pieces between those characters."""
        out: list[int] = []
        for known, part in groupby(text, self.ids.__contains__):
            if known:
                out += self._encode_part("".join(part))
            else:
                self._add_unknown(out, "".join(part))
        return tuple(out)

    def _add_unknown(self, out: list[int], chars: str) -> None:
        if self.v.byte_ids:
            out += [self.v.byte_ids[b] for b in chars.encode("utf-8")]
        elif not out or out[-1] != self.v.unknown_id:
            out.append(self.v.unknown_id)

    def _by_score(self, text: str) -> tuple[int, ...]:
        unknown, scores = min(self.v.scores) - 10, self.v.scores
        best, last = [0.0] + [float("-inf")] * len(text), [OPEN] * (len(text) + 1)
        done = 0
        for end, (piece, size, _) in chain(self.automaton.iter(text), [(len(text), (OPEN, 0, None))]):
            for i in range(done, end):
                if best[i] + unknown > best[i + 1]:
                    best[i + 1], last[i + 1] = best[i] + unknown, OPEN
            done = max(done, end)
            if size and best[end + 1 - size] + scores[piece] > best[end + 1]:
                best[end + 1], last[end + 1] = best[end + 1 - size] + scores[piece], piece
        at, found = len(text), []
        while at:
            size = 1 if last[at] == OPEN else self.sizes[last[at]]
            found.append((last[at], text[at - size : at]))
            at -= size
        out: list[int] = []
        for piece, chars in reversed(found):
            if piece == OPEN:
                self._add_unknown(out, chars)
            else:
                out.append(piece)
        return tuple(out)

    def encode(self, text: str) -> list[int]:
        """The ids of a text; an empty text has none."""
        if not text:
            return []
        text = text.replace(SPACE, " ")
        if not self.by_word:
            return list(self._encode_part(SPACE + text.replace(" ", SPACE)))
        words = text.split(" ")
        if "" in words:  # spaces in a row belong to the word after them
            words, spaces = [], ""
            for word in text.split(" "):
                if word:
                    words.append(spaces + word)
                    spaces = ""
                else:
                    spaces += SPACE
            if spaces:
                words.append(spaces[1:])
        return list(chain.from_iterable(map(self.words.__getitem__, words)))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a sequence of ids, without the leading space of the model."""
        text = b"".join(map(self.data.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def _coder(vocabulary: Vocabulary) -> PieceCoder:
    """One coder for all tasks of a worker, so that they share what it remembers."""
    return PieceCoder(vocabulary)


def _coded(vocabulary) -> F.pandas_udf:
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = _coder(vocabulary.value)
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                ids, same = [], []
                for text in batch.iloc[at : at + DOCS_AT_ONCE]:
                    text = text or ""
                    found = coder.encode(text)
                    same.append(coder.decode(found) == text.replace(SPACE, " "))
                    ids.append(np.array(found, np.int32))
                yield pd.DataFrame({"n_tokens": [len(x) for x in ids], "ids": ids, "restored": same})

    return F.pandas_udf(run, ENCODED)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``n_tokens``, ``ids`` and ``restored``.

    ``restored`` tells whether decoding the ids gave the text back. Null texts
    count as empty and have no ids; every input row gives a row. The model
    file is read once, by the driver.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))
    return docs.select("doc_id", _coded(vocabulary)("text").alias("coded")).select("doc_id", "coded.*")


def decode_documents(coded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text`` from the ``ids`` of :func:`encode_documents`; null ids give an empty text."""
    vocabulary = coded.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = _coder(vocabulary.value)
        for batch in batches:
            yield pd.Series(["" if ids is None else coder.decode(ids) for ids in batch], dtype=object)

    return coded.select("doc_id", F.pandas_udf(run, "string")("ids").alias("text"))
