"""Chat conversations as token sequences in which shared turns stand once."""

import base64
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from gantry.llm.arrow import arrow_schema
from gantry.llm.conversations import conversation_turns, turn_digests
from gantry.llm.text import Kept

START, MIDDLE, END = CONTROLS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(MIDDLE)}(.*?){re.escape(END)}", re.S)
#: How texts are cut into pieces before they are encoded; belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens of a pack, beyond which the next conversation starts a new one, and the most conversations of a pack.
PACK_TOKENS, PACK_CONVERSATIONS = 32_768, 4_096
#: Characters encoded at once; the tokenizer cannot take unbroken texts of any length.
SLICE = 20_000

PACKS = (
    "pack_id long, tokens array<int>, position_ids array<int>, loss_mask array<boolean>, "
    "segments array<struct<start:int, end:int, sees:array<struct<start:int, end:int>>>>, "
    "conversations array<struct<conv_id:long, segment:int>>")
READ = "conv_id long, turns array<struct<role:string, text:string>>, learnt array<string>, formatted_chars long"


def escape(text: str) -> str:
    """Keep a text from holding control strings: ``<|`` gets a backslash inside, ``<\\|`` a second one, and so on."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@lru_cache(maxsize=2)
def tokenizer(rank_file: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file, with the control strings as tokens after its last rank."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    first = max(ranks.values()) + 1
    return tiktoken.Encoding("chat", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={c: first + i for i, c in enumerate(CONTROLS)})


class _Pack:
    """A prefix tree of conversations, written depth first as its branches open."""

    def __init__(self) -> None:
        self.tokens, self.positions, self.learnt = array("i"), array("i"), bytearray()
        self.segments: list[dict] = []
        self.conversations: list[dict] = []
        self.open: list[tuple[bytes, int]] = []

    def shared(self, path: list[bytes]) -> int:
        """How many first turns of ``path`` the latest conversation has, too."""
        n = 0
        while n < min(len(path), len(self.open)) and self.open[n][0] == path[n]:
            n += 1
        return n

    def add(self, conv_id: int | None, path: list[bytes], turns: list[tuple[list[int], int, int]]) -> None:
        """``turns`` are those of ``path`` that are new: tokens, and which of them are learnt."""
        del self.open[len(path) - len(turns) :]
        for name, (tokens, learn_from, learn_to) in zip(path[len(self.open) :], turns, strict=True):
            sees, position = [], 0
            if self.open:
                above = self.segments[self.open[-1][1]]
                sees, position = list(above["sees"]), self.positions[above["end"] - 1] + 1
                if sees and sees[-1]["end"] == above["start"]:
                    sees[-1] = {"start": sees[-1]["start"], "end": above["end"]}
                else:
                    sees.append({"start": above["start"], "end": above["end"]})
            start = len(self.tokens)
            self.tokens.extend(tokens)
            self.positions.extend(range(position, position + len(tokens)))
            self.learnt += bytes(learn_from) + b"\1" * (learn_to - learn_from) + bytes(len(tokens) - learn_to)
            self.open.append((name, len(self.segments)))
            self.segments.append({"start": start, "end": len(self.tokens), "sees": sees})
        self.conversations.append({"conv_id": conv_id, "segment": self.open[-1][1]})

    def row(self) -> dict:
        return {
            "pack_id": self.conversations[0]["conv_id"], "tokens": np.array(self.tokens), "position_ids": np.array(self.positions),
            "loss_mask": np.frombuffer(self.learnt, bool), "segments": self.segments, "conversations": self.conversations}


def _packer(rank_file: str, pack_tokens: int, learn: str):
    schema = arrow_schema(PACKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer(rank_file)
        start, middle, end = (coder.encode_single_token(c) for c in CONTROLS)

        def encode(text: str) -> list[int]:
            text = escape(text)
            return [token for at in range(0, len(text), SLICE) for token in coder.encode_ordinary(text[at : at + SLICE])]

        def encode_turn(turn: tuple[str, str]) -> tuple[list[int], int, int]:
            head, body = [start, *encode(turn[0]), middle], encode(turn[1])
            return [*head, *body, end], len(head), len(head) + len(body) * (turn[0] == learn)

        known, pack = Kept(encode_turn, 500), _Pack()
        for batch in batches:
            for conv_id, path, turns in zip(*(batch.column(c) for c in ("conv_id", "path", "turns")), strict=True):
                path, turns = path.as_py(), [(t["role"], t["text"]) for t in turns.as_py()]
                new = [known[t] for t in turns[pack.shared(path) :]]
                full = len(pack.tokens) + sum(len(t[0]) for t in new) > pack_tokens or len(pack.conversations) >= PACK_CONVERSATIONS
                if full and pack.conversations:
                    yield pa.RecordBatch.from_pylist([pack.row()], schema)
                    pack, new = _Pack(), [known[t] for t in turns]
                pack.add(conv_id.as_py(), path, new)
        if pack.conversations:
            yield pa.RecordBatch.from_pylist([pack.row()], schema)

    return run


def pack_conversations(conversations: DataFrame, rank_file: str, pack_tokens: int = PACK_TOKENS, learn: str = "assistant") -> DataFrame:
    """Format conversations for training, with the first turns that they share written once in a pack.

    Conversations are sorted by their turns, which is the depth-first order of
    their prefix tree, and dealt out in ranges of that order; however many
    conversations begin alike or are equal, they spread over tasks. A pack
    takes conversations until it holds ``pack_tokens``; it is a training
    sequence of its own, so a turn shared beyond it is repeated at the start of
    the next one. A longer conversation has a pack to itself and stays whole.

    Each turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``, the
    marks being single tokens; look-alikes inside texts are escaped. Columns:
    ``pack_id`` (the conv_id that opens the pack), ``tokens``,
    ``position_ids`` (as if each conversation stood alone), ``loss_mask`` (the
    texts of the role ``learn``), ``segments`` (per turn its tokens and, in
    ``sees``, the intervals of its ancestors, which it may attend to besides
    itself) and ``conversations`` (the segment that each one ends with).

    See :func:`~gantry.llm.conversations.conversation_turns` for nulls,
    repeated rows and ties. An empty table gives no packs.
    """
    sorted_turns = (
        conversation_turns(conversations).withColumn("path", turn_digests())
        .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    )
    return sorted_turns.mapInArrow(_packer(rank_file, pack_tokens, learn), PACKS)


def _reader(rank_file: str):
    schema = arrow_schema(READ)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer(rank_file)
        for batch in batches:
            for i in range(batch.num_rows):
                tokens, learnt = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("tokens", "loss_mask"))
                segments, found, last = batch.column("segments")[i].as_py(), [], None
                for conversation in batch.column("conversations")[i].as_py():
                    if last is None or last[0] != conversation["segment"]:
                        own = segments[conversation["segment"]]
                        seen = np.concatenate([np.arange(s["start"], s["end"]) for s in [*own["sees"], own]])
                        text = coder.decode(tokens[seen].tolist())
                        edges = np.flatnonzero(np.diff(learnt[seen].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                        last = conversation["segment"], {
                            "turns": [{"role": unescape(role), "text": unescape(said)} for role, said in TURN.findall(text)],
                            "learnt": [unescape(coder.decode(tokens[seen[a:b]].tolist())) for a, b in edges], "formatted_chars": len(text)}
                    found.append({"conv_id": conversation["conv_id"], **last[1]})
                    if len(found) == 200:
                        yield pa.RecordBatch.from_pylist(found, schema)
                        found = []
                yield pa.RecordBatch.from_pylist(found, schema)

    return run


def read_packs(packs: DataFrame, rank_file: str) -> DataFrame:
    """The conversations of packs, decoded from the tokens that their last turns may attend to.

    Columns: ``conv_id``, ``turns`` (role and text), ``learnt`` (the texts
    under the loss mask) and ``formatted_chars`` (length of the formatted text).
    """
    return packs.mapInArrow(_reader(rank_file), READ)
