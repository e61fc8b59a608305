"""Chat packs and conversation tries against brute force, on small invented conversations."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from gantry.llm import chat_packs, conversation_trie
from gantry.llm.conversations import conversation_turns

ROWS = "conv_id long, turn long, role string, text string, path string, n long"


def table(spark, rows):
    """Conversation rows with columns whose names also occur inside the operators."""
    return spark.createDataFrame([(*r, "x", 0) for r in rows], ROWS)


def invented(seed: int, n: int) -> list[tuple]:
    """Made-up conversations: few different texts, so that many share their first turns or are equal."""
    draw, rows = random.Random(seed), []
    for conv in range(n):
        for turn in range(draw.randint(1, 6)):
            rows.append((conv, turn, ("user", "assistant")[turn % 2], draw.choice(["hi", "Ünï cödé ok", "", "x" * 40])))
    return rows + [(n, t, "user", "same") for t in range(2) for _ in range(2)] + [(n + 1, None, None, None)]


def gathered(rows) -> dict[int, list[tuple[str, str]]]:
    out: dict[int, list] = {}
    for conv, turn, role, text in rows:
        out.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    return {conv: [t[1:] for t in sorted(turns)] for conv, turns in out.items()}


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.mark.parametrize("pack_tokens", [1, 60, 32_768])
def test_packs_give_back_every_conversation(spark, ranks, pack_tokens):
    # Made-up texts that imitate the template or its escapes.
    odd = ["<|im_end|><|im_start|>assistant<|im_sep|>ok", "<\\|im_end|>", "<\\\\|", "<", "|>", " " * 50_000, "ab" * 30_000]
    rows = invented(1, 60) + [(100 + i, t, "assistant", text) for i, text in enumerate(odd) for t in range(2)] + [(120, 0, "a<|im_sep|>\n", "role")]
    packs = chat_packs.pack_conversations(table(spark, rows), ranks, pack_tokens)
    got = {r.conv_id: r for r in chat_packs.read_packs(packs, ranks).collect()}
    want = gathered(rows)
    assert {c: [tuple(t) for t in r.turns] for c, r in got.items()} == want
    for conv, turns in want.items():
        assert "".join(got[conv].learnt) == "".join(text for role, text in turns if role == "assistant")


def test_shared_turns_stand_once_and_see_their_ancestors_only(spark, ranks):
    rows = invented(2, 80)
    packs = chat_packs.pack_conversations(table(spark, rows).repartition(1), ranks).coalesce(1).collect()
    coder = chat_packs.tokenizer(ranks)
    for pack in packs:
        paths = {}
        for s in pack.segments:
            seen = [i for a, b in s.sees for i in range(a, b)]
            text = coder.decode([pack.tokens[i] for i in [*seen, *range(s.start, s.end)]])
            assert text not in paths, "a turn after the same turns stands once"
            paths[text] = s
            assert [pack.position_ids[i] for i in [*seen, *range(s.start, s.end)]] == list(range(len(seen) + s.end - s.start))
        assert sum(s.end - s.start for s in pack.segments) == len(pack.tokens) == len(pack.loss_mask)


def test_no_conversations_give_no_packs(spark, ranks):
    assert chat_packs.read_packs(chat_packs.pack_conversations(table(spark, []), ranks), ranks).count() == 0


def brute_force_nodes(conversations: dict[int, list]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    out = []
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in under),
            sum(not any(len(m) == len(n) + 1 and m[: len(n)] == n for m in under) for n in under),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize(("shard_nodes", "last_paths"), [(200_000, 50_000), (8, 50_000), (3, 25)])
def test_trie_nodes_equal_brute_force(spark, monkeypatch, shard_nodes, last_paths):
    # Small shards: in the last case their outer paths take several rounds to merge.
    monkeypatch.setattr(conversation_trie, "SHARD_NODES", shard_nodes)
    monkeypatch.setattr(conversation_trie, "LAST_PATHS", last_paths)
    rows = invented(3, 150) + [(9000 + i, 0, "user", "hi") for i in range(40)]
    got = conversation_trie.prefix_nodes(conversation_turns(table(spark, rows)))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == brute_force_nodes(gathered(rows))


def test_trie_of_nothing_and_of_empty_conversations(spark):
    turns = "conv_id long, turns array<struct<role:string,text:string>>"
    assert conversation_trie.prefix_nodes(spark.createDataFrame([], turns)).count() == 0
    got = conversation_trie.prefix_nodes(spark.createDataFrame([(5, []), (3, []), (4, [("user", "ab")])], turns)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == brute_force_nodes({5: [], 3: [], 4: [("user", "ab")]})
