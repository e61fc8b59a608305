"""Spelling variants against brute force, on invented words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from gantry.llm import spelling


def near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def brute_force(occurrences: list[str | None]) -> dict[str, tuple]:
    counts = {w: n for w, n in Counter(w for w in occurrences if w).items() if len(w) >= 6 and n >= 5}
    out = {}
    for word, n in counts.items():
        others = [(-counts[o], o) for o in counts if near(word, o)]
        best = min(others, default=(0, None))
        form = best[1] if -best[0] >= 5 * n else None
        out[word] = (form, n, len(others), -best[0] if form else None)
    return out


def invented(seed: int) -> list[str | None]:
    """Made-up words with many misspellings, in very different frequencies."""
    draw, found = random.Random(seed), [None, "short", "x" * 300, "x" * 299, "x" * 301] * 6
    for _ in range(60):
        word = "".join(draw.choices("eatnéöz", k=draw.randint(6, 9)))
        for step in range(4):
            found += [word] * draw.choice([3, 5, 6, 30, 200][: 5 - step])
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "e", "ü", word[at] * 2]) + word[at + 1 :]
    return found


@pytest.mark.parametrize("part_words", [10_000, 15])
def test_variants_equal_brute_force(spark, monkeypatch, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    occurrences = invented(part_words)
    got = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame([(w, 1) for w in occurrences], "word string, n long")).collect()}
    want = brute_force(occurrences)
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in got.items()} == want
    for word, row in got.items():
        while want[word][0]:
            word = want[word][0]
        assert row.root == word
    assert any(want[r.form][0] for r in got.values() if r.form), "some forms have forms"


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Straße, ÉCOLES-écoles5abcdef kurz", "x"), (2, None, "x"), (3, "", "x")], "doc_id long, text string, word string")
    assert [(r.doc_id, r.word) for r in spelling.text_words(docs).collect()] == [(1, "straße"), (1, "École".replace("cole", "coles")), (1, "écoles"), (1, "abcdef")]
    assert spelling.spelling_variants(spelling.text_words(docs.filter("doc_id > 1"))).count() == 0
