"""A hidden Markov model over classes of tokens: Baum-Welch counts and exact likelihoods in numpy."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Tokens that are computed at once.
TOKENS_AT_ONCE = 200_000
#: Length of the sequences into which texts are cut for training.
SEGMENT = 256
#: Added to every expected count.
PRIOR = 0.01


@dataclass
class HiddenMarkov:
    """Start, transition and emission probabilities; ``emission[c]`` holds class c's in each state."""

    start: np.ndarray
    moves: np.ndarray
    emission: np.ndarray


@dataclass
class ExpectedCounts:
    """How often the states start, follow each other and emit each class, as the model sees the texts."""

    start: np.ndarray
    moves: np.ndarray
    emission: np.ndarray

    def model(self) -> HiddenMarkov:
        start, moves, emission = self.start + PRIOR, self.moves + PRIOR, self.emission + PRIOR
        return HiddenMarkov(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emission / emission.sum(axis=0))


def no_counts(states: int, classes: int) -> ExpectedCounts:
    return ExpectedCounts(np.zeros(states), np.zeros((states, states)), np.zeros((classes, states)))


def random_model(states: int, class_counts: np.ndarray, seed: int = 11) -> HiddenMarkov:
    """Sticky states whose emissions differ at random from the overall class frequencies."""
    random = np.random.default_rng(seed)
    emission = (class_counts + 1.0)[:, None] * random.gamma(2.0, 0.5, (len(class_counts), states))
    moves = np.full((states, states), 0.1 / max(states - 1, 1)) + np.eye(states) * 0.9
    return HiddenMarkov(np.full(states, 1 / states), moves / moves.sum(axis=1, keepdims=True), emission / emission.sum(axis=0))


def _blocks(lengths: np.ndarray):
    """Sequences of similar length, longest first, in groups of a bounded number of tokens."""
    order, at = np.argsort(-lengths, kind="stable"), 0
    while at < len(order):
        many = max(1, TOKENS_AT_ONCE // max(1, int(lengths[order[at]])))
        yield order[at : at + many]
        at += many


def _by_step(texts: list[np.ndarray], sizes: np.ndarray) -> list[np.ndarray]:
    """The classes at each position, longest text first; texts that have ended are left out."""
    ids = np.zeros((len(texts), sizes[0]), np.intp)
    for row, text in zip(ids, texts, strict=True):
        row[: len(text)] = text
    ids = np.ascontiguousarray(ids.T)
    return [ids[t, :n] for t, n in enumerate(np.searchsorted(-sizes, -np.arange(sizes[0])))]


def _forward(model: HiddenMarkov, steps: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """At each position, what the states emit, how likely each is given all so far, and the factor that both were divided by.

    Arrays hold a row per state, so that numpy works along the many texts and not along the few states.
    """
    emission, moves, state = np.ascontiguousarray(model.emission.T), np.ascontiguousarray(model.moves.T), None
    for ids in steps:
        emitted = emission.take(ids, axis=1, mode="clip")
        state = emitted * (model.start[:, None] if state is None else moves @ state[:, : len(ids)])
        scale = state.sum(axis=0)
        state /= scale
        emitted /= scale
        yield emitted, state, scale


def log_likelihoods(model: HiddenMarkov, texts: list[np.ndarray]) -> np.ndarray:
    """log10 probability of each class sequence, by the scaled forward recursion; 0 for an empty one."""
    lengths, out = np.array([len(t) for t in texts], int), np.zeros(len(texts))
    for block in _blocks(lengths):
        sizes, total = lengths[block], np.zeros(len(block))
        if not sizes[0]:
            continue
        for _, _, scale in _forward(model, _by_step([texts[b] for b in block], sizes)):
            total[: len(scale)] += np.log10(scale)
        out[block] = total
    return out


def add_expected(model: HiddenMarkov, texts: list[np.ndarray], counts: ExpectedCounts) -> None:
    """Add the expected counts of the texts, cut into segments, by the forward-backward recursion."""
    parts = [t[at : at + SEGMENT] for t in texts for at in range(0, len(t), SEGMENT)]
    lengths = np.array([len(p) for p in parts], int)
    for block in _blocks(lengths):
        steps = _by_step([parts[b] for b in block], lengths[block])
        emitted, held = map(list, zip(*((e, state) for e, state, _ in _forward(model, steps)), strict=True))
        backward, moved = np.ones_like(held[-1]), np.zeros_like(model.moves)
        for t in range(len(steps) - 2, -1, -1):
            after = backward * emitted[t + 1]
            n = after.shape[1]
            moved += held[t][:, :n] @ after.T
            backward = np.ones_like(held[t])
            backward[:, :n] = model.moves @ after
            held[t] *= backward
        counts.moves += model.moves * moved
        counts.start += held[0].sum(axis=1)
        classes, shares = np.concatenate(steps), np.concatenate(held, axis=1)
        for s, share in enumerate(shares):
            counts.emission[:, s] += np.bincount(classes, share, len(counts.emission))
