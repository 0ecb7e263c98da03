"""Conditional random fields that tag tokens around conspicuous places of a text.

Texts are long and what a tagger looks for is rare, so the chain covers only the words
near a conspicuous token (which the caller picks) and takes every other word as
"outside".  Features are strings hashed into a fixed table, weights are learned by
gradient ascent on the exact likelihood.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

TABLE = 1 << 14
FEATURES = np.arange(1, 13, dtype=np.uint64) << np.uint64(32)
TOKEN = re.compile(r"[\w+/-]+|[^\w\s]")
CONTEXT_WORDS, CONTEXT_CHARS = 3, 80
SHAPES = str.maketrans({c: k for cs, k in (("0123456789", "9"), ("abcdefghijklmnopqrstuvwxyz", "a"), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A")) for c in cs})
RUNS = re.compile(r"(.)\1+", re.S)

Span = tuple[int, int]


def segments(text: str, spots: Iterable[Span]) -> list[list[Span]]:
    """Token spans near each spot; spots whose surroundings meet share a segment."""
    ranges: list[list[int]] = []
    for start, end in sorted(spots):
        if ranges and start < ranges[-1][1]:
            start = ranges[-1][0]
        before, after = text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]
        words = before.rsplit(None, CONTEXT_WORDS)
        low = start - len(before) + (len(words[0]) if len(words) > CONTEXT_WORDS else 0)
        words = after.split(None, CONTEXT_WORDS)
        high = end + len(after) - (len(words[-1]) if len(words) > CONTEXT_WORDS else 0)
        if ranges and low <= ranges[-1][1]:
            ranges[-1][1] = max(high, ranges[-1][1])
        else:
            ranges.append([low, high])
    found = ([m.span() for m in TOKEN.finditer(text, low, high)] for low, high in ranges)
    return [x for x in found if x]


def shape(token: str) -> str:
    """Runs of capitals, small letters and digits as A, a and 9."""
    return RUNS.sub(r"\1", token[:64].translate(SHAPES))


@lru_cache(1 << 14)
def traits(token: str) -> tuple[int, int, int]:
    """Hashes of the word itself, if it is one, and of its look (shape, length, kinds of character), and its number of runs."""
    look = shape(token)
    size = min(len(token).bit_length() * 2 + (len(token) & (len(token) - 1) > len(token) // 2), 14)
    word, runs = token.lower()[:16] if token.isalpha() or len(token) == 1 else look[:8], min(len(look), 9)
    return zlib.crc32(word.encode()), zlib.crc32(f"{runs}{''.join(sorted(set(look)))[:5]}{size}".encode()), runs


def features(text: str, tokens: list[Span], about: str) -> np.ndarray:
    """Rows of hashed features: of the token, of its neighbours, and ``about`` the whole text."""
    # Long tokens seldom come twice, and would fill the cache.
    around = [(0, 0, 0)] * 2
    known = [*around, *((traits if b - a <= 64 else traits.__wrapped__)(text[a:b]) for a, b in tokens), *around]
    word, look, runs = np.array(known, np.uint64).T
    at = lambda x, shift: x[2 + shift : len(x) - 2 + shift]
    none = np.zeros(len(tokens), np.uint64)
    whole = none + np.uint64(zlib.crc32(about.encode()))
    first = [at(word, 0), at(look, 0), at(word, -1), at(look, -1), at(word, -2), at(word, 1), at(look, 1), at(word, 1), whole, at(look, -1), at(runs, 0), none]
    second = [none, none, none, none, at(word, -1), none, none, at(word, 2), at(look, 0), at(look, 0), none, none]
    # Each feature is one value or a pair, mixed with its own number.
    mixed = np.array(first) * np.uint64(0x9E3779B97F4A7C15) + np.array(second) * np.uint64(0xC2B2AE3D27D4EB4F) + FEATURES[:, None]
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x165667B19E3779F9)
    return (mixed >> np.uint64(40)).astype(np.int32).T % TABLE


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis, keepdims=True)) + top).squeeze(axis)


@dataclass
class Chain:
    """weights (TABLE x labels) of features, moves (labels x labels) between neighbours; label 0 is outside."""

    weights: np.ndarray
    moves: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return self.weights[rows].sum(-2)

    def messages(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log sums over all ways into and out of each position (the last axes of scores: position, label)."""
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        for t in range(1, scores.shape[-2]):
            ahead[..., t, :] = log_sum((ahead[..., t - 1, :] + scores[..., t - 1, :])[..., :, None] + self.moves, -2)
        for t in range(scores.shape[-2] - 2, -1, -1):
            behind[..., t, :] = log_sum((behind[..., t + 1, :] + scores[..., t + 1, :])[..., None, :] + self.moves, -1)
        return ahead, behind

    def best(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest labels of one chain, by Viterbi's algorithm.

        Another label changes at most two moves; if no token's score makes up for the best of these, all are outside.
        """
        if (scores[:, 1:] - scores[:, :1]).max() + 2 * max(0.0, self.moves.max() - self.moves[0, 0]) < 0:
            return np.zeros(len(scores), int)
        came, reach = [], scores[0]
        for row in scores[1:]:
            ways = reach[:, None] + self.moves
            came.append(ways.argmax(0))
            reach = ways.max(0) + row
        path = [int(reach.argmax())]
        for back in reversed(came):
            path.append(int(back[path[-1]]))
        return np.array(path[::-1])


def fit(chains: list[tuple[np.ndarray, np.ndarray]], labels: int, steps: int = 60, decay: float = 1e-4) -> Chain:
    """Maximise the likelihood of the labels of (feature rows, labels) chains, with weights kept small."""
    model = Chain(np.zeros((TABLE, labels)), np.zeros((labels, labels)))
    chains = [c for c in chains if len(c[1])]
    if not chains:
        model.weights[:, 0] = 1.0
        return model
    longest = max(len(y) for _, y in chains)
    # Shorter chains are filled up with tokens without features, labelled outside.
    rows = np.full((len(chains), longest, 12), -1, np.int32)
    truth = np.zeros((len(chains), longest), int)
    for k, (x, y) in enumerate(chains):
        rows[k, : len(y)], truth[k, : len(y)] = x, y
    there = rows[:, :, 0] >= 0
    used, rows_used = np.unique(rows[there], return_inverse=True)
    rows_used = rows_used.reshape(-1, 12)
    weights, moves = np.zeros((len(used), labels)), model.moves
    fixed = np.where(np.arange(labels) == 0, 0.0, -20.0)
    aims = np.eye(labels)[truth]
    pairs = np.einsum("nti,ntj,nt->ij", aims[:, :-1], aims[:, 1:], there[:, 1:].astype(float))
    mean, square = [0.0, 0.0], [0.0, 0.0]
    for step in range(1, steps + 1):
        scores = np.broadcast_to(fixed, truth.shape + (labels,)).copy()
        scores[there] = weights[rows_used].sum(1)
        model.moves = moves
        ahead, behind = model.messages(scores)
        chance = ahead + behind + scores
        whole = log_sum(chance[:, :1], 2)[:, :, None]
        chance = np.exp(chance - whole)
        both = (ahead + scores)[:, :-1, :, None] + moves + (scores + behind)[:, 1:, None, :]
        both = np.exp(both - whole[..., None]) * there[:, 1:, None, None]
        miss = (aims - chance)[there]
        slope = np.stack([np.bincount(rows_used.ravel(), np.repeat(miss[:, k], 12), len(used)) for k in range(labels)], 1)
        slopes = (slope / len(chains) - decay * weights, (pairs - both.sum((0, 1))) / len(chains) - decay * moves)
        moved = []
        for k, (value, g) in enumerate(zip((weights, moves), slopes, strict=True)):
            mean[k], square[k] = 0.9 * mean[k] + 0.1 * g, 0.99 * square[k] + 0.01 * g * g
            moved.append(value + 0.1 * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8))
        weights, moves = moved
    model.weights[used], model.moves = weights, moves
    return model


def label_tokens(tokens: list[Span], truth: dict[Span, int], inside: Callable[[int], int] = lambda k: k) -> np.ndarray:
    """Label of each token by the true span that it lies in; ``inside`` maps the label of a span's later tokens."""
    out = np.zeros(len(tokens), int)
    for (low, high), kind in truth.items():
        own = [i for i, (a, b) in enumerate(tokens) if a < high and b > low]
        out[own[:1]], out[own[1:]] = kind, inside(kind)
    return out
