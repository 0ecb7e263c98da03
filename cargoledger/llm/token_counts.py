"""Token counts that follow edits without encoding a whole text again.

A text is cut into leaves of about LEAF characters, each of which a tokenizer encodes by
itself.  Cuts stand only before a single space between letters or digits, where the split
pattern of byte-level tokenizers always parts, so the leaves' counts add up exactly.  A
binary tree over the leaves holds sums of their lengths and counts.  An edit finds its
leaves by the lengths, encodes them again, with a neighbour where an edge is no longer a
place to cut, and renews the sums on the way up.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAF = 256
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TREE = "struct<lengths: array<int>, tokens: array<int>>"


def parts_between(left: str, right: str) -> bool:
    """Is the edge between two strings one where tokens always part?"""
    return left[-1:].isalnum() and right[:1] == " " and right[1:2].isalnum()


class TokenTree:
    """Heaps of sums: node k has children 2k and 2k + 1, leaves fill the second half."""

    def __init__(self, leaves: list[str], lengths: list[int], tokens: list[int], count: Callable[[str], int]):
        self.leaves, self.lengths, self.tokens, self.count = leaves, lengths, tokens, count
        self.encoded = 0  # characters encoded so far
        self.stale: set[int] = set()  # leaves whose tokens are to be counted again

    @classmethod
    def of(cls, text: str, count: Callable[[str], int]) -> TokenTree:
        leaves, start = [], 0
        while start < len(text):
            end = start + LEAF
            while 0 <= (end := text.find(" ", end)) and not parts_between(text[end - 1], text[end : end + 2]):
                end += 1
            end = len(text) if end < 0 else end
            leaves.append(text[start:end])
            start = end
        half = 1 << max(0, len(leaves) - 1).bit_length()
        leaves += [""] * (half - len(leaves))
        tree = cls(leaves, [0] * half + [len(x) for x in leaves], [0] * half + [count(x) for x in leaves], count)
        for k in range(half - 1, 0, -1):
            tree.add_up(k)
        tree.encoded = len(text)
        return tree

    @classmethod
    def stored(cls, text: str, lengths: list[int], tokens: list[int], count: Callable[[str], int]) -> TokenTree:
        """The tree of a text whose sums were kept."""
        leaves, start = [], 0
        for n in lengths[len(lengths) // 2 :]:
            leaves.append(text[start : start + n])
            start += n
        return cls(leaves, list(lengths), list(tokens), count)

    def add_up(self, k: int) -> None:
        for sums in (self.lengths, self.tokens):
            sums[k] = sums[2 * k] + sums[2 * k + 1]

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts; the last one for the end."""
        k, start = 1, 0
        while k < len(self.leaves):
            k *= 2
            if place >= start + self.lengths[k] and self.lengths[k + 1]:
                start += self.lengths[k]
                k += 1
        return k - len(self.leaves), start

    def set_leaf(self, i: int, text: str) -> None:
        k = i + len(self.leaves)
        self.leaves[i], self.lengths[k] = text, len(text)
        self.stale.add(i)
        while k := k // 2:
            self.add_up(k)

    def count_stale(self) -> None:
        """Encode each changed leaf once, however many edits it had."""
        for i in self.stale:
            k = i + len(self.leaves)
            self.tokens[k] = self.count(self.leaves[i])
            self.encoded += len(self.leaves[i])
            while k := k // 2:
                self.add_up(k)
        self.stale.clear()

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in the place of the characters from start to stop."""
        first, offset = self.leaf_at(start)
        last, _ = self.leaf_at(stop)
        last = max(first, last)
        piece = "".join(self.leaves[first : last + 1])
        piece = piece[: start - offset] + new + piece[stop - offset :]
        while before := next((i for i in range(first - 1, -1, -1) if self.leaves[i]), -1) + 1:
            if parts_between(self.leaves[before - 1], piece):
                break
            first = before - 1
            piece = self.leaves[first] + piece
        while after := next((i for i in range(last + 1, len(self.leaves)) if self.leaves[i]), 0):
            if parts_between(piece, self.leaves[after]):
                break
            last = after
            piece += self.leaves[last]
        for i in range(first + 1, last + 1):
            if self.leaves[i]:
                self.set_leaf(i, "")
        self.set_leaf(first, piece)

    def edit(self, edits: list[tuple[int, int, str]]) -> None:
        """Edits (start, stop, new text) in places of the text before any of them; one that overlaps an earlier one begins at its end."""
        length, done, clean = self.lengths[1] if len(self.lengths) > 1 else 0, 0, []
        for start, stop, new in sorted(edits, key=lambda e: e[0]):
            start = min(max(start, done), length)
            done = min(max(stop, start), length)
            clean.append((start, done, new))
        for e in reversed(clean):
            self.replace(*e)
        self.count_stale()


@cache
def counter(ranks_file: str) -> Callable[[str], int]:
    """How many tokens a text has, by a file of byte-pair ranks."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encode = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: len(encode(text))


def token_tree(text: Column, ranks_file: str) -> Column:
    """The sums to keep with a text: struct(lengths, tokens), whose elements 1 are the totals.  A null counts as empty."""
    @F.arrow_udf(TREE)
    def build(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = counter(ranks_file)
        for column in columns:
            trees = [TokenTree.of(x.as_py() or "", count) for x in column]
            yield pa.StructArray.from_arrays([pa.array([getattr(t, x) for t in trees], pa.list_(pa.int32())) for x in ("lengths", "tokens")], ["lengths", "tokens"])

    return build(text)


def edited(text: Column, tree: Column, edits: Column, ranks_file: str) -> Column:
    """struct(text, tree, encoded) after ``edits``, an array of (start, stop, new): encoded counts characters encoded again.

    Places are code points of the text as it was.  Null edits, or null parts of one, change nothing.
    """
    @F.arrow_udf(f"struct<text: string, tree: {TREE}, encoded: int>")
    def follow(columns: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        count = counter(ranks_file)
        for texts, trees, changes in columns:
            rows = []
            for text, sums, wanted in zip(texts, trees, changes, strict=True):
                sums = sums.as_py()
                new = TokenTree.stored(text.as_py() or "", sums["lengths"], sums["tokens"], count)
                new.edit([tuple(e.values()) for e in wanted.as_py() or [] if e and None not in e.values()])
                rows.append({"text": "".join(new.leaves), "tree": {"lengths": new.lengths, "tokens": new.tokens}, "encoded": new.encoded})
            ints = pa.list_(pa.int32())
            yield pa.array(rows, pa.struct([("text", pa.string()), ("tree", pa.struct([("lengths", ints), ("tokens", ints)])), ("encoded", pa.int32())]))

    return follow(text, tree, edits)
