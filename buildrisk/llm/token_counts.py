"""Token counts that stay right under edits without encoding a text again.

A text is split into pre-tokens, which are encoded independently.  A tree over groups of them
keeps the characters and tokens below each node.  An edit re-encodes from just before it to the
next old group border at which the new pre-tokens end as well, and updates the sums above.

Defined results: a null text counts as an empty one, with no tokens; repeated rows get equal
results; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import regex
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_GROUP = 64  # pre-tokens below a leaf
_CONTEXT = 2  # characters after a pre-token that can decide where it ends
_CACHED = 400_000


class TokenCounter(dict):
    """Number of tokens of each pre-token; keeps those met before, up to a fixed number."""

    def __init__(self, ranks_file: str):
        super().__init__()
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})
        self.split = regex.compile(PATTERN)

    def __missing__(self, piece: str) -> int:
        if len(self) >= _CACHED:
            self.clear()
        count = self[piece] = len(self.encoding.encode_ordinary(piece))
        return count


@lru_cache(maxsize=2)
def token_counter(ranks_file: str) -> TokenCounter:
    return TokenCounter(ranks_file)


class CountedText:
    """A text with the tokens of its parts."""

    def __init__(self, text: str, counter: TokenCounter):
        self.text, self.counter = text, counter
        self.encoded = len(text)  # characters encoded so far
        pieces = counter.split.findall(text)
        groups = [pieces[i:i + _GROUP] for i in range(0, len(pieces), _GROUP)] or [[]]
        self.leaves = 1 << (len(groups) - 1).bit_length()
        rest = [0] * (self.leaves - len(groups))
        self.chars = self._sums([sum(map(len, g)) for g in groups] + rest)
        self.tokens = self._sums([sum(map(counter.__getitem__, g)) for g in groups] + rest)

    @staticmethod
    def _sums(leaves: list[int]) -> list[int]:
        tree = [0] * len(leaves) + leaves
        for node in range(len(leaves) - 1, 0, -1):
            tree[node] = tree[2 * node] + tree[2 * node + 1]
        return tree

    @property
    def count(self) -> int:
        return self.tokens[1]

    def _leaf(self, at: int) -> tuple[int, int]:
        """The leaf that has character ``at``, or the last one, and where it starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if at >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def _put(self, node: int, chars: int, tokens: int) -> None:
        more, extra = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more
            self.tokens[node] += extra
            node //= 2

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``end``."""
        first, begin = self._leaf(max(0, start - _CONTEXT))
        last, border = self._leaf(max(start, end - 1))
        border += self.chars[last]
        moved = len(new) - (end - start)
        self.text = self.text[:start] + new + self.text[end:]
        tokens, at = 0, begin
        for piece in self.counter.split.finditer(self.text, begin):
            tokens += self.counter[piece[0]]
            at = piece.end()
            while border + moved < at and last + 1 < 2 * self.leaves:
                last += 1
                border += self.chars[last]
            if at == border + moved:
                break
        self.encoded += at - begin
        for leaf in range(first + 1, last + 1):
            self._put(leaf, 0, 0)
        self._put(first, at - begin, tokens)
