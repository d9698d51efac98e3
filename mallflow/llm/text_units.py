"""Cutting texts into short units that tokenizers encode independently of each other.

Texts repeat their words, so a task that encodes each unit once does much less work than one that encodes every
text as a whole, and gets the same tokens.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

# White space, then a word and all that follows it up to the next space; white space at the end of a text stays with its last word.
UNIT = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*(?:\s+\Z)?|\s+")
SPACE_INSIDE = re.compile(r"\S ")


def separable(tokens: Iterable[str]) -> bool:
    """Whether no token of a vocabulary reaches from a word over the space after it, so that texts can be cut before such spaces."""
    return not any(map(SPACE_INSIDE.search, tokens))


def text_units(text: str) -> list[str]:
    """The parts of a text between its cuts; all but the first begin with a space. Together they are the text."""
    return UNIT.findall(text)


class UnitCache(dict):
    """What ``encode`` makes of units, a list of them at a time. It starts afresh when it holds ``most`` of them."""

    def __init__(self, encode: Callable[[list[str]], Iterable], most: int = 400_000):
        super().__init__()
        self.encode, self.most = encode, most

    def learn(self, texts: Iterable[list[str]]) -> None:
        """Make sure that all units of these texts are there."""
        units = set().union(*texts)
        if len(self) + len(units) > self.most:
            self.clear()
        new = list(units.difference(self))
        self.update(zip(new, self.encode(new)))
