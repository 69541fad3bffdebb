"""Bounded per-process caches for results that depend on one word."""

from __future__ import annotations

from collections.abc import Callable, Sequence


class Memo(dict):
    """``memo[word]`` is ``make(word)``, computed once while the word stays cached.

    The cache is emptied when it holds ``limit`` words, and words longer than
    ``longest`` characters are never kept, so its memory is bounded.
    """

    def __init__(self, make: Callable, limit: int = 400_000, longest: int = 64):
        super().__init__()
        self.make, self.limit, self.longest = make, limit, longest

    def __missing__(self, word):
        value = self.make(word)
        self.keep(word, value)
        return value

    def keep(self, word, value) -> None:
        """Cache a value that was made elsewhere."""
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value


class BatchMemo(dict):
    """A cache of bytes per word whose missing values are made together, by ``make(words)``.

    It is emptied before a call that would bring it over ``limit`` characters, so
    it holds no more than that or what one call asks for.
    """

    def __init__(self, make: Callable, limit: int):
        super().__init__()
        self.make, self.limit, self.held = make, limit, 0

    def joined(self, words: Sequence[str]) -> bytes:
        """The values of ``words`` in a row."""
        new = [w for w in dict.fromkeys(words) if w not in self]
        if new:
            size = sum(map(len, new))
            if self.held + size > self.limit:
                self.clear()
                new = list(dict.fromkeys(words))
                self.held, size = 0, sum(map(len, new))
            self.update(zip(new, self.make(new)))
            self.held += size
        return b"".join(map(self.__getitem__, words))
