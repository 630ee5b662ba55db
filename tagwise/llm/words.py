"""Words and what is computed once for each of them."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """Results of ``compute`` by word, each computed when first asked for.

    Holds up to ``limit`` words (or numbers) of up to ``longest`` bytes, so that its memory
    stays bounded however many words a worker sees; it starts anew when full.
    """

    def __init__(self, compute: Callable, limit: int = 600_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest = compute, limit, longest

    def __missing__(self, word: bytes | int):
        value = self.compute(word)
        if not isinstance(word, bytes) or len(word) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[word] = value
        return value
