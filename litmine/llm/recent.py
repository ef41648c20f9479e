"""Results by word, remembered within a bound."""

from __future__ import annotations

from collections.abc import Callable


class Recent(dict):
    """A dictionary that computes missing values and forgets those that were not used lately.

    It holds two generations of at most ``limit`` keys. When the newer one is full it becomes
    the older one; a key found there moves up again.
    """

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


def spaced_words(text: str) -> list[str] | None:
    """The words of a text whose words are parted by single spaces or line breaks.

    A word after a line break keeps it as its first character. Texts with other white space,
    or with more of it at one place, give None.
    """
    if any(pair in text for pair in ("  ", "\n\n", " \n", "\n ")) or text[:1] in " \n" or text[-1:] in " \n":
        return None
    if len(text.split()) != text.count(" ") + text.count("\n") + 1:
        return None
    return text.replace("\n", " \n").split(" ")
