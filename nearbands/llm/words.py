"""Words of texts held as bytes, in lists of bounded size."""

from __future__ import annotations

import re
from collections.abc import Iterator

_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def word_lists(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words between white space, in order; a list covers about ``size`` bytes of a long text."""
    begin = 0
    while len(text) - begin > size:
        cut = _SPACE.search(text, begin + size)
        if cut is None:
            break
        yield text[begin : cut.start()].split()
        begin = cut.start()
    yield text[begin:].split()
