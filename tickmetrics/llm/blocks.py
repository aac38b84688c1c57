"""Working through a long text in blocks, so that memory doesn't grow with it."""

from __future__ import annotations

import re
from collections.abc import Iterator

BLOCK = 1 << 20
WHITE_SPACE = re.compile(r"[ \t-\r]")


def blocks(text: str, before: re.Pattern = WHITE_SPACE, size: int = BLOCK) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters that end before a match of ``before``.

    The parts make up the whole text.  One without such a place to end runs on
    to the next one; an empty text is one empty part.
    """
    at = 0
    while len(text) - at > size:
        end = before.search(text, at + size)
        if end is None:
            break
        yield text[at : end.start()]
        at = end.start()
    yield text[at:] if at else text
