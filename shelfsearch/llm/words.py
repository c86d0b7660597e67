"""Words of a text: runs of characters other than ASCII white space, A-Z in lower case."""

from __future__ import annotations

#: The same words as a Java regular expression, for column functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def ascii_words(text: str | None) -> list[bytes]:
    """The UTF-8 bytes of each word; null and empty texts have none."""
    return text.encode().lower().split() if text else []
