"""Terms of texts as UTF-8 bytes: runs of letters and other non-ASCII characters."""

from __future__ import annotations

from collections.abc import Iterator

#: ASCII capitals become small letters, and every other ASCII character but the letters a space.
LETTERS_ONLY = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
SEGMENT_BYTES = 1 << 20


def segments(text: bytes, breaks: bytes, size: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The text in pieces of about ``size`` bytes, each but the last followed by one of ``breaks``.

    A stretch without any break stays whole, however long it is.
    """
    start = 0
    while len(text) - start > size:
        end = start + size
        while end < len(text) and text[end] not in breaks:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]
