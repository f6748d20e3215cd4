"""Document fingerprints: Merkle trees over sections and paragraphs.

A text is divided into sections at empty lines, sections into paragraphs at
line breaks, and paragraphs into passages that end with a sentence or after
`PASSAGE_WORDS` words. Passages are the leaves. The digest of every higher node
covers the digests below it, so equal roots mean equal texts, and a difference
lies under the branches whose digests differ.

A fingerprint is text: the root (32 hex digits), then `/` before each section,
`.` before each paragraph and 8 hex digits for each passage. It can be compared
and searched for edits without the documents.

Defined cases: null and empty texts have the fingerprint of the empty text;
every character, white space included, counts; texts of any length are
fingerprinted whole.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from hashlib import blake2b

PASSAGE_WORDS = 12

_SECTION = re.compile(rb"(?<=\n\n)(?!\n)")
_PARAGRAPH = re.compile(rb"(?<=\n)")
_PASSAGE = re.compile(rb"(?:\s*\S*[^\s.!?]\s+){0,%d}\s*\S*\s*" % (PASSAGE_WORDS - 1))


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=16).digest()


def fingerprint(text: bytes) -> str:
    """The fingerprint of a UTF-8 text."""
    shown, sections = [], []
    for section in _SECTION.split(text):
        shown.append("/")
        paragraphs = []
        for paragraph in _PARAGRAPH.split(section):
            if paragraph:
                leaves = [_digest(p) for p in _PASSAGE.findall(paragraph) if p]
                shown.append("." + "".join([leaf[:4].hex() for leaf in leaves]))
                paragraphs.append(_digest(b"".join(leaves)))
        sections.append(_digest(b"".join(paragraphs)))
    return _digest(b"".join(sections)).hex() + "".join(shown)


@lru_cache(maxsize=4)
def recent_fingerprint(text: bytes) -> str:
    """As `fingerprint`; remembers the last few texts of a worker."""
    return fingerprint(text)


def passages(print_: str) -> list[str]:
    """The digests of a fingerprint's passages, in text order."""
    return re.findall("[0-9a-f]{8}", print_[32:])


def likeness(a: str, b: str) -> float:
    """Share of passages that two fingerprints have in common: 1 for equal texts, 0 for unrelated ones."""
    if a[:32] == b[:32]:
        return 1.0
    left, right = Counter(passages(a)), Counter(passages(b))
    both = left.total() + right.total()
    return 2 * (left & right).total() / both if both else 0.0


def edits(a: str, b: str) -> list[tuple[int, int]]:
    """(section, paragraph) of every paragraph of `a` that `b` does not hold at all."""
    if a[:32] == b[:32]:
        return []
    known = {p for section in b[32:].split("/") for p in section.split(".")}
    return [
        (i, j)
        for i, section in enumerate(a[32:].split("/")[1:])
        for j, paragraph in enumerate(section.split(".")[1:])
        if paragraph not in known
    ]
