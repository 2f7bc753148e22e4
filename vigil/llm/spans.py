"""Marked stretches of a text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import NamedTuple


class Span(NamedTuple):
    """``start`` and ``end`` count code points; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def listed(spans: Iterable[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def digest(spans: Iterable[Span]) -> str:
    return hashlib.sha256(listed(spans).encode()).hexdigest()
