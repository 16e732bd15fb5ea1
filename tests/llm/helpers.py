"""Brute-force versions and small builders that the tests of the corpus operators share."""

from __future__ import annotations

import re


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def components(nodes, links) -> dict:
    """Least reachable node of each node."""
    least = {n: n for n in nodes}

    def find(n):
        while least[n] != n:
            n = least[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        least[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}
