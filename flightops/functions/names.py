"""Header normalisation: any column name to lower snake case."""

from __future__ import annotations

from collections import Counter


def snake_case(name: str) -> str:
    """The words of a header in lower case, joined by ``_``.

    A word is a run of ASCII letters and digits, and each capital begins a new
    one, so ``depTime`` gives ``dep_time`` and ``IATA`` gives ``i_a_t_a``.
    """
    words = [""]
    for c in name:
        counts = c.isascii() and c.isalnum()
        if c.isupper() or not counts:
            words.append("")
        if counts:
            words[-1] += c.lower()
    return "_".join(w for w in words if w)


def normalize_names(names: list[str]) -> list[str]:
    """Normalise a table's headers; names that collide get ``_0``, ``_1``, ... in order."""
    base = [snake_case(n) for n in names]
    counts = Counter(base)
    seen: Counter = Counter()
    out = []
    for b in base:
        if counts[b] > 1:
            out.append(f"{b}_{seen[b]}")
            seen[b] += 1
        else:
            out.append(b)
    return out
