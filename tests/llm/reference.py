"""Plain-Python statements of what the text operators return, for small inputs."""

import re
from functools import lru_cache


def simhash(text: str | None, shingle: int) -> int:
    import xxhash
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    grams = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: dict, bits: int) -> dict:
    """The least key reachable from each key, comparing every pair."""
    least = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= bits and least[b] < least[a]:
                    least[a], changed = least[b], True
    return least


def _benchmark_words(text: str | None) -> list[str]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def benchmark_hits(text: str | None, items: dict, window: int = 10) -> tuple[int, int, set]:
    """Words of the text, words inside a benchmark window, and the items found."""
    words = _benchmark_words(text)
    hit, found = set(), set()
    for item, item_text in items.items():
        own = _benchmark_words(item_text)
        n = min(window, len(own))
        for j in range(len(own) - n + 1) if own else ():
            for p in range(len(words) - n + 1):
                if words[p:p + n] == own[j:j + n]:
                    hit.update(range(p, p + n))
                    found.add(item)
    return len(words), len(hit), found


def turn_faults(turns: list) -> list:
    """Each (role, text) with its first fault: blank, duplicate, truncated or None."""
    seen, found = set(), []
    for role, text in turns:
        marks = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "blank" if not marks else "duplicate" if (role, text) in seen else "truncated" if marks[-1] not in ".!?" else None
        seen.add((role, text))
        found.append((role, text, fault))
    return found


def cheapest_repair(turns: list) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, trying every edit at every turn."""
    turns = turn_faults(turns)

    def after(last, role):
        allowed = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}.get(role, ())
        return role if last in allowed else None

    @lru_cache(None)
    def best(i, last, inserted):
        ways = [(0, "")] if i == len(turns) and last in ("", "a") else []

        def add(cost, edit, rest):
            if rest:
                ways.append((cost + rest[0], edit + rest[1]))

        for role in "ua":
            if inserted < 2 and after(last, role):
                add(3, "I", best(i, after(last, role), inserted + 1))
        if i < len(turns):
            kind, _, fault = turns[i]
            add(4, "D", best(i + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                for edit, cost, role in [("K", 0, kind[:1]), ("R", 3, "u"), ("R", 3, "a")]:
                    if after(last, role):
                        add(cost + more, edit, best(i + 1, after(last, role), 0))
        return min(ways, default=None)

    for i in range(len(turns), 0, -50):  # so that long conversations don't recurse too deep
        for last in ("", "s", "u", "a"):
            best(i, last, 0)
    return best(0, "", 0)


def nearest_centroids(rows: list, k: int, rounds: int) -> dict:
    """Per key, cluster and squared distance, with every distance computed."""
    import hashlib
    import math
    kept = [(key, [math.floor(256 * x) for x in v]) for key, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]
    for step in range(rounds + 1):
        found = [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]
        if step < rounds:
            for j in range(len(centroids)):
                own = [v for (_, v), (_, at) in zip(kept, found) if at == j]
                if own:
                    centroids[j] = [sum(x) // len(own) for x in zip(*own)]
    return {key: (j, d) for (key, _), (d, j) in zip(kept, found)}
