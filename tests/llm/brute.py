"""Plain Python versions of what the operators compute, for small inputs."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations


def ascii_lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def groups(texts: dict[int, str | None], size: int, part: int, whole: int = 100) -> dict[int, int]:
    """The smallest id reachable from each document over links of similar sets."""
    sets = {k: shingles(t, size) for k, t in texts.items()}
    label = {k: k for k in texts}
    changed = True
    near = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
            and whole * len(sets[a] & sets[b]) >= part * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in near:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def contamination(text: str | None, items: dict[str, str | None], window: int = 13) -> tuple[int, int, set[str]]:
    """(words, words hit, items found) of one document."""
    def words_of(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t))

    words, hit, found = words_of(text), set(), set()
    for key, item in items.items():
        parts = words_of(item)
        width = min(window, len(parts))
        for j in range(len(parts) - width + 1 if width else 0):
            for i in range(len(words) - width + 1):
                if words[i:i + width] == parts[j:j + width]:
                    hit.update(range(i, i + width))
                    found.add(key)
    return len(words), len(hit), found


def collocations(rows: list[tuple[str | None, str | None]], least: int, top: int, longest: int = 3) -> list[tuple]:
    """The leading phrases of each language of ``(text, lang)`` rows."""
    counts, totals, out = {}, Counter(), []
    for text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            found.update(tuple(words[i:i + size]) for size in range(1, longest + 1) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        outer = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    outer[p[i:i + size]] = max(outer[p[i:i + size]], a)
        ranked = []
        for p, a in candidates.items():
            if not outer[p] or 100 * outer[p] < 50 * a:
                score, _, left, right = min((10 ** 6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return out


def filter_audit(rows: list[tuple[str, set[str], int | None, int | None]], names: str) -> dict[tuple, tuple]:
    """Replay every order of the filters over ``(part, failed filters, quality, toxic)`` rows, one document at a time."""
    out, shares = {}, Counter()
    for order in permutations(names):
        for part in {row[0] for row in rows}:
            steps = [[0] * 6 for _ in order]
            for _, failed, quality, toxic in (row for row in rows if row[0] == part):
                gone = False
                for counts, name in zip(steps, order, strict=True):
                    removed = name in failed and not gone
                    shares[part, name] += removed
                    counts[1] += removed
                    counts[2] += name in failed and gone
                    counts[3] += failed == {name}
                    counts[4] += removed and quality == 1
                    counts[5] += removed and toxic == 1
                    gone = gone or name in failed
                    counts[0] += not gone
            out |= {(part, "".join(order), k + 1): counts for k, counts in enumerate(steps)}
    return {(part, order, k): (*counts, shares[part, order[k - 1]]) for (part, order, k), counts in out.items()}
