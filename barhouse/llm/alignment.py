"""Search for a word sequence within a longer one using exact edit distance."""

from collections.abc import Hashable, Iterable, Sequence
from typing import Any, NamedTuple


class Match(NamedTuple):
    first: int
    end: int
    edits: int


def find_matches(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_edits: int
) -> list[Match]:
    """Return the spans of ``text`` within Levenshtein distance ``max_edits`` of ``pattern``, sorted by position.

    Among overlapping spans, keep the one with the fewest edits, breaking ties by earliest position.
    """
    candidates = sorted(
        (edits, end)
        for end, edits in enumerate(_edit_distances(pattern, text), 1)
        if edits <= max_edits
    )
    covered, matches = bytearray(len(text)), []
    for edits, end in candidates:
        if any(covered[max(end - len(pattern) + edits, 0) : end]):
            continue
        window = text[max(end - len(pattern) - edits, 0) : end]
        distances_by_start = _edit_distances(
            pattern[::-1], window[::-1], anchored=True
        )[::-1]
        start = end - len(window) + distances_by_start.index(edits)
        if not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            matches.append(Match(start, end, edits))
    return sorted(matches)


def merge_ranges(ranges: Iterable[tuple[Any, int, int]]) -> list[tuple[Any, int, int]]:
    """Merge overlapping ``(key, start, end)`` ranges per key to avoid searching the same text twice."""
    merged = []
    for key, start, end in sorted(ranges):
        if merged and merged[-1][0] == key and start < merged[-1][2]:
            _, start, previous_end = merged.pop()
            end = max(end, previous_end)
        merged.append((key, start, end))
    return merged


def _edit_distances(
    pattern: Sequence[Hashable], text: Sequence[Hashable], anchored: bool = False
) -> list[int]:
    """Return, for each word in the text, the minimum edit distance from the pattern to a span ending there.

    If ``anchored``, spans must start at the beginning of the text. Uses the bit-vector algorithm of Myers (1999):
    each column of the distance matrix is stored as two bitmasks marking the rows with vertical deltas of +1 and -1.
    """
    pattern_masks: dict[Hashable, int] = {}
    for row, word in enumerate(pattern):
        pattern_masks[word] = pattern_masks.get(word, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    distances = []
    for word in text:
        match_mask = pattern_masks.get(word, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        distances.append(distance)
        horiz_pos = horiz_pos << 1 | anchored
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return distances
