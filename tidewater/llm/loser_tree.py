"""Merging of front-coded sorted runs without comparing a known prefix twice."""

from __future__ import annotations

from collections.abc import Iterable, Iterator


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree on their first ``known`` bytes."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n if not differ else n - 1 - (differ.bit_length() - 1) // 8


def merge_runs(runs: Iterable[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, str, object]]:
    """Merge sorted runs of (common prefix with the entry before, string, payload) into one.

    Every waiting string carries the length of its common prefix with the last string that
    left the tree. The longer one is the smaller string; only on a tie are bytes compared,
    and only those after the shared prefix. Yields the same triples for the merged order.
    """
    runs = [iter(r) for r in runs]
    heads = [next(r, None) for r in runs]
    prefix = [0] * len(runs)
    size = 1
    while size < max(len(runs), 1):
        size *= 2
    losers = [-1] * size

    def play(i: int, j: int) -> tuple[int, int]:
        """Winner and loser of two runs; the loser's prefix is then with the winner."""
        if i < 0 or heads[i] is None:
            return j, i
        if j < 0 or heads[j] is None:
            return i, j
        if prefix[i] != prefix[j]:
            return (i, j) if prefix[i] > prefix[j] else (j, i)
        a, b = heads[i][1], heads[j][1]
        at = common_prefix(a, b, prefix[i])
        first = at == len(a) or (at < len(b) and a[at] < b[at])
        winner, loser = (i, j) if first else (j, i)
        prefix[loser] = at
        return winner, loser

    level = [i if i < len(runs) else -1 for i in range(size)]
    node = size // 2
    while len(level) > 1:
        played = [play(level[k], level[k + 1]) for k in range(0, len(level), 2)]
        losers[node : node + len(played)] = [loser for _, loser in played]
        level, node = [winner for winner, _ in played], node // 2
    winner = level[0]
    while winner >= 0 and heads[winner] is not None:
        yield prefix[winner], heads[winner][1], heads[winner][2]
        heads[winner] = following = next(runs[winner], None)
        prefix[winner] = following[0] if following else 0
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
