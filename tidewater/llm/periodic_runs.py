"""Stretches of text that repeat a few words or lines over and over.

A run is a stretch of words in which every word equals the one a period before it. A suffix
automaton grows word by word. After each word, the path from its new state to the root is marked
with the word's place, as a link-cut tree does on access. The marks found on the way tell for every
ending of the text so far where it stood last. Where two places lie closer together than the common
ending is long, the text repeats itself there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tidewater.llm.textbytes import binary_rows, mix, span_hashes, with_text_columns, word_spans

LEAST_WORDS = 12
RUN = StructType([StructField(n, LongType()) for n in ("start", "length", "period")])


def runs_of(words: list[int], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All (start, length, period) of at least ``least`` words and two periods, periods as small as can be."""
    follow: list[dict[int, int]] = [{}]  # automaton: next states, longest ending, next shorter endings
    longest, shorter = [0], [-1]
    # Link-cut tree over the states: splay trees of path pieces, ordered by depth. ``above`` of a
    # piece's root is the state over the whole piece; ``place`` is kept at that root.
    upper, lower, above, place = [-1], [-1], [-1], [-1]

    def splay(x: int) -> None:
        while True:
            p = above[x]
            if p < 0 or (upper[p] != x and lower[p] != x):
                return
            g = above[p]
            inner = g >= 0 and (upper[g] == p or lower[g] == p)
            if inner and (upper[g] == p) == (upper[p] == x):
                turns = (p, x)
            else:
                turns = (x, x) if inner else (x,)
            for y in turns:
                p = above[y]
                g = above[p]
                if upper[p] == y:
                    c = upper[p] = lower[y]
                    lower[y] = p
                else:
                    c = lower[p] = upper[y]
                    upper[y] = p
                if c >= 0:
                    above[c] = p
                above[p], above[y] = y, g
                if g >= 0:
                    if upper[g] == p:
                        upper[g] = y
                    elif lower[g] == p:
                        lower[g] = y
                place[y] = place[p]

    def new_state(length: int, next_states: dict[int, int], link: int, mark: int) -> int:
        follow.append(next_states)
        longest.append(length)
        shorter.append(link)
        upper.append(-1)
        lower.append(-1)
        above.append(link)
        place.append(mark)
        return len(longest) - 1

    ends: dict[tuple[int, int], int] = {}
    last = 0
    for i, word in enumerate(words):
        p, now = last, len(longest)
        new_state(longest[last] + 1, {}, 0, i)
        while p >= 0 and word not in follow[p]:
            follow[p][word] = now
            p = shorter[p]
        if p >= 0:
            q = follow[p][word]
            if longest[q] > longest[p] + 1:
                # Split the shorter endings off ``q``: a state just above it on the same piece of path.
                splay(q)
                over, piece = upper[q], above[q]
                half = new_state(longest[p] + 1, dict(follow[q]), shorter[q], place[q])
                upper[half], above[half], upper[q] = over, q, half
                if over >= 0:
                    above[over] = half
                above[q], shorter[q] = piece, half
                while p >= 0 and follow[p].get(word) == q:
                    follow[p][word] = half
                    p = shorter[p]
                q = half
            above[now] = shorter[now] = q
        x, u = now, above[now]
        while u >= 0:
            splay(u)
            j, common, rest = place[u], longest[u], lower[u]
            if i - j <= common and j >= 0:
                ends[j - common + 1, i - j] = i
            if rest >= 0:
                place[rest] = j
            lower[u], x = x, u
            u = above[u]
        place[x] = i
        last = now
        if x != now:
            splay(now)
    return sorted((s, e - s + 1, p) for (s, p), e in ends.items() if e - s + 1 >= max(least, 2 * p))


def repeated_stretches(words: np.ndarray, owner: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches of words in which runs can lie; no run crosses their borders.

    Every word of a run belongs to a sequence of ``least / 2`` words that stands twice in it. Words
    of other sequences are left out until nothing changes. ``owner`` tells texts apart.
    """
    size = max(1, -(-least // 2))
    at, stretch = np.arange(len(words)), owner
    while len(at) >= size:
        key = mix(stretch.astype(np.uint64))[: len(at) - size + 1]
        for k in range(size):
            key = mix(key + words[at[k : len(at) - size + 1 + k]])
        whole = np.flatnonzero((stretch[size - 1 :] == stretch[: len(key)]) & (at[size - 1 :] - at[: len(key)] == size - 1))
        order = whole[np.argsort(key[whole], kind="stable")]
        same = key[order[1:]] == key[order[:-1]]
        twice = np.append(same, False) | np.append(False, same) if len(order) else np.zeros(0, dtype=bool)
        change = np.zeros(len(at) + 1, dtype=np.int64)
        np.add.at(change, order[twice], 1)
        np.add.at(change, order[twice] + size, -1)
        kept = np.cumsum(change[:-1]) > 0
        if kept.all():
            break
        at, before = at[kept], stretch[kept]
        stretch = np.cumsum((np.diff(at, prepend=-2) > 1) | (np.diff(before, prepend=-1) != 0))
    if len(at) < size:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    new = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(stretch) != 0)))
    return at[new], at[np.append(new[1:], len(at)) - 1] + 1


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, texts: int) -> pa.Array:
    """The words of each text joined by one space."""
    sizes = ends - starts + 1
    last = np.cumsum(sizes)
    where = np.arange(int(sizes.sum())) + np.repeat(starts - (last - sizes), sizes)
    out = data[np.minimum(where, max(len(data) - 1, 0))]
    out[last - 1] = 32
    final = np.append(owner[1:] != owner[:-1], True)[: len(owner)]  # no space behind a text's last word
    keep = np.ones(len(out), dtype=bool)
    keep[last[final] - 1] = False
    lengths = np.bincount(owner, weights=sizes, minlength=texts).astype(np.int64)
    lengths[owner[final]] -= 1
    return binary_rows(out[keep], np.append(0, np.cumsum(lengths))).view(pa.string())


def find_runs(documents: DataFrame, text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every document.

    ``runs`` lists all stretches of at least ``least`` words and two periods in which words a period
    apart are equal and that no neighbouring word extends: first word (from 0), number of words and
    smallest period, by start and period. ``collapsed`` is the text with only the first period of
    each run left and one space between words. Words are separated by ASCII white space, and their
    case counts. A null text, like one without words, has no runs and collapses to an empty text.
    Repeated rows each get their result. Input columns with these two names are replaced. A task
    holds the automaton of one repetitive stretch at a time, so memory grows with the longest one.
    """

    def kernel(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        starts, ends, firsts = word_spans(data, offsets)
        texts = len(offsets) - 1
        owner = np.repeat(np.arange(texts), np.diff(firsts))
        words = span_hashes(data, starts, ends)
        found, counts = [], np.zeros(texts, dtype=np.int64)
        dropped = np.zeros(len(words) + 1, dtype=np.int64)
        for a, b in zip(*(x.tolist() for x in repeated_stretches(words, owner, least))):
            inside = runs_of(words[a:b].tolist(), least)
            counts[owner[a]] += len(inside)
            begin = a - int(firsts[owner[a]])
            for start, length, period in inside:
                found.append((begin + start, length, period))
                dropped[a + start + period] += 1
                dropped[a + start + length] -= 1
        kept = np.cumsum(dropped[:-1]) == 0
        runs = pa.StructArray.from_arrays([pa.array(np.array([r[k] for r in found], dtype=np.int64)) for k in range(3)], names=RUN.names)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), runs)
        return [lists, _joined(data, starts[kept], ends[kept], owner[kept], texts)]

    return with_text_columns(documents, text, kernel, [StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])
