"""Roles and turns recovered from plain-text transcripts by a hidden Markov model over lines.

A state is a role with a position: the first line of a turn or a later one. A line shows a
few features: the speaker marker it begins with, a blank line before it, a question mark,
its length. Viterbi finds the likeliest states; turns are then written in one canonical form.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.textbytes import quoted

ROLES = ("system", "user", "assistant")
MAX_TRAINING_TRANSCRIPTS = 5_000
MAX_MARKERS = 200
# A few letters, digits or spaces between optional brackets or hashes and a colon or bracket.
MARKER = re.compile(r"\s*[\[<(*#]*\s*([^\W_][\w ]{0,23}?)\s*[\])>*]*\s*(?::|(?<=[\]>]))[\s*]*")
TURN_TYPE = "array<struct<role:string,text:string>>"


@dataclass
class TranscriptModel:
    """Log probabilities of first states, transitions, and each feature's values by state."""

    markers: dict[str, int]
    initial: np.ndarray
    transitions: np.ndarray
    emissions: list[np.ndarray]


def _marker(line: str) -> tuple[str, int]:
    found = MARKER.match(line)
    return (found[1].lower(), found.end()) if found else ("", 0)


def _features(lines: list[str], markers: dict[str, int]) -> np.ndarray:
    """One row per line: marker number (0 none, 1 unknown), blank line before, question, length class."""
    out = np.zeros((len(lines), 4), dtype=np.int64)
    for k, line in enumerate(lines):
        name = _marker(line)[0]
        blank = k == 0 or not lines[k - 1].strip()
        size = len(line)
        out[k] = (markers.get(name, 1) if name else 0, blank, line.rstrip().endswith("?"), (size > 0) + (size > 80) + (size > 400))
    return out


def fit(df: DataFrame, turns: str = "turns", max_transcripts: int = MAX_TRAINING_TRANSCRIPTS, smoothing: float = 0.5) -> TranscriptModel:
    """Learn from transcripts whose turns are known, as (role, text as written in the transcript).

    Uses a sample of about ``max_transcripts``, chosen by hash of their turns, and the MAX_MARKERS
    commonest markers. Turns of other roles than ROLES are skipped. Only counts reach the driver.
    """
    known = df.where(F.col(quoted(turns)).isNotNull()).select(F.col(quoted(turns)).cast(TURN_TYPE).alias("turns"))
    part = max_transcripts / max(known.count(), 1)
    if part < 1:
        known = known.where(F.pmod(F.xxhash64("turns"), F.lit(1_000_003)) <= F.lit(int(part * 1_000_003)))

    def transcripts(batch: pa.RecordBatch) -> Iterator[list[tuple[str, list[str]]]]:
        for row in batch.column(0):
            yield [(t["role"], t["text"].split("\n")) for t in row.as_py() if t and t["role"] in ROLES and t["text"] is not None]

    def count_markers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = Counter(_marker(lines[0])[0] for transcript in transcripts(batch) for _, lines in transcript)
            yield pa.RecordBatch.from_arrays([pa.array(list(names), pa.string()), pa.array(list(names.values()), pa.int64())], names=["name", "n"])

    common = (known.mapInArrow(count_markers, "name string, n long").where("name != ''").groupBy("name").agg(F.sum("n").alias("n"))
              .where("n > 1").orderBy(F.desc("n"), "name").limit(MAX_MARKERS).collect())
    markers = {r["name"]: k for k, r in enumerate(common, 2)}
    states = 2 * len(ROLES)
    shapes = [(states,), (states, states), *((states, size) for size in (MAX_MARKERS + 2, 2, 2, 4))]

    def count_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            initial, transitions, *emissions = counts = [np.zeros(shape, dtype=np.int64) for shape in shapes]
            for transcript in transcripts(batch):
                path = [2 * ROLES.index(role) + (k > 0) for role, lines in transcript for k in range(len(lines))]
                if path:
                    initial[path[0]] += 1
                    np.add.at(transitions, (path[:-1], path[1:]), 1)
                    for seen, values in zip(emissions, _features([line for _, lines in transcript for line in lines], markers).T):
                        np.add.at(seen, (path, values), 1)
            flat = np.concatenate([c.ravel() for c in counts])
            at = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], names=["at", "n"])

    flat = np.full(sum(int(np.prod(shape)) for shape in shapes), smoothing)
    for r in known.mapInArrow(count_states, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        flat[r["at"]] += r["n"]
    cuts = np.cumsum([int(np.prod(shape)) for shape in shapes])[:-1]
    initial, transitions, *emissions = (part.reshape(shape) for part, shape in zip(np.split(flat, cuts), shapes))
    # A later line continues its own turn, and no transcript begins with one.
    for state in range(states):
        for later in range(1, states, 2):
            if later // 2 != state // 2:
                transitions[state, later] = 1e-12
    initial[1::2] = 1e-12
    share = lambda x: np.log(x / x.sum(axis=-1, keepdims=True))
    return TranscriptModel(markers, share(initial), share(transitions), [share(e) for e in emissions])


def likeliest_states(lines: list[str], model: TranscriptModel) -> list[int]:
    """Viterbi path of a transcript's lines: twice the role's number, plus one on a turn's later lines."""
    seen = sum(e[:, values] for e, values in zip(model.emissions, _features(lines, model.markers).T)).T
    best, back = model.initial + seen[0], []
    for here in seen[1:]:
        scores = best[:, None] + model.transitions
        back.append(scores.argmax(axis=0))
        best = scores.max(axis=0) + here
    path = [int(best.argmax())]
    for choice in reversed(back):
        path.append(int(choice[path[-1]]))
    return path[::-1]


def parse(transcript: str | None, model: TranscriptModel) -> list[dict[str, str]]:
    """Turns of one transcript without their speaker markers; none for a null or blank one."""
    if not transcript or not transcript.strip():
        return []
    lines, turns = transcript.split("\n"), []
    for line, state in zip(lines, likeliest_states(lines, model)):
        if state % 2 and turns:
            turns[-1][1].append(line)
        else:
            name, end = _marker(line)
            turns.append((ROLES[state // 2], [line[end:] if name in model.markers else line]))
    return [{"role": role, "text": "\n".join(body).strip()} for role, body in turns]


def parse_transcripts(df: DataFrame, model: TranscriptModel, transcript: str = "transcript") -> DataFrame:
    """Add ``turns`` (role and text) and ``canonical`` to transcripts; columns of those names are replaced.

    The canonical form is one ``<|role|>`` line, the text and ``<|end|>`` for every turn. A
    null or blank transcript has no turns and an empty canonical form.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in df.columns if c not in ("turns", "canonical")]
    source = df.select(*(F.col(quoted(c)) for c in kept), F.col(quoted(transcript)).cast("string").alias("__transcript__"))
    schema = source.select(*(F.col(quoted(c)) for c in kept), F.lit(None).cast(TURN_TYPE).alias("turns"), F.lit(None).cast("string").alias("canonical")).schema
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [parse(t.as_py(), shared.value) for t in batch.column(len(kept))]
            canonical = ["".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in ts) for ts in turns]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(turns, kind), pa.array(canonical, pa.string())], names=[*kept, "turns", "canonical"])

    return source.mapInArrow(run, schema)
