"""Chat transcripts: recovering who speaks, and rendering the turns in one form.

A hidden Markov model runs over the lines of a transcript. Its states are
the roles, each with a first line of a turn and a further line. What a line
shows is its speaker marker, if any, and how it looks. The probabilities are
counted from transcripts with known roles. The most likely states (Viterbi)
give the turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ["system", "user", "assistant"]
#: Speaker markers by the role that they usually name, in lower case.
MARKERS = {
    "system": ["system", "instructions", "context"],
    "user": ["user", "human", "q", "question", "me", "customer"],
    "assistant": ["assistant", "ai", "a", "answer", "bot", "agent"],
}
_MARKER = re.compile(r"^\s*(?:[#>*\[<|]+\s*)?([A-Za-z][A-Za-z ]{0,19}?)\s*(?:[\]>|*]*\s*:[*]*|[\]>|]+)\s*")
_ROLE_OF = {name: i for i, role in enumerate(ROLES) for name in MARKERS[role]}

STATES = 2 * len(ROLES)  # first lines of the roles, then further lines
#: Marker of a role, of an unknown speaker or none; times four looks of the rest of the line.
SYMBOLS = (len(ROLES) + 2) * 4


def _look(line: str) -> int:
    """Empty, question, short or long."""
    line = line.strip()
    return 0 if not line else 1 if line.endswith("?") else 2 if len(line) < 120 else 3


def read_line(line: str) -> tuple[int, str]:
    """What a line shows, as a number below ``SYMBOLS``, and its text without a known speaker's marker."""
    found = _MARKER.match(line)
    speaker = _ROLE_OF.get(found[1].lower(), len(ROLES)) if found else len(ROLES) + 1
    rest = line[found.end():] if speaker < len(ROLES) else line
    return speaker * 4 + _look(rest), rest


def count_lines(known: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-probabilities of first states, next states and symbols.

    ``known`` has a row per transcript: ``text`` and ``roles``, the role of
    each of its lines with a capital first letter where a turn starts. Every
    task returns its counts only; one is added to each.
    """
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 + STATES, STATES), np.int64), np.zeros((STATES, SYMBOLS), np.int64)
        for batch in batches:
            for text, roles in zip(batch.column("text").to_pylist(), batch.column("roles").to_pylist()):
                before = STATES
                for line, role in zip((text or "").split("\n"), roles or []):
                    if (name := role.lower()) not in ROLES:
                        continue
                    state = ROLES.index(name) + len(ROLES) * role.islower()
                    total[0][before, state] += 1
                    total[1][state, read_line(line)[0]] += 1
                    before = state
        flat = np.concatenate([t.ravel() for t in total])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["cell", "n"])

    rows = known.select("text", "roles").mapInArrow(counts, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    flat = np.ones((1 + STATES) * STATES + STATES * SYMBOLS)
    for cell, n in rows:
        flat[cell] += n
    moves, shows = flat[:(1 + STATES) * STATES].reshape(-1, STATES), flat[(1 + STATES) * STATES:].reshape(STATES, SYMBOLS)
    moves, shows = (np.log(x / x.sum(axis=1, keepdims=True)) for x in (moves, shows))
    for role in range(len(ROLES)):  # a further line follows a line of its own role only
        others = [s for s in range(STATES) if s % len(ROLES) != role]
        moves[[*others, STATES], role + len(ROLES)] = -np.inf
    return moves[STATES], moves[:STATES], shows


def likeliest(symbols: list[int], first: np.ndarray, moves: np.ndarray, shows: np.ndarray) -> list[int]:
    """The most likely state of each line (Viterbi)."""
    if not symbols:
        return []
    score, back = first + shows[:, symbols[0]], []
    for symbol in symbols[1:]:
        paths = score[:, None] + moves
        back.append(paths.argmax(axis=0))
        score = paths.max(axis=0) + shows[:, symbol]
    states = [int(score.argmax())]
    for step in reversed(back):
        states.append(int(step[states[-1]]))
    return states[::-1]


def render(turns: list[tuple[str, str]]) -> str:
    """The turns in ChatML."""
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def parse(transcripts: DataFrame, model: tuple[np.ndarray, np.ndarray, np.ndarray]) -> DataFrame:
    """Per transcript (``conv_id, part, text``): ``conv_id, part, roles, texts, chat``.

    ``roles`` and ``texts`` list the turns; ``chat`` renders them. Lines
    without a marker belong to whom the model finds likeliest. An empty or
    NULL text has no turns.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                lines = [read_line(x) for x in text.split("\n")] if text else []
                turns: list[tuple[str, list[str]]] = []
                for state, (_, rest) in zip(likeliest([s for s, _ in lines], *model), lines):
                    if state < len(ROLES):
                        turns.append((ROLES[state], []))
                    turns[-1][1].append(rest)
                found.append([(role, "\n".join(said)) for role, said in turns])
            yield pa.RecordBatch.from_arrays([
                batch.column("conv_id"), batch.column("part"),
                pa.array([[r for r, _ in t] for t in found], pa.list_(pa.string())),
                pa.array([[s for _, s in t] for t in found], pa.list_(pa.string())),
                pa.array([render(t) for t in found], pa.string()),
            ], ["conv_id", "part", "roles", "texts", "chat"])

    return transcripts.select(F.col("conv_id").cast("long"), F.col("part").cast("long"), "text").mapInArrow(
        run, "conv_id long, part long, roles array<string>, texts array<string>, chat string")
