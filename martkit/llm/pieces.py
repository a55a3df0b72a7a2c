"""Subword pieces of a SentencePiece vocabulary, with long texts encoded in parallel chunks.

The best segmentation maximises the sum of its pieces' scores. A text is cut
into chunks anywhere. Per chunk, a matrix holds the best score from every
state at its start to every state at its end; a state says how many
characters of a piece reach over the boundary. Such matrices combine
associatively in max-plus algebra, so the states at all boundaries follow
from one scan over them. Then each chunk is segmented on its own, between
known states.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from martkit.llm.work import ROW, stored

#: Characters of a chunk; texts of up to this length are encoded in one go.
CHUNK = 16_384
#: Rows that a task holds at a time.
BATCH_ROWS = 256

_NONE = -np.inf
_MARK = "▁"
#: Stands for a mark that the text itself contains. It is a code point without a character or piece.
_LITERAL = "\U0010ffff"
#: The end of a word: where a mark follows another character.
BOUNDARY = re.compile(f"[^{_MARK}]{_MARK}")


class Vocabulary:
    """The pieces of a model file with a log-probability for each.

    A unigram model brings its own scores. A BPE model ranks its pieces; a
    piece of rank r then counts as 1 / (r + 1) as likely as the first (Zipf's
    law). Characters without a piece are spelled in UTF-8 byte pieces.
    """

    def __init__(self, model: bytes) -> None:
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        usable = [i for i in range(own.get_piece_size())
                  if not (own.is_control(i) or own.is_unknown(i) or own.is_byte(i) or own.is_unused(i))]
        scores = {i: own.get_score(i) for i in usable}
        if min(scores.values(), default=0) < -1000:  # ranks, not logarithms
            ranked = sorted(usable, key=lambda i: -scores[i])
            scores = {i: -float(np.log(r + 1)) for r, i in enumerate(ranked, 1)}
        self.ids = {own.id_to_piece(i): i for i in usable}
        self.scores = {own.id_to_piece(i): s for i, s in scores.items()}
        self.longest = max(map(len, self.ids), default=1)
        #: Whether no piece has a mark after another character, so that words can be encoded one by one.
        self.separate = not any(BOUNDARY.search(p) for p in self.ids)
        self.byte_score = min(scores.values(), default=0.0) - 10
        self.bytes = {int(own.id_to_piece(i)[3:5], 16): i for i in range(own.get_piece_size()) if own.is_byte(i)}
        self.spelling = {i: own.id_to_piece(i).replace(_MARK, " ").encode() for i in usable}
        self.spelling |= {i: bytes([b]) for b, i in self.bytes.items()}
        # The library segments whole words by the same scores.
        same = sentencepiece_model_pb2.ModelProto.FromString(model)
        same.trainer_spec.model_type = same.trainer_spec.UNIGRAM
        for piece in same.pieces:
            piece.score = self.scores.get(piece.piece, piece.score)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=same.SerializeToString())

    def best(self, text: str, start: int, stop: int, entry: int) -> tuple[np.ndarray, list[int]]:
        """Best scores of paths over ``text[start:stop]`` from ``start + entry``, and where each last piece began.

        Entries of the result stand for positions from ``start`` on. They go
        beyond ``stop`` as far as a piece that begins before it does.
        """
        end = min(len(text), stop + self.longest - 1)
        score, back = [_NONE] * (end - start + 1), [-1] * (end - start + 1)
        score[entry] = 0.0
        known, longest = self.scores, self.longest
        for i in range(start + entry, stop):
            base = score[i - start]
            if base == _NONE:
                continue
            single = False
            for j in range(i + 1, min(i + longest, end) + 1):
                s = known.get(text[i:j])
                if s is not None:
                    single |= j == i + 1
                    if base + s > score[j - start]:
                        score[j - start], back[j - start] = base + s, i - start
            if not single:
                s = base + self.byte_score * len(text[i].encode())
                if s > score[i + 1 - start]:
                    score[i + 1 - start], back[i + 1 - start] = s, i - start
        return np.array(score), back

    def path(self, text: str, start: int, back: list[int], last: int) -> list[int]:
        """The ids of the pieces that lead to ``start + last``."""
        pieces = []
        while back[last] >= 0:
            pieces.append(text[start + back[last]:start + last])
            last = back[last]
        return list(chain.from_iterable(
            [self.ids[p]] if p in self.ids else [self.bytes[b] for b in (_MARK if p == _LITERAL else p).encode()]
            for p in reversed(pieces)))

    def encode(self, text: str) -> list[int]:
        """The ids of a marked text that begins and ends at word boundaries."""
        if _LITERAL in text:
            return self.path(text, 0, self.best(text, 0, len(text), 0)[1], len(text))
        return self.library.encode(text[1:].replace(_MARK, " ")) if text else []

    def decode(self, ids: list[int]) -> bytes:
        """The text of some ids, without the space that encoding puts before it."""
        return b"".join(map(self.spelling.__getitem__, ids))[1:]


def marked(text: str) -> str:
    """``text`` as pieces spell it: a mark for each space, and one in front unless it is empty."""
    return text and _MARK + text.replace(_MARK, _LITERAL).replace(" ", _MARK)


@cache
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _word_boundaries(words: Vocabulary, text: str, start: int, stop: int) -> tuple[int, int] | None:
    """The first and last place in ``text[start:stop]`` that no piece reaches over, well behind the start."""
    if not words.separate:
        return None
    first = BOUNDARY.search(text, start + words.longest, stop)
    if not first:
        return None
    last = max(text.rfind(_MARK, first.end(), stop), first.end() - 1)
    while last >= first.end() and text[last - 1] == _MARK:
        last -= 1
    return first.end() - 1, last


def transfer_matrix(words: Vocabulary, text: str, start: int, stop: int) -> np.ndarray:
    """Best scores from each state at ``start`` to each state at ``stop``, up to a constant.

    What lies between two word boundaries adds the same to every path, so
    it is left out.
    """
    states = words.longest
    out = np.full((states, states), _NONE)
    if between := _word_boundaries(words, text, start, stop):
        first, last = between
        ends, _ = words.best(text, last, stop, 0)
        ends = ends[stop - last:stop - last + states]
        for entry in range(states):
            out[entry, :len(ends)] = words.best(text, start, first, entry)[0][first - start] + ends
        return out
    for entry in range(min(states, stop - start + 1)):
        ends = words.best(text, start, stop, entry)[0][stop - start:stop - start + states]
        out[entry, :len(ends)] = ends
    for entry in range(stop - start + 1, states):  # a piece that reaches over the whole chunk
        out[entry, entry - (stop - start)] = 0.0
    return out


def chunk_ids(words: Vocabulary, text: str, start: int, stop: int, entry: int, leave: int) -> np.ndarray:
    """The ids of the best pieces between two known states."""
    if entry > stop - start:
        return np.zeros(0, np.int32)
    head, between = [], _word_boundaries(words, text, start, stop)
    if between:
        first, last = between
        head = words.path(text, start, words.best(text, start, first, entry)[1], first - start)
        head = [*head, *words.encode(text[first:last])]
        start, entry = last, 0
    tail = words.path(text, start, words.best(text, start, stop, entry)[1], stop - start + leave)
    return np.array([*head, *tail], np.int32)


def combined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The max-plus product of two transfer matrices."""
    return (first[:, :, None] + second[None, :, :]).max(axis=1)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """The states at all chunk boundaries of the best path from state 0 to state 0.

    Neighbouring matrices are combined level by level; from the top down,
    each combined pair then tells the state between its two halves.
    """
    levels = [matrices]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([combined(*below[i:i + 2]) if i + 1 < len(below) else below[i] for i in range(0, len(below), 2)])
    states = [0, 0]
    for below in levels[-2::-1]:
        finer = []
        for i, (entry, leave) in enumerate(zip(states, states[1:])):
            finer.append(entry)
            if 2 * i + 1 < len(below):
                finer.append(int((below[2 * i][entry] + below[2 * i + 1][:, leave]).argmax()))
        states = [*finer, states[-1]]
    return states


def _lists(values: list, kind: type) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, kind), *values]))


def _each(function, kind: type, name: str, *inputs: str):
    """A batch function that replaces ``inputs`` by the list column ``name``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                values = [np.array(function(*v), kind) for v in zip(*(batch.column(c).to_pylist() for c in inputs))]
                yield batch.drop_columns(list(inputs)).append_column(name, _lists(values, kind))
    return run


def encode(docs: DataFrame, model: str) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): ``doc_id, ids, text_hash``.

    ``model`` is the path of a SentencePiece model file on the machine that
    submits the job. An empty or NULL text has no ids. ``text_hash`` is the
    XXH64 of the text, to compare a decoded text with.
    """
    data = Path(model).read_bytes()
    longest = Vocabulary(data).longest
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias(ROW), "doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    short = rows.filter(F.length("text") < CHUNK).drop(ROW).mapInArrow(
        _each(lambda t: _vocabulary(data).encode(marked(t)), np.int32, "ids", "text"), "doc_id long, text_hash long, ids array<int>")

    # A chunk brings the characters that its last piece may reach over.
    full = F.concat(F.lit(_MARK), F.translate(F.translate("text", _MARK, _LITERAL), " ", _MARK))
    long = rows.filter(F.length("text") >= CHUNK).withColumn("text", full).withColumn("size", F.length("text"))
    at = F.col("chunk") * CHUNK
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = stored(long.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / CHUNK).cast("int")))).select(
        ROW, "doc_id", "text_hash", "chunk", F.least(F.lit(CHUNK), F.col("size") - at).cast("int").alias("stop"),
        F.substring("text", at + 1, F.lit(CHUNK + longest)).alias("text"),
    ).repartition(tasks, ROW, "chunk"))
    matrices = chunks.select(ROW, "chunk", "text", "stop").mapInArrow(
        _each(lambda t, stop: transfer_matrix(_vocabulary(data), t, 0, stop).ravel(), np.float64, "matrix", "text", "stop"),
        f"{ROW} long, chunk int, matrix array<double>")

    def states(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        found = boundary_states([np.array(m).reshape(longest, longest) for m in table.column("matrix").to_pylist()])
        return pa.table({ROW: table.column(ROW), "chunk": table.column("chunk"),
                         "entry": pa.array(found[:-1], pa.int32()), "leave": pa.array(found[1:], pa.int32())})

    known = matrices.groupBy(ROW).applyInArrow(states, f"{ROW} long, chunk int, entry int, leave int")
    parts = chunks.join(known, [ROW, "chunk"]).select(ROW, "doc_id", "text_hash", "chunk", "text", "stop", "entry", "leave").mapInArrow(
        _each(lambda t, stop, entry, leave: chunk_ids(_vocabulary(data), t, 0, stop, entry, leave), np.int32, "ids",
              "text", "stop", "entry", "leave"), f"{ROW} long, doc_id long, text_hash long, chunk int, ids array<int>")
    whole = parts.groupBy(ROW, "doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
    return short.unionByName(whole.select("doc_id", "text_hash", F.flatten("parts.ids").alias("ids"))).select("doc_id", "ids", "text_hash")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (``doc_id, ids, text_hash``) with the ``text`` that the ids spell."""
    data = Path(model).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, BATCH_ROWS) for b in batches for i in range(0, b.num_rows, BATCH_ROWS)):
            ids = batch.column("ids")
            flat, ends = np.asarray(ids.flatten()).tolist(), (np.asarray(ids.offsets) - ids.offsets[0].as_py()).tolist()
            texts = [_vocabulary(data).decode(flat[a:b]) for a, b in zip(ends, ends[1:])]
            yield batch.append_column("text", pa.array(texts, pa.binary()).cast(pa.string()))
    return encoded.select("doc_id", "ids", "text_hash").mapInArrow(run, "doc_id long, ids array<int>, text_hash long, text string")


def encode_and_check(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_pieces, ids, restored``: the ids of each text, and whether they decode to it exactly."""
    return decode(encode(docs, model), model).select(
        "doc_id", F.size("ids").alias("n_pieces"), "ids", (F.xxhash64("text") == F.col("text_hash")).alias("restored"))


def default_model() -> str:
    """The model file used where none is named, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
