"""Packing documents into training sequences of several context sizes.

Each document goes to the shortest context size (tier) that holds it; whole
windows of the longest size are cut off before.  Tiers are packed from the
longest down.  The gap that a document leaves in its window is filled with
documents of shorter tiers that fit, and at last with a cut one, so windows
are full.  The sequences are then dealt into step groups of equal token
counts.  Tasks pack what they read, so texts are never shuffled.  They read
it in slices; what fills no window or step yet is packed with the next slice.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from platewise.llm.frames import text_slices
from platewise.llm.tokens import TokenBatch, encode_texts, runs

TIERS = (512, 1024, 2048, 4096)
STEP_TOKENS = 65_536
#: Bytes of text packed at once: ids and pieces take many times that memory.
PACKED_BYTES = 3_000_000

Piece = tuple[int, int, int]  # document, first token, length


def fill_windows(lengths: Sequence[int], tiers: Sequence[int] = TIERS) -> list[list[Piece]]:
    """Windows of pieces that cover every document; each is as long as one of the tiers.

    The tokens left at the very end make windows of smaller powers of two, so
    that nothing needs padding.
    """
    windows, rest = full_windows(lengths, tiers)
    return windows + powers_of_two(rest)


def full_windows(lengths: Sequence[int], tiers: Sequence[int] = TIERS) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows as long as one of the ``tiers`` (ascending powers of two), and the pieces left that fill none."""
    longest = tiers[-1]
    windows: list[list[Piece]] = []
    waiting: list[deque[Piece]] = [deque() for _ in tiers]

    def queue(doc: int, start: int, length: int) -> None:
        if length:
            waiting[bisect_left(tiers, length)].append((doc, start, length))

    for doc, length in enumerate(lengths):
        whole = length // longest * longest
        windows += [[(doc, start, longest)] for start in range(0, whole, longest)]
        queue(doc, whole, length - whole)

    last: list[Piece] = []
    for tier in reversed(range(len(tiers))):
        while waiting[tier]:
            window, gap = [], tiers[tier]
            while gap:
                fits = tier if not window else bisect_left(tiers, gap + 1) - 1
                source = next((t for t in range(fits, -1, -1) if waiting[t]), None)
                if source is None:
                    source = next((t for t in range(tier + 1) if waiting[t]), None)
                if source is None:
                    break
                doc, start, length = waiting[source].popleft()
                taken = min(length, gap)
                queue(doc, start + taken, length - taken)
                window.append((doc, start, taken))
                gap -= taken
            if gap:
                last = window
            else:
                windows.append(window)
    return windows, last


def powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """Cut a run of pieces into windows whose lengths are the powers of two that add up to it."""
    total, rest, windows = sum(length for _, _, length in pieces), deque(pieces), []
    for bit in reversed(range(total.bit_length())):
        gap = total & 1 << bit
        window = []
        while gap:
            doc, start, length = rest.popleft()
            taken = min(length, gap)
            if taken < length:
                rest.appendleft((doc, start + taken, length - taken))
            window.append((doc, start, taken))
            gap -= taken
        if window:
            windows.append(window)
    return windows


@dataclass
class Parts:
    """Runs of tokens, each with its document's id and size and its first token's place there."""

    doc_ids: pa.Array
    doc_tokens: np.ndarray
    first: np.ndarray
    tokens: TokenBatch

    def cut(self, pieces: list[Piece]) -> Parts:
        part, start, length = np.array(pieces, np.int64).reshape(-1, 3).T
        ids = self.tokens.ids[runs(self.tokens.starts()[part] + start, length)]
        return Parts(self.doc_ids.take(pa.array(part)), self.doc_tokens[part], self.first[part] + start, TokenBatch(ids, np.cumsum(length)))

    def followed_by(self, other: Parts) -> Parts:
        tokens = TokenBatch(np.concatenate([self.tokens.ids, other.tokens.ids]), np.concatenate([self.tokens.ends, len(self.tokens.ids) + other.tokens.ends]))
        first, doc_tokens = np.concatenate([self.first, other.first]), np.concatenate([self.doc_tokens, other.doc_tokens])
        return Parts(pa.concat_arrays([self.doc_ids, other.doc_ids]), doc_tokens, first, tokens)


def whole_documents(doc_ids: pa.Array, tokens: TokenBatch) -> Parts:
    return Parts(doc_ids, np.diff(tokens.ends, prepend=0), np.zeros(len(doc_ids), np.int64), tokens)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, tiers: Sequence[int] = TIERS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document in a sequence.

    ``doc_id``; ``start``, ``length`` and ``ids`` of the piece (unsigned 32-bit
    little-endian integers); ``doc_tokens`` of its document with ``end_id``;
    ``sequence_id``, ``offset`` in it and ``sequence_tokens``; ``step``, whose
    sequences hold ``step_tokens`` tokens together (the last of a task may
    hold fewer).

    A null text counts as empty and has ``end_id`` alone.  Rows that repeat an
    id are packed each for itself.  An empty table gives no rows, and other
    columns are ignored.
    """
    columns = ["start", "length", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_sequence = first_step = TaskContext.get().partitionId() << 36
        waiting: Parts | None = None
        for texts in chain(text_slices(batches, size=PACKED_BYTES), [None]):
            last = texts is None
            if not last:
                read = whole_documents(texts.column("doc_id"), encode_texts(tokenizer, texts.column("text"), end_id))
                waiting = waiting.followed_by(read) if waiting else read
                # A slice keeps the memory of its whole batch.
                del texts, read
            if waiting is None:
                return
            windows, rest = full_windows(np.diff(waiting.tokens.ends, prepend=0).tolist(), tiers)
            if last:
                windows, rest = windows + powers_of_two(rest), []
            # Longest first: as lengths are powers of two, no sequence then crosses the end of a step.
            windows.sort(key=lambda window: -sum(piece[2] for piece in window))
            ends = np.cumsum([sum(piece[2] for piece in window) for window in windows], dtype=np.int64)
            if not last:
                # The open step waits for the task's next texts.
                done = int(np.searchsorted(ends, ends[-1] // step_tokens * step_tokens, side="right")) if windows else 0
                rest = [piece for window in windows[done:] for piece in window] + rest
                windows, ends = windows[:done], ends[:done]
            packed, waiting = waiting.cut([piece for window in windows for piece in window]), waiting.cut(rest)
            if not windows:
                continue
            counts = np.array([len(window) for window in windows])
            sizes = np.diff(ends, prepend=0)
            sequence = np.repeat(np.arange(len(windows)), counts)
            starts, length = packed.tokens.starts(), np.diff(packed.tokens.ends, prepend=0)
            step = (ends - sizes) // step_tokens
            values = [packed.first, length, packed.doc_tokens, first_sequence + sequence, starts - (ends - sizes)[sequence], sizes[sequence], first_step + step[sequence]]
            places = pa.py_buffer(np.concatenate([[0], packed.tokens.ends * 4]).astype(np.int32))
            ids = pa.Array.from_buffers(pa.binary(), len(length), [None, places, pa.py_buffer(packed.tokens.ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([packed.doc_ids, *map(pa.array, values), ids], ["doc_id", *columns, "ids"])
            first_sequence += len(windows)
            first_step += int(step[-1]) + 1

    schema = "doc_id long, " + "".join(f"{name} long, " for name in columns) + "ids binary"
    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(pack, schema)
