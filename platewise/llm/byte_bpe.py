"""Byte-level BPE token ids by longest matches and backtracking.

Merging pairs in order of rank takes quadratic time on long pieces.  Here an
Aho-Corasick automaton finds the longest token at every place of a piece.
Tokens are laid from left to right, the longest first, and a token stays only
if it may follow the one before it: if merging the bytes of both gives those
two tokens again.  A piece whose neighbours all agree in this way is what the
merges themselves would give, so the ids are the same.  Where no token fits,
the last one is taken back and tried shorter; a place once left is never tried
again, so the time is linear in the length of the piece.

The automaton takes text, so each byte stands as the Latin-1 character of the
same number.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from platewise.llm.frames import text_slices

#: How texts are cut into pieces before merging, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces of at most so many characters are remembered, and at most so many of them.
REMEMBERED_LENGTH, REMEMBERED_PIECES = 64, 600_000
REMEMBERED_PAIRS = 300_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a Base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs(dict):
    """Token ids of pieces of text, as little-endian unsigned 32-bit integers; a dictionary that works out the pieces it doesn't know."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token, (len(token), rank))
        self.automaton.make_automaton()
        self.may_follow = lru_cache(REMEMBERED_PAIRS)(self._may_follow)
        self.shorter = lru_cache(None)(self._shorter)

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode_bytes(piece.encode()), "<u4").tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def merged(self, text: str) -> list[str]:
        """The merges in order of rank, for the few bytes of two tokens."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            first = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[first] == len(self.ranks):
                break
            parts[first : first + 2] = [parts[first] + parts[first + 1]]
        return parts

    def _may_follow(self, left: int, right: int) -> bool:
        pair = [self.tokens[left], self.tokens[right]]
        return self.merged("".join(pair)) == pair

    def _shorter(self, token: int) -> int | None:
        """The longest other token that this one starts with."""
        text = self.tokens[token]
        return next((self.ranks[text[:end]] for end in range(len(text) - 1, 0, -1) if text[:end] in self.ranks), None)

    def encode_bytes(self, piece: bytes) -> list[int]:
        text = piece.decode("latin-1")
        if text in self.ranks:
            return [self.ranks[text]]
        longest = [0] * len(text)
        for end, (length, token) in self.automaton.iter(text):
            longest[end - length + 1] = token  # later ends, so longer ones, come last
        open_places = bytearray(b"\1") * (len(text) + 1)
        ids: list[int] = []
        place, token = 0, longest[0] if text else None
        while place < len(text):
            end = place + len(self.tokens[token])
            if open_places[end] and (not ids or self.may_follow(ids[-1], token)):
                ids.append(token)
                place, token = end, longest[end] if end < len(text) else None
                continue
            token = self.shorter(token)
            while token is None:
                open_places[place] = 0
                last = ids.pop()
                place -= len(self.tokens[last])
                token = self.shorter(last)
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join([b"".join(map(self.__getitem__, SPLIT.findall(part))) for part in parts(text)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


SPLIT = regex.compile(SPLIT_PATTERN)
#: No piece goes on from a visible character to white space, so a text may be cut there.
CUT = regex.compile(r"(?<=\S)(?=\s)")
PART_LENGTH = 1_000_000


def parts(text: str) -> Iterator[str]:
    """A long text in parts that split into the same pieces as the whole."""
    start = 0
    while cut := CUT.search(text, start + PART_LENGTH):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@lru_cache(maxsize=2)
def load_pairs(path: str) -> BytePairs:
    return BytePairs(read_ranks(path))


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """doc_id, n_tokens and ids of every text, the ids as little-endian unsigned 32-bit integers.

    One row per row of ``docs``, repeated and null ids included; a null text
    counts as empty and has no tokens.  Strings that look like special tokens
    are ordinary text.  Every executor needs the file of ranks.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_pairs(ranks_file)
        for part in text_slices(batches):
            ids = [pairs.encode(text or "") for text in part.column("text").to_pylist()]
            sizes = pa.array([len(one) // 4 for one in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """``encoded`` with the bytes that its ids stand for as ``decoded``, and their SHA-256 digest as ``decoded_sha256``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = load_pairs(ranks_file)
        for part in text_slices(batches, "ids"):
            texts = [pairs.decode(ids) for ids in part.column("ids").to_pylist()]
            digests = [hashlib.sha256(text).hexdigest() for text in texts]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary()), pa.array(digests)], [*part.schema.names, "decoded", "decoded_sha256"])

    columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in encoded.schema)
    return encoded.mapInArrow(decode, f"{columns}, decoded binary, decoded_sha256 string")
