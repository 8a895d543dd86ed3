"""Token ids of many texts at once, inside Arrow batches.

Tokenizers that drop white space and lower-case their input treat every word
alone.  For these, each distinct word of a batch is tokenized once and its ids
are laid out for every place it stands at, which gives the same ids several
times faster.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

DEFAULT_TOKENIZER = "word_bpe_49k.json"
#: Texts given to the tokenizer at once.
ENCODED_TEXTS = 500
#: Words whose ids are kept for the next texts.
KNOWN_WORDS = 300_000


def tokenizer_file(name: str = DEFAULT_TOKENIZER, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names; every executor needs it there."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> tuple[Tokenizer, bool]:
    """The tokenizer, and whether it treats every word alone."""
    # Spark's tasks use all cores already; threads in each of them would only hold on to memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)

    def ids(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    alone = ids("One,  more\nword. ") == ids("one") + ids(",") + ids("more") + ids("word") + ids(".")
    return tokenizer, alone


@dataclass
class TokenBatch:
    """Ids of several texts one after another; those of text i end before ``ends[i]``."""

    ids: np.ndarray
    ends: np.ndarray

    def starts(self) -> np.ndarray:
        return np.concatenate([[0], self.ends[:-1]]).astype(np.int64)


def flat(lists: list[list[int]]) -> TokenBatch:
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    ids = np.fromiter((i for one in lists for i in one), np.uint32, int(sizes.sum()))
    return TokenBatch(ids, np.cumsum(sizes))


def runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of several runs, one run after another."""
    before = np.cumsum(sizes) - sizes
    places = np.repeat((starts - before).astype(np.int32), sizes)
    places += np.arange(len(places), dtype=np.int32)
    return places


def gathered(source: TokenBatch, picks: np.ndarray) -> TokenBatch:
    """The texts ``picks`` of ``source``, in that order."""
    sizes = np.diff(source.ends, prepend=0)[picks]
    return TokenBatch(source.ids[runs(source.starts()[picks], sizes)], np.cumsum(sizes))


def encode_each(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    """Ids of each text; few at a time, as the tokenizer's own results take many times the memory of their ids."""
    parts = (texts[start : start + ENCODED_TEXTS] for start in range(0, len(texts), ENCODED_TEXTS))
    return [one.ids for part in parts for one in tokenizer.encode_batch_fast(part, add_special_tokens=False)]


@lru_cache(maxsize=1)
def byte_letters() -> dict[int, int]:
    """How byte-level tokenizers spell bytes: visible Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: 256 + i for i, byte in enumerate(hidden)}


def encode_words(tokenizer: Tokenizer, words: list[str]) -> TokenBatch:
    """Ids of distinct lower-case words; those of Western European letters only need the vocabulary's merges."""
    letters = re.compile("[a-zß-öø-ÿ]+").fullmatch
    spelling, merge = byte_letters(), tokenizer.model.tokenize
    ids: list[list[int] | None] = []
    for word in words:
        if letters(word):
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(spelling)
            ids.append([token.id for token in merge(spelled)])
        else:
            ids.append(None)
    rest = iter(encode_each(tokenizer, [word for word, known in zip(words, ids) if known is None]))
    return flat([next(rest) if known is None else known for known in ids])


class KnownWords:
    """Ids of the words met lately, so that only new ones are tokenized."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.words = pa.array([], pa.large_string())
        self.tokens = TokenBatch(np.empty(0, np.uint32), np.empty(0, np.int64))

    def places(self, words: pa.Array) -> np.ndarray:
        """Where the ids of some distinct words stand in ``tokens``."""
        places = pc.index_in(words, self.words)
        if len(self.words) + places.null_count > KNOWN_WORDS:
            # Only the words that are needed now stay.
            used = places.drop_null()
            self.words, self.tokens = self.words.take(used), gathered(self.tokens, used.to_numpy())
            places = pc.index_in(words, self.words)
        new = places.is_null()
        places = places.fill_null(0).to_numpy().copy()
        added = words.filter(new)
        places[new.to_numpy(zero_copy_only=False)] = np.arange(len(self.words), len(self.words) + len(added))
        tokens = encode_words(self.tokenizer, added.to_pylist())
        ends = np.concatenate([self.tokens.ends, len(self.tokens.ids) + tokens.ends])
        self.words, self.tokens = pa.concat_arrays([self.words, added]), TokenBatch(np.concatenate([self.tokens.ids, tokens.ids]), ends)
        return places


@lru_cache(maxsize=1)
def known_words(path: str) -> KnownWords:
    return KnownWords(load_tokenizer(path)[0])


def encode_texts(path: str, texts: pa.Array, end_id: int | None = None) -> TokenBatch:
    """Ids of every text without special tokens, each followed by ``end_id`` if given; null counts as empty."""
    tokenizer, words_alone = load_tokenizer(path)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    # Marks such as <|endoftext|> are special in one spelling only, so texts that may hold one stay as they are.
    marked = pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)
    if not words_alone or marked.all():
        batch = flat(encode_each(tokenizer, texts.to_pylist()))
    else:
        simple = pc.ascii_lower(texts.filter(pa.array(~marked)))
        simple = pc.replace_substring_regex(simple, r"([a-z])([.,;:!?])", r"\1 \2")
        lists = pc.ascii_split_whitespace(simple)
        words = lists.flatten().dictionary_encode()
        known = known_words(path)
        places = known.places(words.dictionary)
        laid_out = gathered(known.tokens, places[words.indices.to_numpy()])
        # Token count after so many words, at the word where each text ends.
        word_ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        ends = np.concatenate([[0], laid_out.ends])[word_ends]
        batch = TokenBatch(laid_out.ids, ends)
        if marked.any():
            rest = flat(encode_each(tokenizer, texts.filter(pa.array(marked)).to_pylist()))
            both = TokenBatch(np.concatenate([batch.ids, rest.ids]), np.concatenate([ends, ends[-1] + rest.ends]))
            order = np.empty(len(texts), np.int64)
            order[np.flatnonzero(~marked)] = np.arange(len(ends))
            order[np.flatnonzero(marked)] = np.arange(len(ends), len(texts))
            batch = gathered(both, order)
    if end_id is None:
        return batch
    ids = np.insert(batch.ids, batch.ends, end_id)
    return TokenBatch(ids, batch.ends + np.arange(1, len(batch.ends) + 1))
