"""Archives, token files, packing, token totals and vector links on small tables with odd rows."""

from __future__ import annotations

import hashlib
import weakref
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from platewise.llm import packing, token_ledger, token_records, tokens, vector_links, warc
from platewise.llm.frames import text_slices
from platewise.llm.tokens import encode_each, encode_texts, load_tokenizer, tokenizer_file

TEXTS = [
    "", None, " \n\t ", "A.b.c,d's It's I'M x.'s <|endoftext|> ok", "<|ENDOFTEXT|> a", "naïve,Straße ΑΣ ς İstanbul a\u0085b a\x1cb \x00",
    "日本語テキスト。word", "don't!?! 12,345.67 a_b-c", "é.́ x K", "long text, with words. " * 3000, "a b", "a b",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(100 - n, text, "own") for n, text in enumerate(TEXTS)] + [(95, "again", "own"), (None, "no id", "own")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def library_ids(text, end_id, name="word_bpe_49k.json"):
    return load_tokenizer(tokenizer_file(name))[0].encode(text or "", add_special_tokens=False).ids + [end_id]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_batch_ids_are_the_librarys(name):
    batch = encode_texts(tokenizer_file(name), pa.array(TEXTS), 2)
    assert [batch.ids[a:b].tolist() for a, b in zip(batch.starts(), batch.ends)] == [library_ids(text, 2, name) for text in TEXTS]
    assert len(encode_texts(tokenizer_file(name), pa.array([], pa.string())).ends) == 0


def test_only_words_not_met_lately_are_tokenized(monkeypatch):
    seen, encode_words = [], tokens.encode_words
    monkeypatch.setattr(tokens, "encode_words", lambda tokenizer, words: seen.append(sorted(words)) or encode_words(tokenizer, words))
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 4)
    tokens.known_words.cache_clear()
    for text in ["red fish", "fish red blue fish", "one red two three", "blue red"]:
        assert encode_texts(tokenizer_file(), pa.array([text]), 2).ids.tolist() == library_ids(text, 2)
    assert seen == [["fish", "red"], ["blue"], ["one", "three", "two"], ["blue"]]


def test_token_records_round_trip(spark, docs, scratch):
    token_records.write_token_records(docs, scratch + "/records", tokenizer_file(), 1)
    found = sorted(token_records.read_token_records(spark, scratch + "/records").collect(), key=lambda r: r.start)
    ids = [r.doc_id for r in found]
    assert ids == [None, *sorted(i for i in ids if i is not None)]
    expected = sorted((str(r.doc_id), np.array(library_ids(r.text, 1), "<u4").tobytes()) for r in docs.collect())
    assert sorted((str(r.doc_id), bytes(r.ids)) for r in found) == expected
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[:-1].tolist()


def test_damaged_records_are_noticed():
    data = bytearray(token_records.frame(b"payload") + token_records.frame(b""))
    payload, end = token_records.unframed(memoryview(data), 0)
    assert bytes(payload) == b"payload" and bytes(token_records.unframed(memoryview(data), end)[0]) == b""
    for place in (3, 15):
        broken = bytearray(data)
        broken[place] ^= 1
        with pytest.raises(ValueError, match="damaged"):
            token_records.unframed(memoryview(broken), 0)


def test_packed_pieces_cover_every_token_once(docs):
    pieces = packing.pack_documents(docs, tokenizer_file(), 2).toPandas()
    sequences = pieces.groupby("sequence_id")
    assert (sequences.length.sum() == sequences.sequence_tokens.first()).all()
    assert all(n <= 4096 and n & (n - 1) == 0 for n in sequences.length.sum())
    for _, part in sequences:
        part = part.sort_values("offset")
        assert part.offset.tolist() == np.cumsum([0, *part.length])[:-1].tolist()
    once = pieces[~pieces.doc_id.isin([95])]
    texts = {r.doc_id: r.text for r in docs.collect()}
    for doc_id, part in once.dropna(subset="doc_id").groupby("doc_id"):
        assert np.frombuffer(b"".join(part.sort_values("start").ids), "<u4").tolist() == library_ids(texts[doc_id], 2)
    assert pieces.length.sum() == sum(len(library_ids(r.text, 2)) for r in docs.collect())


def test_only_the_last_step_of_a_task_is_short(spark, monkeypatch):
    monkeypatch.setattr(packing, "PACKED_BYTES", 20_000)
    rows = [(i, f"word{i} and more, " * (i * 37 % 400 + 1)) for i in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    pieces = packing.pack_documents(docs, tokenizer_file(), 2, step_tokens=8192).toPandas()
    steps = pieces.groupby("step").length.sum()
    assert len(steps) > 10 and (steps.iloc[:-1] == 8192).all()
    assert (pieces[pieces.step < steps.index[-1]].sequence_tokens >= 512).all()
    assert (pieces.groupby("sequence_id").length.sum() == pieces.groupby("sequence_id").sequence_tokens.first()).all()
    for doc_id, part in pieces.groupby("doc_id"):
        part = part.sort_values("start")
        assert part.start.tolist() == np.cumsum([0, *part.length])[:-1].tolist()
        assert np.frombuffer(b"".join(part.ids), "<u4").tolist() == library_ids(rows[doc_id][1], 2)


def test_windows_fill_gaps_from_shorter_tiers():
    windows = packing.fill_windows([3000, 1000, 90, 6, 5000, 0, 1])
    assert [(0, 0, 3000), (1, 0, 1000), (2, 0, 90), (3, 0, 6)] in windows
    assert sum(length for window in windows for _, _, length in window) == 9097
    assert packing.fill_windows([]) == []


def test_archives_store_payloads_once(spark, scratch):
    long = "x" * 100 + "\r\n\r\nWARC/1.1\r\n"
    pages = [(4, "u 1", long), (2, "u\n2", long), (9, None, long), (5, "u", "short"), (6, "u", "short"), (7, "u", None), (8, "u", "é" * 60), (2, "u", long), (None, "u", long)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2), scratch + "/w", "2026-03-01T00:00:00Z")
    found = warc.read_archives(spark, scratch + "/w").collect()
    assert sorted((str(r.page_id), r.record_type, r.refers_to) for r in found) == sorted(
        (str(i), *(("revisit", 2) if i in (4, 9) else ("response", None))) for i, _, _ in pages
    )
    payloads = {i: (html or "").encode() for i, _, html in pages}
    for r in found:
        assert (r.payload_bytes, r.payload_digest) == (len(payloads[r.page_id]), hashlib.sha256(payloads[r.page_id]).hexdigest())
        assert r.payload == (None if r.record_type == "revisit" else payloads[r.page_id])


def test_batches_count_once_in_the_ledger(spark, scratch):
    rows = [(1, "a", "en", "v1", 10), (2, "a", "en", "v1", 5), (3, None, None, "v1", 7)]
    counts = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokenizer string, tokens long")
    revised = counts.where("doc_id = 2").selectExpr("doc_id", "source", "lang", "tokenizer", "8L AS tokens")
    assert token_ledger.commit(scratch, "day/1", added=counts)
    assert not token_ledger.commit(scratch, "day/1", added=counts)
    assert token_ledger.commit(scratch, "day/2", added=revised, removed=counts.where("doc_id > 1"))
    assert [tuple(r) for r in token_ledger.ledger_totals(spark, scratch).collect()] == [("a", "en", "v1", 2, 18)]
    assert token_ledger.commit(scratch, "none", added=counts.limit(0))


def test_token_counts(docs):
    rows = token_ledger.token_counts(docs.selectExpr("doc_id", "text", "'s' AS source", "'en' AS lang"), tokenizer_file(), "v").collect()
    assert sum(r.tokens for r in rows) == sum(len(library_ids(r.text, 2)) - 1 for r in docs.collect())


@pytest.mark.parametrize("block", [10, 4000])
def test_vector_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", block)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(6, 8))
    vectors = [(centres[i % 6] + rng.normal(size=8) * 0.35).tolist() for i in range(120)]
    vectors += [vectors[0]] * 5 + [[2 * x for x in vectors[0]], [1e-200] * 8, [1e200] * 8]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [float("inf")] * 8, [None] * 8, [1.0] * 3]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in vector_links.linked_vectors(table).collect()}
    rows = np.array(vectors) / np.abs(vectors).max(axis=1, keepdims=True)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    close = rows @ rows.T >= 0.9
    group = np.arange(len(rows))
    for _ in vectors:
        group = np.where(close, group, len(rows)).min(axis=1)
    assert [found[i].n_links for i in range(len(rows))] == (close.sum(axis=1) - 1).tolist()
    assert [found[i].component_id for i in range(len(rows))] == group.tolist()
    assert {(found[i].n_links, found[i].component_id - i) for i in range(len(rows), len(rows) + len(odd))} == {(0, 0)}
    assert vector_links.linked_vectors(table.limit(0)).count() == 0


def test_vectors_of_every_length_link_whatever_their_ids(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", 3)
    wide = [(i, [1.0, i / 100, 0.0, 0.0]) for i in range(8)]
    narrow = [(20, [1.0, 0.0]), (21, [1.0, 0.0]), (None, [1.0, 0.1]), (22, [0.0, 1.0])]
    shared = [(30, [0.0, 0.0, 1.0]), (30, [0.0, 0.1, 1.0]), (30, [1.0, 0.0, 0.0]), (None, [0.0, 1.0, 0.0])]
    table = spark.createDataFrame(wide + narrow + shared, "vec_id long, embedding array<double>")
    found = sorted(str(tuple(r)) for r in vector_links.linked_vectors(table).collect())
    expected = [(i, 7, 0) for i in range(8)] + [(20, 2, 20), (21, 2, 20), (None, 2, 20), (22, 0, 22)]
    expected += [(30, 1, 30), (30, 1, 30), (30, 0, 30), (None, 0, None)]
    assert found == sorted(map(str, expected))


def test_pipeline_stages_on_repeats_and_an_empty_table(spark, tmp_path):
    rows = [(i, f"word{i % 10} " * (i % 10 * 20) + "the end", "en", f"s{i % 3}", 1) for i in range(40)] + [(50, None, None, None, None), (51, "???", "en", "s1", 3)]
    for name, kept in (("full", rows), ("empty", [])):
        folder = tmp_path / name
        spark.createDataFrame(kept, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
        pieces = corpus_pipeline.run(spark, str(folder))
        assert (pieces.count() > 0) == bool(kept)
        assert {r.doc_id for r in pieces.select("doc_id").collect()} <= set(range(10))


def test_a_batch_is_freed_before_the_next_one_is_read():
    held = []

    def batches():
        for _ in range(2):
            batch = pa.record_batch({"text": ["one two"] * 3})
            known = weakref.ref(batch)
            yield batch
            del batch
            held.append(known() is not None)

    assert sum(part.num_rows for part in text_slices(batches(), size=7)) == 6
    assert held == [False, False]


def test_the_tokenizer_gets_few_texts_at_once():
    sizes = []

    def encode(texts, add_special_tokens):
        sizes.append(len(texts))
        return [SimpleNamespace(ids=[int(text)]) for text in texts]

    assert encode_each(SimpleNamespace(encode_batch_fast=encode), [str(i) for i in range(1200)]) == [[i] for i in range(1200)]
    assert max(sizes) <= 500
