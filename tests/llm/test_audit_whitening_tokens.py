"""Source audit, whitening and byte-level tokens against plain versions, on small tables with odd rows."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken

from platewise.llm import byte_bpe, source_audit, whitening

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
DOCS = "doc_id long, text string, lang string, source string, term string, count string"


def made_up_documents() -> list[tuple]:
    """Invented texts of a few skewed words, with nulls, repeats, a source without words and one long text."""
    draw = random.Random(3)
    words = ["the", "The", "cat's", "naïve", "Ünder", "x9y", "漢字", "a b"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = []
    for i in range(120):
        text = " ".join(draw.choices(words, weights=[1 / (1 + k) for k in range(len(words))], k=draw.randint(0, 30)))
        rows.append((i, text, draw.choice(["en", "de", None]), draw.choice(["web", "web", "web", "books", "", None, "é"])))
    rows += [(200, None, "en", "silent"), (201, "...", "en", "silent"), (None, "the cat", "en", "web"), (0, "the cat", "en", "web")]
    rows += [(202, "only one", "fr", "a"), (203, "", "fr", "b"), (204, "the -- cat\n" * 20_000, "en", "books")]
    return [(*row, "own", "own") for row in rows]


def plain_audit(rows: list[tuple], listed: int) -> set[tuple]:
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered))
        counts[lang, source] += terms
        documents[lang].update(terms.keys())
        groups[lang].add(source)
    found = set()
    for lang, sources in groups.items():
        kept = [term for term, n in documents[lang].items() if n >= 3]

        def spread(count: Counter) -> dict[str, int]:
            total = sum(count[term] for term in kept)
            return {term: 1 + 10**9 * (count[term] + 1) // (total + len(kept)) for term in kept}

        of = {source: spread(counts[lang, source]) for source in sources}
        whole = spread(sum((counts[lang, source] for source in sources), Counter()))
        for source, p in of.items():
            pairs = [(sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other) for other, q in of.items() if other != source]
            terms = [((p[t] - whole[t]) ** 2 // whole[t], t) for t in kept if counts[lang, source][t] and p[t] > whole[t]]
            for part, values, most in (("pair", pairs, None), ("term", terms, listed)):
                ranked = sorted(values, key=lambda one: (-one[0], one[1].encode()))[:most]
                found |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("block_runs", [20_000, 3])
def test_source_audit_equals_plain_counts(spark, monkeypatch, block_runs):
    monkeypatch.setattr(source_audit, "BLOCK_RUNS", block_runs)
    rows = made_up_documents()
    got = source_audit.audit_sources(spark.createDataFrame(rows, DOCS).repartition(3), listed=5).collect()
    assert len(got) == len(set(got))
    assert {tuple(row) for row in got} == plain_audit(rows, 5)


def test_shares_do_not_overflow():
    counts, divisor = np.array([0, 5, 10**13]), 3 * 10**13 + 7
    assert source_audit.shares(counts, divisor).tolist() == [1 + 10**9 * (int(c) + 1) // divisor for c in counts]


def test_no_documents(spark):
    none = spark.createDataFrame([], DOCS)
    assert source_audit.audit_sources(none).count() == 0
    assert byte_bpe.decode_documents(byte_bpe.encode_documents(none, RANKS), RANKS).count() == 0
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_byte_tokens_equal_tiktoken_and_decode(spark):
    draw = random.Random(5)
    texts = [None, "", " " * 3000, "x" * 50_000, "<|endoftext|>", "it's\r\n\n  \tfine ", "漢字😀é" * 500, ("word " * 9 + "\n\n") * 50_000]
    texts += ["".join(draw.choices(letters, k=300)) for letters in ["ab", "aeinrst", "=-_* ", "éü漢 ", "0123 "] for _ in range(60)]
    docs = spark.createDataFrame([(i // 2, text, "own") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    plain = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(docs.coalesce(1), RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == plain.encode_ordinary(text or "") and row.n_tokens == len(ids)
        assert bytes(row.decoded).decode() == (text or "")


def test_whitening_equals_a_full_decomposition(spark):
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((400, 12)) * 0.6 ** np.arange(12) + 3
    rows = [(i, v.tolist(), "own") for i, v in enumerate(vectors)] + [(7, vectors[7].tolist(), "own"), (None, vectors[8].tolist(), "own")]
    unusable = [(900, None, ""), (901, [None] + [1.0] * 11, ""), (902, [math.nan] * 12, ""), (903, [math.inf] * 12, ""), (904, [], "")]
    table = spark.createDataFrame(rows + unusable, "vec_id long, embedding array<double>, whitened string").repartition(5)
    got = whitening.whiten(table).toPandas()

    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v, _ in rows])
    n, sums = len(x), x.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == n * 8 and (got.n == n).all() and got.identity_error.max() < 1e-9
    deviation = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for (i, _, _), v in zip(rows, x)}
    known = got[got.vec_id.notna()]
    assert [deviation[i] for i in known.vec_id] == known.deviation.tolist()
    for component, part in got[got.vec_id.notna()].drop_duplicates(["vec_id", "component"]).groupby("component"):
        want = (x[:400] - sums / n) @ components[:, -component] / math.sqrt(values[-component])
        have = part.sort_values("vec_id").whitened.to_numpy()
        assert np.allclose(have * np.sign(have[0] * want[0]), want, atol=1e-8)
        assert np.allclose(part.explained, values[-component] / values.sum())


def test_components_without_variance_are_left_out(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0, float(i % 2)]) for i in range(6)], "vec_id long, embedding array<double>")
    assert [row.component for row in whitening.whiten(same).select("component").distinct().collect()] == [1]
    assert whitening.whiten(same.where("vec_id % 2 = 0")).count() == 0


@pytest.mark.parametrize("matrix", [np.eye(40) * 7, np.diag([5.0] * 3 + [2.0] * 20 + [1.0] * 10), np.diag(10.0 ** -np.arange(12)), np.array([[0.0, 1.0], [1.0, 0.0]])])
def test_eigenvalues_with_ties_and_wide_spread(matrix):
    values, vectors = whitening.leading_eigenpairs(matrix, 8)
    want = np.linalg.eigvalsh(matrix)[::-1]
    assert np.allclose(values, want[want > 0][:8], rtol=1e-9)
    assert np.allclose(matrix @ vectors, vectors * values)
