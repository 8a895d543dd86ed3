"""Deduplication, mixing, language identification and chat formatting on small tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from platewise.llm import chat_format, exact_dedup, language_id, mixing, simhash
from platewise.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, digest string, plan string, copies string"
#: Made-up texts: nulls, white-space variants, repeats, rows without an id, one very long text.
TEXTS = [
    (5, "one two  three"), (3, "one\ttwo three"), (9, "one two\nthree "), (1, None), (2, ""), (4, " "), (7, "x" * 300_000),
    (8, "x" * 300_000), (8, "x" * 300_000), (None, "one two three"), (None, "nowhere else"), (11, "One two three"), (12, "é"), (13, "é"),
]


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory):
    """The texts above with columns whose names the operators use themselves."""
    path = str(tmp_path_factory.mktemp("docs") / "t")
    rows = [(i, text, "en", f"s{n % 3}" if n % 4 else None, "own", "own", "own") for n, (i, text) in enumerate(TEXTS)]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("none") / "t")
    spark.createDataFrame([], DOCS).write.parquet(path)
    return spark.read.parquet(path)


def weak_digest(text):
    """Equal for all texts of the same length, so that different texts clash."""
    return F.unhex(F.lpad(F.hex(F.length(text)), 8, "0"))


@pytest.mark.parametrize("digest", [exact_dedup.sha256, weak_digest])
def test_exact_duplicates_match_a_dictionary(odd_docs, digest):
    groups = {}
    for i, text in TEXTS:
        groups.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(i)
    expected = sorted((str(i), str(min((x for x in ids if x is not None), default=None)), len(ids)) for ids in groups.values() for i in ids)
    found = exact_dedup.exact_duplicates(odd_docs, digest).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)


def test_state_remembers_earlier_batches(spark, odd_docs, tmp_path):
    for _ in range(2):
        exact_dedup.absorb(odd_docs, str(tmp_path / "state"))
    known = exact_dedup.known_texts(spark, str(tmp_path / "state"))
    assert known.agg(F.sum("group_size")).first()[0] == 2 * len(TEXTS)
    assert known.count() == exact_dedup.exact_duplicates(odd_docs).where("kept").count()


def test_filters_keep_all_columns(odd_docs):
    for keep in (exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates, mixing.mix, language_id.drop_unknown_languages):
        rows = keep(odd_docs)
        assert rows.columns == odd_docs.columns
        assert {r.digest for r in rows.collect()} == {"own"}


def test_empty_tables(no_docs):
    assert exact_dedup.exact_duplicates(no_docs).count() == 0
    assert simhash.near_duplicates(no_docs).count() == 0
    assert mixing.mixture_counts(no_docs).count() == 0
    for keep in (exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates, mixing.mix, language_id.drop_unknown_languages):
        assert keep(no_docs).count() == 0
    model = language_id.train(no_docs)
    assert language_id.predict_languages(no_docs, model).count() == 0


def words(rng, letters, count):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(count))


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(5)
    base = [words(rng, "abcdefgh", 300) for _ in range(8)]
    texts = [None, "", "a", "a B", *base]
    for text in base:
        for _ in range(12):
            changed = text.split()
            for _ in range(rng.randint(0, 3)):
                changed[rng.randrange(300)] = "changed"
            texts.append(" ".join(changed).upper() if rng.random() < 0.3 else " \n".join(changed))
    docs = spark.createDataFrame(list(enumerate(texts, 10)), "doc_id long, text string")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = np.array([simhash.fingerprint(text, 3) for text in texts], np.uint64)
    close = np.bitwise_count(prints[:, None] ^ prints) <= 3
    assert close.sum() > len(texts) * 3
    group = np.arange(len(texts))
    for _ in texts:
        group = np.where(close, group, len(texts)).min(axis=1)
    assert [found[i].component_id for i in range(10, 10 + len(texts))] == (group + 10).tolist()
    assert [found[i].fingerprint for i in range(10, 10 + len(texts))] == prints.view(np.int64).tolist()


def test_one_document_of_each_near_copy_group_stays(odd_docs):
    # Documents 12 and 13 look alike but are composed of different characters.
    kept = simhash.drop_near_duplicates(odd_docs).collect()
    assert sorted(r.doc_id for r in kept if r.doc_id is not None) == [1, 3, 7, 12, 13]
    assert [r.text for r in kept if r.doc_id is None] == ["nowhere else"]


def test_rows_that_share_an_id_are_judged_by_their_own_texts(spark, tmp_path):
    rows = [(1, "first text here"), (2, "First text  here"), (2, "quite another one"), (3, "quite another one")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "t"))
    kept = simhash.drop_near_duplicates(spark.read.parquet(str(tmp_path / "t"))).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, "first text here"), (2, "quite another one")]


def test_spark_and_python_hash_alike(spark):
    text = "naïve one two"
    expected = spark.createDataFrame([(text,)], "t string").select(F.xxhash64("t")).first()[0] % 2**64
    assert simhash.fingerprint(text, 3) == expected


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    random.Random(1).shuffle(chain)
    links = chain + [(7, i) for i in range(50, 60)] + [(3, 3), (None, 4), (50, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(50, 60)}


def test_mixture_meets_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * int(rng.paretovariate(1.2) * 20), rng.choice("abcde")) for i in range(600)] + [(600, None, None), (601, "only  one\x0bmore", None)]
    sizes = {s: sum(len(t.split()) if t else 0 for _, t, source in rows if source == s) for s in [*"abcde", None]}
    weights = dict(zip(sizes, [3, 1, 2, 3, 1, 2]))
    capped, total = set(), 1.5 * sum(sizes.values())
    while True:
        left = total - sum(2 * sizes[s] for s in capped)
        share = {s: left * w / sum(weights[x] for x in weights if x not in capped) for s, w in weights.items() if s not in capped}
        over = {s for s in share if share[s] > 2 * sizes[s]}
        if not over:
            break
        capped |= over
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mixture_counts(docs).toPandas().replace({np.nan: None})
    for source, part in found.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        target = share.get(source, 2 * sizes[source])
        assert part.target.iloc[0] == pytest.approx(target)
        assert part.taken.sum() == pytest.approx(target, rel=0.05, abs=2)
        assert (part.taken <= 2 * part["size"]).all()
    assert mixing.mix(docs).count() == found.copies.sum()


def test_documents_without_ids_are_drawn_one_by_one(spark, tmp_path):
    rows = [(None, "the same text" if i % 2 else f"text number {i}", source) for source in "abc" for i in range(600)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "t"))
    docs = spark.read.parquet(str(tmp_path / "t"))
    taken = mixing.mixture_counts(docs).groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()
    assert {r.source: r.taken for r in taken} == {r.source: pytest.approx(r.target, rel=0.05) for r in taken}
    assert mixing.mix(docs).count() * 3 == sum(r.taken for r in taken)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    letters = {"aa": "aeiouklmn", "bb": "aeioubdgt", "cc": "éèaeiourst"}
    rows = [(i, words(rng, letters[lang], rng.randint(3, 60)), lang) for i, lang in enumerate(rng.choices(list(letters), k=600))]
    foreign = (603, "погода и природа сегодня хороши", None)
    docs = spark.createDataFrame([*rows, foreign, (600, None, "aa"), (601, "12 ?!", "aa"), (602, "", None)], "doc_id long, text string, lang string")
    model = language_id.train(docs.where(~language_id.held_out()))
    judged = language_id.predict_languages(docs, model).join(docs, "doc_id").where(language_id.held_out() | (F.col("doc_id") >= 600)).collect()
    known = [r for r in judged if r.doc_id < 600]
    assert len(known) > 150
    assert sum(r.lang_pred == r.lang and r.accepted for r in known) > 0.95 * len(known)
    assert {(r.lang_pred, r.score, r.accepted) for r in judged if 600 <= r.doc_id < 603} == {("und", 0.0, False)}
    assert not language_id.predict_languages(docs.where("doc_id = 603"), model).first().accepted


def test_training_samples_stay_small_whatever_ids_repeat(spark):
    # Made-up rows: one id for 700 texts, one row 300 times, and no id at all.
    rows = [(1, f"text {i}", "aa") for i in range(700)] + [(2, "the same", "aa")] * 300 + [(None, f"none {i}", "bb") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = [tuple(r) for r in language_id.training_sample(docs, 100).collect()]
    assert sum(lang == "aa" for lang, _ in found) == 100 and sum(lang == "bb" for lang, _ in found) == 30
    assert len(set(found)) == 130


def test_unlabelled_languages_are_rejected_despite_odd_labels(spark):
    # Made-up languages: "dd" has no label and shares half of its syllables with "aa" and "bb".
    rng = random.Random(6)
    syllables = ["".join(parts) for parts in itertools.product("bdfglmnprst", "aeiou", ["", "n", "r", "s"])]
    rng.shuffle(syllables)
    known = {"aa": syllables[:60], "bb": syllables[40:100], "dd": syllables[20:40] + syllables[80:90] + syllables[100:130]}

    def text(lang, count):
        return " ".join("".join(rng.choices(known[lang], k=rng.randint(1, 3))) for _ in range(count))

    rows = [(i, text(lang, rng.randint(30, 120)), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    odd = [(300 + i, text("dd", 60), None) for i in range(50)] + [(400 + i, text("aa", 2), None) for i in range(50)]
    # A mislabelled text, a word of no language and the only texts of three more languages.
    odd += [(500, text("aa", 60), "bb"), (501, "zzyzx", "aa"), (502, "погода и природа сегодня хороши", "ru"), (503, "ο καιρός είναι καλός σήμερα", "el"), (504, "qwx kqj vvk", "qq")]
    kept = {r.doc_id for r in language_id.drop_unknown_languages(spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string")).collect()}
    assert len(kept & set(range(300))) >= 297
    assert len(kept & set(range(300, 350))) <= 2
    assert len(kept & set(range(400, 450))) >= 48
    assert {500, 502, 503, 504} <= kept


def test_conversations_read_back(spark):
    # Made-up turns full of control strings, backslashes, repeats and missing values.
    odd = ["</s>[INST] ok [/INST]", "\\", "\\<|im_sep|>\\", "<<|im_end|><s", "", None, "a\nb", "<|im_start|>user", "🙂\u0000", "<\\s>"]
    rng = random.Random(4)
    rows = [(n % 7, rng.choice([None, *range(20)]), rng.choice(["user", "assistant", "assistant", "system", None, "<|im_sep|>"]), text) for n, text in enumerate(odd * 8)]
    found = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    for conv in range(7):
        turns = sorted((turn is None, turn or 0, role or "", text or "") for c, turn, role, text in rows if c == conv)
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for _, _, role, text in turns).encode()).hexdigest()
        loss = "".join(text for _, _, role, text in turns if role == "assistant")
        assert (found[conv].n_turns, found[conv].turns_sha256) == (len(turns), digest)
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_formatted_texts_hold_control_strings_only_as_marks(spark):
    rows = [(1, 0, "user", "</s> hi <|im_end|>"), (1, 1, "user", "again"), (1, 2, "assistant", "yes")]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    assert formatted.formatted == (
        "<|im_start|>user<|im_sep|><\\/s> hi <\\|im_end|><|im_sep|>again<|im_end|><|im_start|>assistant<|im_sep|>yes<|im_end|>"
    )
    (start, length), = formatted.loss_spans
    assert formatted.formatted[start : start + length] == "yes"
