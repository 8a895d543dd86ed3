"""Language identification with averaged subword embeddings and a linear softmax.

Every run of three or four bytes within the words of a text is hashed to a
bucket with an embedding; a text is the mean of its subwords' embeddings, and
a linear layer with softmax names its language.  The model is trained by
stochastic gradient descent in numpy on a bounded sample.  Rows held back
from training calibrate the scores, by a temperature.  A text is rejected if
its subwords are typical of no known language: each language has a table of
how much likelier than by chance every subword is in it, and a limit that
nearly all of its own texts exceed on average.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.frames import small_if_counted, text_slices
from platewise.session import checkpointed

UNKNOWN = "und"
BUCKETS = 2**15
#: Most training documents of each language; the rest of the labelled rows is not used.
ROWS_PER_LANGUAGE = 500
DIMENSIONS = 16
SLICE_BYTES = 1_000_000
SUBWORDS = (3, 4)
#: A language's limit is this part of what all but a few (RARE) of its texts reach.
MARGIN, RARE = 0.85, 0.05
#: A limit needs so many texts with so many subwords each.
LEAST_ROWS, LEAST_SUBWORDS = 20, 100
#: A text is judged as if it had so many usual subwords more, which gives short ones the benefit of the doubt.
GRANTED = 50


def subwords(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per subword length: the bucket at every byte of the texts, and where each text starts.

    Texts are lower-cased and reduced to words with one space around each.
    Words with digits are left out, as keys and codes are in no language.
    Bucket 0 stands for no subword.
    """
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\pL*\pN[\pL\pN]*|\PL+", " ")
    # Two spaces end a text, so no subword depends on the text after it.
    framed = pc.binary_join_element_wise(" ", pc.utf8_trim(letters, " "), "  ", "")
    data = np.frombuffer("".join(framed.to_pylist()).encode() + b" " * max(SUBWORDS), np.uint8).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum(pc.binary_length(framed).to_numpy())[:-1]])
    count = len(data) - max(SUBWORDS)
    none = (data[:count] == 32) & (data[1 : count + 1] == 32)
    for size in SUBWORDS:
        code = np.full(count, size, np.uint32)
        for i in range(size):
            code = (code ^ data[i : i + count]) * np.uint32(16777619)
        buckets = 1 + (code ^ code >> np.uint32(15)) % np.uint32(BUCKETS - 1)
        buckets[none] = 0
        yield buckets, starts


@dataclass
class LanguageModel:
    languages: list[str]
    #: What a subword of each bucket adds to each language's score: its embedding through the linear layer.
    table: np.ndarray
    bias: np.ndarray
    #: How far a subword of each bucket lifts a text above each language's limit, or pulls it below.
    typical: np.ndarray
    #: What a text may lack in all and still be typical of each language.
    slack: np.ndarray
    temperature: float = 1.0

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of the likeliest language, its calibrated probability, and whether the text is like a known one."""
        if not self.languages:
            return np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.zeros(len(texts), bool)
        columns = [*self.table, *self.typical]
        total, counts = np.zeros((len(texts), len(columns))), np.zeros(len(texts))
        for buckets, starts in subwords(texts):
            counts += np.add.reduceat((buckets > 0).astype(np.int64), starts)
            for i, column in enumerate(columns):
                total[:, i] += np.add.reduceat(column[buckets], starts)
        scores, above = np.hsplit(total, 2)
        chances = softmax((scores / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature)
        return chances.argmax(axis=1), chances.max(axis=1), (above + self.slack >= 0).any(axis=1) & (counts > 0)


def softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def subword_counts(docs: DataFrame) -> DataFrame:
    """``lang`` with the distinct ``buckets`` of each text and the ``counts`` of its subwords there."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE_BYTES):
            found = list(subwords(batch.column("text")))
            rows = []
            for i in range(batch.num_rows):
                own = np.concatenate([buckets[starts[i] : starts[i + 1] if i + 1 < len(starts) else None] for buckets, starts in found])
                buckets, counts = np.unique(own[own > 0], return_counts=True)
                rows.append((buckets.astype(np.int32), counts.astype(np.int32)))
            lists = [pa.array(list(column), pa.list_(pa.int32())) for column in zip(*rows)]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), *lists], ["lang", "buckets", "counts"])

    return docs.select("lang", "text").mapInArrow(counted, "lang string, buckets array<int>, counts array<int>")


def training_sample(docs: DataFrame, rows_per_language: int) -> DataFrame:
    """``lang`` and ``text`` of at most so many documents of each language, by a hash of id and text.

    Rows that repeat both count as one; those that share only an id, or have
    none, are told apart by their texts.  Each task passes on the rows below
    a hash that about twice as many as needed stay below, so what meets for
    the final choice doesn't grow with the corpus.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("doc_id", "text").alias("key"))
    sizes = checkpointed(labelled.groupBy("lang").agg(F.approx_count_distinct("key").alias("size")))
    place = F.col("key") / 2.0**64 + 0.5
    drawn = labelled.join(small_if_counted(sizes), "lang").where(place * F.col("size") <= 2 * rows_per_language + 50)
    order = Window.partitionBy("lang").orderBy("key")
    ranked = drawn.dropDuplicates(["lang", "key"]).withColumn("place", F.row_number().over(order))
    return ranked.where(F.col("place") <= rows_per_language).select("lang", "text")


def train(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, epochs: int = 12, rate: float = 2.0) -> LanguageModel:
    """Fit a model to the ``text`` and ``lang`` of a sample of ``docs``, a fifth of it held back for calibration.

    Rows without text or language are not used; a model
    without any row to learn from knows no language.
    """
    rows = subword_counts(training_sample(docs, rows_per_language)).toArrow()
    rows = rows.filter(pc.greater(pc.list_value_length(rows["buckets"]), 0))
    if not rows.num_rows:
        none = np.zeros((0, BUCKETS), np.float32)
        return LanguageModel([], none, np.zeros(0, np.float32), none, np.zeros(0))
    names = rows["lang"].to_pylist()
    languages = sorted(set(names))
    labels = np.array([languages.index(name) for name in names])
    buckets, counts = (rows[column].combine_chunks().to_numpy(zero_copy_only=False) for column in ("buckets", "counts"))
    # The order rows arrive in depends on the cluster; their contents don't.
    order = np.lexsort([[row.max() / row.sum() for row in counts], [row.sum() for row in buckets], [len(row) for row in buckets], labels])
    order = np.random.default_rng(0).permutation(order)
    buckets, counts, labels = buckets[order], counts[order], labels[order]

    def features(chosen: np.ndarray) -> np.ndarray:
        dense = np.zeros((len(chosen), BUCKETS), np.float32)
        for row, i in enumerate(chosen):
            dense[row, buckets[i]] = counts[i] / counts[i].sum()
        return dense

    random = np.random.default_rng(1)
    embedding = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    layer = random.normal(0, 1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    held_back = np.arange(len(labels)) % 5 == 0 if len(labels) >= 50 else np.zeros(len(labels), bool)
    learning = np.flatnonzero(~held_back)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for batch in np.array_split(random.permutation(learning), -(-len(learning) // 32)):
            given = features(batch)
            mean = given @ embedding
            error = softmax(mean @ layer + bias)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            # Shares are small, so embeddings need a step that makes up for it.
            embedding -= step * 100 * (given.T @ (error @ layer.T))
            layer -= step * 0.1 * (mean.T @ error)
            bias -= step * 0.1 * error.sum(axis=0)
    table = np.ascontiguousarray((embedding @ layer).T)
    table[:, 0] = 0
    judged_rows = np.flatnonzero(held_back) if held_back.any() else learning
    logits = np.concatenate([features(part) @ table.T for part in np.array_split(judged_rows, -(-len(judged_rows) // 64))]) + bias
    return LanguageModel(languages, table, bias, *typical_subwords(buckets, counts, labels, len(languages)), best_temperature(logits, labels[judged_rows]))


def best_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that makes the true labels likeliest."""
    rows = np.arange(len(labels))

    def loss(temperature: float) -> float:
        return -np.log(softmax(logits / temperature)[rows, labels] + 1e-12).mean()

    return float(min(np.geomspace(0.05, 20, 80), key=loss))


def typical_subwords(buckets: np.ndarray, counts: np.ndarray, labels: np.ndarray, languages: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``typical`` table and the ``slack`` of a model.

    Each text is compared with the other texts of its language to find the
    language's limit.  Texts that are more like another language (mislabelled,
    or the only one of theirs) and short ones have no say in it.  Languages
    with few texts take the median of the others' limits.
    """
    tally = np.zeros((languages, BUCKETS))
    for row, count, label in zip(buckets, counts, labels):
        tally[label, row] += count
    sizes, kinds = tally.sum(axis=1), np.count_nonzero(tally, axis=1)
    # Unseen subwords share as much weight as there are different seen ones.
    lift = np.log((tally * BUCKETS + kinds[:, None]) / (sizes + kinds)[:, None])
    means: list[list[float]] = [[] for _ in range(languages)]
    for row, count, label in zip(buckets, counts, labels):
        size, others = count.sum(), tally[label, row] - count
        known = kinds[label] - np.count_nonzero(others == 0)
        if size < LEAST_SUBWORDS or not known:
            continue
        mean = np.log((others * BUCKETS + known) / (sizes[label] - size + known)) @ count / size
        if mean >= np.delete(lift[:, row] @ count / size, label).max(initial=-np.inf):
            means[label].append(mean)
    found = {label: (MARGIN * np.quantile(own, RARE), np.median(own)) for label, own in enumerate(means) if len(own) >= LEAST_ROWS}
    # Without any limit, a text must be likelier than by chance.
    usual = np.median(list(found.values()), axis=0) if found else np.zeros(2)
    limits, middles = np.array([found.get(label, usual) for label in range(languages)]).T
    typical = (lift - limits[:, None]).astype(np.float32)
    typical[:, 0] = 0
    return typical, GRANTED * (middles - limits)


def judged(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, score and whether the model accepts it, for each text."""
    readable = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
    if not model.languages:
        readable = np.zeros(len(texts), bool)
    best, scores, known = model.predict(texts)
    names = np.where(readable, np.array([*model.languages, UNKNOWN], object)[best], UNKNOWN)
    scores = np.where(readable, scores, 0.0)
    return names, scores, readable & known


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``accepted`` of every document, from its whole text alone.

    A text that is null or has no letter gets ``und`` with score 0 and is not
    accepted; one that is like no known language gets the likeliest but isn't
    accepted either.  A model that knows no language answers ``und``.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE_BYTES):
            names, scores, accepted = judged(batch.column("text"), model)
            columns = [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "accepted"])

    return docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(predicted, "doc_id long, lang_pred string, score double, accepted boolean")


def held_out() -> Column:
    """Whether a document only judges models: so does a third of them, by a checksum of the id.

    It is null for documents without an id, which neither train nor judge.
    """
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def drop_unknown_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts that a model fitted to their own ``lang`` column rejects; all columns as they were.

    Without any labelled text there is nothing to judge by, and all stay.
    """
    model = train(docs)
    if not model.languages:
        return docs

    def accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, size=SLICE_BYTES):
            yield batch.filter(pa.array(judged(batch.column("text"), model)[2]))

    return docs.mapInArrow(accepted, docs.schema)
