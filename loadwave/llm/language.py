"""Language identification from averaged subword embeddings.

A text is the mean of the embeddings of its hashed subwords (runs of 1 to 4 bytes
inside a word, marked at word ends), followed by a linear softmax. Embeddings and
softmax are trained together by stochastic gradient descent in numpy on a bounded
sample of labelled texts; a part held back from training calibrates the scores
and sets the score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwave.llm.common import table
from loadwave.llm.hashing import _WHITE, slices, text_bytes

UNDETERMINED = "und"
BUCKETS = 1 << 13
ORDERS = (1, 2, 3, 4)
#: Factor on the mean embedding, which is small where a text has many different subwords.
SCALE = np.float32(10)
#: Bytes of text scored at a time, which bounds the work arrays of a task.
SLICE_BYTES = 1 << 17


def subword_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword length, the buckets of all subwords of the rows and the row offsets in them."""
    data, offsets = text_bytes(texts)
    low = data.astype(np.uint32)
    low[(data >= 65) & (data <= 90)] += 32
    white = _WHITE[data]
    low[white] = 1  # one mark for any blank, so that subwords at word ends differ from inner ones
    gap = np.zeros(len(low) + 1, dtype=np.int64)
    np.cumsum(white, out=gap[1:])
    code = np.zeros(len(low), dtype=np.uint32)
    for order in ORDERS:
        n = len(low) - order + 1
        if n <= 0:
            return
        code = code[:n] * np.uint32(0x01000193) + low[order - 1 :] + np.uint32(1)
        hashed = code ^ (code >> np.uint32(15))
        hashed = (hashed * np.uint32(0x2C1B3C6D)) >> np.uint32(19)
        # Keep subwords with at most one blank, at either end, and within one text.
        inner = gap[order - 1 : order - 1 + n] - gap[1 : n + 1] if order > 2 else np.zeros(n, dtype=np.int64)
        keep = (inner <= 0) & ~(white[:n] & white[order - 1 :])
        for edge in range(1, order):
            cut = offsets[1:-1] - edge
            keep[cut[(cut >= 0) & (cut < n)]] = False
        at = np.flatnonzero(keep)
        yield hashed[at], np.searchsorted(at, offsets)


@dataclass(frozen=True)
class LanguageModel:
    """Trained weights. ``weights`` holds, per subword bucket, its embedding times the softmax weights."""

    languages: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float
    least_score: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probability of each language for each text."""
        sums = np.zeros((len(texts), len(self.languages)))
        seen = np.zeros(len(texts))
        for buckets, offsets in subword_buckets(texts):
            counts = np.diff(offsets)
            full = np.flatnonzero(counts)
            if len(full):
                for k in range(len(self.languages)):
                    sums[full, k] += np.add.reduceat(self.weights[k][buckets], offsets[full], dtype=np.float64)
            seen += counts
        logits = (sums / np.maximum(seen, 1)[:, None] + self.bias) * self.sharpness
        return softmax(logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    out = np.exp(logits - logits.max(axis=1, keepdims=True))
    return out / out.sum(axis=1, keepdims=True)


def features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """The subword buckets that occur in each text and their shares, in order."""
    keys = [np.zeros(0, dtype=np.int64)]
    for buckets, offsets in subword_buckets(texts):
        keys.append(np.repeat(np.arange(len(texts)) * BUCKETS, np.diff(offsets)) + buckets)
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    edges = np.searchsorted(keys, np.arange(len(texts) + 1) * BUCKETS)
    rows = [(keys[lo:hi] % BUCKETS, counts[lo:hi].astype(np.float32)) for lo, hi in zip(edges[:-1], edges[1:], strict=True)]
    return [(found.astype(np.uint16), n / np.maximum(n.sum(), 1)) for found, n in rows]


def dense(rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """A few texts' shares as a matrix."""
    out = np.zeros((len(rows), BUCKETS), dtype=np.float32)
    for row, (found, share) in zip(out, rows, strict=True):
        row[found] = share
    return out


def fit(texts: list[str], labels: list[str], dims: int = 16, epochs: int = 12, rejected: float = 0.0005) -> LanguageModel:
    """Train on labelled texts; every fifth is held back to calibrate scores and the rejection.

    ``rejected`` is the share of correctly labelled calibration texts that the
    rejection score may turn away; with few of them it lies near their lowest score.
    """
    rng = np.random.default_rng(7)
    languages = tuple(sorted(set(labels)))
    y = np.array([languages.index(x) for x in labels])
    order = rng.permutation(len(texts))
    held = order[::5] if len(order) >= 50 else order
    train = np.setdiff1d(order, held) if len(order) >= 50 else order
    embeddings = rng.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32)
    soft = np.zeros((dims, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    column = pa.array(texts, pa.large_string())
    shares = [row for lo in range(0, len(column), 100) for row in features(column.slice(lo, 100))]
    size = 32
    for epoch in range(epochs):
        rate = 0.5 * (1 - epoch / epochs)
        train = rng.permutation(train)
        for lo in range(0, len(train), size):
            rows = train[lo : lo + size]
            x = dense([shares[row] for row in rows])
            hidden = x @ embeddings * SCALE
            error = softmax(hidden @ soft + bias).astype(np.float32)
            error[np.arange(len(rows)), y[rows]] -= 1
            error /= len(rows)
            back = x.T @ (error @ soft.T) * SCALE
            soft -= rate * hidden.T @ error
            bias -= rate * error.sum(axis=0)
            embeddings -= rate * back
    raw = LanguageModel(languages, np.ascontiguousarray((embeddings @ soft * SCALE).T), bias, 1.0, 0.0)
    logits = np.concatenate([np.log(np.maximum(raw.scores(column.take(pa.array(held[lo : lo + 500]))), 1e-300))
                             for lo in range(0, len(held), 500)])
    truth = y[held]

    def loss(sharpness: float) -> float:
        return -np.log(np.maximum(softmax(logits * sharpness)[np.arange(len(truth)), truth], 1e-12)).mean()

    sharpness = min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 4.0), key=loss)
    p = softmax(logits * sharpness)
    right = p.max(axis=1)[p.argmax(axis=1) == truth]
    least = float(np.quantile(right, rejected)) if len(right) else 0.0
    return LanguageModel(languages, raw.weights, bias, sharpness, least)


def train_language_model(labelled: DataFrame, sample: int = 4000, most_chars: int = 1500) -> LanguageModel | None:
    """Fit on at most ``sample`` rows of ``labelled`` (text, lang), each cut to ``most_chars``.

    The rows are those with the smallest hash of their text, an even and repeatable
    draw. Both bounds limit training only. Without labelled texts there is no model.
    """
    drawn = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).withColumn("draw", F.xxhash64("text"))
    # Only hashes meet to find the last one drawn; then just the sampled texts leave their tasks.
    last = drawn.select("draw").orderBy("draw").limit(sample).agg(F.max("draw")).first()[0]
    rows = (
        drawn.where(F.col("draw") <= last)
        .select("draw", F.left("text", F.lit(most_chars)).alias("text"), "lang")
        .orderBy("draw", "lang")
        .limit(sample)
        .collect()
    )
    return fit([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_sure``; only ``text`` is looked at.

    Whole texts are scored. A text that is NULL or has no letter gives ``und``
    with score 0 and is not sure, as does every text when there is no model.
    ``lang_sure`` is false where the score lies below the calibrated rejection
    score. Columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_sure")
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0), "lang_sure": F.lit(False)})

    @F.arrow_udf("lang_pred string, lang_score double, lang_sure boolean")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([texts], ["text"])
            p = np.concatenate([model.scores(part.column(0)) for part in slices(batch, "text", SLICE_BYTES)] or
                               [np.zeros((0, len(model.languages)))])
            score = p.max(axis=1, initial=0)
            names = pa.array(model.languages, pa.string()).take(pa.array(p.argmax(axis=1)))
            yield pa.StructArray.from_arrays([names, pa.array(score), pa.array(score >= model.least_score)],
                                             names=["lang_pred", "lang_score", "lang_sure"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (
        docs.withColumn("_lang", predict("text"))
        .withColumns({
            "lang_pred": F.when(lettered, F.col("_lang.lang_pred")).otherwise(UNDETERMINED),
            "lang_score": F.when(lettered, F.col("_lang.lang_score")).otherwise(0.0),
            "lang_sure": lettered & F.col("_lang.lang_sure"),
        })
        .drop("_lang")
    )


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that training never sees."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; those held out were not trained on."""
    docs = table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_sure"
    )
