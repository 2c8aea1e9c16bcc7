"""Quality classifier: a small convolutional network over the bytes of whole documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH, STRIDE, FILTERS = 8, 4, 32  # bytes seen by a filter, its step, number of filters
CHUNK, HOP = 512, 256  # bytes of a chunk, distance of neighbouring chunks
_SLICE = 1 << 19  # bytes convolved at once


def _byte_codes() -> np.ndarray:
    """Each byte as its character class and a random sign pattern that tells bytes of a class apart."""
    b = np.arange(256)
    letter = ((b | 32) >= 97) & ((b | 32) <= 122)
    classes = [letter & (b >= 97), letter & (b < 97), (b >= 48) & (b <= 57), b == 32, b == 10, b >= 128]
    classes.append((b > 32) & (b < 128) & ~letter & ~((b >= 48) & (b <= 57)))
    signs = np.random.default_rng(5).choice([-0.7, 0.7], (256, 5)) * (b > 0)[:, None]
    return np.column_stack([*classes, signs]).astype(np.float32)


CODES = _byte_codes()


@dataclass
class QualityModel:
    """Weights of the network: filters, the chunk's linear layer, and how chunks make up the document."""

    filters: np.ndarray  # (WIDTH * codes, FILTERS)
    bias: np.ndarray
    weights: np.ndarray
    short: float  # added in proportion to the part of a chunk that a short text leaves empty
    offset: float
    pool: np.ndarray  # mean, lowest and highest chunk value, constant

    def chunk_values(self, text: str) -> np.ndarray:
        """One value for each overlapping chunk; together the chunks cover the whole text."""
        data = text.encode("utf-8", "surrogatepass")
        size = max(CHUNK, -(-len(data) // HOP) * HOP)
        padded = np.frombuffer(data + bytes(size + WIDTH - len(data)), np.uint8)
        tops = np.concatenate([self._hop_tops(padded[a : a + _SLICE + WIDTH]) for a in range(0, size, _SLICE)])
        if len(data) % HOP and len(tops) > 2 and len(data) % HOP < HOP // 2:
            tops[-2] = np.maximum(tops[-2], tops[-1])  # a short rest belongs to the chunk before it
            tops = tops[:-1]
        chunks = np.maximum(tops[1:], tops[:-1])
        empty = max(0.0, 1 - len(data) / CHUNK)
        return np.maximum(chunks + self.bias, 0) @ self.weights + (self.short * empty + self.offset)

    def _hop_tops(self, data: np.ndarray) -> np.ndarray:
        codes = CODES[data]
        n, width = (len(data) - WIDTH) // STRIDE, CODES.shape[1]
        windows = np.lib.stride_tricks.as_strided(
            codes, (n, WIDTH * width), (codes.strides[0] * STRIDE, codes.strides[1]), writeable=False
        )
        return (windows @ self.filters).reshape(-1, HOP // STRIDE, FILTERS).max(axis=1)

    def score(self, text: str) -> float:
        values = self.chunk_values(text)
        return _sigmoid(float(_summary(values) @ self.pool))


def _summary(values: np.ndarray) -> np.ndarray:
    return np.array([values.mean(), values.min(), values.max(), 1.0])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(texts: list[str], labels: list[int], epochs: int = 24, chunks_per_text: int = 6, seed: int = 3) -> QualityModel:
    """Train on chunks spread over each text, then fit how chunk values combine.

    Each text also gives one short cut-out, so that short texts are judged by what they hold. Both classes weigh the same. Without texts of both classes the model gives 0.5 to all.
    """
    rng, width = np.random.default_rng(seed), CODES.shape[1]
    model = QualityModel(
        rng.normal(0, 0.15, (WIDTH * width, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.2, FILTERS).astype(np.float32), 0.0, 0.0, np.zeros(4),
    )
    y_text = np.array(labels, np.float32)
    if len(set(labels)) < 2:
        return model
    chunks, owner, filled = [], [], []
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "surrogatepass")
        starts = np.unique(np.linspace(0, max(0, len(data) - CHUNK), chunks_per_text).astype(int) // HOP * HOP)
        cuts = [(a, a + CHUNK + WIDTH) for a in starts]
        short = int(2 ** rng.uniform(4, 8.5))
        cuts.append((a := int(rng.integers(0, max(1, len(data) - short))), a + short))
        for a, b in cuts:
            part = data[a:b]
            chunks.append(np.frombuffer(part.ljust(CHUNK + WIDTH, b"\0"), np.uint8))
            owner.append(i)
            filled.append(min(1, len(part) / CHUNK))
    chunks, owner, empty = np.array(chunks), np.array(owner), 1 - np.array(filled, np.float32)
    y, share = y_text[owner], y_text[owner].mean()
    cost = np.where(y == 1, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
    params = [model.filters, model.bias, model.weights, np.zeros(2, np.float32)]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for epoch in range(epochs):
        order, rate = rng.permutation(len(chunks)), 0.01 * 0.9**epoch
        for at in range(0, len(order), 64):
            pick = order[at : at + 64]
            codes = CODES[chunks[pick]]
            windows = np.lib.stride_tricks.sliding_window_view(codes, WIDTH, axis=1)[:, :-1:STRIDE]
            windows = windows.transpose(0, 1, 3, 2).reshape(len(pick), -1, WIDTH * width)
            raw = windows @ params[0]
            top = raw.argmax(axis=1)
            feature = np.maximum(np.take_along_axis(raw, top[:, None], 1)[:, 0] + params[1], 0)
            error = (_sigmoid(feature @ params[2] + params[3][0] * empty[pick] + params[3][1]) - y[pick]) * cost[pick] / len(pick)
            back = error[:, None] * params[2] * (feature > 0)
            seen = windows[np.arange(len(pick))[:, None], top]
            rest = np.array([error @ empty[pick], error.sum()])
            slopes = [np.einsum("bf,bfk->kf", back, seen), back.sum(0), feature.T @ error, rest]
            step += 1
            for p, g, (m, v) in zip(params, slopes, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8) + rate * 1e-3 * p
    model.short, model.offset = map(float, params[3])
    x = np.array([_summary(model.chunk_values(t)) for t in texts])
    scale = np.abs(x).max(axis=0)
    weight = np.where(y_text == 1, 0.5 / y_text.mean(), 0.5 / (1 - y_text.mean()))
    pool = np.zeros(4)
    for _ in range(60):  # Newton steps of a ridge logistic regression
        p = _sigmoid(x / scale @ pool)
        slope = (x / scale).T @ (weight * (p - y_text)) + 0.01 * pool
        curve = (x / scale).T @ ((x / scale) * (weight * p * (1 - p))[:, None]) + 0.01 * np.eye(4)
        pool -= np.clip(np.linalg.solve(curve, slope), -3, 3)
    model.pool = pool / scale
    return model


def train(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", max_texts: int = 1500,
    id_col: str = "doc_id", text_col: str = "text",
) -> QualityModel:
    """Fit the network on at most `max_texts` labelled documents, chosen by a hash of their id.

    Rows without a label or an id are left out. The bound keeps the driver's
    memory and time the same at every size.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(id_col, F.col(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(max_texts)
        .collect()
    )
    label_of = {r[id_col]: r["label"] for r in chosen}
    found = docs.where(F.col(id_col).isin(list(label_of))).select(id_col, text_col).collect() if label_of else []
    found.sort(key=lambda r: (r[id_col], r[text_col] or ""))
    return fit([r[text_col] or "" for r in found], [label_of[r[id_col]] for r in found])


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability of good quality, from the whole text alone; null counts as empty.

    An existing column of that name is replaced. No row moves between tasks.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import DoubleType, StructField, StructType

    kept = docs.drop(score_col)
    at = kept.columns.index(text_col)
    schema = StructType([*kept.schema.fields, StructField(score_col, DoubleType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(t or "") for t in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=arrow.names)

    return kept.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the ids, never used for training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2
