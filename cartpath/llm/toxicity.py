"""Toxic text by a small convolutional network over hashed words.

A word is the sum of a few rows of one embedding table, chosen by hashes of
the whole word and of its first bytes, so unseen inflections of a known word
still land near it. Filters one, two and three words wide run over the text,
each keeps its largest response, and a logistic layer turns those into a
score. The threshold is set for each language on rows kept out of the fit and moved to
0.5. The language is guessed from the text itself, so a score depends on
nothing but the text.

The network is fitted in numpy on a bounded sample of the labelled rows;
every text is then scored whole, where Spark holds it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpath.llm.batches import PUNCTUATION, hash_words, pieces

WIDTHS = (1, 2, 3)
PREFIX_BYTES = 4
PAD = len(WIDTHS)


@dataclass(frozen=True)
class CnnParams:
    """``most_rows`` bounds the labelled rows that are fitted; more labelled rows are sampled by hash."""

    most_rows: int = 12_000
    table_rows: int = 1 << 18
    dims: int = 8
    filters: int = 8
    epochs: int = 5
    batch: int = 32
    rate: float = 0.05
    calibration_share: float = 0.2
    seed: int = 11


def word_codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """32 bits of the hashes of each word and of its first bytes, and the number of words of each text."""
    words = hash_words(column, PUNCTUATION, PREFIX_BYTES)
    return np.stack([words.hashes, words.prefixes], axis=1).astype(np.uint32), words.counts


def table_rows(codes: np.ndarray, size: int) -> np.ndarray:
    """The embedding rows of each word, two for each code: two words seldom share both."""
    mask = np.uint32(size - 1)
    return np.concatenate([codes & mask, codes >> np.uint32(14) & mask], axis=1).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class TextCnn:
    params: CnnParams
    table: np.ndarray
    language_table: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))

    def _responses(self, rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """Word vectors with zeros after each text, where texts start and stop in them, and each filter's responses."""
        texts = np.arange(len(counts))
        ends = np.cumsum(counts)
        starts = ends - counts + PAD * texts
        words = np.zeros((len(rows) + PAD * len(counts), self.params.dims), np.float32)
        at = np.arange(len(rows)) + PAD * np.repeat(texts, counts)
        words[at] = sum(self.table[rows[:, i]] for i in range(rows.shape[1]))
        out = []
        for w in self.filters:
            z = words @ w[0]
            for j in range(1, len(w)):
                z[:-j] += words[j:] @ w[j]
            out.append(z)
        return words, starts, np.maximum(starts + counts, starts + 1), out

    def logits(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        _, starts, stops, responses = self._responses(rows, counts)
        cuts = np.stack([starts, stops], axis=1).ravel()
        pooled = np.concatenate([np.maximum.reduceat(z, cuts, axis=0)[::2] for z in responses], axis=1)
        return np.maximum(pooled + self.bias, 0) @ self.weights + self.offset

    def languages(self, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The likeliest language of each text, as a position in ``thresholds``."""
        votes = np.zeros((len(rows) + 1, self.language_table.shape[1]))
        np.cumsum(self.language_table[rows[:, 0]], axis=0, dtype=np.float64, out=votes[1:])
        ends = np.cumsum(counts)
        return np.argmax(votes[ends] - votes[ends - counts], axis=1)

    def scores(self, column: pa.Array) -> np.ndarray:
        codes, counts = word_codes(column)
        rows = table_rows(codes, self.params.table_rows)
        return _sigmoid(self.logits(rows, counts) - self.thresholds[self.languages(rows, counts)])


def _log_odds(texts: list[np.ndarray], member: np.ndarray, size: int, prior: float = 20.0) -> np.ndarray:
    """For each table row, how much likelier it is in the texts of a class than in the others; near 0 where rare."""
    inside, outside = np.full(size, prior * member.mean()), np.full(size, prior * (1 - member.mean()))
    for present, own in zip(texts, member, strict=True):
        (inside if own else outside)[present] += 1
    odds = member.sum() / max(1, len(member) - member.sum())
    return np.log(np.maximum(inside, 1e-9) / np.maximum(outside, 1e-9) / max(odds, 1e-9)).astype(np.float32)


def _best_threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the gap between scores where the F1 of the toxic class is highest."""
    order = np.argsort(-logits, kind="stable")
    hits = np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(hits) + 1) + toxic.sum())
    ranked = np.append(logits[order], logits.min() - 2)
    f1[ranked[:-1] == ranked[1:]] = -1  # equal scores can't be parted
    best = int(np.argmax(f1))
    return float(ranked[best] + ranked[best + 1]) / 2


def fit(codes: list[np.ndarray], toxic: np.ndarray, languages: list[str | None], params: CnnParams) -> TextCnn:
    """Fit on texts given as word codes; the last ``calibration_share`` of them sets the thresholds."""
    rng = np.random.default_rng(params.seed)
    size, n_filters = params.table_rows, params.filters
    cut = max(1, round(len(codes) * (1 - params.calibration_share)))
    present = [np.unique(table_rows(c, size)) for c in codes[:cut]]
    known = sorted({x for x in languages[:cut] if x is not None}) or [""]
    table = rng.normal(0, 0.02, (size, params.dims)).astype(np.float32)
    table[:, 0] += _log_odds(present, toxic[:cut] == 1, size) / 8
    names = np.array([x or "" for x in languages[:cut]])
    model = TextCnn(
        params,
        table,
        np.stack([_log_odds(present, names == x, size) for x in known], axis=1),
        [rng.normal(0, 0.1, (w, params.dims, n_filters)).astype(np.float32) for w in WIDTHS],
        np.zeros(n_filters * len(WIDTHS), np.float32),
        np.full(n_filters * len(WIDTHS), 0.1, np.float32),
        -1.0,
    )
    for w in model.filters:
        w[:, 0, :] += 1 / len(w)
    del present
    _train(model, codes[:cut], toxic[:cut], rng)
    held, truth = (codes[cut:], toxic[cut:]) if toxic[cut:].any() and not toxic[cut:].all() else (codes, toxic)
    logits, guessed = np.zeros(len(held)), np.zeros(len(held), int)
    for i, c in enumerate(held):
        rows, counts = table_rows(c, size), np.array([len(c)])
        logits[i], guessed[i] = model.logits(rows, counts)[0], model.languages(rows, counts)[0]
    overall = _best_threshold(logits, truth)
    model.thresholds = np.full(len(known), overall)
    for i in range(len(known)):
        own = guessed == i
        if 5 <= truth[own].sum() < own.sum():
            model.thresholds[i] = _best_threshold(logits[own], truth[own])
    return model


def _train(model: TextCnn, codes: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> None:
    """Adagrad on the logistic loss; only the windows that a filter kept pass a gradient on."""
    p = model.params
    dense = [*model.filters, model.bias, model.weights]
    seen = [np.full_like(x, 1e-2) for x in dense]
    table_seen = np.full(p.table_rows, 1e-2, np.float32)
    weight = np.where(toxic == 1, 0.5 / max(toxic.mean(), 1e-3), 0.5 / max(1 - toxic.mean(), 1e-3))
    for _ in range(p.epochs):
        order = rng.permutation(len(codes))
        for batch in np.split(order, range(p.batch, len(order), p.batch)):
            counts = np.array([len(codes[i]) for i in batch])
            ids = table_rows(np.concatenate([codes[i] for i in batch]), p.table_rows)
            words, starts, stops, responses = model._responses(ids, counts)
            kept = [np.stack([z[a:b].argmax(axis=0) + a for a, b in zip(starts, stops, strict=True)]) for z in responses]
            pooled = np.concatenate([np.take_along_axis(z, k, axis=0) for z, k in zip(responses, kept, strict=True)], axis=1)
            hidden = np.maximum(pooled + model.bias, 0)
            error = (_sigmoid(hidden @ model.weights + model.offset) - toxic[batch]) * weight[batch] / len(batch)
            back = np.outer(error, model.weights) * (hidden > 0)
            steps, positions, word_steps = [], [], []
            for i, (w, k) in enumerate(zip(model.filters, kept, strict=True)):
                own = back[:, i * p.filters : (i + 1) * p.filters]
                step = np.empty_like(w)
                for j in range(len(w)):
                    step[j] = np.einsum("tf,tfd->df", own, words[k + j])
                    positions.append((k + j).ravel())
                    word_steps.append((own[:, :, None] * w[j].T).reshape(-1, p.dims))
                steps.append(step)
            steps += [back.sum(axis=0), hidden.T @ error]
            for x, s, g in zip(dense, seen, steps, strict=True):
                s += g * g
                x -= (p.rate * g / np.sqrt(s)).astype(np.float32)
            model.offset -= p.rate * float(error.sum())
            at, step = np.concatenate(positions), np.concatenate(word_steps)
            text = np.searchsorted(starts, at, side="right") - 1
            real = at - starts[text] < counts[text]
            touched = ids[at[real] - PAD * text[real]]
            unique, inverse = np.unique(touched, return_inverse=True)
            total = np.zeros((len(unique), p.dims), np.float32)
            np.add.at(total, inverse.reshape(touched.shape), step[real][:, None, :].astype(np.float32))
            table_seen[unique] += (total * total).mean(axis=1)
            model.table[unique] -= p.rate * total / np.sqrt(table_seen[unique])[:, None]


def train(docs: DataFrame, labels: DataFrame, usable: Column, params: CnnParams = CnnParams()) -> TextCnn | None:
    """Fit on the rows of ``labels`` (doc_id, toxic) that meet ``usable``, a condition on doc_id.

    ``docs`` has doc_id, text and lang; languages only serve to learn what
    each looks like. Rows with a NULL label or text are left out. None if
    the rest doesn't have both classes.
    """
    chosen = (
        labels.where(usable & F.col("toxic").isin(0, 1))
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(params.most_rows)
    )
    rows = docs.where("text is not null").select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found, counts = word_codes(piece.column("text"))
            ends = np.cumsum([0, *counts]) * found.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found.ravel().view(np.int32)))
            columns = [piece.column(c) for c in ("doc_id", "toxic", "lang")]
            yield pa.RecordBatch.from_arrays([*columns, lists], ["doc_id", "toxic", "lang", "codes"])

    sample = rows.select("doc_id", F.col("toxic").cast("int").alias("toxic"), "lang", "text").mapInArrow(
        run, "doc_id long, toxic int, lang string, codes array<int>"
    ).toArrow()
    # An order that no partitioning changes, and that doesn't follow the ids.
    order = sorted(range(sample.num_rows), key=lambda i, ids=sample["doc_id"].to_pylist(): (ids[i] * 0x9E3779B1 % (1 << 32), ids[i]))
    toxic = sample["toxic"].to_numpy()[order]
    if not toxic.size or toxic.all() or not toxic.any():
        return None
    languages = sample["lang"].to_pylist()
    lists = sample["codes"].combine_chunks()
    del sample
    flat, ends = lists.values.to_numpy().view(np.uint32).reshape(-1, 2), lists.offsets.to_numpy() // 2
    return fit([flat[ends[i] : ends[i + 1]] for i in order], toxic.astype(float), [languages[i] for i in order], params)


def score(docs: DataFrame, model: TextCnn | None) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs``; without a model every score is 0.

    ``predicted`` is 1 from a score of 0.5. NULL and empty texts are scored as texts without words.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found = shared.value.scores(piece.column("text"))
            columns = [piece.column("doc_id"), pa.array(found), pa.array((found >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, score double, predicted int"
    )


def without_toxic(docs: DataFrame, model: TextCnn | None) -> DataFrame:
    """The rows of ``docs`` that score under 0.5, all columns as they were."""
    if model is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            yield piece.filter(pa.array(shared.value.scores(piece.column("text")) < 0.5))

    return docs.mapInArrow(run, docs.schema)
