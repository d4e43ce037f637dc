"""Mix documents so that domains reach target shares of the tokens.

A classifier learned from labelled documents gives every document a
probability for each domain. Each document then gets a rate, the number of times it
should appear, such that the expected tokens of each domain meet the targets.
The rates are a least-squares solution with a lower bound, found by projected gradient
steps. A step only needs the domains' totals, a handful of numbers,
so rates are recomputed from the list of steps so far and never stored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.llm.batches import PUNCTUATION, hash_words, pieces
from cartpath.sources.tables import run_folder, save_at


@dataclass(frozen=True)
class MixParams:
    """``least_rate`` 1 keeps every document and repeats those of scarce domains; 0 also allows leaving some out."""

    buckets: int = 1 << 16
    most_labelled: int = 20_000
    least_rate: float = 1.0
    steps: int = 60
    tolerance: float = 1e-4


@dataclass
class DomainModel:
    domains: list[str]
    word_scores: np.ndarray
    prior: np.ndarray

    def posteriors(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Domain probabilities of each text, and its number of words."""
        words = hash_words(column, PUNCTUATION)
        at = (words.hashes & np.uint64(len(self.word_scores) - 1)).astype(np.int64)
        sums = np.zeros((len(at) + 1, len(self.domains)))
        np.cumsum(self.word_scores[at], axis=0, dtype=np.float64, out=sums[1:])
        ends = np.cumsum(words.counts)
        # Words of a text repeat each other's evidence; the root of their number keeps the posteriors soft.
        score = (sums[ends] - sums[ends - words.counts]) / np.sqrt(np.maximum(words.counts, 1))[:, None] + self.prior
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True), words.counts


def learn_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], params: MixParams) -> DomainModel:
    """Naive Bayes over hashed words from ``labelled`` (doc_id, domain), at most ``most_labelled`` rows chosen by hash.

    Rows with a NULL domain or one that isn't in ``domains`` are left out. A
    domain without rows gets no more than its small prior anywhere.
    """
    chosen = (
        labelled.where(F.col("domain").isin(domains))
        .select("doc_id", "domain")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "domain")
        .limit(params.most_labelled)
    )
    size = params.buckets

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros((len(domains), size), np.int64), np.zeros(len(domains), np.int64)
        for piece in pieces(batches, "text"):
            words = hash_words(piece.column("text"), PUNCTUATION)
            own = np.array([domains.index(x) for x in piece.column("domain").to_pylist()])
            at = own[words.rows] * size + (words.hashes & np.uint64(size - 1)).astype(np.int64)
            counts += np.bincount(at, minlength=counts.size).reshape(counts.shape)
            texts += np.bincount(own, minlength=len(domains))
        flat = np.append(counts.ravel(), texts)
        at = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], ["at", "n"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "domain")
    found = rows.mapInArrow(run, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    flat = np.zeros(len(domains) * (size + 1))
    flat[found["at"].to_numpy()] = found["n"].to_numpy()
    counts, texts = flat[: len(domains) * size].reshape(len(domains), size), flat[len(domains) * size :]
    shares = (counts + 0.1) / (counts + 0.1).sum(axis=1, keepdims=True)
    scores = np.log(shares / shares.mean(axis=0)).T.astype(np.float32)
    return DomainModel(domains, scores, np.log((texts + 0.5) / (texts + 0.5).sum()))


@dataclass
class Mixer:
    """What turns a text into its rate: the classifier and the gradient steps."""

    model: DomainModel
    steps: np.ndarray
    least_rate: float


def _rates(tokens: np.ndarray, shares: np.ndarray, steps: np.ndarray, least: float) -> np.ndarray:
    """Rates after the given steps. Texts without words stay at the least rate."""
    rates = np.full(len(tokens), float(least))
    for step in steps:
        rates = np.maximum(least, rates + (tokens > 0) * (shares @ step))
    return rates


def fit_rates(docs: DataFrame, model: DomainModel, weights: dict[str, float], params: MixParams = MixParams()) -> Mixer:
    """Find rates at which the domains' expected tokens stand in the ratio of ``weights``.

    The total is the smallest at which no domain has to fall below
    ``least_rate``, or the present total if that is 0. Where the targets can't be met
    exactly, as posteriors overlap, the steps end at the closest rates.
    """
    spark, size = docs.sparkSession, len(model.domains)
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            shares, tokens = shared.value.posteriors(piece.column("text"))
            ends = pa.array(np.arange(len(tokens) + 1, dtype=np.int32) * size)
            yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.ListArray.from_arrays(ends, pa.array(shares.ravel()))], ["tokens", "shares"])

    rows = save_at(docs.select("text").mapInArrow(predict, "tokens long, shares array<double>"), f"{run_folder(spark, 'mixing')}/posteriors")

    def totals(steps: np.ndarray) -> np.ndarray:
        """By domain: expected tokens under the rates, tokens at rate 1, and how a step moves them (a square matrix)."""

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = np.zeros((size + 2, size))
            for batch in batches:
                tokens, shares = batch.column("tokens").to_numpy(), batch.column("shares").flatten().to_numpy().reshape(-1, size)
                own = tokens[:, None] * shares
                out[0] += _rates(tokens, shares, steps, params.least_rate) @ own
                out[1] += own.sum(axis=0)
                out[2:] += own.T @ shares
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(out.size)), pa.array(out.ravel())], ["at", "x"])

        found = rows.mapInArrow(run, "at long, x double").groupBy("at").agg(F.sum("x").alias("x")).toArrow()
        out = np.zeros((size + 2) * size)
        out[found["at"].to_numpy()] = found["x"].to_numpy()
        return out.reshape(-1, size)

    wanted = np.array([weights[x] for x in model.domains], float)
    wanted /= wanted.sum()
    steps = np.zeros((0, size))
    present, plain, moves = (x := totals(steps))[0], x[1], x[2:]
    least = (params.least_rate * plain[wanted > 0] / wanted[wanted > 0]).max()
    target, inverse = wanted * (least or plain.sum()), np.linalg.pinv(moves)
    error, before = np.abs(target - present).max(), np.inf
    while len(steps) < params.steps and params.tolerance * target.sum() < error < 0.99 * before:
        # Measured in tokens moved, the least-squares objective has curvature 1, so whole steps converge.
        steps = np.vstack([steps, inverse @ (target - present)])
        present = totals(steps)[0]
        error, before = np.abs(target - present).max(), error
    return Mixer(model, steps, params.least_rate)


def _with_rates(docs: DataFrame, mixer: Mixer, repeat: bool) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(mixer)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    size = len(mixer.model.domains)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = shared.value
        for piece in pieces(batches, "text"):
            shares, tokens = mixer.model.posteriors(piece.column("text"))
            rates = _rates(tokens, shares, mixer.steps, mixer.least_rate)
            copies = np.floor(rates + piece.column("__chance").to_numpy()).astype(np.int32)
            if repeat:
                # Few rows at a time, as each copy holds its text.
                for n in range(1, copies.max() + 1):
                    yield piece.filter(pa.array(copies >= n)).drop_columns(["__chance"])
            else:
                ends = pa.array(np.arange(len(tokens) + 1, dtype=np.int32) * size)
                lists = pa.ListArray.from_arrays(ends, pa.array(shares.ravel()))
                columns = [piece.column("doc_id"), pa.array(tokens), lists, pa.array(rates), pa.array(copies)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "posteriors", "rate", "copies"])

    if repeat:
        return docs.withColumn("__chance", chance).mapInArrow(run, docs.schema)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", chance.alias("__chance"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, posteriors array<double>, rate double, copies int")


def document_rates(docs: DataFrame, mixer: Mixer) -> DataFrame:
    """``(doc_id, n_tokens, posteriors, rate, copies)`` for every row of ``docs``.

    Posteriors are in the order of the model's domains. ``copies`` is the rate rounded up or
    down by a hash of the id, so that its mean is the rate. Tokens are words
    here; NULL and empty texts have none and keep the least rate.
    """
    return _with_rates(docs, mixer, repeat=False)


def mixed(docs: DataFrame, mixer: Mixer) -> DataFrame:
    """``docs`` with every row as often as its ``copies`` says, all columns as they were."""
    return _with_rates(docs, mixer, repeat=True)
