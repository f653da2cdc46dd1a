"""Text quality by a convolutional network over bytes, written in numpy.

Filters of ``WIDTH`` bytes slide over the whole text. Their activations are
averaged over overlapping chunks of ``CHUNK`` bytes, and the strongest chunk of
each filter counts for the document. One more channel, which a short filter
cannot see, is the share of a chunk's byte sequences that repeat within it. A
logistic layer turns these values into one probability. Texts are read whole, in
pieces, so their length does not bound what is read.

Only a document's strongest chunks change the network while it is fitted. So tasks
look through the whole labelled texts for these chunks, and only they are gathered.
As the filters change, others may become the strongest; the search is therefore
repeated with the filters found so far.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.batches import bounded, map_texts, text_buffer
from sitepulse.llm.tables import stored

WIDTH = 4
FILTERS = 12
CHUNK = 256
HALF = CHUNK // 2
PIECE = 1 << 16

# The network is fitted on at most this many labelled rows of each class, read whole.
FIT_ROWS = 1500
# How often the strongest chunks are looked for, and how many steps of fitting follow each time.
SEARCHES = 3
STEPS = 160
RATE = 0.03

_OFFSETS = np.arange(WIDTH)


class Network(NamedTuple):
    filters: np.ndarray  # (WIDTH, 256, FILTERS): what each byte at each place adds to a filter
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: float


class Sample(NamedTuple):
    """What fitting sees of one labelled text."""

    label: int
    repetition: float
    chunks: np.ndarray  # (chunks, bytes)


def _activations(net: Network, data: np.ndarray) -> np.ndarray:
    """Filter activations at every place; a text shorter than a filter is padded with zero bytes."""
    if len(data) < WIDTH:
        data = np.concatenate([data, np.zeros(WIDTH - len(data), dtype=np.uint8)])
    places = len(data) - WIDTH + 1
    total = net.filters[0].take(data[:places], axis=0)
    for i in range(1, WIDTH):
        total += net.filters[i].take(data[i : i + places], axis=0)
    total += net.filter_bias
    return np.maximum(total, 0, out=total)


def _chunks(active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean activations of the overlapping chunks and their first places; the last chunk ends with the text."""
    n = len(active)
    if n <= CHUNK:
        return active.mean(0, keepdims=True), np.zeros(1, dtype=np.int64)
    halves = active[: n // HALF * HALF].reshape(-1, HALF, active.shape[1]).mean(1)
    means = np.concatenate([(halves[:-1] + halves[1:]) / 2, active[-CHUNK:].mean(0, keepdims=True)])
    return means, np.append(np.arange(len(halves) - 1) * HALF, n - CHUNK)


def _repetition(data: np.ndarray) -> float:
    """Tenths of the four-byte sequences of a half chunk that repeat in it, at their most; scaled to learn as fast as a filter."""
    if len(data) < WIDTH + 1:
        return 0.0
    wide = data.astype(np.uint32)
    codes = ((wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24) * np.uint32(2654435761)) >> 22
    size = min(HALF, len(codes))
    rows = len(codes) // size
    seen = np.zeros((rows + 1, 1024), dtype=bool)
    seen[np.repeat(np.arange(rows), size), codes[: rows * size]] = True
    seen[rows, codes[-size:]] = True  # the last half chunk ends with the text
    return 10 * (1 - float(seen.sum(1).min()) / size)


def _strongest(net: Network, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The document's values for the logistic layer, every filter's strongest chunk and the repetition; and where the chunks begin."""
    best = np.zeros(FILTERS + 1, dtype=np.float32)
    places = np.zeros(FILTERS, dtype=np.int64)
    # Pieces share a chunk, so that every chunk of the text lies in one of them.
    for start in range(0, max(len(data) - CHUNK, 1), PIECE):
        piece = data[start : start + PIECE + CHUNK + WIDTH - 1]
        means, starts = _chunks(_activations(net, piece))
        chosen = means.argmax(0)
        found = means[chosen, np.arange(FILTERS)]
        places = np.where(found > best[:-1], start + starts[chosen], places)
        np.maximum(best, [*found, _repetition(piece)], out=best)
    return best, places


def probability(net: Network, data: np.ndarray) -> float:
    """Probability of label 1 for one text's UTF-8 bytes."""
    return float(1 / (1 + np.exp(-np.clip(_strongest(net, data)[0] @ net.weights + net.bias, -30, 30))))


def sample(net: Network, data: np.ndarray, label: int) -> Sample:
    """The strongest chunks of a whole text; all chunks of a text are equally long."""
    values, places = _strongest(net, data)
    if len(data) < WIDTH:
        data = np.concatenate([data, np.zeros(WIDTH - len(data), dtype=np.uint8)])
    return Sample(label, float(values[-1]), np.stack([data[at : at + CHUNK + WIDTH - 1] for at in np.unique(places)]))


def _first_network(rng: np.random.Generator) -> Network:
    filters = rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
    return Network(filters, np.zeros(FILTERS, dtype=np.float32), rng.normal(0, 0.3, FILTERS + 1).astype(np.float32), 0.0)


def _fitted(net: Network, samples: list[Sample], rng: np.random.Generator, rates: np.ndarray, rows: int = 32) -> Network:
    """One step of Adam for each of ``rates``; both classes are drawn evenly."""
    groups = [[s for s in samples if s.label == k] for k in (0, 1)]
    params = [net.filters, net.filter_bias, net.weights, np.array([net.bias], dtype=np.float32)]
    first = [np.zeros_like(p) for p in params]
    second = [np.zeros_like(p) for p in params]
    for step, rate in enumerate(rates, 1):
        net = Network(*params[:3], float(params[3][0]))
        grads = [np.zeros_like(p) for p in params]
        for group in groups:
            for k in rng.choice(len(group), rows // 2):
                _add_gradient(net, group[k], grads, rows)
        for p, g, m, v in zip(params, grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return Network(*params[:3], float(params[3][0]))


def fit_network(search: Callable[[Network], dict[int, Sample]], prior: float, steps: int = STEPS) -> Network:
    """Fit on the samples that ``search`` finds for a network; ``prior`` is the share of label 1 among all labelled rows.

    Classes are drawn evenly while fitting, and the bias is moved to ``prior``
    afterwards. With fewer than two classes the network returns ``prior``.
    """
    prior = float(np.clip(prior, 0.01, 0.99))
    shift = float(np.log(prior / (1 - prior)))
    rng = np.random.default_rng(7)
    net = _first_network(rng)
    samples: dict[int, Sample] = {}
    for rates in np.split(RATE * (1 - np.arange(SEARCHES * steps) / (SEARCHES * steps)), SEARCHES):
        for nth, new in search(net).items():
            chunks = [*(samples[nth].chunks if nth in samples else ()), *new.chunks]
            samples[nth] = new._replace(chunks=np.stack(list({c.tobytes(): c for c in chunks}.values())))
        if len({s.label for s in samples.values()}) < 2:
            return net._replace(weights=np.zeros(FILTERS + 1, dtype=np.float32), bias=shift)
        net = _fitted(net, [samples[nth] for nth in sorted(samples)], rng, rates)
    return net._replace(bias=net.bias + shift)


def _add_gradient(net: Network, sample: Sample, grads: list[np.ndarray], rows: int) -> None:
    """Add one text's share of the log loss gradient; only each filter's strongest chunk contributes."""
    places = sample.chunks.shape[1] - WIDTH + 1
    active = net.filter_bias + sum(net.filters[i].take(sample.chunks[:, i : i + places], axis=0) for i in range(WIDTH))
    means = np.maximum(active, 0).mean(1)
    chosen = means.argmax(0)
    strongest = np.append(means[chosen, np.arange(FILTERS)], np.float32(sample.repetition))
    error = (1 / (1 + np.exp(-np.clip(strongest @ net.weights + net.bias, -30, 30))) - sample.label) / rows
    grads[2] += error * strongest
    grads[3] += error
    for f in range(FILTERS):
        on = np.flatnonzero(active[chosen[f], :, f] > 0)
        each = error * net.weights[f] / places
        grads[1][f] += each * len(on)
        seen = sample.chunks[chosen[f]][on[:, None] + _OFFSETS] + 256 * _OFFSETS
        grads[0][:, :, f] += each * np.bincount(seen.ravel(), minlength=256 * WIDTH).reshape(WIDTH, 256)


def _search(texts: DataFrame, net: Network) -> dict[int, Sample]:
    """The samples of ``texts`` (nth, quality, text): a few thousand bytes of each, however long it is."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 16 << 20):
            data, ends = text_buffer(batch.column("text"))
            labels = batch.column("quality").to_pylist()
            samples = [sample(net, data[a:b], k) for a, b, k in zip(ends[:-1], ends[1:], labels, strict=True)]
            columns = [
                batch.column("nth"),
                pa.array(labels, pa.int32()),
                pa.array([s.repetition for s in samples], pa.float64()),
                pa.array([len(s.chunks) for s in samples], pa.int32()),
                pa.array([s.chunks.tobytes() for s in samples], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["nth", "quality", "repetition", "n", "chunks"])

    rows = map_texts(texts, found, "nth bigint, quality int, repetition double, n int, chunks binary").collect()
    return {r["nth"]: Sample(r["quality"], r["repetition"], np.frombuffer(r["chunks"], dtype=np.uint8).reshape(r["n"], -1)) for r in rows}


def fit_quality(documents: DataFrame, labels: DataFrame) -> Network:
    """Fit on the ``quality`` of ``labels`` (doc_id, quality), reading the texts of ``documents`` (doc_id, text).

    The sample is the ``FIT_ROWS`` rows of each class that come first by a
    hash of their id, so reruns fit the same network. Null labels are ignored.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1) and doc_id is not null")
    counts = {r["quality"]: r["n"] for r in known.groupBy("quality").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = F.xxhash64(F.col("doc_id"), F.lit("fit"))
    zero, one = (known.where(F.col("quality") == k).orderBy(order, "doc_id").limit(FIT_ROWS) for k in (0, 1))
    texts = documents.select("doc_id", "text").join(F.broadcast(zero.unionByName(one)), "doc_id")  # at most 2 * FIT_ROWS rows
    # Rows are told apart by id and text, so that their order is the same in every run.
    texts = stored(texts.select(F.xxhash64("doc_id", "text").alias("nth"), "quality", "text"), "labelled-texts")
    prior = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    return fit_network(lambda net: _search(texts, net), prior)


def score_quality(documents: DataFrame, net: Network, score: str = "score") -> DataFrame:
    """``documents`` with the probability of good quality of their whole ``text`` in the column ``score``.

    A null text scores as an empty one. An existing column ``score`` is replaced.
    """
    rows = documents.drop(score)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 16 << 20):
            data, ends = text_buffer(batch.column("text"))
            scores = [probability(net, data[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, score])

    return map_texts(rows, scored, rows.select("*", F.lit(0.0).alias(score)).schema)
