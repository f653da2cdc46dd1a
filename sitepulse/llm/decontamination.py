"""Benchmark items found inside documents by SimHash windows.

Windows that are sized by the benchmark's items slide over every word of every
document. A window's SimHash has, for each of 64 bits, the majority among its
words' hashes. Each item gives the fingerprints of disjoint windows, one more
than a similar copy can have changed, so at least one of them is whole in it.
Fingerprints are looked up in four blocks of 16 bits. Two that differ in at most
three bits agree in one block, so the lookup finds every window within that
radius. Around each, as many words are read as a similar copy can have, and the
part of them most like the item is compared with it, by shingles weighted with
their number of occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.batches import bounded, text_buffer
from sitepulse.llm.shingles import SHINGLE_WORDS, window_hashes, word_hashes

SIMILARITY = 0.8
RADIUS = 3
# Window sizes in words; an item uses the largest one of which it has room for enough.
WINDOWS = np.array([1, 2, 3, 4, 5, 6, 8, 11, 15, 20, 27])

TEXT_BYTES = 2 << 20
# Items sent to the tasks at once; a larger benchmark is searched for in several passes.
ITEMS_AT_ONCE = 20_000

HIT_SCHEMA = "doc_id bigint, item_id bigint, similarity double, first_word bigint"

_ONES = np.uint64(0x0101010101010101)
_TOPS = np.uint64(0x8080808080808080)
# The eight bits of a byte, each in a byte of its own.
_SPREAD = np.array([sum((b >> i & 1) << 8 * i for i in range(8)) for b in range(256)], dtype=np.uint64)


class Window(NamedTuple):
    """Fingerprints of one window size, with the item that each comes from."""

    size: int
    prints: np.ndarray
    items: np.ndarray


class Items(NamedTuple):
    ids: list[int]
    words: list[np.ndarray]
    windows: list[Window]


def _bit_counts(words: np.ndarray) -> np.ndarray:
    """Running counts of set bits: row j has those of byte j of the hashes, eight counters of eight bits each.

    Counters overflow, but the difference of two places is right if the words
    between them are fewer than 256.
    """
    counts = np.zeros((8, len(words) + 1), dtype=np.uint64)
    for j in range(8):
        np.cumsum(_SPREAD[(words >> np.uint64(8 * j)) & np.uint64(255)], out=counts[j, 1:])
    return counts


def _fingerprints(counts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every window of ``size`` words."""
    n = counts.shape[1] - size
    out = np.zeros(max(n, 0), dtype=np.uint64)
    if n > 0:
        for j in range(8):
            most = (counts[j, size:] - counts[j, :n] + _ONES * np.uint64(127 - size // 2)) & _TOPS
            out |= ((most >> np.uint64(7)) * np.uint64(0x0102040810204080) >> np.uint64(56)) << np.uint64(8 * j)
    return out


def _window_places(length: int) -> tuple[int, list[int]]:
    """Size and places of the windows of an item with ``length`` words.

    A similar copy may lack a fifth of the item's shingles, less 0.8 for each
    shingle that it adds. Changing, adding, removing or moving words within a
    window costs 4 shingles and adds 4, which makes 7.2. With 4 words between
    windows no change costs less by touching two. Words cut off at an end cost a
    shingle each and add none, so the first and last 7 words have no window.
    """
    shingles = length - min(SHINGLE_WORDS, length) + 1
    windows = shingles // 36 + 1
    margin = min(shingles // 5, 7)
    room = length - 2 * margin
    size = int(WINDOWS[WINDOWS <= (room - 4 * (windows - 1)) // windows][-1])
    if windows == 1:
        return size, [(length - size) // 2]
    return size, [margin + i * (room - size) // (windows - 1) for i in range(windows)]


def index_items(items: list[tuple[int, str]]) -> Items:
    """Fingerprints of benchmark items (item_id, text); those without words are left out."""
    data, offsets = text_buffer(pa.array([text for _, text in items], pa.string()))
    words, bounds = word_hashes(data, offsets)
    kept = [(i, words[a:b]) for (i, _), a, b in zip(items, bounds[:-1], bounds[1:], strict=True) if b > a]
    found: dict[int, list[tuple[int, int, int]]] = {}
    for k, (_, own) in enumerate(kept):
        size, places = _window_places(len(own))
        prints = _fingerprints(_bit_counts(own), size)
        found.setdefault(size, []).extend((int(prints[place]), k) for place in places)
    windows = [
        Window(size, np.array([r[0] for r in rows], dtype=np.uint64), np.array([r[1] for r in rows]))
        for size, rows in sorted(found.items())
    ]
    return Items([i for i, _ in kept], [w for _, w in kept], windows)


def _near(prints: np.ndarray, window: Window) -> tuple[np.ndarray, np.ndarray]:
    """(place, row of ``window``) of all fingerprints within the radius."""
    places, rows = [], []
    for block in range(RADIUS + 1):
        shift = np.uint64(16 * block)
        own = (window.prints >> shift) & np.uint64(0xFFFF)
        order = np.argsort(own)
        listed = np.zeros(1 << 16, dtype=bool)
        listed[own] = True
        values = ((prints >> shift) & np.uint64(0xFFFF)).astype(np.uint16)
        hit = np.flatnonzero(listed[values])
        low, high = (np.searchsorted(own[order], values[hit], side=s) for s in ("left", "right"))
        many = high - low
        place = np.repeat(hit, many)
        row = order[np.arange(len(place)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)]
        near = np.bitwise_count(prints[place] ^ window.prints[row]) <= RADIUS
        places.append(place[near])
        rows.append(row[near])
    return np.concatenate(places), np.concatenate(rows)


def _longest(shingles: np.ndarray | int) -> np.ndarray | int:
    """No part with more shingles than this can be similar enough to an item that has ``shingles``."""
    return shingles * 100 // int(100 * SIMILARITY) + 1


def _best_part(text: np.ndarray, item: np.ndarray) -> tuple[float, int]:
    """Weighted Jaccard similarity of an item and the part of ``text`` most like it, and the part's first word.

    Parts that are not similar enough may count as 0.
    """
    size = min(SHINGLE_WORDS, len(item))
    wanted, found = window_hashes(item, size), window_hashes(text, size)
    kinds, often = np.unique(wanted, return_counts=True)
    kind = np.minimum(np.searchsorted(kinds, found), len(kinds) - 1)
    at = np.flatnonzero(kinds[kind] == found)
    kind, number = kind[at], np.arange(len(at))
    # A shared shingle counts unless the part has it as often as the item already, so from the one after ``full`` on.
    order = np.argsort(kind, kind="stable")
    back = number - often[kind[order]]
    repeats = (back >= 0) & (kind[order[back]] == kind[order])
    full = np.full(len(at), -1)
    full[order[repeats]] = order[back[repeats]]
    # The best part begins where the shingle before it would not count.
    begins = np.ones(len(at), dtype=bool)
    begins[1:] = np.diff(at) > 1
    begins[full[full >= 0] + 1] = True
    ends = np.searchsorted(at, at + _longest(len(wanted)))
    best, first = 0.0, 0
    for k in np.flatnonzero(begins & ((ends - number) / len(wanted) >= SIMILARITY)).tolist():
        common = np.cumsum(full[k : ends[k]] < k)
        similarity = common / (len(wanted) + at[k : ends[k]] - at[k] + 1 - common)
        if similarity.max() > best:
            best, first = float(similarity.max()), int(at[k])
    return best, first


def _stretches(words: np.ndarray, bounds: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, begin, end) of the words that can belong to a copy of an item around its windows in a text."""
    counts = _bit_counts(words)
    lengths = np.array([len(w) for w in items.words])
    for window in items.windows:
        place, row = _near(_fingerprints(counts, window.size), window)
        text = np.searchsorted(bounds, place, side="right") - 1
        inside = place + window.size <= bounds[text + 1]
        text, item, place = text[inside], window.items[row[inside]], place[inside]
        if len(place) == 0:
            continue
        shingle = np.minimum(lengths[item], SHINGLE_WORDS)
        reach = _longest(lengths[item] - shingle + 1) + shingle - 1
        order = np.lexsort((place, item, text))
        text, item, place, reach = text[order], item[order], place[order], reach[order]
        low, high = np.maximum(place + window.size - reach, bounds[text]), np.minimum(place + reach, bounds[text + 1])
        # Stretches that overlap become one.
        new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (low[1:] > high[:-1])))
        last = np.append(new[1:], len(place)) - 1
        yield from zip(text[new].tolist(), item[new].tolist(), low[new].tolist(), high[last].tolist(), strict=True)


def find_items(data: np.ndarray, offsets: np.ndarray, items: Items) -> list[tuple[int, int, float, int]]:
    """(text, item_id, similarity, first word) for every item found in each of the texts in ``data``."""
    words, bounds = word_hashes(data, offsets)
    best: dict[tuple[int, int], tuple[float, int]] = {}
    for text, item, begin, end in _stretches(words, bounds, items):
        similarity, first = _best_part(words[begin:end], items.words[item])
        if similarity >= SIMILARITY:
            best[text, item] = max(best.get((text, item), (0.0, 0)), (similarity, int(bounds[text] - begin - first)))
    return [(text, items.ids[item], similarity, -first) for (text, item), (similarity, first) in sorted(best.items())]


def _in_passes(benchmark: DataFrame) -> Iterator[Items]:
    rows = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    passes = max(-(-rows.count() // ITEMS_AT_ONCE), 1)
    for k in range(passes):
        # A pass holds about ITEMS_AT_ONCE items.
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        yield index_items(sorted(((r["item_id"], r["text"]) for r in part), key=repr))


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, first_word) for each benchmark item that a document contains.

    Reads whole texts of ``documents`` (doc_id, text) and ``benchmark`` (item_id,
    text). ``first_word`` counts from 0. A document without a find has no row, as
    have null texts and items without words. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    found = None
    for items in _in_passes(benchmark):

        def search(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in bounded(batches, "text", TEXT_BYTES):
                if hits := find_items(*text_buffer(batch.column("text")), items):
                    text, item, similarity, first = zip(*hits, strict=True)
                    columns = [batch.column("doc_id").take(pa.array(text)), pa.array(item, pa.int64()), pa.array(similarity), pa.array(first, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "similarity", "first_word"])

        hits = documents.mapInArrow(search, HIT_SCHEMA)
        found = hits if found is None else found.union(hits)
    return found


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without the rows whose ``text`` contains a benchmark item."""
    for items in _in_passes(benchmark):

        def keep(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in bounded(batches, "text", TEXT_BYTES):
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[text for text, *_ in find_items(*text_buffer(batch.column("text")), items)]] = False
                yield batch.filter(pa.array(clean))

        documents = documents.mapInArrow(keep, documents.schema)
    return documents
