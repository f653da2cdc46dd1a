"""Ranked lexical search for many queries at once, sharing what their terms have in common.

Queries often hold the same terms. Terms that stand together in several queries
are joined into term sets, those into larger sets, and so on, until queries share
no more pairs. The result is a graph: a set's score in a document is the sum of its
two parts, is computed once, and serves every query and set above it.

Scores are integers, so sums do not depend on their order. A task keeps only the
best documents of each query that it has met.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.batches import bounded
from sitepulse.llm.tables import stored
from sitepulse.llm.terms import term_hashes

TEXT_BYTES = 1 << 20
# Queries of one block are answered in the same pass over the documents; larger sets take several.
BLOCK_TERMS = 50_000
# Documents scored at once.
DOCS = 512
# Weight of a document's length, in percent, and the saturation of repeated terms.
LENGTH_PERCENT = 50
SPREAD = 64
NULL_ID = -(1 << 63)


class Sharing(NamedTuple):
    """How to add up scores: terms first, then each step's sets from two earlier entries, then the queries."""

    steps: list[np.ndarray]
    entries: np.ndarray
    starts: np.ndarray


def share_terms(queries: list[list[int]], n_terms: int) -> Sharing:
    """Mines sets of terms that several queries hold; every query needs a term.

    Terms are put in order of how many queries hold them, so that common ones become
    neighbours. Each step joins all neighbouring pairs that occur in two queries or more.
    """
    held = Counter(term for query in queries for term in query)
    rows = [sorted(query, key=lambda term: (-held[term], term)) for query in queries]
    steps, known = [], n_terms
    while True:
        pairs = Counter(pair for row in rows for pair in zip(row, row[1:]))
        sets: dict[tuple[int, int], int] = {}
        for i, row in enumerate(rows):
            joined, at = [], 0
            while at < len(row):
                pair = tuple(row[at : at + 2])
                if pairs.get(pair, 0) > 1:
                    joined.append(sets.setdefault(pair, known + len(sets)))
                    at += 2
                else:
                    joined.append(row[at])
                    at += 1
            rows[i] = joined
        if not sets:
            break
        steps.append(np.array(list(sets)))
        known += len(sets)
    lengths = np.array([len(row) for row in rows])
    return Sharing(steps, np.array([entry for row in rows for entry in row]), np.cumsum(lengths) - lengths)


class _Block(NamedTuple):
    """Queries answered together, and the sorted hashes of their terms."""

    ids: list[int | None]
    terms: np.ndarray
    queries: list[list[int]]


def _blocks(queries: DataFrame) -> Iterator[_Block]:
    """The queries in blocks of a bounded number of terms; rows with one id are one query."""
    rows = queries.select(F.col("item_id").cast("bigint"), "text").orderBy("item_id").toLocalIterator()
    ids, held = [], []

    def block() -> _Block:
        terms = np.unique(np.concatenate(held))
        return _Block(list(ids), terms, [np.searchsorted(terms, row).tolist() for row in held])

    for item, texts in groupby(rows, key=lambda row: row["item_id"]):
        terms = np.unique(term_hashes(pa.array([row["text"] for row in texts], pa.string()))[0])
        if len(terms) == 0:
            continue
        if ids and sum(map(len, held)) + len(terms) > BLOCK_TERMS:
            yield block()
            ids.clear()
            held.clear()
        ids.append(item)
        held.append(terms)
    if ids:
        yield block()


def _occurrences(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of terms; then text, term and number of its occurrences for the terms searched for."""
    found, bounds = term_hashes(texts)
    at = np.searchsorted(terms, found)
    at[at == len(terms)] = 0
    known = terms[at] == found
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))[known]
    both, times = np.unique(text * len(terms) + at[known], return_counts=True)
    return np.diff(bounds), both // len(terms), both % len(terms), times


def _statistics(documents: DataFrame, terms: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with any term, all their terms, and how many documents hold each term searched for."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 2, np.int64)
        for batch in bounded(batches, "text", TEXT_BYTES):
            lengths, _, term, _ = _occurrences(batch.column("text"), terms)
            totals[:-2] += np.bincount(term, minlength=len(terms))
            totals[-2:] += [np.count_nonzero(lengths), lengths.sum()]
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], names=["place", "n"])

    counts = documents.select("text").mapInArrow(count, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n"))
    totals = np.zeros(len(terms) + 2, np.int64)
    for row in counts.collect():  # at most one row per term of the block
        totals[row["place"]] = row["n"]
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class _Best:
    """The ``k`` best documents of every query so far."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.floor = k, np.ones(queries, np.int64)
        self.rows = np.zeros((3, 0), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` of queries by documents. Equal ones go to the smaller id."""
        query, doc = np.nonzero(scores >= self.floor[:, None])
        rows = np.concatenate([self.rows, [query, scores[query, doc], ids[doc]]], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        begins = np.searchsorted(rows[0], np.arange(len(self.floor) + 1))
        self.rows = rows[:, np.arange(rows.shape[1]) - begins[rows[0]] < self.k]
        full = np.flatnonzero(np.diff(begins) >= self.k)
        self.floor[full] = rows[1, begins[full] + self.k - 1]


def _search(documents: DataFrame, block: _Block, k: int) -> DataFrame:
    """The best documents of each task for each query of the block."""
    n_docs, n_terms, holders = _statistics(documents, block.terms)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    sharing = share_terms(block.queries, len(block.terms))
    entries = len(block.terms) + sum(map(len, sharing.steps))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(block.ids), k)
        for batch in bounded(batches, "text", TEXT_BYTES):
            lengths, text, term, times = _occurrences(batch.column("text"), block.terms)
            ids = batch.column("doc_id").fill_null(NULL_ID).to_numpy()
            # Exact however large the corpus is.
            by_length = [LENGTH_PERCENT * n * n_docs // max(n_terms, 1) for n in lengths.tolist()]
            damping = 20 * (100 - LENGTH_PERCENT + np.array(by_length, np.int64))
            worth = weights[term] * (1_000_000_000 * times // (1000 * times + damping[text]))
            for start in range(0, len(ids), DOCS):
                docs = min(DOCS, len(ids) - start)
                a, b = np.searchsorted(text, [start, start + docs])
                scores = np.zeros((entries, docs), np.int64)
                scores[term[a:b], text[a:b] - start] = worth[a:b]
                done = len(block.terms)
                for pairs in sharing.steps:
                    np.add(scores[pairs[:, 0]], scores[pairs[:, 1]], out=scores[done : done + len(pairs)])
                    done += len(pairs)
                best.add(np.add.reduceat(scores[sharing.entries], sharing.starts, axis=0), ids[start : start + docs])
        query, score, doc = best.rows
        items = pa.array(block.ids, pa.int64()).take(pa.array(query))
        yield pa.RecordBatch.from_arrays([items, pa.array(doc, mask=doc == NULL_ID), pa.array(score)], names=["item_id", "doc_id", "score"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(search, "item_id bigint, doc_id bigint, score bigint")


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best ``documents`` (doc_id, text) for each of ``queries`` (item_id, text).

    Returns item_id, rank from 1, doc_id and score above 0; equal scores rank by
    doc_id, nulls first. A document's score sums, over a query's distinct terms, a
    weight that falls with the documents holding the term times a value that rises
    with its occurrences and falls with the document's length. Rows that share an
    item_id are one query with the terms of all; queries without terms find nothing.
    Null texts have no terms. Repeated documents rank one after the other. Other
    columns are ignored.
    """
    found = [stored(_search(documents, block, k), "best-of-tasks") for block in _blocks(queries)]
    if not found:
        return documents.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    rows = reduce(DataFrame.unionByName, found).withColumn("part", F.pmod(F.hash("doc_id"), F.lit(SPREAD)))
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    # Every part of the documents keeps its best first, so the last step reads few rows per query.
    for group in (["item_id", "part"], ["item_id"]):
        rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= k)
    return rows.select("item_id", "rank", "doc_id", "score")
