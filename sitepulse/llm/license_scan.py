"""Finds license statements and notices in documents by diagonal voting.

Every run of a few words of a document is looked up among those of the license
texts. A match votes for a diagonal: its place in the document less its place in the
license text. A copied passage gathers its votes on one diagonal; words put in or
left out move the rest of it to a neighbouring one. Neighbouring diagonals are
merged into a span, which counts if it covers enough of the license text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.llm.batches import bounded
from sitepulse.llm.shingles import window_hashes
from sitepulse.llm.tables import stored
from sitepulse.llm.terms import term_hashes

# Texts shorter than LONG_WORDS must stand in a document word for word.
LONG_WORDS = 12
SHORT_RUN, LONG_RUN = 2, 5
# Share of a longer text that a span must cover, and how far apart diagonals may lie, as a share of its words.
MIN_COVERED = 0.6
MAX_SHIFT = 0.25
# All license texts together; they are sent to every task.
MAX_TEMPLATE_WORDS = 200_000
TEXT_BYTES = 1 << 20
RUNS_PER_ROW = 1 << 16


class Template(NamedTuple):
    """A license text of two words or more, and the label of documents that hold it."""

    label: str
    text: str


# What people write when they name a license.
PHRASES = [
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
]
# Short names and the notices that projects put into their files.
NOTICES = [
    Template("cc-by", "cc by"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("bsd", "bsd license"),
    Template("isc", "isc license"),
    Template("mpl", "mozilla public license"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ),
]


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    return window_hashes(words, size).view(np.int64)


def _template_runs(documents: DataFrame, templates: list[Template]) -> DataFrame:
    """(run, template, label, template_words, size, place) of every run of words of the license texts."""
    rows, total = [], 0
    for number, template in enumerate(templates):
        words, _ = term_hashes(pa.array([template.text]))
        if len(words) < SHORT_RUN:
            raise ValueError(f"a license text needs {SHORT_RUN} words or more: {template.text!r}")
        total += len(words)
        size = LONG_RUN if len(words) >= LONG_WORDS else SHORT_RUN
        rows += [(run, number, template.label, len(words), size, place) for place, run in enumerate(_runs(words, size).tolist())]
    if total > MAX_TEMPLATE_WORDS:
        raise ValueError(f"license texts have {total} words together, more than {MAX_TEMPLATE_WORDS}")
    return documents.sparkSession.createDataFrame(
        rows, "run bigint, template int, label string, template_words int, size int, place int"
    )


def _document_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, text_hash, size, start, runs): hashes of all runs of words, ``start`` being the place of the first."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", TEXT_BYTES):
            words, bounds = term_hashes(batch.column("text"))
            text, size, start, end, values = [], [], [], [0], []
            for width in (SHORT_RUN, LONG_RUN):
                found = _runs(words, width)
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), (bounds[1:] - width + 1).tolist(), strict=True)):
                    for at in range(a, b, RUNS_PER_ROW):
                        values.append(found[at : min(at + RUNS_PER_ROW, b)])
                        text.append(i)
                        size.append(width)
                        start.append(at - a)
                        end.append(end[-1] + len(values[-1]))
            if values:
                lists = pa.ListArray.from_arrays(pa.array(end, pa.int32()), pa.array(np.concatenate(values)))
                keys = batch.select(["doc_id", "text_hash"]).take(pa.array(text))
                yield pa.RecordBatch.from_arrays(
                    [*keys.columns, pa.array(size, pa.int32()), pa.array(start), lists], names=["doc_id", "text_hash", "size", "start", "runs"]
                )

    return documents.select("doc_id", text_hash().alias("text_hash"), "text").mapInArrow(
        runs, "doc_id bigint, text_hash bigint, size int, start bigint, runs array<bigint>"
    )


def text_hash() -> Column:
    """Tells apart texts under one doc_id."""
    return F.xxhash64("text")


def find_licenses(documents: DataFrame, templates: list[Template]) -> DataFrame:
    """Where ``documents`` (doc_id, text) hold the texts of ``templates``.

    Returns doc_id, text_hash, template (its place in the list), label, first_word and
    last_word of the span, and covered, the share of the longer of span and license text
    that agrees. Words are runs of letters and digits, counted from 0, without regard
    to the case of A-Z. Short license texts are found word for word at every place,
    longer ones if at least ``MIN_COVERED`` agrees. Null and empty texts hold nothing;
    repeated documents give their spans once. Other columns are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    known = F.broadcast(_template_runs(documents, templates))  # MAX_TEMPLATE_WORDS rows at most
    runs = _document_runs(documents).select("doc_id", "text_hash", "size", "start", F.posexplode("runs").alias("at", "run"))
    here = F.col("start") + F.col("at")
    template = ["template", "label", "template_words", "size"]
    votes = runs.join(known, ["run", "size"]).groupBy("doc_id", "text_hash", *template, (here - F.col("place")).alias("diagonal"))
    # Few rows; stored, so that texts are read once.
    lines = stored(votes.agg(F.array_sort(F.collect_set("place")).alias("places")), "license-votes")

    exact = lines.where((F.col("template_words") < LONG_WORDS) & (F.size("places") == F.col("template_words") - F.col("size") + 1))
    exact = exact.select(
        "doc_id", "text_hash", "template", "label", F.col("diagonal").alias("first_word"),
        (F.col("diagonal") + F.col("template_words") - 1).alias("last_word"), F.lit(1.0).alias("covered"),
    )

    along = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    jump = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("template_words") * MAX_SHIFT
    merged = (
        lines.where(F.col("template_words") >= LONG_WORDS)
        .withColumn("jump", F.coalesce(jump, F.lit(False)).cast("int"))
        .withColumn("span", F.sum("jump").over(along))
        .groupBy("doc_id", "text_hash", *template, "span")
        .agg(
            F.min(F.col("diagonal") + F.element_at("places", 1)).alias("first_word"),
            F.max(F.col("diagonal") + F.element_at("places", -1) + F.col("size") - 1).alias("last_word"),
            F.flatten(F.collect_list("places")).alias("places"),
        )
    )
    words = F.flatten(F.transform("places", lambda place: F.sequence(place, place + F.col("size") - 1)))
    longer = F.greatest(F.col("template_words"), F.col("last_word") - F.col("first_word") + 1)
    merged = merged.withColumn("covered", F.size(F.array_distinct(words)) / longer).where(F.col("covered") >= MIN_COVERED)
    return exact.unionByName(merged.select(exact.columns))
