"""Document fingerprints that are sensitive to edits and to order, by order min-hashing.

A text is cut into units: pieces of words of four characters at most, and single
characters outside ASCII. Its k-mers are the runs of up to ``KMER`` units that end
at each unit, so short texts have as many as units too. Each k-mer is numbered
among its repeats and hashed with that number. The ``SKETCH`` smallest hashes are
chosen and put back into text order, and every two neighbours among them are hashed
together. Texts share such a pair where they agree in a stretch of text, so
the share of common pairs falls with the number of edits, and moving text
around lowers it as well.

All of it is one expression over a row: no shuffle, no Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SKETCH = 48
KMER = 3
# Pieces of words in ASCII, or one other character; white space and control characters only separate.
UNIT = r"[\x21-\x7E]{1,4}|[^\x00-\x7F]"
# A packed k-mer has its hash above and its place in the text below. Spark's arrays
# of 64-bit numbers have fewer than 2^28 entries, so every place has its own number.
PLACE_BITS = 28
PLACE = (1 << PLACE_BITS) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _packed(digest: Column, place: Column) -> Column:
    return digest.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place.cast("bigint").bitwiseAND(F.lit(PLACE)))


def _digest(packed: Column) -> Column:
    return F.shiftright(packed, PLACE_BITS)


def _numbered_repeats(repeats: Column) -> Column:
    """Hashes with their number for k-mers that occurred before; equal k-mers lie side by side in ``repeats``."""

    def numbered(starts: Column) -> Column:
        def run(start: Column, i: Column) -> Column:
            end = F.coalesce(F.get(starts, i + 1), F.size(repeats))
            return F.transform(
                F.slice(repeats, start + 1, end - start), lambda k, n: _packed(F.xxhash64(_digest(k), n), k.bitwiseAND(F.lit(PLACE)))
            )

        return F.flatten(F.transform(starts, run))

    begins = F.filter(
        F.transform(repeats, lambda k, i: F.when((i == 0) | (_digest(F.get(repeats, i - 1)) != _digest(k)), i)), lambda i: i.isNotNull()
    )
    return _let(begins, numbered)


def _smallest(kmers: Column) -> Column:
    """The ``SKETCH`` smallest numbered hashes of sorted packed k-mers."""

    def seen_before(k: Column, i: Column) -> Column:
        return (i > 0) & (_digest(F.get(kmers, i - 1)) == _digest(k))

    first = F.slice(F.filter(kmers, lambda k, i: ~seen_before(k, i)), 1, SKETCH)
    later = _let(F.filter(kmers, seen_before), _numbered_repeats)
    return F.slice(F.sort_array(F.concat(first, later)), 1, SKETCH)


def _pairs(chosen: Column) -> Column:
    """Hashes of neighbours among the chosen k-mers in text order, the text's begin and end included."""
    by_place = F.sort_array(F.transform(chosen, lambda k: F.struct(k.bitwiseAND(F.lit(PLACE)).alias("place"), _digest(k).alias("digest"))))
    return _let(
        F.concat(F.array(F.lit(0).cast("bigint")), F.transform(by_place, lambda k: k["digest"]), F.array(F.lit(1).cast("bigint"))),
        lambda row: F.transform(
            F.slice(row, 2, F.size(row) - 1), lambda k, i: F.lpad(F.lower(F.hex(F.xxhash64(F.get(row, i), k).bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")
        ),
    )


def fingerprint(text: Column) -> Column:
    """A text's fingerprint: 8 hex digits per pair, in text order, joined by nothing.

    Equal texts have equal fingerprints; a null text counts as an empty one.
    Texts that differ in white space between words only are alike.
    """
    units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0))

    def kmers(units: Column) -> Column:
        # Before the first unit there is nothing, which the hash leaves out.
        return F.sort_array(F.transform(units, lambda u, i: _packed(F.xxhash64(*(F.get(units, i - back) for back in range(KMER - 1, 0, -1)), u), i)))

    return F.array_join(_let(_let(_let(units, kmers), _smallest), _pairs), "")


def likeness(a: Column, b: Column) -> Column:
    """Share of the pairs of the longer fingerprint that both have, from 0 to 1; 1 for equal fingerprints."""

    def pairs(value: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.length(value), F.lit(8)), lambda i: F.substring(value, i, F.lit(8)))

    longest = F.greatest(F.length(a), F.length(b)) / 8
    return F.when(a == b, F.lit(1.0)).otherwise(F.size(F.array_intersect(pairs(a), pairs(b))) / longest)
