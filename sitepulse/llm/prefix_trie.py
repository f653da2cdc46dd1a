"""The prefix trie of conversations, by truncation peeling.

Every distinct sequence of first turns is a node. Peeling descends from the
deepest turn: conversations that end at a depth join the nodes that survive there,
equal ones merge, each finished node is given out with its totals, and what is
left loses its last turn. Totals pass upwards on the way, so one pass finds the
nodes and everything about them.

Conversations are sorted by their turns, so equal beginnings are neighbours, and
peeled in chunks over all tasks. Only the nodes on a chunk's first and last path
can go on in another chunk. Those two paths, with the totals found so far, are
peeled again in the next round, until one chunk is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.shingles import mix
from sitepulse.llm.tables import numbered, stored

# A word: a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
CHUNK_ROWS = 20_000
CHUNK_BYTES = 64 << 20
# Identifiers whose text is hashed at once.
IDS_PER_PIECE = 4096
# Stands for "none" among identifiers, so that any other one is smaller.
NONE = (1 << 63) - 1

# Totals that pass upwards, each as a list with one value per depth, the last for the end of the path.
TOTALS = ["conv_id", "first_end", "n_convs", "n_children", "n_leaves", "saved_tokens"]
_LISTS = ", ".join(f"{name}: array<bigint>" for name in ["words", *TOTALS])
PATH_TYPE = f"struct<path: binary, {_LISTS}>"
_NODE_COLUMNS = ["depth", "key_a", "key_b", "parent_a", "parent_b", "parent_conv_id", *TOTALS]
NODE_TYPE = f"struct<{', '.join(f'{name}: bigint' for name in _NODE_COLUMNS)}>"
_ARROW_NODE = pa.struct([(name, pa.int64()) for name in _NODE_COLUMNS])
_ARROW_PATH = pa.struct([("path", pa.binary()), *[(name, pa.list_(pa.int64())) for name in ["words", *TOTALS]]])


def _conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path, words): per conversation 16 bytes that name each turn, and each turn's number of words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        "turn",
        F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"),
    )
    rows = turns.select("conv_id", turn.alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("at"))
    rows = rows.groupBy(F.coalesce(F.col("conv_id").cast("bigint"), F.lit(NONE)).alias("conv_id")).agg(ordered.alias("turns"))
    return rows.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))


class _Chunk:
    """Neighbouring paths in sorted order, as flat arrays."""

    def __init__(self, rows: pa.StructArray | pa.RecordBatch) -> None:
        path = rows.column("path")
        ends = np.frombuffer(path.buffers()[1], np.int32)[path.offset : path.offset + len(path) + 1]
        data = np.frombuffer(path.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        self.rows, self.path = len(path), path
        self.turns = np.frombuffer(data.tobytes(), np.uint64).reshape(-1, 2)
        self.start = (ends.astype(np.int64) - ends[0]) // 16
        self.length = np.diff(self.start)
        self.row = np.repeat(np.arange(self.rows), self.length)
        self.place = np.arange(len(self.turns)) - self.start[self.row]
        self.words = rows.column("words").flatten().to_numpy()
        self.shared = self._shared()

    def _shared(self) -> np.ndarray:
        """How many first turns each path shares with the one before it; -1 for the first path."""
        before = np.maximum(self.row - 1, 0)
        other = self.start[before] + self.place
        same = (self.row > 0) & (self.place < self.length[before])
        same[same] = (self.turns[same] == self.turns[other[same]]).all(axis=1)
        shared = self.length.copy()
        np.minimum.at(shared, self.row, np.where(same, self.length[self.row], self.place))
        shared[0] = -1
        return shared

    def keys(self) -> np.ndarray:
        """Two 64-bit sums per turn that name the path up to it, wherever it occurs."""
        salt = mix(self.place.astype(np.uint64) + np.uint64(1))[:, None]
        sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(mix(self.turns + salt), axis=0, dtype=np.uint64)])
        return (sums[1:] - sums[self.start[self.row]]).view(np.int64)

    def last_turn(self, rows: np.ndarray, depth: int, values: np.ndarray) -> np.ndarray:
        """``values`` of the turn at ``depth`` of the given rows; 0 for the root."""
        return values[self.start[rows] + depth - 1] if depth else np.zeros((len(rows), *values.shape[1:]), np.int64)


def _totals(rows: pa.RecordBatch, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, depth and totals of all that the paths bring along, deepest first."""
    counts = pc.list_value_length(rows.column("conv_id")).to_numpy()
    row = np.repeat(np.arange(len(counts)), counts)
    last = np.cumsum(counts)[row] - 1
    depth = length[row] - (last - np.arange(len(row)))
    values = np.stack([rows.column(name).flatten().to_numpy() for name in TOTALS])
    order = np.argsort(-depth, kind="stable")
    return row[order], depth[order], values[:, order]


_NOTHING = np.array([NONE, NONE, 0, 0, 0, 0])[:, None]


def _join(totals: np.ndarray, more: np.ndarray) -> np.ndarray:
    return np.concatenate([np.minimum(totals[:2], more[:2]), totals[2:] + more[2:]])


def _peel(rows: pa.RecordBatch, final: bool) -> Iterator[pa.RecordBatch]:
    """The nodes that end within these paths, then the first and last path with what they found of the others."""
    chunk = _Chunk(rows)
    keys = chunk.keys()
    brought_row, brought_depth, brought = _totals(rows, chunk.length)
    state = np.repeat(_NOTHING, chunk.rows, axis=1)
    survivors = np.zeros(0, np.int64)
    ends = [] if final else sorted({0, chunk.rows - 1})
    open_totals = {end: np.repeat(_NOTHING, chunk.length[end] + 1, axis=1) for end in ends}
    waiting: tuple[np.ndarray, np.ndarray] | None = None
    nodes: list[np.ndarray] = []

    for depth in range(int(chunk.length.max()), -1, -1):
        a, b = np.searchsorted(-brought_depth, [-depth, -depth + 1])
        ended = brought_row[a:b]
        state[:, ended] = _join(state[:, ended], brought[:, a:b])
        members = np.union1d(survivors, ended)
        first = chunk.shared[members] < depth
        at, starts = np.flatnonzero(first), members[first]
        merged = np.concatenate(
            [np.minimum.reduceat(state[:2, members], at, axis=1), np.add.reduceat(state[2:, members], at, axis=1)]
        )
        state[:, members] = _NOTHING

        is_open = np.zeros(len(starts), dtype=bool)
        for end in ends:
            group = int(np.searchsorted(starts, end, side="right")) - 1
            if chunk.length[end] >= depth and not is_open[group]:
                is_open[group] = True
                open_totals[end][:, depth] = merged[:, group]
        key = chunk.last_turn(starts, depth, keys)
        if waiting is not None:
            child, found = waiting
            group = np.searchsorted(starts, child, side="right") - 1
            pending = is_open[group]
            found[3:5] = np.where(pending, key[group].T, NONE)
            found[5] = np.where(pending, NONE, merged[0, group])
            nodes.append(found)

        closed = ~is_open
        starts_closed, totals = starts[closed], merged[:, closed]
        totals[4] = np.where(totals[3] == 0, 1, totals[4])
        totals[5] += (totals[2] - 1) * chunk.last_turn(starts_closed, depth, chunk.words)
        found = np.full((len(_NODE_COLUMNS), len(starts_closed)), NONE)
        found[0], found[1:3], found[6:] = depth, key[closed].T, totals
        waiting = (starts_closed, found)
        # Stripped of its last turn, a finished node is one child of the node above.
        state[:, starts_closed] = totals
        state[1, starts_closed], state[3, starts_closed] = NONE, 1
        survivors = starts
    nodes.append(waiting[1])

    table = np.concatenate(nodes, axis=1)
    columns = [pa.array(column, mask=column == NONE) for column in table]
    node = pa.StructArray.from_arrays(columns, fields=list(_ARROW_NODE))
    yield pa.RecordBatch.from_arrays([node, pa.nulls(len(node), _ARROW_PATH)], names=["node", "open"])
    if ends:
        words = rows.column("words")
        left = [
            {"path": chunk.path[end].as_py(), "words": words[end].as_py(), **dict(zip(TOTALS, totals.tolist(), strict=True))}
            for end, totals in open_totals.items()
        ]
        yield pa.RecordBatch.from_arrays([pa.nulls(len(left), _ARROW_NODE), pa.array(left, _ARROW_PATH)], names=["node", "open"])


def _peeler(final: bool, chunk_rows: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush() -> Iterator[pa.RecordBatch]:
            rows = pa.concat_batches(held)
            held.clear()
            return _peel(rows, final)

        for batch in batches:
            while batch.num_rows:
                room = batch.num_rows if final else chunk_rows - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if not final and (batch.num_rows or sum(b.nbytes for b in held) > CHUNK_BYTES):
                    yield from flush()
        if held:
            yield from flush()

    return peel


def _end_digests(paths: DataFrame) -> DataFrame:
    """(first_end, ends_sha256): per distinct path, its smallest conv_id and the digest of all of them.

    Identifiers are written as decimals in ascending order, joined by commas. A
    digest needs them in order, so pieces of thousands of identifiers pass through one task.
    """
    ends = numbered(paths.select(F.unhex(F.md5("path")).alias("group"), "conv_id"), ["group", "conv_id"], "position")
    decimal = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: F.when(i == NONE, "").otherwise(i.cast("string")))
    piece = F.floor(F.col("position") / IDS_PER_PIECE).alias("piece")
    pieces = ends.groupBy("group", piece).agg(F.min("conv_id").alias("first_end"), F.array_join(decimal, ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, first, digest = None, None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["group"] == group:
                    digest.update(b",")
                else:
                    if group is not None:
                        done.append((first, digest.hexdigest()))
                    group, first, digest = row["group"], row["first_end"], hashlib.sha256()
                digest.update(row["ids"].encode())
            yield _digest_rows(done)
        if group is not None:
            yield _digest_rows([(first, digest.hexdigest())])

    return pieces.repartition("group").sortWithinPartitions("group", "piece").mapInArrow(digests, "first_end bigint, ends_sha256 string")


def _digest_rows(rows: list[tuple[int, str]]) -> pa.RecordBatch:
    firsts, digests = zip(*rows, strict=True) if rows else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(firsts, pa.int64()), pa.array(digests, pa.string())], names=["first_end", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """All nodes of the prefix trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name further conv_ids; those without turns belong to the
    root alone. Turns are ordered by ``turn``, nulls first, and equal ones in a
    fixed order. Null roles and texts count as empty; rows without a conv_id form
    one conversation, whose id shows as null. Repeated rows are further turns.
    Without any conversation there is no node. Other columns are ignored.

    Per node: ``conv_id``, its smallest member, which with ``depth`` names it;
    ``parent_conv_id``, that of its parent; ``n_convs``, the conversations that begin
    with it; ``n_children``; ``n_leaves``, nodes without children in its subtree;
    ``saved_tokens``, the words that need no second reading if each node of its
    subtree is read once; ``ends_sha256``, a digest of the conv_ids that end with it.
    """
    paths = stored(_conversation_paths(turns, conversations), "conversation-paths")
    each = paths.groupBy("path", "words").agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n"))
    zero = F.array(F.lit(0).cast("bigint"))
    brought = [F.array("first").alias("conv_id"), F.array("first").alias("first_end"), F.array("n").alias("n_convs")]
    rows = each.select("path", "words", *brought, *[zero.alias(name) for name in TOTALS[3:]])
    rounds: list[DataFrame] = []
    parts: int | None = None
    while parts != 1:
        n = rows.count() if rounds else None
        parts = None if n is None else max(-(-n // chunk_rows), 1)
        spread = rows.repartitionByRange("path") if parts is None else rows.repartitionByRange(parts, "path")
        peel = _peeler(parts == 1, chunk_rows)
        peeled = stored(spread.sortWithinPartitions("path").mapInArrow(peel, f"node {NODE_TYPE}, open {PATH_TYPE}"), "peeled")
        rounds.append(peeled.where("node is not null").select("node.*"))
        rows = peeled.where("open is not null").select("open.*")

    later = rounds[1]
    for found in rounds[2:]:
        later = later.unionByName(found)
    nodes = rounds[0].unionByName(later)
    above = later.select(
        (F.col("depth") + 1).alias("depth"), F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"), F.col("conv_id").alias("above")
    )
    pending = nodes.where("parent_a is not null").join(above, ["depth", "parent_a", "parent_b"], "left")
    nodes = nodes.where("parent_a is null").unionByName(pending.withColumn("parent_conv_id", F.col("above")).drop("above"))
    nodes = stored(nodes.drop("key_a", "key_b", "parent_a", "parent_b"), "trie-nodes")
    digests = stored(_end_digests(paths), "end-digests")
    ended = nodes.where("first_end is not null").join(digests, "first_end", "left")
    nobody = nodes.where("first_end is null").withColumn("ends_sha256", F.lit(hashlib.sha256().hexdigest()))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return ended.unionByName(nobody).select(columns)
