"""Packing pieces of documents into as few fixed-length sequences as possible.

Pieces are dealt at random into groups of bounded size and each group is
packed by itself: a best-fit start, then a local search that exchanges pieces
between underfull sequences.  Every exchange makes a fuller sequence fuller
and a lighter one lighter, so the sum of squared fills rises until sequences
run empty.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_PIECES = 20_000


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A bin per piece: largest first, each into the fullest bin that still has room."""
    bins = np.zeros(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = used = 0  # bit r of rooms: some bin has r free places
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            b, room, used = used, capacity, used + 1
        bins[i] = b
        if room > size:
            with_room[room - size].append(b)
            rooms |= 1 << (room - size)
    return bins


class _Exchanges:
    """Finds exchanges between underfull bins from a table of the pieces in them by size and their bin's room."""

    def __init__(self, sizes: np.ndarray, bins: np.ndarray, capacity: int):
        self.sizes, self.capacity = sizes, capacity
        self.free = capacity - np.bincount(bins, weights=sizes, minlength=1).astype(np.int64)
        self.pieces: list[list[int]] = [[] for _ in self.free]
        for i, b in enumerate(bins.tolist()):
            self.pieces[b].append(i)
        # Bins that hold a piece of a size (0: no piece) and have at most so much room, both by number.
        self.upto = np.zeros((capacity + 1, capacity + 2), np.int32)
        self.holders: dict[tuple[int, int], set[int]] = {}
        for b in np.flatnonzero(self.free > 0).tolist():
            self._count(b, 1)

    def _count(self, b: int, sign: int) -> None:
        room = int(self.free[b])
        if 0 < room < self.capacity:
            for size in {0, *self.sizes[self.pieces[b]].tolist()}:
                self.upto[size, room + 1:] += sign
                holders = self.holders.setdefault((size, room), set())
                holders.add(b) if sign > 0 else holders.discard(b)

    def improve(self, light: int) -> bool:
        """One move, or swap of one or two pieces for one, from bin ``light`` that raises the sum of squared fills."""
        self._count(light, -1)
        own, room = self.pieces[light], int(self.free[light])
        given = {int(self.sizes[i]): (i,) for i in own}
        given |= {int(self.sizes[i] + self.sizes[j]): (i, j) for k, i in enumerate(own) for j in own[k + 1:]}
        totals = np.array(list(given), np.int64)
        # The other bin needs room for the gain, and must end up fuller than this one was.
        gain = totals[:, None] - np.arange(self.capacity + 1)
        most = np.clip(room + gain, 0, self.capacity + 1)
        size = np.arange(self.capacity + 1)[None, :]
        found = (gain > 0) & (self.upto[size, most] > self.upto[size, np.clip(gain, 0, self.capacity + 1)])
        if found.any():
            best = int(np.where(found, gain, 0).argmax())
            total, wanted = int(totals[best // (self.capacity + 1)]), best % (self.capacity + 1)
            moved = total - wanted
            # The tightest bin that fits.
            row = self.upto[wanted]
            other_room = int(np.searchsorted(row, row[moved] + 1)) - 1
            other = min(self.holders[wanted, other_room])
            self._count(other, -1)
            back = next(([i] for i in self.pieces[other] if self.sizes[i] == wanted), []) if wanted else []
            gone = given[total]
            self.pieces[light] = [i for i in own if i not in gone] + back
            self.pieces[other] = [i for i in self.pieces[other] if i not in back] + list(gone)
            self.free[other] -= moved
            self.free[light] += moved
            self._count(other, 1)
        self._count(light, 1)
        return bool(found.any())


def pack_group(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """A bin per piece; ends at the least possible number of bins, or when no two bins have an exchange left."""
    bins = best_fit(sizes, capacity)
    least = -(-int(sizes.sum()) // capacity)
    if len(sizes) == 0 or bins.max() + 1 <= least:
        return bins
    state = _Exchanges(sizes, bins, capacity)
    changed = True
    while changed and (state.free < capacity).sum() > least:
        changed = False
        for b in np.argsort(-state.free, kind="stable").tolist():
            while 0 < state.free[b] < capacity and state.improve(b):
                changed = True
    for b, own in enumerate(state.pieces):
        bins[own] = b
    return bins


def pack(pieces: DataFrame, length: str = "length", capacity: int = 1024,
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` plus sequence_id and offset, the place of each piece in its sequence.

    The pieces are read twice (to count them and to pack them), so pass a
    stored table.  Columns of the added names are replaced; a null, negative
    or too large length is an error.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    valid = F.when(F.col(length).between(0, capacity), F.col(length)).otherwise(
        F.raise_error(F.lit(f"a piece's length must be from 0 to {capacity}"))).cast("bigint")
    dealt = pieces.select(*columns).withColumn("__size", valid).withColumn(
        "__group", F.pmod(F.xxhash64(*columns), F.lit(groups)))

    def each(table: pa.Table) -> pa.Table:
        sizes = table.column("__size").to_numpy()
        bins = pack_group(sizes, capacity)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(sizes[order])
        first = np.searchsorted(bins[order], bins[order], "left")
        offset = np.zeros(len(sizes), np.int64)
        offset[order] = (ends - sizes[order]) - (ends - sizes[order])[first]
        group = table.column("__group")[0].as_py()
        return (table.select(columns).append_column("sequence_id", pa.array(bins + (group << 32)))
                .append_column("offset", pa.array(offset)))

    schema = pieces.select(*columns).withColumn("sequence_id", F.lit(0).cast("bigint")).withColumn(
        "offset", F.lit(0).cast("bigint")).schema
    return dealt.groupBy("__group").applyInArrow(each, schema)
