"""Exact similarities and nearest neighbours from sparse interactions, without a row for each common id.

The similarities of this library are sums of products over what two members
share: two movies over their common users, or two users over their common
movies.  Forming one row for each such pair and common id makes the largest
table of all, only to sum it up or to rank nearly all of it away.

Here the members are hashed into a few blocks of some million interactions,
and every two blocks become one piece of work, which multiplies them as sparse
matrices.  Where members share little, the products are sorted and summed, so
the work follows the products; where nearly all members share something, they
are summed in small dense matrices, tile by tile.  Two members meet in one piece
only, so their sum is complete there: a piece returns all its sums, or the ``k``
best of every member, of which the best are the answer.  Each block is packed
into one row and written once.  A product of the few packed rows with
themselves brings every two blocks together, and its tasks read them where they
are, so the disk taken grows with the interactions and not with the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ranking import SCORE_DECIMALS, rank_top
from reelrank.operators.vector_neighbors import block_count
from reelrank.storage import written_once

#: Interactions in a block, about.  A piece of work holds two blocks.
BLOCK_ENTRIES = 3 << 20
#: Members on each side of a tile, which takes up to four matrices of this many rows and columns.
TILE_MEMBERS = 2048
#: Interactions taken from the input, and products formed from them, at a time.
ROWS_AT_ONCE, PRODUCTS_AT_ONCE = 1 << 18, 1 << 20
#: Cells for each product from which on products are sorted instead of summed in tiles.
SPARSE_CELLS = 8
#: If a piece is one block, and for both sides the ids and the portions of key, member and value.
Piece = tuple[bool, list[np.ndarray], list[list[list[np.ndarray]]]]
LINKED = "src_id long, dst_id long, sim double, support long"
FOUND = LINKED + ", score double"


def _partners(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every key in ``first`` where it starts in ``second`` and how often it is there; both are sorted."""
    start = np.searchsorted(second, first, "left")
    return start, np.searchsorted(second, first, "right") - start


def _products(rows: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each of ``rows`` beside each of its ``n`` partners from ``start`` on."""
    return np.repeat(rows, n), np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)


def _cosine(sums: list[np.ndarray]) -> np.ndarray:
    """The first sums, divided by the roots of the others if there are any; 0.0 where these are 0."""
    if len(sums) == 1:
        return sums[0]
    norms = np.sqrt(sums[1]) * np.sqrt(sums[2])
    return np.divide(sums[0], norms, out=np.zeros_like(norms), where=norms != 0)


class BlockProduct:
    """Sums over the shared keys for all member pairs of two tiles."""

    def __init__(self, size: int, same_block: bool, corated: bool):
        self.size, self.same_block = size, same_block
        self.ids = np.zeros((2, size), np.int64)
        self.members = [0, 0]
        self.support = np.zeros(size * size, np.int64)
        self.sums = [np.zeros(size * size) for _ in range(3 if corated else 1)]

    def add(self, key: np.ndarray, in_second: np.ndarray, at: np.ndarray, ids: np.ndarray, value: np.ndarray) -> None:
        """Add interactions, sorted by key on either side; all those of a key come in one call."""
        first = np.flatnonzero(~in_second)
        second = first if self.same_block else np.flatnonzero(in_second)
        for s, rows in enumerate((first, second)):
            self.ids[s, at[rows]] = ids[rows]
            self.members[s] = max(self.members[s], int(at[rows].max(initial=-1)) + 1)
        start, partners = _partners(key[first], key[second])
        end = np.cumsum(partners)
        cuts = np.searchsorted(end, np.arange(PRODUCTS_AT_ONCE, end[-1] if len(end) else 0, PRODUCTS_AT_ONCE))
        for some in np.split(np.arange(len(first)), cuts):
            x, y = _products(first[some], start[some], partners[some])
            y = second[y]
            cell = at[x] * self.size + at[y]
            np.add.at(self.support, cell, 1)
            for total, (a, b) in zip(self.sums, ((x, y), (x, x), (y, y))):
                np.add.at(total, cell, value[a] * value[b])

    def linked(self, offsets: tuple[int, int]) -> tuple[np.ndarray, ...]:
        """``row, column, sim, support`` of all members that share a key; ``offsets`` are the tiles' first members."""
        cells = np.flatnonzero(self.support)
        row, column = np.divmod(cells, self.size)
        return row + offsets[0], column + offsets[1], _cosine([total[cells] for total in self.sums]), self.support[cells]

    def offer(self, nearest: list[Nearest], offsets: tuple[int, int]) -> None:
        """Hand each side's ``Nearest`` what may be among the best; ``offsets`` are the tiles' first members."""
        rows, columns = self.members
        cut = lambda flat: flat.reshape(self.size, self.size)[:rows, :columns]
        support, sims = cut(self.support), _cosine([cut(total) for total in self.sums])
        sims = np.where(support > 0, sims, -np.inf)
        if self.same_block:
            np.fill_diagonal(sims, -np.inf)
        for s in range(1 if self.same_block else 2):
            here, k = (sims.T if s else sims), nearest[s].k
            least = nearest[s].least[offsets[s]:offsets[s] + len(here)]
            if np.isneginf(least).any() and here.shape[1] > k:
                least = np.maximum(least, np.partition(here, -k, axis=1)[:, -k])
            # Values that round to the same score may differ by one unit of the last decimal.
            x, y = np.nonzero((here >= least[:, None] - 10.0 ** -SCORE_DECIMALS) & (here > -np.inf))
            nearest[s].add(x + offsets[s], self.ids[1 - s, y], here[x, y], (support.T if s else support)[x, y])


def _by_member(at: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Rows by member and falling score, equal ones in their order; rows behind a member's first ``k`` may be missing."""
    if not len(at):
        return at
    steps = np.rint((score.max() - score) * 10.0 ** SCORE_DECIMALS)
    span, first = steps.max() + 1, at.min()
    members = at.max() - first + 1
    if not span * members < 2.0 ** 62:
        return np.lexsort((-score, at))
    # One whole number for member and score: sorting these shows what the k-th best of each member is.
    key = (at - first) * np.int64(span) + steps.astype(np.int64)
    ordered = np.sort(key)
    kth = np.searchsorted(ordered, np.arange(members) * np.int64(span)) + k - 1
    near = np.flatnonzero(key <= ordered[np.minimum(kth, len(key) - 1)][at - first])
    return near[np.argsort(key[near], kind="stable")]


class Nearest:
    """The ``k`` best partners of every member of a block so far, by rounded value and then lower id."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.least = np.full(len(ids), -np.inf)
        self.found = [np.zeros(0, t) for t in (np.int64, np.int64, np.float64, np.int64, np.float64)]

    def add(self, at: np.ndarray, partner: np.ndarray, sim: np.ndarray, support: np.ndarray) -> None:
        """Add pairs; those of a member come with ascending partners, also from one call to the next."""
        score = np.round(sim, SCORE_DECIMALS) + 0.0
        better = np.flatnonzero(score > self.least[at])
        found = [np.concatenate([old, new[better]]) for old, new in zip(self.found, (at, partner, sim, support, score))]
        order = _by_member(found[0], found[4], self.k)
        member = found[0][order]
        rank = np.arange(len(member)) - np.searchsorted(member, member, "left")
        self.found = [column[order[rank < self.k]] for column in found]
        last = order[rank == self.k - 1]
        self.least[found[0][last]] = found[4][last]

    def batch(self) -> pa.RecordBatch:
        at, *rest = self.found
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (self.ids[at], *rest)],
                                          ["src_id", "dst_id", "sim", "support", "score"])


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns of joined batches, cut where a key ends."""
    held, n = [], 0
    for batch in batches:
        held.append([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        n += batch.num_rows
        if n >= ROWS_AT_ONCE:
            columns = [np.concatenate(c) for c in zip(*held)]
            piece, key = columns[:2]
            start = int(np.flatnonzero((piece != piece[-1]) | (key != key[-1])).max(initial=-1)) + 1
            yield [c[:start] for c in columns]
            held, n = [[c[start:] for c in columns]], n - start
    if n:
        yield [np.concatenate(c) for c in zip(*held)]


def _sort_products(sides: list[list[list[np.ndarray]]], width: int, same: bool, corated: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """``row, column, sim, support`` of linked members, some rows at a time.

    Products are summed after sorting them.  ``sides`` hold portions of key,
    member and value; ``width`` is the number of members on the second side.
    """
    (key, at, value), (other_key, other_at, other_value) = (
        side[0] if len(side) == 1 else [np.concatenate(c) for c in zip(*side)] for side in sides)
    start, partners = _partners(key, other_key)
    by_member = np.argsort(at, kind="stable")
    ends = np.flatnonzero(np.diff(at[by_member], append=-1)) + 1
    full = np.cumsum(partners[by_member])[ends - 1] // PRODUCTS_AT_ONCE
    for some in np.split(by_member, ends[np.flatnonzero(np.diff(full))]):
        x, y = _products(some, start[some], partners[some])
        cells, cell = np.unique(at[x] * width + other_at[y], return_inverse=True)
        a, b = value[x], other_value[y]
        sums = [np.bincount(cell, weights, len(cells)) for weights in ((a * b, a * a, b * b) if corated else (a * b,))]
        sim, support = _cosine(sums), np.bincount(cell, minlength=len(cells))
        row, column = np.divmod(cells, width)
        if same:
            others = row != column
            row, column, sim, support = row[others], column[others], sim[others], support[others]
        yield row, column, sim, support


def _sum_tiles(sides: list[list[list[np.ndarray]]], ids: list[np.ndarray], same: bool, corated: bool,
               size: int) -> Iterator[tuple[BlockProduct, tuple[int, int]]]:
    """Products summed in dense matrices of ``size`` members a side, each with its first row and column."""
    tiles = []
    for side, members in zip(sides, ids):
        count = -(-len(members) // size)
        split = [[] for _ in range(count)]
        for key, at, value in side:
            order = np.argsort(at // size, kind="stable")
            cuts = np.searchsorted(at[order] // size, np.arange(1, count))
            for tile, rows in zip(split, np.split(order, cuts)):
                tile.append((key[rows], at[rows] % size, members[at[rows]], value[rows]))
        tiles.append(split)
    for i, first in enumerate(tiles[0]):
        for j, second in enumerate(tiles[1]):
            if same and j < i:
                continue
            product = BlockProduct(size, same and i == j, corated)
            for a, b in zip(first, second):
                if product.same_block:
                    b = [column[:0] for column in b]
                key, at, members, value = (np.concatenate(c) for c in zip(a, b))
                product.add(key, np.arange(len(key)) >= len(a[0]), at, members, value)
            yield product, (i * size, j * size)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
    """Each piece in turn, from rows in the order of piece and key."""
    held: list[list[np.ndarray]] = []
    for columns in _whole_keys(batches):
        cuts = np.flatnonzero(np.diff(columns[0])) + 1
        for piece, *portion in zip(*[np.split(c, cuts) for c in columns]):
            if held and len(piece) and piece[0] != current:
                yield _sides(held)
                held = []
            if len(piece):
                current = piece[0]
                held.append(portion)
    if held:
        yield _sides(held)


def _by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """The columns behind the first of all rows together, in the order of the first of them; nothing without rows."""
    held = [[np.array(column) for column in batch.columns[1:]] for batch in batches if batch.num_rows]
    if held:
        columns = [list(c) for c in zip(*held)]
        held.clear()
        for i, parts in enumerate(columns):
            columns[i] = np.concatenate(parts)
            parts.clear()
        order = np.argsort(columns[0], kind="stable")
        for i, column in enumerate(columns):
            columns[i] = column[order]
        yield columns


def _one_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
    """All rows as one piece, whatever their order."""
    for columns in _by_key(batches):
        yield _sides([columns])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For ``mapInArrow``: one row with all interactions of a block, given as ``part, key, block, id, value``."""
    for key, block, member, value in _by_key(batches):
        ids, at = np.unique(member, return_inverse=True)
        rows = pa.record_batch([pa.array(key), pa.DictionaryArray.from_arrays(at.astype(np.int32), ids), pa.array(value)], ["key", "id", "value"])
        packed = pa.BufferOutputStream()
        with pa.ipc.new_stream(packed, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(rows)
        yield pa.record_batch([pa.array(block[:1]), pa.array([packed.getvalue().to_pybytes()], pa.binary())], ["block", "packed"])


def _unpacked(packed: pa.Scalar) -> tuple[np.ndarray, list[list[np.ndarray]]]:
    """The ids of a packed block, and its interactions as a single portion of key, member and value."""
    with pa.ipc.open_stream(packed.as_buffer()) as stream:
        key, member, value = stream.read_next_batch().columns
    return member.dictionary.to_numpy(), [[key.to_numpy(), member.indices.to_numpy().astype(np.int64), value.to_numpy()]]


def _two_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
    """A piece for each row of ``same, first, second``, which holds two packed blocks, or with ``same`` one block twice."""
    for batch in batches:
        for same, *packed in zip(*batch.columns):
            same = same.as_py()
            ids, sides = zip(*map(_unpacked, packed[:1] if same else packed))
            yield (same, list(ids) * 2, list(sides) * 2) if same else (same, list(ids), list(sides))


def _sides(portions: list[list[np.ndarray]]) -> Piece:
    """The piece of these portions of key, ``same``, ``second``, id and value.

    Empties ``portions``, so that a piece is not held twice.
    """
    same = bool(portions[0][1][0])
    ids, sides = [], []
    for s in range(1 if same else 2):
        rows = [np.flatnonzero(second == s) for _, _, second, _, _ in portions]
        ids.append(np.unique(np.concatenate([np.unique(p[3][r]) for p, r in zip(portions, rows)])))
        sides.append([[p[0][r], np.searchsorted(ids[s], p[3][r]), p[4][r]] for p, r in zip(portions, rows)])
    portions.clear()
    return (same, ids * 2, sides * 2) if same else (same, ids, sides)


def _is_sparse(ids: list[np.ndarray], sides: list[list[list[np.ndarray]]]) -> bool:
    products = sum(int(_partners(a[0], b[0])[1].sum()) for a, b in zip(*sides))
    return products * SPARSE_CELLS < len(ids[0]) * len(ids[1])


def search_pieces(k: int, corated: bool = False, size: int = TILE_MEMBERS, pieces=_pieces):
    """For ``mapInArrow``: the ``k`` best partners of each member within each piece, as ``FOUND``.

    Rows are ``piece, key, same, second, id, value`` in the order of piece and
    key, or what ``pieces`` takes instead.  A piece holds two blocks,
    told apart by ``second``, or with ``same`` one block, whose members are
    compared with each other.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for same, ids, sides in pieces(batches):
            nearest = [Nearest(ids[0], k)] * 2 if same else [Nearest(members, k) for members in ids]
            if _is_sparse(ids, sides):
                for row, column, sim, support in _sort_products(sides, len(ids[1]), same, corated):
                    if not same:
                        nearest[1].add(column, ids[0][row], sim, support)
                    nearest[0].add(row, ids[1][column], sim, support)
            else:
                for product, offsets in _sum_tiles(sides, ids, same, corated, min(size, max(map(len, ids)))):
                    product.offer(nearest, offsets)
            for found in nearest[:1] if same else nearest:
                yield found.batch()
    return search


def link_pieces(corated: bool = False, size: int = TILE_MEMBERS, pieces=_one_piece):
    """For ``mapInArrow``: all linked members of each piece as ``LINKED``, each two once; rows as in ``search_pieces``."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for same, ids, sides in pieces(batches):
            if _is_sparse(ids, sides):
                found = _sort_products(sides, len(ids[1]), same, corated)
            else:
                found = (product.linked(offsets) for product, offsets
                         in _sum_tiles(sides, ids, same, corated, min(size, max(map(len, ids)))))
            for row, column, sim, support in found:
                if same:
                    once = row < column
                    row, column, sim, support = row[once], column[once], sim[once], support[once]
                for i in range(0, len(row), ROWS_AT_ONCE):
                    some = slice(i, i + ROWS_AT_ONCE)
                    a, b = ids[0][row[some]], ids[1][column[some]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (np.minimum(a, b), np.maximum(a, b), sim[some], support[some])],
                                                     ["src_id", "dst_id", "sim", "support"])
    return link


def _in_pieces(entries: DataFrame, member: str, shared: str, value: Column) -> DataFrame:
    """``same, first, second``: every two packed blocks of interactions, and each block with itself."""
    present = entries.where(F.col(member).isNotNull() & F.col(shared).isNotNull())
    entries = written_once(present.select(F.col(member).alias("id"), F.col(shared).alias("key"), value.cast("double").alias("value")),
                           "interactions")
    blocks = block_count(entries.count(), BLOCK_ENTRIES, entries.sparkSession.sparkContext.defaultParallelism)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    packed = written_once(entries.select(block.alias("part"), "key", block.alias("block"), "id", "value").repartitionById(blocks, F.col("part"))
                          .mapInArrow(_pack, "block int, packed binary"), "blocks")
    # One side has a block in each partition, so that there are tasks enough.
    first = packed.select(F.col("block").alias("_low"), F.col("packed").alias("first")).repartitionById(blocks, F.col("_low"))
    second = packed.select(F.col("block").alias("_high"), F.col("packed").alias("second"))
    return (first.join(second.hint("shuffle_replicate_nl"), F.col("_low") <= F.col("_high"))
            .select((F.col("_low") == F.col("_high")).alias("same"), "first", "second"))


def nearest_members(entries: DataFrame, member: str, shared: str, value: Column, k: int,
                    corated: bool = False, block_members: int = TILE_MEMBERS) -> DataFrame:
    """``src_id, dst_id, sim, support, rank``: the ``k`` nearest other members of every ``member``.

    ``entries`` has one row per ``(member, shared)``.  The similarity is the
    sum of the products of both values over all ``shared`` ids that the two have
    in common; with ``corated`` it is divided by the norms over these same
    ids, and 0.0 if one of them is 0.  ``support`` counts the common ids;
    members without any are never neighbours.  Ties go to the lower id.
    ``block_members`` is the most members on a side of a dense tile.
    """
    found = _in_pieces(entries, member, shared, value).mapInArrow(search_pieces(k, corated, block_members, _two_blocks), FOUND)
    return rank_top(found, "src_id", "score", "dst_id", k, decimals=None).drop("score")


def linked_members(entries: DataFrame, member: str, shared: str, value: Column,
                   corated: bool = False, block_members: int = TILE_MEMBERS) -> DataFrame:
    """``src_id, dst_id, sim, support`` of all members with a common ``shared`` id, ``src_id < dst_id``.

    Similarity and support are those of :func:`nearest_members`.  Each pair is
    summed in one place, so neither the pairs nor their sums are shuffled.
    """
    return _in_pieces(entries, member, shared, value).mapInArrow(link_pieces(corated, block_members, _two_blocks), LINKED)
