"""Packing of tokenised documents into sequences of a fixed length.

How documents fit together depends only on how many there are of each length,
so the plan is made from that histogram, which has at most `capacity` entries
however large the corpus is:

1. Lengths above an eighth of the capacity are sorted and grouped into groups
   of equal cardinality; each length is rounded up to the longest of its group
   (linear grouping).
2. For these few sizes, the best mix of sequence configurations is found by a
   linear program with column generation (Gilmore and Gomory), rounded down.
3. Each configuration is filled with the actual documents of its groups, which
   are no longer than the rounded sizes.
4. Documents left over and all small ones go, longest first, where they leave
   the least room; a new sequence is opened only when none has room.

Equal sequences are kept as one run with a count, so the plan stays small. Each
document then finds its place by its length and its number among the documents
of that length.

Defined cases: a null or empty text is one end token; a text longer than the
capacity is cut into full pieces and a last piece; ties and repeated rows are
packed like any others; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martwright.llm.numbering import number_within
from martwright.llm.tokens import text_encoder
from martwright.llm.words import map_texts

#: Groups of the large lengths.
GROUPS = 48


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits (unbounded knapsack)."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        with_one = value[room - sizes[fits]] + prices[fits]
        best = int(with_one.argmax())
        value[room], last[room] = value[room - 1], -2
        if with_one[best] > value[room]:
            value[room], last[room] = with_one[best], fits[best]
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0 and last[room] != -1:
        if last[room] == -2:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return float(value[capacity]), pattern


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """(count, items of each size) of whole sequences, from the linear program rounded down."""
    basis = np.diag((capacity // sizes).astype(float))
    for _ in range(20 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, pattern = _best_pattern(sizes, np.maximum(prices, 0), capacity)
        if value <= 1 + 1e-7:
            break
        counts, change = np.linalg.solve(basis, demand), np.linalg.solve(basis, pattern)
        ratio = np.where(change > 1e-9, counts / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = pattern
    counts = np.floor(np.linalg.solve(basis, demand) + 1e-7).astype(int)
    return [(int(c), basis[:, i].astype(int)) for i, c in enumerate(counts) if c > 0]


class Sequences:
    """Runs of equal sequences: how many, and the (length, count) of what each holds."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: dict[int, list[tuple[int, tuple]]] = {}
        self.rooms: list[int] = []

    def add(self, count: int, items: tuple) -> None:
        room = self.capacity - sum(length * n for length, n in items)
        if count and room not in self.by_room:
            insort(self.rooms, room)
        if count:
            self.by_room.setdefault(room, []).append((count, items))

    def best_fit(self, length: int, n: int) -> None:
        """Place n documents of one length where they leave the least room."""
        while n:
            at = bisect_left(self.rooms, length)
            if at == len(self.rooms):
                self.add(-(-n // (self.capacity // length)), ())
                continue
            room = self.rooms[at]
            count, items = self.by_room[room].pop()
            if not self.by_room[room]:
                del self.by_room[room], self.rooms[at]
            each = min(room // length, n)
            used = min(count, n // each)
            self.add(count - used, items)
            self.add(used, (*items, (length, each)))
            n -= used * each

    def runs(self) -> list[tuple[int, tuple]]:
        return [run for room in self.rooms for run in self.by_room[room]]


def plan(histogram: dict[int, int], capacity: int, groups: int = GROUPS) -> Sequences:
    """Sequences that hold histogram[length] documents of each length."""
    left = dict(histogram)
    packed = Sequences(capacity)
    packed.add(left.pop(capacity, 0), ((capacity, 1),))
    large = sorted((length for length in left if length > capacity // 8), reverse=True)
    total = sum(left[length] for length in large)
    if total:
        lengths = np.array(large)
        ends = np.cumsum([left[length] for length in large])
        group_of = (ends - 1) * groups // total  # equal cardinality, whole lengths
        members = [[int(x) for x in lengths[group_of == g]] for g in np.unique(group_of)]
        sizes = np.array([m[0] for m in members])
        demand = np.array([sum(left[x] for x in m) for m in members], float)
        for count, pattern in configurations(sizes, demand, capacity):
            slots = [g for g, n in enumerate(pattern) for _ in range(n)]
            while count:
                # The longest run for which every slot draws documents of one length.
                drawn = [next((x for x in members[g] if left[x]), 0) for g in slots]
                need = {x: drawn.count(x) for x in drawn if x}
                run = min([count, *(max(1, left[x] // k) for x, k in need.items())])
                items = []
                for x, k in need.items():
                    k = min(k, left[x] // run)
                    items.append((x, k))
                    left[x] -= run * k
                if not items:
                    break
                packed.add(run, tuple(items))
                count -= run
    for length in sorted(left, reverse=True):
        packed.best_fit(length, left[length])
    return packed


def _places(packed: Sequences) -> np.ndarray:
    """Rows (length, first number, documents per sequence, first sequence, offset), by length and number."""
    rows, placed, first = [], {}, 0
    for count, items in packed.runs():
        offset = 0
        for length, n in items:
            rows.append((length, placed.get(length, 0), n, first, offset))
            placed[length] = placed.get(length, 0) + count * n
            offset += length * n
        first += count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(
    documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The pieces of every document: id, piece, start, length and checksum of the token ids."""
    encode = text_encoder(documents.sparkSession, tokenizer_file, end_id)

    def cut(text: bytes) -> Iterator[tuple]:
        ids = encode(text)
        for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
            part = ids[at : at + 4 * capacity]
            yield piece, at // 4, len(part) // 4, zlib.crc32(part)

    added = "piece int, start bigint, length bigint, ids_crc32 bigint"
    return map_texts(documents, [id_col], text_col, cut, added)


def pack(pieces: DataFrame, capacity: int, length_col: str = "length", groups: int = GROUPS) -> DataFrame:
    """`pieces` with the sequence each goes to (`sequence_id`) and its `offset` there."""
    numbered = number_within(pieces, [length_col], "__number").checkpoint()
    histogram = {r[0]: r[1] for r in numbered.groupBy(length_col).count().collect()}
    places = _places(plan(histogram, capacity, groups))
    at = [pieces.columns.index(length_col), len(pieces.columns)]
    schema = T.StructType(pieces.schema.fields).add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] << 44 | places[:, 1]
        for batch in batches:
            length, number = (batch.column(i).to_numpy() for i in at)
            _, start, each, first, offset = places[np.searchsorted(keys, length << 44 | number, "right") - 1].T
            sequence, within = np.divmod(number - start, each)
            columns = [*batch.columns[:-1], pa.array(first + sequence), pa.array(offset + within * length)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return numbered.mapInArrow(place, schema)
