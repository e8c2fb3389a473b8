"""Pack tokenised documents into as few fixed-length sequences as possible.

Only lengths matter to packing, and there are at most as many lengths as a
sequence has tokens. So the documents are counted by length, the packing is
settled on those counts, and every document then takes its place by its length
and its number among documents of that length. The work on counts doesn't grow
with the data.

Large lengths are packed by linear grouping: sorted, cut into groups with
equally many documents, and rounded up to the largest of their group. With
these few sizes, the fullest combinations are found by dynamic programming and
used as often as the documents last. The actual documents then take the places of the
rounded ones, which leaves some room, and the small documents go
where they fit best. Several numbers of groups are tried, and 0 for best fit
by exact lengths alone; the fewest sequences win, and grouping wins ties.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.rows import map_rows, ranked
from chainlens.llm.tokens import WordEncoder
from chainlens.session import staged

#: Numbers of size groups to try, and the share of a sequence from which a document is large.
GROUPS, LARGE = (8, 16, 32, 64, 0), 1 / 8

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long"

#: ``(length, first, end, sequence, offset)``: the documents ``first`` to ``end`` of a
#: length lie at ``offset`` of ``sequence``, ``sequence + 1`` and so on.
Run = tuple[int, int, int, int, int]


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """The documents' ids, ``end_id`` after each, cut into pieces of ``size`` where longer.

    A null text counts as empty and gives one piece that holds only ``end_id``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        encoder, end = WordEncoder(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = encoder.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at : at + 4 * size]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield rows

    return map_rows(docs.select("doc_id", "text"), PIECES, cut)


class _Open:
    """Sequences with room, as runs ``(first sequence, number)`` by their free tokens."""

    def __init__(self, size: int):
        self.size, self.next = size, 0
        self.runs: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.free: list[int] = []

    def new(self, n: int) -> int:
        self.next += n
        return self.next - n

    def add(self, free: int, first: int, n: int) -> None:
        if n and free:
            if not self.runs[free]:
                insort(self.free, free)
            self.runs[free].append((first, n))

    def best(self, length: int, n: int) -> tuple[int, int, int]:
        """Up to ``n`` sequences with the least room for ``length``: ``(free, first, number)``, or new ones."""
        at = bisect_left(self.free, length)
        if at == len(self.free):
            # What is new is used up by documents of this length, as many to a sequence as fit.
            each = self.size // length
            return self.size, self.new(max(1, n // each)), max(1, n // each)
        free = self.free[at]
        first, held = self.runs[free].pop()
        if held > n:
            self.runs[free].append((first + n, held - n))
        elif not self.runs[free]:
            del self.free[at]
        return free, first, min(held, n)


def _fullest(sizes: dict[int, int], room: int) -> dict[int, int]:
    """The combination of at most ``sizes[s]`` documents of each size ``s`` that fills ``room`` best."""
    reached: dict[int, tuple[int, int]] = {0: (0, 0)}  # fill: (its last size, how many of it)
    for size in sorted(sizes, reverse=True):
        for fill in sorted(reached):
            for k in range(1, min(sizes[size], (room - fill) // size) + 1):
                reached.setdefault(fill + k * size, (size, k))
    fill, combination = max(reached), {}
    while fill:
        size, k = reached[fill]
        combination[size] = combination.get(size, 0) + k
        fill -= size * k
    return combination


def _grouped(counts: dict[int, int], groups: int) -> dict[int, list[list[int]]]:
    """Equally many documents to a group; by the group's largest length its ``[length, first, number]``, longest first."""
    out, rounded, held = {}, 0, 0
    each = -(-sum(counts.values()) // max(1, groups))
    for length in sorted(counts, reverse=True):
        first, left = 0, counts[length]
        while left:
            if not rounded or held == each:
                rounded, held = length, 0
            n = min(left, each - held)
            out.setdefault(rounded, []).append([length, first, n])
            first, left, held = first + n, left - n, held + n
    return out


def pack_counts(counts: dict[int, int], size: int, groups: int) -> tuple[int, list[Run]]:
    """The number of sequences and where the documents of each length go."""
    plan: list[Run] = []
    bins = _Open(size)
    whole = counts.get(size, 0)
    if whole:
        plan.append((size, 0, whole, bins.new(whole), 0))
    grouped = {s: n for s, n in counts.items() if groups and LARGE * size <= s < size}
    large = _grouped(grouped, groups)
    left = {s: sum(n for _, _, n in parts) for s, parts in large.items()}
    while left:
        combination = _fullest(left, size)
        times = min(left[s] // k for s, k in combination.items())
        runs = [(bins.new(times), times, 0)]  # first sequence, number, tokens used
        for rounded, k in combination.items():
            left[rounded] -= k * times
            if not left[rounded]:
                del left[rounded]
            for _ in range(k):
                after = []
                for first, n, used in runs:
                    while n:
                        part = large[rounded][0]
                        m = min(n, part[2])
                        plan.append((part[0], part[1], part[1] + m, first, used))
                        after.append((first, m, used + part[0]))
                        part[1], part[2], first, n = part[1] + m, part[2] - m, first + m, n - m
                        if not part[2]:
                            large[rounded].pop(0)
                runs = after
        for first, n, used in runs:
            bins.add(size - used, first, n)
    for length in sorted((s for s in counts if s < size and s not in grouped), reverse=True):
        done = 0
        while done < counts[length]:
            free, first, n = bins.best(length, counts[length] - done)
            k = max(1, min(free // length, (counts[length] - done) // n))
            for i in range(k):
                plan.append((length, done, done + n, first, size - free + i * length))
                done += n
            bins.add(free - k * length, first, n)
    return bins.next, plan


def fewest_sequences(counts: dict[int, int], size: int, groups: tuple[int, ...] = GROUPS) -> tuple[int, list[Run]]:
    """The result of :func:`pack_counts` with the fewest sequences; of equal ones, that of the first number of groups."""
    return min((pack_counts(counts, size, g) for g in groups), key=lambda x: x[0])


def packed(
    docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1, groups: tuple[int, ...] = GROUPS
) -> DataFrame:
    """One row per piece of each row of ``docs (doc_id, text)`` with its place in a sequence.

    ``tokenizer`` is the path of the tokenizer's file on every worker. Each document's ids are
    followed by ``end_id``; only documents longer than ``size`` are cut.
    ``start`` counts the document's ids before the piece and ``ids_crc32`` is the checksum of its ids.
    Sequences are filled from offset 0 without gaps.
    """
    pieces = staged(token_pieces(docs, tokenizer, size, end_id), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    _, plan = fewest_sequences(counts, size, groups)
    runs = docs.sparkSession.createDataFrame(
        plan, "of_length int, first long, end long, sequence long, offset long"
    )
    numbered = ranked(pieces, "length", ["doc_id", "piece", "ids_crc32"], "at")
    # The plan's size is bounded by the number of lengths, not by the data.
    place = (F.col("length") == F.col("of_length")) & (F.col("at") >= F.col("first")) & (F.col("at") < F.col("end"))
    return numbered.join(F.broadcast(runs), place).select(
        "doc_id",
        "piece",
        "start",
        F.col("length").cast("long").alias("length"),
        "ids_crc32",
        (F.col("sequence") + F.col("at") - F.col("first")).alias("sequence_id"),
        "offset",
    )
