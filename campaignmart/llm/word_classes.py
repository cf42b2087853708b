"""Exchange clustering: learn word classes that maximise the likelihood of a class bigram model.

The exchange algorithm (Kneser and Ney, 1993) moves each word to the class that gives the highest likelihood. As in the
distributed variant (Uszkoreit and Brants, 2008), tasks evaluate moves for many words in parallel against the same class
counts, which are then recomputed. Only class assignments and class transition counts are collected to the driver.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignmart.llm.arrays import run_bounds, split_words, slice_text_batches
from campaignmart.llm.frames import stage

Batches = Iterable[pa.RecordBatch]
# (unit id, neighbour ids in ascending order, count per neighbour)
NeighbourRow = tuple[int, np.ndarray, np.ndarray]

# Unit id of the token that marks the start and end of a text, and the id of the class reserved for that unit.
BOUNDARY = 0
SUFFIX_CHARS = 3

_NEIGHBOURS_SCHEMA = "unit long, size long, neighbours binary, counts binary"
_PAIRS_AT_ONCE = 1 << 22
_PAIRS_PER_PIECE = 1 << 18
_ROWS_PER_BATCH = 64
# Approximate fan-in of the tree aggregation: the number of partial rows a task sums per unit.
_ROWS_PER_SUM = 4096
# Strides for subsampling the proposed moves: each pass tries all moves, every second move, and so on.
_MOVE_STRIDES = (1, 2, 4, 16)


@dataclass(frozen=True)
class Units:
    """Vocabulary of clustering units. A unit is either a frequent word or all rare words that share a suffix.

    A rare word has too few neighbours to cluster on its own, and an unseen word has none. Unit ids are assigned in
    order: the boundary token, `words`, the suffixes in `endings`, and a fallback unit for all other suffixes.
    """

    words: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return len(self.words) + len(self.endings) + 2

    def of(self, words: pa.Array) -> np.ndarray:
        ids = pc.index_in(words, self.words).fill_null(-1).to_numpy() + 1
        is_rare = ids == 0
        suffixes = pc.utf8_slice_codeunits(words.filter(is_rare), -SUFFIX_CHARS)
        ids[is_rare] = (
            1
            + len(self.words)
            + pc.index_in(suffixes, self.endings)
            .fill_null(len(self.endings))
            .to_numpy()
        )
        return ids


def bigrams(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-word values to (previous, current) bigram arrays, padding each text with `BOUNDARY` at both ends."""
    return np.insert(values, offsets[:-1], BOUNDARY), np.insert(
        values, offsets[1:], BOUNDARY
    )


def exchange_classes(
    texts: DataFrame, n_tokens: int, units: Units, n_classes: int, passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class and the class transition counts over `texts`, which contain `n_tokens` tokens.

    Classes are initialised round-robin in frequency order. Moves that each improve the likelihood can conflict when
    applied together, so every pass also evaluates progressively smaller subsets, down to the single best move, and
    keeps the assignment with the highest likelihood.
    """
    table = stage(neighbour_table(texts, n_tokens, units))
    classes = np.append(BOUNDARY, np.arange(len(units) - 1) % (n_classes - 1) + 1)
    (transitions,) = _count_transitions(table, [classes], n_classes)
    for _ in range(passes):
        propose = partial(_propose_moves, classes=classes, transitions=transitions)
        moves = table.mapInArrow(
            propose, "unit long, target long, gain double"
        ).toArrow()
        if not len(moves):
            break
        candidates = list(_candidate_assignments(classes, moves))
        candidate_counts = _count_transitions(table, candidates, n_classes)
        best_idx = np.argmax([log_likelihood(counts) for counts in candidate_counts])
        classes = candidates[best_idx]
        transitions = candidate_counts[best_idx]
    return classes, transitions


def neighbour_table(texts: DataFrame, n_tokens: int, units: Units) -> DataFrame:
    """Build one packed row of neighbour counts per unit. Use `neighbour_rows` to unpack the rows.

    Every task emits partial counts for the frequent units, so they are summed by tree aggregation, with fewer salts at
    each level.
    """
    rows = texts.select("text").mapInArrow(
        partial(_count_neighbours, units=units), _NEIGHBOURS_SCHEMA
    )
    n_salts = max(2 * n_tokens / _PAIRS_AT_ONCE, 1)
    while True:
        n_salts = math.ceil(n_salts / _ROWS_PER_SUM)
        # A retried task may split its counts across rows differently, so all of its rows must get the same salt.
        salted = rows.withColumn("salt", F.spark_partition_id() % n_salts).repartition(
            "unit", "salt"
        )
        rows = salted.sortWithinPartitions("unit").mapInArrow(
            partial(_sum_neighbour_counts, n_units=len(units)), _NEIGHBOURS_SCHEMA
        )
        if n_salts == 1:
            return rows


def neighbour_rows(batches: Batches) -> Iterator[NeighbourRow]:
    """Unpack rows of neighbour counts. Successors use their unit id; predecessor ids are offset by `len(units)`."""
    for batch in batches:
        for unit, size, *buffers in zip(
            *batch.select(["unit", "size", "neighbours", "counts"]).to_pydict().values()
        ):
            yield unit, *(
                np.frombuffer(buf, f"u{len(buf) // size}").astype(np.int64)
                for buf in buffers
            )


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training log-likelihood."""
    return float(
        _n_log_n(transitions).sum() - 2 * _n_log_n(transitions.sum(axis=1)).sum()
    )


def move_gains(
    transitions: np.ndarray,
    own: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the change in `log_likelihood` from moving one unit from its current class `own` to each class.

    `outgoing` and `incoming` count the unit's successors and predecessors by class, excluding the unit itself.
    `self_loops` is the number of times the unit follows itself.
    """
    base = transitions.astype(np.float64)
    base[own] -= outgoing
    base[:, own] -= incoming
    base[own, own] -= self_loops
    base_terms = _n_log_n(base)
    totals = base.sum(axis=1) + incoming
    deltas = (
        _n_log_n(base + outgoing)
        - base_terms
        + (_n_log_n(base + incoming[:, None]) - base_terms).T
    )
    np.fill_diagonal(
        deltas,
        _n_log_n(base.diagonal() + outgoing + incoming + self_loops)
        - base_terms.diagonal(),
    )
    gains = deltas.sum(axis=1) - 2 * (
        _n_log_n(totals + outgoing.sum() + self_loops) - _n_log_n(totals)
    )
    return gains - gains[own]


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _count_neighbours(batches: Batches, units: Units) -> Iterator[pa.RecordBatch]:
    """Yield partial neighbour counts, buffering a bounded number of word pairs at a time."""
    width, pair_buffer = 2 * len(units), []
    for batch in slice_text_batches(batches):
        words, offsets = split_words(pc.ascii_lower(batch["text"]))
        previous, current = bigrams(
            units.of(words).astype(np.min_scalar_type(len(units) * width)), offsets
        )
        pair_buffer += [
            previous * width + current,
            current * width + previous + len(units),
        ]
        if sum(map(len, pair_buffer)) >= _PAIRS_AT_ONCE:
            yield from _neighbour_batches(_count_pairs(pair_buffer, width))
            pair_buffer = []
    if pair_buffer:
        yield from _neighbour_batches(_count_pairs(pair_buffer, width))


def _count_pairs(pair_buffer: list[np.ndarray], width: int) -> Iterator[NeighbourRow]:
    all_pairs = np.concatenate(pair_buffer)
    all_pairs.sort()
    for pairs in np.split(
        all_pairs, range(_PAIRS_PER_PIECE, len(all_pairs), _PAIRS_PER_PIECE)
    ):
        bounds = run_bounds(pairs)
        (unit_ids, neighbours), counts = np.divmod(pairs[bounds[:-1]], width), np.diff(
            bounds
        )
        for start, end in pairwise(run_bounds(unit_ids).tolist()):
            yield int(unit_ids[start]), neighbours[start:end], counts[start:end]


def _sum_neighbour_counts(batches: Batches, n_units: int) -> Iterator[pa.RecordBatch]:
    """Sum each unit's partial counts in one streaming pass. The input must be sorted by unit."""

    def sum_by_unit() -> Iterator[NeighbourRow]:
        for unit, rows in groupby(neighbour_rows(batches), key=itemgetter(0)):
            totals = np.zeros(2 * n_units, np.int64)
            for _, neighbours, counts in rows:
                totals[neighbours] += counts
            nonzero_ids = np.flatnonzero(totals > 0)
            yield unit, nonzero_ids, totals[nonzero_ids]

    return _neighbour_batches(sum_by_unit())


def _neighbour_batches(rows: Iterable[NeighbourRow]) -> Iterator[pa.RecordBatch]:
    """Batch rows, packing each array as bytes of the smallest dtype that fits so Spark shuffles it without decoding."""

    def pack(values: np.ndarray) -> bytes:
        return values.astype(np.min_scalar_type(values.max())).tobytes()

    packed_rows = (
        {
            "unit": unit,
            "size": len(counts),
            "neighbours": pack(neighbours),
            "counts": pack(counts),
        }
        for unit, neighbours, counts in rows
    )
    while chunk := list(islice(packed_rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)


def _candidate_assignments(
    classes: np.ndarray, moves: pa.Table
) -> Iterator[np.ndarray]:
    moves = moves.sort_by([("gain", "descending"), ("unit", "ascending")])
    for stride in (*_MOVE_STRIDES, len(moves)):
        candidate = classes.copy()
        candidate[moves["unit"].to_numpy()[::stride]] = moves["target"].to_numpy()[
            ::stride
        ]
        yield candidate


def _count_transitions(
    table: DataFrame, assignments: list[np.ndarray], n_classes: int
) -> np.ndarray:
    """Compute the class transition count matrix for every assignment in a single pass."""
    shape = (len(assignments), n_classes, n_classes)

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        matrices = np.zeros(shape)
        for unit, neighbours, counts in neighbour_rows(batches):
            n_successors = np.searchsorted(neighbours, len(assignments[0]))
            successors = neighbours[:n_successors]
            counts = counts[:n_successors].astype(np.float64)
            for matrix, classes in zip(matrices, assignments):
                matrix[classes[unit]] += np.bincount(
                    classes[successors], counts, n_classes
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(matrices), "count": matrices[matrices > 0]}
        )

    totals = (
        table.mapInArrow(count_partition, "cell long, count double")
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
    )
    totals = totals.toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["count"].to_numpy(), np.prod(shape)
    ).reshape(shape)


def _propose_moves(
    batches: Batches, classes: np.ndarray, transitions: np.ndarray
) -> Iterator[pa.RecordBatch]:
    n_classes, moves = len(transitions), []
    neighbour_classes = np.concatenate([classes, classes + n_classes])
    for unit, neighbours, counts in neighbour_rows(batches):
        if unit == BOUNDARY:
            continue
        current_class = classes[unit]
        self_loops = counts[neighbours == unit].sum()
        class_counts = np.bincount(
            neighbour_classes[neighbours], counts, 2 * n_classes
        ).reshape(2, n_classes)
        class_counts[:, current_class] -= self_loops
        gains = move_gains(transitions, current_class, *class_counts, self_loops)
        gains[BOUNDARY] = 0
        if gains.max() > 1e-6:
            moves.append(
                {
                    "unit": unit,
                    "target": int(gains.argmax()),
                    "gain": float(gains.max()),
                }
            )
    if moves:
        yield pa.RecordBatch.from_pylist(moves)
