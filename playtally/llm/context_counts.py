"""Counts of each (context, byte) cell, in a materialized table that scales with the corpus.

Texts are scanned once to count events, and cell counts are derived from the event counts. Frequent
cells are looked up in a broadcast table. For the rest, each piece (a batch of input rows) sends
deduplicated lookup requests to the owning shards, so a common context never becomes a hot key.
Pieces are staged in a bucketed table, so only the requests and responses are shuffled.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm.context_mixing import EventOdds, LogOddsFn, pack_log_odds
from playtally.llm.contexts import Blocks, ContextSettings
from playtally.llm.perfect_hash import (
    PerfectHash,
    find_min_count_threshold,
    hash_to_shard,
)
from playtally.llm.tallies import (
    RUN_SCHEMA,
    StoredTally,
    Tally,
    merge_tallies,
    split_into_runs,
    counted,
    count_run_keys,
    pack_slices,
    find_run_starts,
    shard_tallies,
    unpack_slices,
)
from playtally.llm.tasks import iter_text_chunks, split_on_value_change, share
from playtally.llm.words import (
    HASH_MULTIPLIER,
    lengths_to_run_ids,
    concat_ranges,
    lengths_to_offsets,
)
from playtally.sources.workspace import bucketed, materialize, stored_briefly

PIECES_SCHEMA = "rows binary, asked binary"

# Event keys are events multiplied by an odd constant, which balances the shards and is invertible.
_INVERSE_MULTIPLIER = np.uint64(pow(int(HASH_MULTIPLIER), -1, 1 << 64))
_SORTED_AT_ONCE = 1 << 21
_PENDING_KEYS = 1 << 21
_SHARD_KEYS = 1 << 20
_CHUNK = 1 << 14
_CACHE_BITS = 18
_BIT_LENGTHS = np.array([byte.bit_length() for byte in range(256)])

_REQUEST_SCHEMA = "shard long, size long, keys binary, piece long, place long"
_RESPONSE_SCHEMA = "piece long, place long, odds binary"


def decode_event_keys(keys: np.ndarray) -> np.ndarray:
    """Convert keys produced by ``count_events`` back to events."""
    return keys * _INVERSE_MULTIPLIER


def iter_event_tallies(texts: list[bytes]) -> Iterator[Tally]:
    """Yield partial tallies that together count every event in ``texts``."""
    return (
        Tally.of(events * HASH_MULTIPLIER)
        for events in Blocks(texts).events(_SORTED_AT_ONCE)
    )


def count_events(texts_df: DataFrame) -> StoredTally:
    """Count the events in the ``text`` column, treating null as an empty string."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            texts
            for batch in batches
            for _, texts in iter_text_chunks(batch["text"], _SORTED_AT_ONCE)
        )
        tallies = (tally for texts in chunks for tally in iter_event_tallies(texts))
        return shard_tallies(merge_tallies(tallies, _PENDING_KEYS), n_shards=1)

    with stored_briefly(texts_df.mapInArrow(count_partition, RUN_SCHEMA)) as partial_df:
        n_shards = count_run_keys(partial_df) // _SHARD_KEYS + 1
        return StoredTally.of(
            partial_df, lambda tallies: merge_tallies(tallies, _PENDING_KEYS), n_shards
        )


def most_frequent_event_per_slot(event_counts: StoredTally, bits: int) -> np.ndarray:
    """Return the most frequent event for each slot of an ``EventTable`` with 2^``bits`` slots."""

    def select_top_per_slot(keys: np.ndarray, counts: np.ndarray) -> Tally:
        slots = keys >> 64 - bits
        starts = find_run_starts(slots)
        max_counts = np.repeat(
            np.maximum.reduceat(counts, starts), np.diff(starts, append=len(keys))
        )
        top_idx = np.flatnonzero(counts == max_counts)
        top_idx = top_idx[find_run_starts(slots[top_idx])]
        return Tally(keys[top_idx], counts[top_idx])

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return shard_tallies(
            (select_top_per_slot(*counted(batch)) for batch in batches), n_shards=1
        )

    # Keys in the same slot are adjacent, so only slots at a run boundary have multiple candidates.
    candidates = event_counts.runs.mapInArrow(select_candidates, RUN_SCHEMA).toArrow()
    return decode_event_keys(
        select_top_per_slot(*Tally.merged([counted(candidates)])).keys
    )


def count_cells(event_counts: StoredTally, settings: ContextSettings) -> StoredTally:
    """Aggregate event counts by cell. The shard count scales with the number of distinct events."""

    def iter_cell_counts(event_tallies: Iterable[tuple]) -> Iterator[tuple]:
        for keys, counts in event_tallies:
            # Sorting by decoded event makes events that share a cell adjacent.
            decoded = Tally.merged([(decode_event_keys(keys), counts)])
            for cells in settings.cells(decoded.keys):
                starts = find_run_starts(cells)
                yield cells[starts], np.add.reduceat(decoded.counts, starts)

    def aggregate_by_cell(event_tallies: Iterable[tuple]) -> Iterator[Tally]:
        return merge_tallies(iter_cell_counts(event_tallies), _PENDING_KEYS)

    return StoredTally.of(
        event_counts.runs,
        aggregate_by_cell,
        2 * count_run_keys(event_counts.runs) // _SHARD_KEYS + 1,
    )


def _chunk_slices(length: int) -> Iterator[slice]:
    return (slice(start, start + _CHUNK) for start in range(0, length, _CHUNK))


class _Shard:
    """Complete counts for a subset of contexts. ``leave_out`` excludes the queried occurrence."""

    def __init__(
        self, runs: Iterable[pa.RecordBatch | pa.Table], leave_out: bool
    ) -> None:
        self.cells, self.counts = Tally.merged(map(counted, runs))
        self._leave_out = leave_out

    def log_odds(self, cells: np.ndarray) -> np.ndarray:
        """Compute packed log odds for ``cells``, including unseen ones."""
        odds = np.empty(len(cells), np.uint64)
        for chunk in _chunk_slices(len(cells)):
            queries = cells[chunk]
            starts = np.searchsorted(self.cells, queries & ~np.uint64(255))
            n_matches = (
                np.searchsorted(self.cells, queries | np.uint64(255), "right") - starts
            )
            query_idx = lengths_to_run_ids(n_matches)
            match_idx = concat_ranges(starts, n_matches)
            xor_lengths = _BIT_LENGTHS.take(
                (self.cells[match_idx] ^ queries[query_idx]).astype(np.uint8)
            )
            sums = np.bincount(
                xor_lengths * len(queries) + query_idx,
                self.counts[match_idx],
                9 * len(queries),
            )
            prefix_counts = (
                np.cumsum(sums.reshape(9, -1), axis=0)[::-1] - self._leave_out
            )
            odds[chunk] = pack_log_odds(queries, prefix_counts.clip(0))
        return odds

    @cached_property
    def _known(self) -> np.ndarray:
        return self.log_odds(self.cells)

    def take(self, cells: np.ndarray) -> np.ndarray:
        """Return ``log_odds(cells)``, caching the values of stored cells across requests."""
        if not len(self.cells):
            return np.zeros(len(cells), np.uint64)
        indices = np.searchsorted(self.cells[:-1], cells)
        odds = self._known[indices]
        is_unseen = self.cells[indices] != cells
        odds[is_unseen] = self.log_odds(cells[is_unseen])
        return odds


class FrequentCells:
    """Perfect hash table from frequent cells to log odds, with a small cache for the hottest."""

    def __init__(self, shards: pa.Table, n_shards: int, leave_out: bool) -> None:
        self.leave_out = leave_out
        self._hashing = PerfectHash.of_shards(shards, n_shards)
        self._entries = unpack_slices(shards["entries"]).reshape(-1, 2)
        self._cache = np.zeros((1 << _CACHE_BITS, 2), np.uint64)
        # Empty slots must hold a key that hashes elsewhere. Cell 0 would falsely match slot 0.
        self._cache[0, 0] = 1
        magnitudes = unpack_slices(shards["magnitudes"], np.uint8)
        for magnitude in np.flatnonzero(np.bincount(magnitudes)):
            entries = self._entries[magnitudes == magnitude]
            slots, first_idx = np.unique(
                self._cache_slots(entries[:, 0]), return_index=True
            )
            self._cache[slots] = entries[first_idx]

    @staticmethod
    def _cache_slots(cells: np.ndarray) -> np.ndarray:
        slots = cells * HASH_MULTIPLIER
        slots >>= 64 - _CACHE_BITS
        return slots.view(np.int64)

    def find(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return log odds for ``cells`` and the indices of misses, whose odds are undefined."""
        entries = self._cache.take(self._cache_slots(cells), axis=0)
        odds = entries[:, 1].copy()
        miss_idx = np.flatnonzero(entries[:, 0] != cells)
        if len(self._entries):
            uncached_cells = cells.take(miss_idx)
            entries = self._entries.take(self._hashing.slots(uncached_cells), axis=0)
            odds[miss_idx] = entries[:, 1]
            miss_idx = miss_idx[entries[:, 0] != uncached_cells]
        return odds, miss_idx

    def event_odds(self, events: np.ndarray, settings: ContextSettings) -> EventOdds:
        """Precompute odds for ``most_frequent_event_per_slot`` events with only frequent cells."""
        odds = settings.cells(events)
        all_frequent = np.ones(len(events), bool)
        for context_row in odds:
            context_row[:], miss_idx = self.find(context_row)
            all_frequent[miss_idx] = False
        return EventOdds(events[all_frequent], odds[:, all_frequent], settings)


def _collect_frequent_cells(
    counts: StoredTally, max_cells: int, leave_out: bool
) -> FrequentCells:
    def compute_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            histogram = np.unique(
                unpack_slices(batch["counts"], np.int64), return_counts=True
            )
            yield pa.record_batch(list(histogram), ["count", "n"])

    histogram_df = counts.runs.select("counts").mapInArrow(
        compute_histograms, "count long, n long"
    )
    threshold = find_min_count_threshold(
        histogram_df.groupBy("count").sum("n").collect(), max_cells
    )

    def build_shard_index(runs: pa.Table) -> pa.Table:
        shard = _Shard([runs], leave_out)
        cells, counts = (
            values[shard.counts >= threshold] for values in (shard.cells, shard.counts)
        )
        perfect_hash = PerfectHash.over(cells)
        order = np.argsort(perfect_hash.slots(cells))
        columns = {
            "pilots": pa.ListArray.from_arrays([0, len(cells)], perfect_hash.pilots),
            "entries": pack_slices(
                np.column_stack([cells, shard.log_odds(cells)])[order].ravel(), [0]
            ),
            "magnitudes": pack_slices(np.log2(counts[order]).astype(np.uint8), [0]),
        }
        return pa.table({"shard": runs["shard"][:1], **columns})

    schema = "shard long, pilots array<int>, entries binary, magnitudes binary"
    shards = (
        counts.runs.groupBy("shard").applyInArrow(build_shard_index, schema).toArrow()
    )
    return FrequentCells(shards.sort_by("shard"), counts.n_shards, leave_out)


def _serve_lookup_requests(
    batches: Iterator[pa.RecordBatch], leave_out: bool
) -> Iterator[pa.RecordBatch]:
    """Look up log odds. Input must be sorted by shard, with runs (null piece) before requests."""
    segments = (
        rows for batch in batches for rows in split_on_value_change(batch, "shard")
    )
    for _, shard_segments in groupby(segments, lambda rows: rows["shard"][0].as_py()):
        runs, shard = [], None
        for rows in shard_segments:
            n_runs = rows["piece"].null_count
            runs += [rows[:n_runs]] if n_runs else []
            if len(requests := rows[n_runs:]):
                shard = shard or _Shard(runs, leave_out)
                odds = shard.take(unpack_slices(requests["keys"]))
                responses = pack_slices(
                    odds, lengths_to_offsets(requests["size"].to_numpy())
                )
                yield requests.select(["piece", "place"]).append_column(
                    "odds", responses
                )


def _build_lookup_requests(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    for piece in (
        rows for batch in batches for rows in split_on_value_change(batch, "piece")
    ):
        cells = unpack_slices(piece["asked"])
        runs = split_into_runs(hash_to_shard(cells, n_shards), keys=cells)
        runs = runs.append_column("piece", pa.repeat(piece["piece"][0], len(runs)))
        yield runs.append_column(
            "place", pa.array(lengths_to_offsets(runs["size"].to_numpy()))
        )


# Takes a piece's rows and the events it will look up, and returns one ``PIECES_SCHEMA`` row.
PackFn = Callable[[pa.Table, np.ndarray], pa.Table]


@dataclass(frozen=True)
class ContextCounts:
    """Cell counts and the settings they were computed with."""

    cells: StoredTally
    settings: ContextSettings

    def frequent(self, leave_out: bool = False) -> FrequentCells:
        """Collect the most frequent cells for broadcasting.

        Set ``leave_out`` for leave-one-out predictions on events already included in the counts.
        """
        return _collect_frequent_cells(
            self.cells, 2**self.settings.slot_bits, leave_out
        )

    def map_pieces(
        self,
        build_pieces: Callable[[PackFn], DataFrame],
        process_piece: Callable[[pa.Table, LogOddsFn], pa.Table],
        schema: str,
        frequent_cells: FrequentCells,
    ) -> DataFrame:
        """Call ``process_piece`` with each piece and a log odds lookup, and materialize the output.

        ``build_pieces`` must serialize each piece with the ``PackFn`` it receives. The
        ``leave_out`` setting of ``frequent_cells`` applies to all cells.
        """
        runs_df = self.cells.runs
        n_shards = self.cells.n_shards
        settings = self.settings
        frequent_bc = share(runs_df.sparkSession, frequent_cells)
        leave_out = frequent_cells.leave_out

        def pack_piece(rows: pa.Table, events: np.ndarray) -> pa.Table:
            chunks = (
                settings.cells(events[chunk]).ravel()
                for chunk in _chunk_slices(len(events) or 1)
            )
            rare_cells = np.concatenate(
                [cells[frequent_bc.value.find(cells)[1]] for cells in chunks]
            )
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd")
            with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
                writer.write(rows)
            lookup_keys = pack_slices(Tally.of(rare_cells).keys, [0])
            return pa.table(
                {"rows": [sink.getvalue().to_pybytes()], "asked": lookup_keys}
            )

        def unpack_and_process(piece: pa.Table, responses: pa.Table) -> pa.Table:
            # Arrow's memory pool would otherwise retain allocations from earlier pieces.
            pa.default_memory_pool().release_unused()
            lookup_keys = unpack_slices(piece["asked"])
            lookup_odds = np.append(
                unpack_slices(responses.sort_by("place")["odds"]), np.uint64(0)
            )

            def get_log_odds(cells: np.ndarray) -> np.ndarray:
                odds, miss_idx = frequent_bc.value.find(cells.ravel())
                odds[miss_idx] = lookup_odds[
                    np.searchsorted(lookup_keys, cells.take(miss_idx))
                ]
                return odds.reshape(cells.shape)

            return process_piece(
                pa.ipc.open_stream(piece["rows"][0].as_buffer()).read_all(),
                get_log_odds,
            )

        pieces_df = build_pieces(pack_piece).withColumn(
            "piece", F.monotonically_increasing_id()
        )
        with bucketed(pieces_df, "piece") as bucketed_df:
            keys_df = bucketed_df.select("piece", "asked")
            requests_df = keys_df.mapInArrow(
                lambda batches: _build_lookup_requests(batches, n_shards),
                _REQUEST_SCHEMA,
            )
            responses_df = (
                runs_df.unionByName(requests_df, allowMissingColumns=True)
                .repartition("shard")
                .sortWithinPartitions("shard", F.col("piece").isNotNull())
                .mapInArrow(
                    lambda batches: _serve_lookup_requests(batches, leave_out),
                    _RESPONSE_SCHEMA,
                )
            )
            cogrouped = bucketed_df.groupBy("piece").cogroup(
                responses_df.groupBy("piece")
            )
            result_df = materialize(cogrouped.applyInArrow(unpack_and_process, schema))
        frequent_bc.destroy()
        return result_df
