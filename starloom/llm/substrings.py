"""Exact substring deduplication across documents using sharded suffix arrays.

A *window* is a substring of the minimum match length within one document. A suffix array over the whole corpus
is too large for one task, so windows are partitioned such that identical windows land in the same shard:

1. Documents are hash-partitioned into *blocks* of a few megabytes. A window's *anchor* is its minimizer, the
   minimum hash of its shorter substrings. Identical windows share an anchor, and adjacent windows usually do.
2. Each block emits its distinct anchors. If an anchor occurs only once in the corpus, its windows are unique.
   Every other anchor is assigned a *home*: the region of the corpus where it first occurs.
3. Windows are shuffled to shards by their anchor's home. The windows of a duplicated passage share a home, so
   they are shuffled as one contiguous text segment.
4. Each shard finds identical windows by interval expansion on a Burrows-Wheeler transform.

To handle skew, the windows of a hot anchor are salted across *lanes*, one per salt value. Each lane marks all
copies of a window outside its earliest document as duplicates. Only the rest are then compared across lanes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, when, xxhash64

from starloom.llm.batches import (
    flatten_lists,
    get_list_lengths,
    columns_to_numpy,
    find_run_starts,
    hash_integers,
)
from starloom.llm.burrows_wheeler import (
    build_lcp_array,
    pack_byte_windows,
    build_suffix_array,
)
from starloom.llm.columns import text_or_empty

# Longer anchors produce fewer chance matches, but increase the number of anchors.
_ANCHOR_LENGTH_RATIO = 0.56
_HOME_BYTES = 1024
# Compute anchors in batches of this many windows so the working set fits in the CPU cache.
_WINDOW_BATCH_SIZE = 32 * _HOME_BYTES
_BLOCKS_PER_BUCKET = 3
_SHARDS_PER_BLOCK = 4

_ANCHORS_SCHEMA = (
    "bucket long, tags array<int>, places array<int>, counts array<int>, block long"
)
_HOMES_SCHEMA = (
    "block long, tags array<int>, homes array<long>, lanes array<int>, bucket long"
)
_SEGMENTS_SCHEMA = (
    "shard long, salted boolean, doc_id long, block long, start long, text binary"
)
_MATCHES_SCHEMA = "doc_id long, block long, start long, end long, window binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def deduplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = 2**22,
    copies_per_lane: int = 256,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (the UTF-8 length of the text), the maximal removed
    ``spans`` (byte offsets, end exclusive) and the ``kept`` bytes, which may be invalid UTF-8 if a span splits a
    character. Matches are computed on the original input and never cross document boundaries. ``block_bytes``
    and ``copies_per_lane`` only affect task size.

    Null text is treated as empty, and null ids sort last. Repeats within a document, or between rows with the
    same id, do not count as duplicates. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().cast("binary").alias("text"),
    )
    # Add a fixed overhead per row so that block size is bounded even when the texts are empty.
    num_blocks = math.ceil(
        (texts.agg(F.sum(F.length("text") + 32)).first()[0] or 1) / block_bytes
    )
    plan = _DeduplicationPlan(
        min_length,
        math.ceil(num_blocks / _BLOCKS_PER_BUCKET),
        num_blocks * _SHARDS_PER_BLOCK,
        copies_per_lane,
    )
    # All three passes over the blocks reuse this shuffle.
    partitioned = texts.withColumn(
        "block", pmod(xxhash64("doc_id", "text"), lit(num_blocks))
    ).repartition("block")

    anchors = partitioned.groupBy("block").applyInArrow(
        lambda block: plan.report_anchors(block), _ANCHORS_SCHEMA
    )
    homes = (
        anchors.groupBy("bucket")
        .applyInArrow(lambda bucket: plan.assign_homes(bucket), _HOMES_SCHEMA)
        .groupBy("block")
    )
    segments = (
        partitioned.groupBy("block")
        .cogroup(homes)
        .applyInArrow(
            lambda block, block_homes: plan.cut_pieces(block, block_homes),
            _SEGMENTS_SCHEMA,
        )
    )
    matches = _resolve_salted_matches(
        segments.groupBy("shard").applyInArrow(
            lambda shard: plan.match_windows(shard), _MATCHES_SCHEMA
        )
    )
    return (
        partitioned.groupBy("block")
        .cogroup(matches.groupBy("block"))
        .applyInArrow(_remove_matched_spans, _RESULT_SCHEMA)
    )


def _resolve_salted_matches(matches: DataFrame) -> DataFrame:
    """Return the resolved matches, plus each lane's first copy of a ``window`` if another lane has an earlier one."""
    is_resolved = isnull("window")
    window_spec = Window.partitionBy(
        "window", when(is_resolved, xxhash64("block", "start"))
    )
    has_earlier_copy = col("doc_id") > F.min("doc_id").over(window_spec)
    return (
        matches.withColumn("repeated", is_resolved | has_earlier_copy)
        .filter("repeated")
        .select("block", "start", "end")
    )


class _ConcatenatedTexts:
    """A table's texts concatenated into one byte buffer, with per-row offsets."""

    def __init__(self, rows: pa.Table):
        self.text = b"".join(rows["text"].to_pylist())
        self.data = np.frombuffer(self.text, np.uint8)
        self.sizes = pc.binary_length(rows["text"]).to_numpy().astype(np.int64)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        self.ids = rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()

    def row_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, offsets, side="right")

    def begins_window(self, length: int) -> np.ndarray:
        """Return a mask of the offsets at which a window of ``length`` bytes fits within a single text."""
        window_counts = np.maximum(self.sizes - length + 1, 0)
        run_lengths = np.column_stack(
            [window_counts, self.sizes - window_counts]
        ).ravel()
        return np.repeat(np.tile([True, False], len(window_counts)), run_lengths)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return pa.array(
            [
                self.text[start:end]
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            pa.binary(),
        )


def _in_order(block: pa.Table) -> pa.Table:
    """Sort a block deterministically so that byte offsets are stable across passes and task retries."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


@dataclass(frozen=True)
class _DeduplicationPlan:
    """Executor-side deduplication steps and the sizing parameters they must share."""

    length: int
    buckets: int
    shards: int
    copies_per_lane: int

    def report_anchors(self, block: pa.Table) -> pa.Table:
        """Return the block's distinct anchors with their first positions and counts, one row per bucket."""
        anchors, starts, _ = self._runs(_ConcatenatedTexts(_in_order(block)))
        anchors, first_positions, counts = _aggregate_by_key(
            anchors, starts // _HOME_BYTES, np.ones(len(starts), np.int64)
        )
        list_columns = {"tags": anchors, "places": first_positions, "counts": counts}
        grouped = _collect_lists_by_key(
            "bucket",
            anchors >> 32,
            {name: values.astype(np.int32) for name, values in list_columns.items()},
        )
        return grouped.append_column(
            "block", pa.repeat(block["block"][0], len(grouped))
        )

    def assign_homes(self, bucket: pa.Table) -> pa.Table:
        """Assign a home and a lane count to each repeated anchor, returning one row per block that contains any."""
        tags = flatten_lists(bucket["tags"])
        block_ids = np.repeat(
            bucket["block"].to_numpy(), get_list_lengths(bucket["tags"])
        )
        distinct_tags, homes, counts = _aggregate_by_key(
            tags,
            block_ids << 32 | flatten_lists(bucket["places"]),
            flatten_lists(bucket["counts"]).astype(np.int64),
        )
        distinct_tags, homes, counts = (
            values[counts > 1] for values in (distinct_tags, homes, counts)
        )
        repeated_idx, home_idx = _lookup_sorted(distinct_tags, tags)
        # Round up to a power of two so a passage's anchors get the same lanes despite slightly different counts.
        lane_counts = np.exp2(
            np.ceil(np.log2(np.ceil(counts / self.copies_per_lane)))
        ).astype(np.int32)
        list_columns = {
            "tags": tags[repeated_idx],
            "homes": homes[home_idx],
            "lanes": lane_counts[home_idx],
        }
        grouped = _collect_lists_by_key("block", block_ids[repeated_idx], list_columns)
        return grouped.append_column(
            "bucket", pa.repeat(bucket["bucket"][0], len(grouped))
        )

    def cut_pieces(self, block: pa.Table, homes: pa.Table) -> pa.Table:
        """Extract the segments of the block whose windows have repeated anchors, and assign each to a shard."""
        texts = _ConcatenatedTexts(_in_order(block))
        homes = homes.sort_by("bucket")
        anchors, starts, ends = self._runs(texts)
        bucket_ids = np.repeat(
            homes["bucket"].to_numpy(), get_list_lengths(homes["tags"])
        )
        repeated_idx, home_idx = _lookup_sorted(
            bucket_ids << 32 | flatten_lists(homes["tags"]).astype(np.uint32), anchors
        )
        starts = starts[repeated_idx]
        ends = ends[repeated_idx]
        lane_counts = flatten_lists(homes["lanes"])[home_idx].astype(np.uint64)
        row_idx = texts.row_at(starts)
        block_id = block["block"][0].as_py()
        salt = (
            hash_integers(
                hash_integers(row_idx + (block_id << 32))
                + (starts // _WINDOW_BATCH_SIZE).astype(np.uint64)
            )
            % lane_counts
        )
        shard_ids = (
            hash_integers(hash_integers(flatten_lists(homes["homes"])[home_idx]) + salt)
            % self.shards
        ).astype(np.int64)
        skipped_bytes = starts - np.cumsum(ends - starts) + (ends - starts)
        run_starts = find_run_starts(row_idx, shard_ids, lane_counts > 1, skipped_bytes)
        return pa.table(
            {
                "shard": shard_ids[run_starts],
                "salted": lane_counts[run_starts] > 1,
                "doc_id": texts.ids[row_idx[run_starts]],
                "block": np.full(len(run_starts), block_id),
                "start": starts[run_starts],
                "text": texts.slices(
                    starts[run_starts],
                    np.maximum.reduceat(ends, run_starts) + self.length - 1,
                ),
            }
        )

    def match_windows(self, shard: pa.Table) -> pa.Table:
        """Return byte ranges that also occur in an earlier document of the shard, plus unresolved salted windows."""
        segments = _ConcatenatedTexts(shard)
        is_window_start = segments.begins_window(self.length)
        is_duplicate = self._held_earlier(segments, is_window_start)
        duplicate_offsets = np.flatnonzero(is_duplicate)
        run_starts = find_run_starts(
            segments.row_at(duplicate_offsets),
            duplicate_offsets - np.arange(len(duplicate_offsets)),
        )
        is_salted, block_ids, block_offsets = columns_to_numpy(
            shard, "salted", "block", "start"
        )
        unresolved_offsets = np.flatnonzero(
            is_window_start & ~is_duplicate & np.repeat(is_salted, segments.sizes)
        )
        starts = np.concatenate([duplicate_offsets[run_starts], unresolved_offsets])
        ends = (
            np.concatenate(
                [np.maximum.reduceat(duplicate_offsets, run_starts), unresolved_offsets]
            )
            + self.length
        )
        windows = [
            pa.nulls(len(run_starts), pa.binary()),
            segments.slices(unresolved_offsets, unresolved_offsets + self.length),
        ]
        row_idx = segments.row_at(starts)
        shift = (block_offsets - segments.starts)[row_idx]
        columns = [
            segments.ids[row_idx],
            block_ids[row_idx],
            starts + shift,
            ends + shift,
            pa.concat_arrays(windows),
        ]
        return pa.table(columns, names=["doc_id", "block", "start", "end", "window"])

    def _held_earlier(
        self, segments: _ConcatenatedTexts, is_window_start: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the offsets that start a window also found in a document with a smaller id."""
        suffix_array = build_suffix_array(segments.data, self.length)
        lcp = build_lcp_array(segments.data[suffix_array - 1], self.length)
        interval_starts = np.flatnonzero(lcp < self.length)
        doc_ids = np.where(
            is_window_start,
            np.repeat(segments.ids, segments.sizes),
            np.iinfo(np.int64).max,
        )[suffix_array]
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids, interval_starts),
            np.diff(interval_starts, append=len(doc_ids)),
        )
        has_earlier_copy = np.zeros(len(doc_ids), bool)
        has_earlier_copy[suffix_array] = doc_ids > min_doc_ids
        return has_earlier_copy & is_window_start

    def _runs(
        self, texts: _ConcatenatedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start offset and end offset of each run of windows that share an anchor.

        An anchor is a bucket id followed by a 32-bit tag. A tag collision only shuffles a window unnecessarily.
        """
        is_window_start = texts.begins_window(self.length)
        region_ids = np.arange(_WINDOW_BATCH_SIZE, dtype=np.int32) // _HOME_BYTES
        runs = [np.empty((3, 0), np.int64)]
        for offset in range(0, len(texts.data) - self.length + 1, _WINDOW_BATCH_SIZE):
            minimizers = self._least_hashes(
                texts.data[offset : offset + _WINDOW_BATCH_SIZE + self.length - 1]
            )
            is_valid = is_window_start[offset : offset + len(minimizers)]
            doc_starts = (
                texts.starts[
                    slice(
                        *np.searchsorted(
                            texts.starts, [offset, offset + len(minimizers)]
                        )
                    )
                ]
                - offset
            )
            starts = np.sort(
                np.concatenate(
                    [
                        find_run_starts(
                            minimizers, is_valid, region_ids[: len(minimizers)]
                        ),
                        doc_starts,
                    ]
                )
            )
            ends = np.append(starts[1:], len(minimizers))
            anchors = (
                hash_integers(minimizers[starts]) % np.uint64(self.buckets << 32)
            ).astype(np.int64)
            runs.append(
                np.stack([anchors, starts + offset, ends + offset])[
                    :, is_valid[starts] & (starts < ends)
                ]
            )
        return tuple(np.concatenate(runs, axis=1))

    def _least_hashes(self, data: np.ndarray) -> np.ndarray:
        """Return each window's minimizer: the minimum hash of its anchor-length substrings."""
        anchor_length = max(round(self.length * _ANCHOR_LENGTH_RATIO), 1)
        words = pack_byte_windows(data)
        num_substrings = len(data) - anchor_length + 1
        hashes = hash_integers(
            words[:num_substrings] >> np.uint64(8 * (-anchor_length % 8))
        )
        for offset in range(anchor_length % 8 or 8, anchor_length, 8):
            hashes = hash_integers(hashes ^ words[offset : offset + num_substrings])
        num_covered = 1
        num_candidates = self.length - anchor_length + 1
        while num_covered < num_candidates:
            step = min(num_covered, num_candidates - num_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            num_covered = num_covered + step
        return hashes


def _remove_matched_spans(block: pa.Table, matches: pa.Table) -> pa.Table:
    """Merge each document's matches into spans and remove those spans from its text."""
    block = _in_order(block)
    texts = _ConcatenatedTexts(block)
    starts, ends = columns_to_numpy(matches.sort_by("start"), "start", "end")
    ends = np.maximum.accumulate(ends)
    row_idx = texts.row_at(starts)
    run_starts = find_run_starts(row_idx, np.cumsum(starts > np.roll(ends, 1)))
    starts = starts[run_starts]
    ends = np.maximum.reduceat(ends, run_starts)
    row_idx = row_idx[run_starts]
    list_offsets = np.searchsorted(row_idx, np.arange(len(block) + 1))
    deduplicated_texts = []
    for start, end, low, high in zip(
        texts.starts, texts.ends, list_offsets, list_offsets[1:]
    ):
        gaps = zip([start, *ends[low:high]], [*starts[low:high], end])
        deduplicated_texts.append(
            b"".join(texts.text[left:right] for left, right in gaps)
        )
    spans = pa.StructArray.from_arrays(
        [starts - texts.starts[row_idx], ends - texts.starts[row_idx]], ["start", "end"]
    )
    columns = [
        block["doc_id"],
        texts.sizes,
        pa.ListArray.from_arrays(list_offsets, spans),
        pa.array(deduplicated_texts, pa.binary()),
    ]
    return pa.table(columns, names=["doc_id", "n_bytes", "spans", "kept"])


def _aggregate_by_key(
    keys: np.ndarray, positions: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct keys, with the minimum position and total count of each."""
    order = np.argsort(keys)
    run_starts = find_run_starts(keys[order])
    return (
        keys[order[run_starts]],
        np.minimum.reduceat(positions[order], run_starts),
        np.add.reduceat(counts[order], run_starts),
    )


def _lookup_sorted(
    sorted_keys: np.ndarray, lookup_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``lookup_keys`` found in ``sorted_keys``, and their positions in ``sorted_keys``."""
    positions = np.searchsorted(sorted_keys, lookup_keys)
    in_bounds_idx = np.flatnonzero(positions < len(sorted_keys))
    matched_idx = in_bounds_idx[
        sorted_keys[positions[in_bounds_idx]] == lookup_keys[in_bounds_idx]
    ]
    return matched_idx, positions[matched_idx]


def _collect_lists_by_key(
    key_col: str, keys: np.ndarray, list_columns: dict[str, np.ndarray]
) -> pa.Table:
    """Collect each run of equal keys into one row of list columns, to reduce the number of rows shuffled."""
    run_starts = find_run_starts(keys)
    list_offsets = np.append(run_starts, len(keys))
    return pa.table(
        {key_col: keys[run_starts]}
        | {
            name: pa.ListArray.from_arrays(list_offsets, list_columns[name])
            for name in list_columns
        }
    )
