"""Cross-document substring deduplication with a count-min sketch prefilter.

Documents are hash-partitioned into blocks, and their word windows into shards. They exchange messages in two rounds:

1. Each block sends every shard its slice of the block's sparse count-min sketch. The shard merges the slices and
   replies with the windows estimated to occur at least twice. The sketch never underestimates, so there are no
   false negatives.
2. Each block sends only those candidate windows, deduplicated, as *claims*: a fingerprint and the smallest document
   id. The shard groups the claims by exact fingerprint and replies with those that also occur under a smaller id.

The sketch grows with the corpus but is never collected or broadcast, and a unique window costs under three bytes
of shuffle. A block sends each window at most once per round, regardless of its frequency.

Both rounds are tree aggregations with a bounded fan-out. If the shard count exceeds the fan-out, intermediate *relays*
merge the messages from a group of senders for a range of shards, forward them, and route the replies back. This
keeps messages well batched at any scale and bounds the number of senders from which a shard receives a hot window.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patchloom.llm.documents import alias_passthrough_columns, sanitized_text
from patchloom.llm.floods import assign_blocks, repartition_for_grouping
from patchloom.llm.words import ngram_hashes, split_words

_SKETCH_DEPTH = 3
# About four counters per sketch row for each six-byte word, giving a 1% false positive rate on unique windows.
_COUNTERS_PER_BYTE = 2 / 3
_MAX_DOC_ID = np.iinfo(np.int64).max
_MESSAGE_SCHEMA = "block long, shard long, body binary, repeated binary"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"


class _Windows(NamedTuple):
    """The word windows of a block. An address's upper 32 bits are the shard; its lower 32 bits select the counters.

    The block sends one message per range of ``2 ** range_bits`` shards.
    """

    word_bounds: np.ndarray
    starts: np.ndarray
    doc_ids: np.ndarray
    fingerprints: np.ndarray
    addresses: np.ndarray
    range_bits: int


class _DuplicateCandidates(NamedTuple):
    """A block's windows that the sketch flags as possible duplicates, grouped by fingerprint and sorted by shard."""

    members: np.ndarray
    groups: np.ndarray
    leaders: np.ndarray


class _MergedEntries(NamedTuple):
    """The deduplicated ``entries`` from received messages, sorted by ``addresses``.

    ``groups`` maps each received entry to its merged entry. The reply for a received entry is true if it is
    ``marked`` or the reply for its group is true.
    """

    entries: np.ndarray
    addresses: np.ndarray
    groups: np.ndarray
    marked: np.ndarray


def _compute_addresses(fingerprints: np.ndarray, shards: int) -> np.ndarray:
    return (fingerprints[0] % shards) << 32 | fingerprints[1] >> 32


def _build_windows(
    block: pa.Table, window_size: int, shards: int, range_bits: int = 0
) -> _Windows:
    words = split_words(block["text"].combine_chunks())
    starts = words.ngram_starts(window_size)
    fingerprints = np.stack(
        [
            ngram_hashes(word_hashes[words.codes], window_size)[starts]
            for word_hashes in words.hashes()
        ]
    )
    doc_ids = (
        block["doc_id"]
        .cast(pa.int64())
        .fill_null(_MAX_DOC_ID)
        .to_numpy()[words.owners()[starts]]
    )
    return _Windows(
        words.bounds,
        starts,
        doc_ids,
        fingerprints,
        _compute_addresses(fingerprints, shards),
        range_bits,
    )


def _encode_entries(entries: np.ndarray) -> bytes:
    """Compress rows of 64-bit integers, delta-encoding the first and byte-shuffling so small values compress well."""
    values = np.append(np.diff(entries[0], prepend=np.uint64(0)), entries[1:])
    return bytes([len(entries)]) + zstandard.compress(
        values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def _decode_entries(body: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(body[1:]), np.uint8).reshape(8, -1)
    entries = byte_planes.T.copy().view("<u8").reshape(body[0], -1)
    np.cumsum(entries[0], out=entries[0])
    return entries


def _build_messages(
    senders: Sequence, shards: Sequence, bodies: Sequence, estimate_bitmaps: Sequence
) -> pa.Table:
    columns = {
        "block": pa.int64(),
        "shard": pa.int64(),
        "body": pa.binary(),
        "repeated": pa.binary(),
    }
    return pa.table(
        [senders, shards, bodies, estimate_bitmaps], schema=pa.schema(columns)
    )


def _slice_by_shard(addresses: np.ndarray, range_bits: int) -> dict[int, slice]:
    """Map each shard range to its slice of the sorted ``addresses``."""
    shards, starts = np.unique(addresses >> 32 + range_bits, return_index=True)
    return {
        shard: slice(*span)
        for shard, span in zip(shards.tolist(), pairwise([*starts, len(addresses)]))
    }


def _build_requests(
    sender: pa.Scalar,
    entries: np.ndarray,
    shard_slices: dict[int, slice],
    estimate_bitmaps: dict[int, bytes],
) -> pa.Table:
    bodies = [
        _encode_entries(entries[:, shard_slice])
        for shard_slice in shard_slices.values()
    ]
    return _build_messages(
        [sender] * len(shard_slices),
        list(shard_slices),
        bodies,
        [estimate_bitmaps.get(shard) for shard in shard_slices],
    )


def _decode_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated entries of all messages and the end offset of each message."""
    parts = [_decode_entries(body) for body in messages["body"].to_pylist()]
    return np.concatenate(parts, axis=1), np.cumsum([part.shape[1] for part in parts])


def _build_replies(
    messages: pa.Table, flags: np.ndarray, end_offsets: np.ndarray
) -> pa.Table:
    bitmaps = [
        np.packbits(part).tobytes() for part in np.split(flags, end_offsets[:-1])
    ]
    return _build_messages(
        messages["block"], messages["shard"], bitmaps, messages["repeated"]
    )


def _bitmaps_by_shard(replies: pa.Table) -> dict[int, bytes]:
    return dict(zip(replies["shard"].to_pylist(), replies["body"].to_pylist()))


def _decode_replies(
    replies: pa.Table, addresses: np.ndarray, range_bits: int
) -> np.ndarray:
    """Return the reply flag for each requested address, defaulting to false if there was no reply."""
    flags = np.zeros(len(addresses), bool)
    shard_slices = _slice_by_shard(addresses, range_bits)
    for shard, bitmap in _bitmaps_by_shard(replies).items():
        shard_slice = shard_slices[shard]
        flags[shard_slice] = np.unpackbits(
            np.frombuffer(bitmap, np.uint8), count=shard_slice.stop - shard_slice.start
        )
    return flags


def _build_sparse_sketch(block: pa.Table, windows: _Windows) -> pa.Table:
    """Build requests from the block's distinct addresses, each with an extra bit for a count that saturates at two."""
    addresses, counts = np.unique(windows.addresses, return_counts=True)
    entries = addresses[None] << 1 | (counts > 1)
    return _build_requests(
        block["block"][0], entries, _slice_by_shard(addresses, windows.range_bits), {}
    )


def _merge_sketches(entries: np.ndarray) -> _MergedEntries:
    addresses, groups = np.unique(entries[0] >> 1, return_inverse=True)
    is_repeated = np.bincount(groups, (entries[0] & 1) + 1.0) > 1
    return _MergedEntries(
        addresses[None] << 1 | is_repeated, addresses, groups, is_repeated[groups]
    )


def _estimate_duplicates(partial_sketches: pa.Table, width: int) -> pa.Table:
    """Merge a shard's partial sketches and flag the entries whose count-min estimate is at least two."""
    (entries,), end_offsets = _decode_messages(partial_sketches)
    counts = (entries & 1).astype(np.uint32) + 1
    is_repeated = np.ones(len(entries), bool)
    for multiplier in (
        np.random.default_rng(0).integers(2**64, size=_SKETCH_DEPTH, dtype=np.uint64)
        | 1
    ):
        buckets = (((entries >> 1) * multiplier >> 32) % width).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, counts)
        is_repeated &= counters[buckets] > 1
    return _build_replies(partial_sketches, is_repeated, end_offsets)


def _find_group_starts(fingerprints: np.ndarray) -> np.ndarray:
    is_group_start = np.ones(fingerprints.shape[1], bool)
    is_group_start[1:] = (fingerprints[:, 1:] != fingerprints[:, :-1]).any(axis=0)
    return is_group_start


def _find_duplicate_candidates(
    windows: _Windows, estimates: pa.Table
) -> _DuplicateCandidates:
    """Group the flagged windows by fingerprint. Each group's leader is a window with its smallest document id."""
    addresses, address_indices = np.unique(windows.addresses, return_inverse=True)
    members = np.flatnonzero(
        _decode_replies(estimates, addresses, windows.range_bits)[address_indices]
    )
    members = members[
        np.lexsort(
            (
                windows.doc_ids[members],
                *windows.fingerprints[:, members],
                address_indices[members],
            )
        )
    ]
    is_group_start = _find_group_starts(windows.fingerprints[:, members])
    return _DuplicateCandidates(
        members, np.cumsum(is_group_start) - 1, members[is_group_start]
    )


def _build_claims(block: pa.Table, windows: _Windows, estimates: pa.Table) -> pa.Table:
    """Build a (fingerprint, smallest id) claim per candidate, passing the estimates through for the block to reuse."""
    leaders = _find_duplicate_candidates(windows, estimates).leaders
    entries = np.vstack(
        [windows.fingerprints[:, leaders], windows.doc_ids[leaders].view(np.uint64)]
    )
    shard_slices = _slice_by_shard(windows.addresses[leaders], windows.range_bits)
    return _build_requests(
        block["block"][0], entries, shard_slices, _bitmaps_by_shard(estimates)
    )


def _merge_claims(entries: np.ndarray, shards: int) -> _MergedEntries:
    """Group claims by fingerprint, keep each group's smallest document id, and mark the claims with a larger id."""
    addresses = _compute_addresses(entries, shards)
    doc_ids = entries[2].view(np.int64)
    order = np.lexsort((*entries[:2], addresses >> 32))
    is_group_start = _find_group_starts(entries[:2, order])
    groups = np.empty_like(order)
    groups[order] = np.cumsum(is_group_start) - 1
    first_indices = order[is_group_start]
    min_doc_ids = np.minimum.reduceat(doc_ids[order], np.flatnonzero(is_group_start))
    merged = np.vstack([entries[:2, first_indices], min_doc_ids.view(np.uint64)])
    return _MergedEntries(
        merged, addresses[first_indices], groups, doc_ids > min_doc_ids[groups]
    )


def _resolve_claims(claims: pa.Table) -> pa.Table:
    entries, end_offsets = _decode_messages(claims)
    return _build_replies(claims, _merge_claims(entries, 1).marked, end_offsets)


def _plan_relay_tree(shards: int, fan_out: int) -> tuple[int, int]:
    """Return the minimum number of relay levels that respects ``fan_out``, and the shard id bits resolved per level."""
    shard_bits = (shards - 1).bit_length()
    hops = max(1, math.ceil(shard_bits / (fan_out.bit_length() - 1)))
    return hops - 1, math.ceil(shard_bits / hops)


def _query_shards(
    messages_df: DataFrame,
    reply_fn: Callable[[pa.Table], pa.Table],
    merge_fn: Callable[[np.ndarray], _MergedEntries],
    levels: int,
    level_bits: int,
    load: float,
) -> DataFrame:
    """Route messages through ``levels`` of relays and return the shards' replies. Relays act as blocks downstream."""
    if not levels:
        return (
            repartition_for_grouping(messages_df, load, "shard")
            .groupBy("shard")
            .applyInArrow(reply_fn, _MESSAGE_SCHEMA)
        )
    range_bits = (levels - 1) * level_bits

    def forward_requests(requests: pa.Table) -> pa.Table:
        merged = merge_fn(_decode_messages(requests)[0])
        return _build_requests(
            requests["relay"][0],
            merged.entries,
            _slice_by_shard(merged.addresses, range_bits),
            {},
        )

    def propagate_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
        entries, end_offsets = _decode_messages(requests)
        merged = merge_fn(entries)
        return _build_replies(
            requests,
            merged.marked
            | _decode_replies(replies, merged.addresses, range_bits)[merged.groups],
            end_offsets,
        )

    routed_df = messages_df.withColumn("relay", shiftright("block", level_bits))
    requests_by_relay = repartition_for_grouping(
        routed_df, load, "relay", "shard"
    ).groupBy("relay", "shard")
    replies_df = _query_shards(
        requests_by_relay.applyInArrow(forward_requests, _MESSAGE_SCHEMA),
        reply_fn,
        merge_fn,
        levels - 1,
        level_bits,
        load,
    )
    replies_by_relay = replies_df.withColumn(
        "range", shiftright("shard", level_bits)
    ).groupBy("block", "range")
    return requests_by_relay.cogroup(replies_by_relay).applyInArrow(
        propagate_replies, _MESSAGE_SCHEMA
    )


def _covered_word_mask(
    windows: _Windows, claim_replies: pa.Table, window_size: int
) -> np.ndarray:
    members, groups, leaders = _find_duplicate_candidates(
        windows,
        pa.table({"shard": claim_replies["shard"], "body": claim_replies["repeated"]}),
    )
    seen_earlier = _decode_replies(
        claim_replies, windows.addresses[leaders], windows.range_bits
    )
    starts = windows.starts[
        members[
            seen_earlier[groups]
            | (windows.doc_ids[members] > windows.doc_ids[leaders][groups])
        ]
    ]
    num_positions = windows.word_bounds[-1] + 1
    return (
        np.cumsum(
            np.bincount(starts, minlength=num_positions)
            - np.bincount(starts + window_size, minlength=num_positions)
        )
        > 0
    )


def _find_runs(mask: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _remove_covered_words(
    text: str, covered: np.ndarray
) -> tuple[str, int, int, list[tuple[int, int]]]:
    """Remove each covered word with its trailing whitespace, and return the document's result fields."""
    if not covered.any():
        return text, len(covered), 0, []
    text_bytes = np.frombuffer(text.encode(), np.uint8)
    word_starts = _find_runs(
        (text_bytes != 32) & ((text_bytes < 9) | (text_bytes > 13))
    )[:, 0]
    keep_mask = np.repeat(
        np.append(True, ~covered),
        np.diff(word_starts, prepend=0, append=len(text_bytes)),
    )
    spans = [(start, end) for start, end in _find_runs(covered).tolist()]
    return (
        text_bytes[keep_mask].tobytes().rstrip().decode(),
        len(covered),
        int(covered.sum()),
        spans,
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    block_bytes: int = 4 << 20,
    sketch_width: int = 1 << 23,
    fan_out: int = 4096,
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace, and runs are compared by 128-bit fingerprint. All matching is done against
    the original input. Replaces ``text`` with the remaining text, preserving its spacing. Adds ``n_words``,
    ``n_removed`` and ``removed_spans``, the last as half-open ranges of word positions.

    Each task holds a block of about ``block_bytes`` of text, a single longer document, or a shard with
    ``sketch_width`` counters per row. A block or relay sends at most ``fan_out`` messages per round. The defaults
    need no relays up to 50 GB of text and one relay level up to 200 TB. None of these settings affects the result.

    Null text becomes an empty string. Repeats within a document are kept. Rows with the same id, including duplicate
    rows, are not deduplicated against each other, and null ids sort last. Empty input returns no rows.
    """
    if window < 1 or fan_out < 2:
        raise ValueError(
            "a window holds at least one word, and the fan-out is at least two"
        )
    added_schema = StructType.fromDDL(_RESULT_SCHEMA)
    # With no passthrough columns, all three passes over the blocks reuse the same shuffle.
    aliased_cols, restored_cols = alias_passthrough_columns(
        docs, ["doc_id", *added_schema.names]
    )
    assigned_df, total_bytes = assign_blocks(
        docs.select("doc_id", "text", *aliased_cols), block_bytes
    )
    load = total_bytes / block_bytes
    blocks_df = repartition_for_grouping(
        assigned_df.withColumn("text", sanitized_text()), load, "block"
    )
    shards = max(1, math.ceil(total_bytes * _COUNTERS_PER_BYTE / sketch_width))
    levels, level_bits = _plan_relay_tree(shards, fan_out)
    output_schema = StructType(
        blocks_df.drop("block", "text").schema.fields + added_schema.fields
    )
    arrow_schema = to_arrow_schema(output_schema)

    def build_block_windows(block: pa.Table) -> _Windows:
        return _build_windows(block, window, shards, levels * level_bits)

    def build_block_sketch(block: pa.Table) -> pa.Table:
        return _build_sparse_sketch(block, build_block_windows(block))

    def estimate_shard_duplicates(partial_sketches: pa.Table) -> pa.Table:
        return _estimate_duplicates(partial_sketches, sketch_width)

    def build_block_claims(block: pa.Table, estimates: pa.Table) -> pa.Table:
        return _build_claims(block, build_block_windows(block), estimates)

    def deduplicate_block(block: pa.Table, claim_replies: pa.Table) -> pa.Table:
        windows = build_block_windows(block)
        covered = np.split(
            _covered_word_mask(windows, claim_replies, window), windows.word_bounds[1:]
        )
        result_columns = zip(
            *map(_remove_covered_words, block["text"].to_pylist(), covered)
        )
        return pa.table(
            [*block.drop_columns(["block", "text"]).columns, *result_columns],
            schema=arrow_schema,
        )

    texts_by_block = blocks_df.select("block", "doc_id", "text").groupBy("block")
    estimates_df = _query_shards(
        texts_by_block.applyInArrow(build_block_sketch, _MESSAGE_SCHEMA),
        estimate_shard_duplicates,
        _merge_sketches,
        levels,
        level_bits,
        load,
    )
    claims_df = texts_by_block.cogroup(estimates_df.groupBy("block")).applyInArrow(
        build_block_claims, _MESSAGE_SCHEMA
    )
    claim_replies_df = _query_shards(
        claims_df,
        _resolve_claims,
        partial(_merge_claims, shards=shards),
        levels,
        level_bits,
        load,
    )
    cleaned_df = (
        blocks_df.groupBy("block")
        .cogroup(claim_replies_df.groupBy("block"))
        .applyInArrow(deduplicate_block, output_schema)
    )
    return cleaned_df.select("doc_id", *restored_cols, *added_schema.names)
