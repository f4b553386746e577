"""Find the earliest occurrence of each hashed key shared by multiple documents.

Texts produce about one key per dozen bytes, too many to shuffle as individual rows. Instead, texts are
hash-partitioned into groups. Each group sends its distinct keys to buckets as packed arrays (offers) and
receives responses only for shared keys. A group sends each key at most twice, which limits skew from hot keys.

With one key per word, the keys are several times larger than the texts. These dense keys are exchanged in
multiple passes, and responses preserve the order of the offers so that they can omit the keys.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from floodsift.llm.arrays import (
    KeyIndex,
    lengths_to_bounds,
    from_blobs,
    flatten_list_array,
    concat_ranges,
    run_bounds,
    sort_hashes,
    to_blobs,
    to_list_array,
)
from floodsift.llm.documents import estimate_group_count, run_in_passes, map_groups
from floodsift.session import get_core_count

GROUP_BYTES = 6 << 20

_GROUPS_PER_CORE = 4
_PACKED_SCHEMA = "keys ARRAY<BIGINT>, doc_ids ARRAY<BIGINT>, positions ARRAY<INT>"


class Holders(NamedTuple):
    """Key occurrences, stored as parallel arrays of keys, document IDs and positions within the documents."""

    keys: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray

    def take(self, indices: np.ndarray) -> "Holders":
        """Select occurrences by index array or boolean mask."""
        return Holders(*(column[indices] for column in self))


def _unpack(table: pa.Table) -> tuple[np.ndarray, Holders]:
    row_indices, keys = flatten_list_array(table["keys"])
    return row_indices, Holders(
        keys.view(np.uint64),
        flatten_list_array(table["doc_ids"])[1],
        flatten_list_array(table["positions"])[1],
    )


def _pack(partition_ids: np.ndarray, occurrences: Holders) -> tuple:
    order = np.argsort(partition_ids, kind="stable")
    bounds = run_bounds(partition_ids[order])
    keys, *value_cols = occurrences.take(order)
    return partition_ids[order[bounds[:-1]]], *(
        to_list_array(bounds, column) for column in (keys.view(np.int64), *value_cols)
    )


def _find_earliest_and_latest(occurrences: Holders) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the earliest and latest occurrence of each entry's key."""
    order = np.lexsort(occurrences[::-1])
    bounds = run_bounds(occurrences.keys[order])
    earliest = np.empty_like(order)
    latest = np.empty_like(order)
    earliest[order] = np.repeat(order[bounds[:-1]], np.diff(bounds))
    latest[order] = np.repeat(order[bounds[1:] - 1], np.diff(bounds))
    return earliest, latest


def _resolve_earliest_holders(offers: pa.Table) -> tuple:
    row_indices, occurrences = _unpack(offers)
    earliest, latest = _find_earliest_and_latest(occurrences)
    is_shared = occurrences.doc_ids[earliest] != occurrences.doc_ids[latest]
    return _pack(
        offers["group"].to_numpy()[row_indices[is_shared]],
        occurrences.take(earliest[is_shared]),
    )


class EarliestHolders:
    """Index of the earliest occurrence of each shared key, built from one group's responses."""

    def __init__(self, responses: pa.Table):
        occurrences = _unpack(responses)[1]
        self._holders = occurrences.take(
            np.unique(occurrences.keys, return_index=True)[1]
        )
        self._index = KeyIndex(self._holders.keys)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, Holders]:
        """Return the indices of the shared keys in ``keys`` and the earliest occurrence of each."""
        key_indices, entry_indices = self._index.hits(keys)
        return key_indices, self._holders.take(entry_indices)


def _assign_groups(
    df: DataFrame, partition_by: str, min_groups: int
) -> tuple[DataFrame, int]:
    num_groups = max(min_groups, _GROUPS_PER_CORE * get_core_count(df.sparkSession))
    return (
        df.selectExpr(
            "*", f"int(pmod(xxhash64({partition_by}), {num_groups})) AS group"
        ),
        num_groups,
    )


class KeyExchange:
    """Key exchange over bounded groups, hash-partitioned on ``partition_by``. A query's passes share one shuffle."""

    def __init__(self, df: DataFrame, content_col: str, partition_by: str):
        self._rows, self._count = _assign_groups(
            df, partition_by, estimate_group_count(df, content_col, GROUP_BYTES)
        )

    def ask(
        self, extract_keys: Callable[..., Holders], responses: DataFrame | None = None
    ) -> DataFrame:
        """Return the earliest occurrence of each shared key that ``extract_keys`` produces for each group.

        Any ``responses`` from a previous call are also passed to ``extract_keys``.
        """
        num_buckets = self._count

        def build_offers(group: pa.Table, *prior_responses: pa.Table) -> tuple:
            occurrences = extract_keys(group, *map(EarliestHolders, prior_responses))
            earliest, latest = _find_earliest_and_latest(occurrences)
            indices = np.arange(len(earliest))
            to_send = occurrences.take(
                (earliest == indices)
                | (latest == indices)
                & (occurrences.doc_ids != occurrences.doc_ids[earliest])
            )
            packed = _pack((to_send.keys % num_buckets).astype(np.int32), to_send)
            return np.full(len(packed[0]), group["group"][0].as_py()), *packed

        dfs = [self._rows] if responses is None else [self._rows, responses]
        offers = map_groups(
            dfs, ["group"], build_offers, f"group INT, bucket INT, {_PACKED_SCHEMA}"
        )
        return map_groups(
            [offers],
            ["bucket"],
            _resolve_earliest_holders,
            f"group INT, {_PACKED_SCHEMA}",
        )

    def use(
        self,
        responses: DataFrame,
        transform: Callable[[pa.Table, EarliestHolders], tuple],
        schema: str,
    ) -> DataFrame:
        """Apply ``transform`` to each group's rows and responses."""
        return map_groups(
            [self._rows, responses],
            ["group"],
            lambda group, response: transform(group, EarliestHolders(response)),
            schema,
        )


class _SortedKeys:
    """Entries grouped by distinct key, in ascending key order."""

    def __init__(self, keys: np.ndarray):
        self._order, sorted_keys = sort_hashes(keys)
        bounds = run_bounds(sorted_keys)
        self._starts = bounds[:-1]
        self.counts = np.diff(bounds)
        self.keys = sorted_keys[self._starts]

    def per_key(self, reducer: np.ufunc, entry_values: np.ndarray) -> np.ndarray:
        values = entry_values.take(self._order[self._starts])
        duplicate_indices = np.flatnonzero(self.counts > 1)
        counts = self.counts[duplicate_indices]
        entry_indices = self._order[
            concat_ranges(self._starts[duplicate_indices], counts)
        ]
        values[duplicate_indices] = reducer.reduceat(
            entry_values[entry_indices], lengths_to_bounds(counts)[:-1]
        )
        return values

    def per_entry(self, key_values: np.ndarray) -> np.ndarray:
        values = np.empty(len(self._order), key_values.dtype)
        values[self._order] = np.repeat(key_values, self.counts)
        return values


def _delta_encode(bounds: np.ndarray, keys: np.ndarray) -> list[bytes]:
    """Delta-encode lists of ascending keys to reduce their serialized size."""
    deltas = keys - np.roll(keys, 1)
    deltas[bounds[:-1]] = keys[bounds[:-1]]
    return to_blobs(bounds, deltas)


def _delta_decode(blobs: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    bounds, deltas = from_blobs(blobs, np.uint64)
    prefix_sums = np.cumsum(deltas)
    starts = bounds[:-1]
    return bounds, prefix_sums - np.repeat(
        prefix_sums[starts] - deltas[starts], np.diff(bounds)
    )


def _resolve_dense_holders(offers: pa.Table) -> tuple:
    bounds, keys = _delta_decode(offers["keys"])
    sorted_keys = _SortedKeys(keys)
    earliest = sorted_keys.per_entry(
        sorted_keys.per_key(np.minimum, from_blobs(offers["doc_ids"], np.int64)[1])
    )
    is_shared = sorted_keys.per_entry(sorted_keys.counts > 1)
    shared_indices = np.flatnonzero(is_shared)
    responses = to_blobs(bounds, is_shared), to_blobs(
        shared_indices.searchsorted(bounds), earliest[shared_indices]
    )
    return offers["group"], offers["bucket"], *responses


def find_earliest_documents(
    keys: np.ndarray, doc_ids: np.ndarray, responses: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shared-key mask and each key's earliest document ID, given all of a group's keys and dense responses."""
    sorted_keys = _SortedKeys(keys)
    responses = responses.sort_by("bucket")
    earliest = sorted_keys.per_key(np.minimum, doc_ids)
    in_other_group = from_blobs(responses["is_shared"], np.bool_)[1]
    is_shared = sorted_keys.per_entry(
        in_other_group | (earliest != sorted_keys.per_key(np.maximum, doc_ids))
    )
    earliest[in_other_group] = from_blobs(responses["doc_ids"], np.int64)[1]
    return is_shared, sorted_keys.per_entry(earliest)


class DenseKeyExchange:
    """Key exchange for documents with one key per word. Resolves earliest document IDs, but not positions."""

    def __init__(self, df: DataFrame, text_bytes: int, num_passes: int):
        self._rows, self._count = _assign_groups(
            df, "doc_id", text_bytes // GROUP_BYTES + 1
        )
        self._passes = num_passes

    def ask(
        self,
        extract_keys: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
        *unused_cols: str,
    ) -> DataFrame:
        """Return checkpointed responses for the keys and document IDs that ``extract_keys`` produces for each group.

        ``unused_cols`` are dropped before the rows are passed to ``extract_keys``.
        """
        num_buckets = self._count
        num_passes = self._passes

        def assign_buckets(keys: np.ndarray) -> np.ndarray:
            return ((keys >> 32) * num_buckets >> 32).view(np.int64)

        def build_offers(group: pa.Table, pass_idx: int) -> tuple:
            keys, doc_ids = extract_keys(group)
            selected = np.flatnonzero(
                (np.arange(num_buckets) % num_passes == pass_idx).take(
                    assign_buckets(keys)
                )
            )
            sorted_keys = _SortedKeys(keys[selected])
            buckets = assign_buckets(sorted_keys.keys)
            earliest = sorted_keys.per_key(np.minimum, doc_ids[selected])
            bounds = run_bounds(buckets)
            packed = _delta_encode(bounds, sorted_keys.keys), to_blobs(bounds, earliest)
            return (
                np.full(len(bounds) - 1, group["group"][0].as_py()),
                buckets[bounds[:-1]],
                *packed,
            )

        def build_responses(pass_idx: int) -> DataFrame:
            schema = "group INT, bucket INT, {} BINARY, doc_ids BINARY".format
            offers = map_groups(
                [self._rows.drop(*unused_cols)],
                ["group"],
                partial(build_offers, pass_idx=pass_idx),
                schema("keys"),
            )
            return map_groups(
                [offers], ["bucket"], _resolve_dense_holders, schema("is_shared")
            )

        return run_in_passes(num_passes, build_responses)

    def use(
        self,
        responses: DataFrame,
        transform: Callable[[pa.Table, pa.Table], tuple],
        schema: str,
    ) -> DataFrame:
        """Apply ``transform`` to each group's rows and responses, and checkpoint the result.

        Use :func:`find_earliest_documents` to decode the responses.
        """

        def build_pass(pass_idx: int) -> DataFrame:
            dfs = [
                df.filter(f"group % {self._passes} = {pass_idx}")
                for df in (self._rows, responses)
            ]
            return map_groups(dfs, ["group"], transform, schema)

        return run_in_passes(self._passes, build_pass)
