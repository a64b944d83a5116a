"""Vectorized Arrow functions that the recommender applies to one block of lists or users.

A neighbour list is one row ``(list, items, shared)``, sorted by descending co-occurrence count
(``shared``), then by item index. A ballot ``(user, list, weight)`` is a user's weight for a list: it
contributes ``weight * shared`` votes to the score of each song on that list.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from playmart.operators.ragged import pack, portions, ranges, starts_of, unpack

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_shared(baskets: pa.Table) -> pa.Table:
    """Build neighbour lists by counting co-occurrences in ``(list, items)`` baskets, excluding self-pairs."""
    basket_list_ids = baskets["list"].to_numpy().repeat(_list_lengths(baskets["items"]))
    pairs, shared = np.unique(
        pack(basket_list_ids, _flatten(baskets["items"])), return_counts=True
    )
    list_id, item = unpack(pairs)
    order = np.argsort(pack(list_id, shared.max() - shared), kind="stable")
    order = order[list_id[order] != item[order]]
    unique_list_ids, sizes = np.unique(
        list_id[order].astype(np.int32), return_counts=True
    )
    return pa.table(
        {
            "list": unique_list_ids,
            "items": _to_list_array(item[order], sizes),
            "shared": _to_list_array(shared[order], sizes),
        }
    )


def with_contenders(ballots: pa.Table, heads: pa.Table, k: int, depth: int) -> pa.Table:
    """Add ``items``: all unheard candidates for the user's top ``k``, or null if a deeper scan is needed.

    ``heads`` holds the first ``depth + 1`` entries of each list. The first unread entry bounds the
    scores of all later entries (Fagin et al., 2003) and, where scores tie, their item indices.
    """
    ballots = ballots.drop_columns("block").sort_by("user")
    _, user_offsets, ballot_user = np.unique(
        ballots["user"].to_numpy(), return_index=True, return_inverse=True
    )
    weight = ballots["weight"].to_numpy()
    heard = pack(ballot_user, ballots["list"].to_numpy().clip(0))
    list_idx = _find_list_indices(ballots, heads)
    sizes = np.pad(_list_lengths(heads["items"]), (0, 1))
    items, shared = (
        np.pad(_flatten(heads[name]), (0, 1)) for name in ("items", "shared")
    )
    list_offsets = starts_of(sizes)[list_idx]
    n_read = np.minimum(sizes[list_idx], depth)
    next_idx = np.where(sizes[list_idx] > depth, list_offsets + depth, -1)
    unread_bound = weight * shared[next_idx]
    # An unseen song scores at most ``max_unseen_score``; at that score, its index is at least ``min_unseen_item``.
    max_unseen_score = np.add.reduceat(unread_bound, user_offsets)
    min_unseen_item = np.maximum.reduceat(items[next_idx], user_offsets)

    (threshold, threshold_item), candidates = np.zeros((2, len(user_offsets)), int), []
    for user_batch in portions(np.add.reduceat(n_read, user_offsets)):
        batch = slice(
            *np.searchsorted(ballot_user, [user_batch.start, user_batch.stop])
        )
        n = n_read[batch]
        read_idx = ranges(list_offsets[batch], n_read[batch])
        pairs = pack(ballot_user[batch].repeat(n), items[read_idx])
        pairs, lower_bound, bound_correction = _sum_by_pair(
            pairs,
            weight[batch].repeat(n) * shared[read_idx],
            unread_bound[batch].repeat(n),
        )
        is_unheard = ~pc.is_in(pairs, pa.array(heard[batch])).to_numpy(
            zero_copy_only=False
        )
        user, item = unpack(pairs)
        top_idx = np.flatnonzero(is_unheard & (lower_bound >= max_unseen_score[user]))
        top_idx = top_idx[np.lexsort((-lower_bound[top_idx], user[top_idx]))]
        kth_idx = top_idx[
            np.arange(len(top_idx)) - np.searchsorted(user[top_idx], user[top_idx])
            == k - 1
        ]
        threshold[user[kth_idx]], threshold_item[user[kth_idx]] = (
            lower_bound[kth_idx],
            item[kth_idx],
        )
        candidates.append(
            pairs[
                is_unheard
                & (
                    lower_bound
                    - bound_correction
                    + max_unseen_score[user]
                    + (item <= threshold_item[user])
                    > threshold[user]
                )
            ]
        )

    user, item = unpack(np.concatenate(candidates))
    n_candidates = np.bincount(user, minlength=len(user_offsets))
    # A deeper scan is cheaper than looking up more candidates than the number of entries read.
    is_resolved = (
        (threshold + (threshold_item <= min_unseen_item) > max_unseen_score)
        & ((threshold > 0) | (max_unseen_score == 0))
        & (n_candidates <= k + depth)
    )
    return ballots.append_column(
        "items",
        _to_list_array(item, n_candidates).take(
            pa.array(ballot_user, mask=~is_resolved[ballot_user])
        ),
    )


def with_shared(ballots: pa.Table, lists: pa.Table) -> pa.Table:
    """Add ``shared``: the co-occurrence count of each of a ballot's ``items`` in its full list, or 0 if absent."""
    candidates = _flatten(ballots["items"])
    sizes = _list_lengths(ballots["items"])
    list_items = _flatten(lists["items"])
    entry_idx = np.flatnonzero(np.isin(list_items, candidates))
    list_idx = np.searchsorted(
        np.cumsum(_list_lengths(lists["items"])), entry_idx, "right"
    )
    match_idx = pc.index_in(
        pack(_find_list_indices(ballots, lists).repeat(sizes), candidates),
        pa.array(pack(list_idx, list_items[entry_idx])),
    )
    shared = (
        pa.array(_flatten(lists["shared"])[entry_idx])
        .take(match_idx)
        .fill_null(0)
        .to_numpy()
    )
    return ballots.drop_columns("block").append_column(
        "shared", _to_list_array(shared, sizes)
    )


def add_up(ballots: pa.Table) -> pa.Table:
    """Aggregate ballots that have ``items`` and ``shared`` into ``(user, item, votes)``."""
    user, weight = (
        ballots[name].to_numpy().repeat(_list_lengths(ballots["items"]))
        for name in ("user", "weight")
    )
    pairs, votes = _sum_by_pair(
        pack(user, _flatten(ballots["items"])), weight * _flatten(ballots["shared"])
    )
    user, item = (ids.astype(np.int32) for ids in unpack(pairs))
    return pa.table({"user": user, "item": item, "votes": votes})


def _sum_by_pair(pairs: np.ndarray, *value_arrays: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct pairs, followed by the per-pair sums of each value array."""
    order = np.argsort(pairs)
    offsets = np.flatnonzero(np.diff(pairs[order], prepend=-1))
    return [
        pairs[order[offsets]],
        *(np.add.reduceat(values[order], offsets) for values in value_arrays),
    ]


def _find_list_indices(ballots: pa.Table, lists: pa.Table) -> np.ndarray:
    """Return the row index of each ballot's list, or ``len(lists)`` for a song with no neighbours."""
    return (
        pc.index_in(ballots["list"], lists["list"].combine_chunks())
        .fill_null(len(lists))
        .to_numpy()
    )


def _list_lengths(arrays: pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(arrays).to_numpy()


def _flatten(arrays: pa.ChunkedArray) -> np.ndarray:
    return arrays.combine_chunks().flatten().to_numpy()


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(np.pad(np.cumsum(sizes), (1, 0)), pa.int32()), values.astype(np.int32)
    )
