"""Group similar shingle sets within a task and find similarity edges between groups.

A group stores the union of its members' tokens once and dictionary-encodes each member as positions in that union.
Members known to be connected by edges form a component (stored in `parts`), identified by its first member's id.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rentfold.llm.arrays import sizes_to_offsets
from rentfold.llm.components import local_components
from rentfold.llm.shingles import Threshold, set_id, sorted_distinct

GROUP_TOKENS = 2**18
SLAB_TOKENS = 2**14
# Sets below this similarity go into separate groups, since combining them would only loosen the pruning bounds.
GROUPING_THRESHOLD = Threshold(1, 2)

POSITION = np.dtype("<i4")
CONTENT_TYPE = pa.struct(
    {
        "tokens": pa.list_(pa.int64()),
        "positions": pa.binary(),
        "sizes": pa.list_(pa.int64()),
        "parts": pa.list_(pa.binary()),
    }
)
GROUP_SCHEMA = pa.schema(
    {"group_id": pa.binary(), "set_ids": pa.list_(pa.binary()), "content": CONTENT_TYPE}
)


class Members(NamedTuple):
    """Sets stored as a flat array of token indices plus the size of each set."""

    positions: np.ndarray
    sizes: np.ndarray

    def only(self, member_mask: np.ndarray) -> "Members":
        return Members(
            self.positions[np.repeat(member_mask, self.sizes)], self.sizes[member_mask]
        )

    def count(self, token_mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            token_mask[self.positions],
            sizes_to_offsets(self.sizes)[:-1],
            dtype=np.int64,
        )

    def slabs(self, token_mask: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the member-by-token incidence matrix for the selected tokens, in chunks of `SLAB_TOKENS` columns."""
        columns = np.where(token_mask, np.cumsum(token_mask) - 1, -1)[self.positions]
        rows = np.repeat(np.arange(len(self.sizes)), self.sizes)
        num_columns = int(token_mask.sum())
        for start in range(0, num_columns, SLAB_TOKENS):
            chunk = np.zeros(
                (len(self.sizes), min(SLAB_TOKENS, num_columns - start)), np.float32
            )
            in_chunk = (columns >= start) & (columns < start + SLAB_TOKENS)
            chunk[rows[in_chunk], columns[in_chunk] - start] = 1
            yield chunk


def _union_sets(sets: Sequence[np.ndarray]) -> tuple[np.ndarray, Members]:
    all_tokens = np.concatenate(sets)
    tokens = sorted_distinct(all_tokens)
    return tokens, Members(
        np.searchsorted(tokens, all_tokens),
        np.array([len(shingles) for shingles in sets]),
    )


def _split_into_groups(sets: list[np.ndarray], threshold: Threshold) -> Iterator[dict]:
    """Cluster sets by exact similarity. Per cluster, yield a group for its largest component and one for the rest."""
    tokens, members = _union_sets(sets)
    overlap = np.zeros((len(sets), len(sets)), np.int64)
    for chunk in members.slabs(np.bincount(members.positions) > 1):
        overlap += (chunk @ chunk.T).astype(np.int64)
    is_match = threshold.is_met(overlap, members.sizes[:, None], members.sizes)
    components = local_components(is_match)
    clusters = local_components(
        is_match
        | GROUPING_THRESHOLD.is_met(overlap, members.sizes[:, None], members.sizes)
    )
    set_ids = [set_id(shingles) for shingles in sets]
    for label in set(clusters.tolist()):
        in_largest = components == np.bincount(components[clusters == label]).argmax()
        for indices in filter(
            len,
            (
                np.flatnonzero(in_largest),
                np.flatnonzero((clusters == label) & ~in_largest),
            ),
        ):
            tokens, (positions, sizes) = _union_sets([sets[i] for i in indices])
            component_ids = [set_ids[components[i]] for i in indices]
            packed = positions.astype(POSITION).tobytes()
            content = {
                "tokens": tokens,
                "positions": packed,
                "sizes": sizes,
                "parts": component_ids,
            }
            yield {
                "group_id": component_ids[0],
                "set_ids": [set_ids[i] for i in indices],
                "content": content,
            }


def form_groups(
    seeded_sets: Iterable[tuple[int, np.ndarray]], threshold: Threshold, group_size: int
) -> Iterator[dict]:
    """Yield `GROUP_SCHEMA` rows from non-empty sets sorted by seed, a blocking key that similar sets tend to share.

    Even for a skewed seed, a group is capped at `group_size` members and roughly `GROUP_TOKENS` tokens.
    """
    batch, batch_seed, num_tokens = [], None, 0
    for seed, shingles in seeded_sets:
        if batch and (
            seed != batch_seed or len(batch) == group_size or num_tokens >= GROUP_TOKENS
        ):
            yield from _split_into_groups(batch, threshold)
            batch, num_tokens = [], 0
        batch.append(shingles)
        batch_seed = seed
        num_tokens = num_tokens + len(shingles)
    if batch:
        yield from _split_into_groups(batch, threshold)


def _deserialize_members(content: pa.StructScalar) -> Members:
    return Members(
        np.frombuffer(content["positions"].as_buffer(), POSITION),
        content["sizes"].values.to_numpy(),
    )


def _may_link(
    queries: Members, in_union: np.ndarray, group: Members, threshold: Threshold
) -> np.ndarray:
    """Return a mask of queries that could match a member, using overlap with the group's union as an upper bound."""
    max_overlap = np.minimum(queries.count(in_union), group.sizes.max())
    return threshold.is_met(
        max_overlap, queries.sizes, np.maximum(max_overlap, group.sizes.min())
    )


def find_edges_between_groups(
    left: pa.StructScalar, right: pa.StructScalar, threshold: Threshold
) -> set[tuple[bytes, bytes]]:
    """Return component edges, at most one per member, that preserve the connectivity of all cross-group matches.

    Each group's members are queried against the other group. Only those that pass upper-bound pruning are compared.
    """
    left_tokens = left["tokens"].values.to_numpy()
    right_tokens = right["tokens"].values.to_numpy()
    right_idx = np.minimum(
        np.searchsorted(right_tokens, left_tokens), len(right_tokens) - 1
    )
    left_shared = right_tokens[right_idx] == left_tokens
    right_shared = np.zeros(len(right_tokens), bool)
    right_shared[right_idx[left_shared]] = True

    left_sets, right_sets = _deserialize_members(left), _deserialize_members(right)
    left_mask = _may_link(left_sets, left_shared, right_sets, threshold)
    right_mask = _may_link(right_sets, right_shared, left_sets, threshold)
    if not (left_mask.any() and right_mask.any()):
        return set()
    left_sets, right_sets = left_sets.only(left_mask), right_sets.only(right_mask)
    overlap = sum(
        (a @ b.T).astype(np.int64)
        for a, b in zip(left_sets.slabs(left_shared), right_sets.slabs(right_shared))
    )
    is_match = threshold.is_met(overlap, left_sets.sizes[:, None], right_sets.sizes)

    components = (
        left["parts"].values.filter(left_mask).to_pylist()
        + right["parts"].values.filter(right_mask).to_pylist()
    )
    adjacency = np.zeros((len(components), len(components)), bool)
    adjacency[: len(is_match), len(is_match) :] = is_match
    roots = local_components(adjacency | adjacency.T)
    return {
        (component, components[root])
        for component, root in zip(components, roots)
        if component != components[root]
    }
