"""Cluster similar sets using an inverted index over their MinHash signatures.

Each set is indexed under all of its (coordinate, value) keys, and posting list lengths are counted
across the corpus. Sets that collide in at least m of K coordinates must share one of their
K - m + 1 rarest keys, called the *prefix*. Candidates are therefore generated by merging only the
prefix posting lists. The longer lists are only probed for those candidates (Li, Lu and Lu, 2008).
Pairs with at least m collisions are verified against the full sets.

Candidate pairs are never materialized as rows. Sets whose posting lists mostly start with the same
document share a blocking key (``family``). Each key defines a group (``team``) that is split into
tiles. Each tile pair (an ID in ``meetings``) is compared in a task that emits only edges between
separate components. Small groups compare all tile pairs. In large groups, each tile is first
compared with only a few others, which connects a large cluster of near-duplicates in linear time.
That cluster then becomes its own group and needs no further internal comparisons. A second pass
compares all tiles whose sets share a prefix posting list but are still in different components, so
no connection is missed.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    transform,
    when,
    xxhash64,
)

from shelftalk.llm.arrays import (
    Ragged,
    distinct,
    min_by_group,
    lengths_to_offsets,
    sum_by_group,
)
from shelftalk.llm.blocks import (
    Blocks,
    Columns,
    unpack_messages,
    pack_messages,
    per_address,
    hash_to_shard,
)
from shelftalk.llm.minhash import NUM_PERMUTATIONS, iter_shingle_sets, signature
from shelftalk.operators.graphs import connected_components
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.profiling import observe_metrics
from shelftalk.sources.scratch import materialize, drop_scratch_tables

_LIST_STATS_DTYPE = np.dtype([("length", "i8"), ("first_id", "i8")])
_POSTING_DTYPE = np.dtype([("key", "u8"), ("length", "u4"), ("first_id", "i8")])
_CANDIDATE_SCHEMA = (
    "block long, place int, digest binary, n_shingles long, family long, prefix array<int>,"
    " keys array<long>"
)
_GROUP_MEMBER_SCHEMA = (
    "meetings array<long>, component binary, prefix array<int>, text string"
)

# Every set counts as at least this many shingles when sizing tiles.
_MIN_WEIGHT = 512

# Up to this many tiles, comparing all tile pairs at once is cheaper than a second pass.
LARGE_TILE_COUNT_THRESHOLD = 12


class SimilarityCriteria(NamedTuple):
    """Criteria for matching two texts: signature collisions first, then Jaccard similarity."""

    shingle_words: int
    min_percent: int
    min_collisions: int


@dataclass(frozen=True)
class InvertedJoin:
    """A similarity self-join over the texts of materialized ``documents``."""

    documents: Blocks
    similarity: SimilarityCriteria
    tile_shingles: int

    def components(self, sets: DataFrame, block_bytes: int) -> DataFrame:
        """Map each ``node`` to its ``component``, the smallest digest connected to it.

        Nodes that would map to themselves are omitted. ``sets`` must be distinct. Each has a
        ``digest``, ``n_shingles`` and ``signature``, plus the ``id``, ``block`` and ``place`` of a
        document with that set.
        """
        sets = self._candidates(sets, block_bytes)
        singletons_df = sets.withColumns(
            {"component": col("digest"), "team": col("family")}
        )
        assignments_df, has_large_pairs = self._invitations(singletons_df)
        components_df = connected_components(
            self._links(singletons_df, assignments_df, exhaustive=~_is_large())
        )
        if has_large_pairs:
            pending_df = assignments_df.filter(_is_large()).select("digest")
            regrouped_df = self._regrouped(
                sets.join(pending_df, "digest", "left_semi"), components_df
            )
            reassignments_df, _ = self._invitations(regrouped_df)
            edges_df = self._links(regrouped_df, reassignments_df, exhaustive=lit(True))
            components_df = connected_components(edges_df.union(components_df))
            drop_scratch_tables(regrouped_df, reassignments_df)
        drop_scratch_tables(sets, assignments_df)
        return components_df

    def _candidates(self, sets: DataFrame, block_bytes: int) -> DataFrame:
        """Materialize the sets that may have a match, each with its blocking key (``family``).

        ``prefix`` and ``keys`` hold the prefix coordinates and keys shared with other sets.
        """
        blocks = Blocks.cut(sets, block_bytes)
        stats_df = per_address(
            blocks.map(partial(_emit_postings, blocks.count_shards())),
            _compute_posting_list_stats,
        )
        select_prefixes = partial(_select_prefixes, self.similarity.min_collisions)
        candidates_df = materialize(
            blocks.receive(stats_df, select_prefixes, _CANDIDATE_SCHEMA)
        )
        drop_scratch_tables(blocks.table)
        return candidates_df

    def _tiles(self) -> Column:
        """Return an aggregate expression for the number of tiles a group of sets needs."""
        weight = least(
            greatest("n_shingles", lit(_MIN_WEIGHT)), lit(self.tile_shingles)
        )
        return ceil(F.sum(weight) / self.tile_shingles)

    def _regrouped(self, sets: DataFrame, components_df: DataFrame) -> DataFrame:
        """Materialize sets with their ``component``. Multi-tile components get their own group."""
        joined_df = sets.join(
            components_df.withColumnRenamed("node", "digest"), "digest", "left"
        )
        joined_df = joined_df.withColumn("component", coalesce("component", "digest"))
        large_df = (
            joined_df.groupBy("component")
            .agg(self._tiles().alias("tiles"))
            .filter("tiles > 1")
        )
        group_id = when(col("tiles").isNull(), col("family")).otherwise(
            xxhash64("component")
        )
        regrouped_df = lookup_join(joined_df, large_df, ["component"]).withColumn(
            "team", group_id
        )
        return materialize(regrouped_df.drop("tiles"))

    def _invitations(self, sets: DataFrame) -> tuple[DataFrame, bool]:
        """Assign each set to the groups (``other``) that may hold a match outside its component.

        ``tiles`` and ``other_tiles`` are the tile counts on each side of a group pair. Returns the
        materialized assignments and whether any pair is large on both sides.
        """
        key = explode("keys").alias("key")
        postings_df = sets.select("digest", "n_shingles", "team", "component", key)
        sole_component = when(
            F.min("component") == F.max("component"), F.min("component")
        )
        groups_df = postings_df.groupBy("key", col("team").alias("other")).agg(
            sole_component.alias("only")
        )
        assignments_df = materialize(
            lookup_join(postings_df, groups_df, ["key"], "inner")
            .filter(~col("component").eqNullSafe(col("only")))
            .select("digest", "n_shingles", "team", "other")
            .distinct()
        )
        sizes_df = assignments_df.groupBy("team", "other").agg(
            self._tiles().alias("tiles")
        )
        pair_sizes_df = sizes_df.join(
            sizes_df.toDF("other", "team", "other_tiles"), ["team", "other"]
        )
        result_df = lookup_join(
            assignments_df.drop("n_shingles"), pair_sizes_df, ["team", "other"], "inner"
        )
        result_df, observation = observe_metrics(result_df, large=count_if(_is_large()))
        result_df = materialize(result_df)
        drop_scratch_tables(assignments_df)
        return result_df, observation.get["large"] > 0

    def _links(
        self, sets: DataFrame, assignments_df: DataFrame, exhaustive: Column
    ) -> DataFrame:
        """Compare tile pairs and return the edges found between components.

        Where ``exhaustive`` is true, each tile is compared with every tile of the other group.
        Otherwise it is compared only with its neighbours in a binary tree.
        """
        tile = pmod(xxhash64("digest"), "tiles")
        other_tiles = col("other_tiles")
        neighbours = array_distinct(array(shiftright(tile, 1), 2 * tile, 2 * tile + 1))
        target_tiles = when(exhaustive, sequence(lit(0), other_tiles - 1)).otherwise(
            F.filter(neighbours, lambda target_tile: target_tile < other_tiles)
        )

        def hash_tile_pair(target_tile: Column) -> Column:
            tile_hashes = xxhash64("team", tile), xxhash64("other", target_tile)
            return xxhash64(least(*tile_hashes), greatest(*tile_hashes))

        pair_ids_df = assignments_df.select(
            "digest", transform(target_tiles, hash_tile_pair).alias("meetings")
        )
        locations_df = sets.select(
            "digest", col("block").alias("to"), "place", "component", "prefix"
        )
        members_df = self.documents.receive(
            pair_ids_df.join(locations_df, "digest"),
            _attach_texts,
            _GROUP_MEMBER_SCHEMA,
        )
        exploded_df = members_df.select(
            explode("meetings").alias("to"), "component", "prefix", "text"
        )
        return per_address(
            exploded_df,
            partial(_link_similar_components, self.similarity),
            "high binary, low binary",
        )


class _InvertedIndex:
    """In-memory posting lists and full shingle sets for one tile pair."""

    def __init__(self, sets: list[np.ndarray], prefixes: np.ndarray) -> None:
        codes = distinct(np.concatenate([signature(shingles) for shingles in sets]))[1]
        self._keys = codes.reshape(-1, NUM_PERMUTATIONS)
        self._lists = Ragged(
            np.argsort(codes) // NUM_PERMUTATIONS,
            lengths_to_offsets(np.bincount(codes)),
        )
        self._prefixes = prefixes

        unique_shingles, shingle_ids = distinct(np.concatenate(sets))
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._sets = Ragged(
            shingle_ids.astype(np.int64), lengths_to_offsets(self._sizes)
        ).sequences()
        self._marked = np.zeros(len(unique_shingles), np.int32)

    def colliding(
        self, query_index: int, is_eligible: np.ndarray, min_collisions: int
    ) -> np.ndarray:
        """Return indices of eligible sets that collide with the query ``min_collisions``+ times."""
        prefix = self._prefixes[query_index]
        prefix_postings = self._lists.take(self._keys[query_index, prefix]).values
        prefix_collisions = np.bincount(prefix_postings, minlength=len(is_eligible))
        candidates = np.flatnonzero(is_eligible & (prefix_collisions > 0))
        suffix_keys = self._keys[query_index].copy()
        suffix_keys[prefix] = -1
        suffix_collisions = (self._keys[candidates] == suffix_keys).sum(axis=1)
        return candidates[
            prefix_collisions[candidates] + suffix_collisions >= min_collisions
        ]

    def similar(
        self, query_index: int, candidates: np.ndarray, min_percent: int
    ) -> np.ndarray:
        """Return candidates whose exact Jaccard similarity to the query meets ``min_percent``."""
        if not len(candidates):
            return candidates
        self._marked[self._sets[query_index]] = 1
        matches = self._marked[
            np.concatenate([self._sets[i] for i in candidates.tolist()])
        ]
        self._marked[self._sets[query_index]] = 0
        overlaps = np.add.reduceat(
            matches, lengths_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        union_sizes = self._sizes[query_index] + self._sizes[candidates] - overlaps
        return candidates[100 * overlaps >= min_percent * union_sizes]


def _is_large() -> Column:
    return least("tiles", "other_tiles") > LARGE_TILE_COUNT_THRESHOLD


def _get_signatures(sets: pa.Table) -> np.ndarray:
    return Ragged.from_arrow(sets["signature"], np.uint64).values


def _emit_postings(shards: int, block: int, sets: pa.Table) -> Columns:
    keys, codes = distinct(_get_signatures(sets))
    first_id = min_by_group(
        codes, np.repeat(sets["id"].to_numpy(), NUM_PERMUTATIONS), len(keys)
    )
    fields = {"key": keys, "length": np.bincount(codes), "first_id": first_id}
    return pack_messages(_POSTING_DTYPE, hash_to_shard(keys, shards), block, **fields)


def _compute_posting_list_stats(shard: int, received: pa.Table) -> Columns:
    postings = unpack_messages(received, _POSTING_DTYPE)
    keys, codes = distinct(postings.key)
    length = sum_by_group(codes, postings.length, len(keys))[codes]
    first_id = min_by_group(codes, postings.first_id, len(keys))[codes]
    return pack_messages(
        _LIST_STATS_DTYPE, postings.sender, shard, length=length, first_id=first_id
    )


def _select_prefixes(
    min_collisions: int, _: int, sets: pa.Table, received: pa.Table
) -> Columns:
    list_stats = unpack_messages(received, _LIST_STATS_DTYPE)
    keys, codes = distinct(_get_signatures(sets))
    codes = codes.reshape(-1, NUM_PERMUTATIONS)
    candidates = np.flatnonzero(
        (list_stats.length[codes] > 1).sum(axis=1) >= min_collisions
    )
    codes = codes[candidates]
    lengths = list_stats.length[codes]
    prefix_coords = np.lexsort((codes, lengths))[
        :, : NUM_PERMUTATIONS - min_collisions + 1
    ]
    is_shared = np.take_along_axis(lengths, prefix_coords, axis=1) > 1
    prefix_offsets = lengths_to_offsets(is_shared.sum(axis=1))
    keys = keys[np.take_along_axis(codes, prefix_coords, axis=1)[is_shared]]
    return {
        **{
            name: sets[name].take(candidates)
            for name in ("block", "place", "digest", "n_shingles")
        },
        "family": np.sort(list_stats.first_id[codes])[:, NUM_PERMUTATIONS // 2],
        "prefix": pa.ListArray.from_arrays(prefix_offsets, prefix_coords[is_shared]),
        "keys": pa.ListArray.from_arrays(prefix_offsets, keys.view(np.int64)),
    }


def _attach_texts(_: int, documents: pa.Table, seats: pa.Table) -> Columns:
    texts = documents["text"].take(seats["place"])
    return {**dict(zip(seats.column_names, seats.columns)), "text": texts}


def _link_similar_components(
    similarity: SimilarityCriteria, _: int, guests: pa.Table
) -> Columns:
    """Emit edges from a tile pair's components to the smallest one reachable via similar sets."""
    digests, initial_labels = np.unique(
        guests["component"].to_numpy(), return_inverse=True
    )
    sets = list(iter_shingle_sets(guests["text"], similarity.shingle_words))
    index = _InvertedIndex(sets, guests["prefix"].to_numpy())
    labels = initial_labels.copy()
    for query_index in range(len(sets)):
        is_eligible = labels != labels[query_index]
        is_eligible[:query_index] = False
        if is_eligible.any():
            matches = index.colliding(
                query_index, is_eligible, similarity.min_collisions
            )
            matches = index.similar(query_index, matches, similarity.min_percent)
            labels_to_merge = np.append(labels[matches], labels[query_index])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    changed = labels != initial_labels
    return {"high": digests[initial_labels[changed]], "low": digests[labels[changed]]}
