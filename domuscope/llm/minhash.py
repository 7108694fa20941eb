"""Clusters near-duplicate documents by the Jaccard similarity of their word shingle sets.

1. Compute a MinHash signature for each text. Documents with identical shingle sets are deduplicated into one node.
2. Apply LSH banding: nodes that match on a whole signature band become candidates, grouped into neighbourhoods.
3. Compare candidates in bounded blocks, first by signature and then on their full shingle sets. Each block emits
   only its local connected components, never the full list of matching pairs.
4. Merge the local results into global connected components with the large-star/small-star algorithm.
5. A neighbourhood split across several blocks may still have undetected edges, but only between its components.
   A shingle count filter prunes nodes that overlap too little with all other components combined, such as pages
   that share only a template. The remaining nodes outside the largest component are compared with every block, in
   tiles. The cost of a skewed bucket thus scales with its size times the number of those nodes, not quadratically.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from domuscope.llm.candidates import (
    node_block_id,
    required_block_count,
    explode_block_ids,
    neighbourhoods,
)
from domuscope.llm.components import connected_components, with_component_root
from domuscope.llm.execution import make_batched_udf, stored, stores_result
from domuscope.llm.rows import repeat_rows, row_key

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_AT_ONCE = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. Text is split on ASCII whitespace, with A to Z lowercased.
        threshold: Minimum Jaccard similarity for two texts to be near-duplicates.
        band_rows: Number of MinHash values per band. Higher values give fewer false positives but need more bands.
        miss_chance: False negative probability for a pair exactly at the threshold, applied separately to banding
            and to the signature comparison. Both probabilities drop sharply for more similar pairs.
        block_rows: Approximate maximum number of documents per block.
        block_shingles: Approximate maximum number of shingles per block, unless a single document exceeds it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 6
    miss_chance: float = 1e-6
    block_rows: int = 256
    block_shingles: int = 1 << 20
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.miss_chance < 1):
            raise ValueError("threshold must lie in (0, 1] and miss_chance in (0, 1)")
        if (
            min(
                self.shingle_words, self.band_rows, self.block_rows, self.block_shingles
            )
            < 1
        ):
            raise ValueError("shingles, bands and blocks must have a positive size")

    @cached_property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_chance) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of matching signature values: a low quantile of the match count at the threshold."""
        match_count_pmf = np.ones(1)
        for _ in self._multipliers:
            match_count_pmf = np.convolve(
                match_count_pmf, [1 - self.threshold, self.threshold]
            )
        return int(np.searchsorted(match_count_pmf.cumsum(), self.miss_chance))

    @cached_property
    def _multipliers(self) -> np.ndarray:
        num_hashes = self.bands * self.band_rows
        return np.array(
            [xxh3_64_intdigest(str(i), self.seed) | 1 for i in range(num_hashes)],
            np.uint64,
        )

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes. A text with too few words forms a single shingle."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = (hashes ^ (hashes >> 29)) * _ODD_MULTIPLIER + word_hashes[
                offset : offset + len(hashes)
            ]
        hashes = np.sort(hashes)
        return hashes[np.concatenate(([True], hashes[1:] != hashes[:-1]))]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature, keeping 16 bits of the minimum under each multiply-shift hash function."""
        min_hashes = np.full(len(self._multipliers), np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), _SHINGLES_AT_ONCE):
            hashes = (
                shingles[start : start + _SHINGLES_AT_ONCE, None] * self._multipliers
            )
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        # Use the middle bits, which are uniformly distributed; the leading bits of a minimum are zeros.
        return (min_hashes >> 16).astype("<u2")


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    A null text or one without words has no shingles and matches nothing. A row with a null id also matches nothing
    and is kept, with a null component. Texts are never truncated. Duplicate rows each get the same result. If one
    id has several texts, each is compared independently, but the shared id may merge their components. Other
    columns are ignored, and empty input gives empty output.
    """
    groups_df = _assign_duplicate_groups(docs, minhash, id_col, text_col)
    return groups_df.select(
        F.col("key.id").alias(id_col), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns and duplicate rows removed."""
    kept_keys_df = (
        _assign_duplicate_groups(docs, minhash, id_col, text_col)
        .where("kept")
        .select("key", F.lit(1).alias("times"))
    )
    return repeat_rows(
        docs, row_key(id_col, text_col), kept_keys_df.dropDuplicates(["key"]), text_col
    )


@stores_result
def _assign_duplicate_groups(
    docs: DataFrame, minhash: MinHash, id_col: str, text_col: str
) -> DataFrame:
    texts_df = docs.select(
        row_key(id_col, text_col).alias("key"),
        F.col(text_col).cast("binary").alias("text"),
    )
    sketches_df = stored(_compute_sketches(texts_df, minhash))
    eligible_df = sketches_df.where("n_shingles > 0 AND key.id IS NOT NULL")
    representative = F.min(F.struct("key", "n_shingles", "signature")).alias("first")
    nodes_df = (
        eligible_df.groupBy("digest")
        .agg(representative)
        .select("digest", "first.*", F.col("first.key.id").alias("node"))
    )
    nodes_df = stored(nodes_df)
    roots_df = with_component_root(
        nodes_df.select("digest", "node"), _find_components(texts_df, nodes_df, minhash)
    )
    doc_id = F.col("key.id")
    component_id = F.when(doc_id.isNotNull(), F.coalesce("root", doc_id))
    return sketches_df.join(roots_df, "digest", "left").select(
        "key",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(doc_id).alias("kept"),
    )


def _compute_sketches(texts_df: DataFrame, minhash: MinHash) -> DataFrame:
    def compute_sketch(text: bytes | None) -> tuple[int, bytes, bytes]:
        shingles = minhash.shingles(text or b"")
        return (
            len(shingles),
            xxh3_128_digest(shingles.tobytes()),
            minhash.signature(shingles).tobytes(),
        )

    sketch_udf = make_batched_udf(
        texts_df.sparkSession,
        compute_sketch,
        "struct<n_shingles: long, digest: binary, signature: binary>",
    )
    return texts_df.select("key", sketch_udf("text").alias("sketch")).select(
        "key", "sketch.*"
    )


def _compute_band_buckets(nodes_df: DataFrame, minhash: MinHash) -> DataFrame:
    band_bytes = 2 * minhash.band_rows
    bands_df = nodes_df.select(
        "node", "signature", F.explode(F.lit(list(range(minhash.bands)))).alias("band")
    )
    band_values = F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    return bands_df.select("node", F.xxhash64("band", band_values).alias("bucket"))


def _find_components(
    texts_df: DataFrame, nodes_df: DataFrame, minhash: MinHash
) -> DataFrame:
    members = neighbourhoods(_compute_band_buckets(nodes_df, minhash))
    candidate_nodes_df = nodes_df.join(members, "node", "left_semi").select(
        "key", "node", "n_shingles", "signature"
    )
    candidates = stored(
        candidate_nodes_df.join(texts_df, "key").dropDuplicates(["key"]).drop("key")
    )
    load = F.greatest(
        F.col("n_shingles") / minhash.block_shingles, F.lit(1 / minhash.block_rows)
    )
    loads_df = members.join(candidates.select("node", load.alias("load")), "node")
    skewed_df = stored(
        loads_df.groupBy("leader")
        .agg(required_block_count(F.col("load")).alias("blocks"))
        .where("blocks > 1")
    )

    blocks_df = members.join(skewed_df, "leader", "left").withColumn(
        "root", F.col("node")
    )
    blocks_df = _assign_to_tiles(
        blocks_df, F.lit(0), F.coalesce(node_block_id("blocks"), F.lit(0)), asks=True
    )
    components_df = connected_components(
        _verify_candidate_links(blocks_df, candidates, minhash)
    )
    if skewed_df.isEmpty():
        return components_df
    skewed_members_df = stored(
        with_component_root(
            loads_df.join(skewed_df, "leader", "left_semi"), components_df
        )
    )
    cross_edges_df = _verify_candidate_links(
        _stray_tiles(
            _filter_cross_component_candidates(skewed_members_df, candidates, minhash)
        ),
        candidates,
        minhash,
    )
    return (
        components_df
        if cross_edges_df.isEmpty()
        else connected_components(components_df.union(cross_edges_df))
    )


@stores_result
def _filter_cross_component_candidates(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep the ``members`` that share at least the threshold fraction of their shingles with other components."""
    shingles_udf = make_batched_udf(
        members.sparkSession,
        lambda text: minhash.shingles(text).view(np.int64),
        "array<long>",
    )
    nodes_df = candidates.join(members.select("node", "root").distinct(), "node")
    shingles_df = stored(
        nodes_df.select(
            "node",
            "root",
            "n_shingles",
            F.explode(shingles_udf("text")).alias("shingle"),
        )
    )
    shared_shingles_df = (
        shingles_df.groupBy("shingle")
        .agg((F.min("root") < F.max("root")).alias("bridges"))
        .where("bridges")
    )
    shared_counts_df = (
        shingles_df.join(stored(shared_shingles_df), "shingle")
        .groupBy("node", "n_shingles")
        .count()
    )
    return members.join(
        shared_counts_df.where(
            F.col("count") + 1 > minhash.threshold * F.col("n_shingles")
        ),
        "node",
        "left_semi",
    )


def _stray_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of nodes outside a neighbourhood's largest component with every block of that neighbourhood."""
    component_loads_df = members.groupBy("leader", "root").agg(
        F.sum("load").alias("load")
    )
    tile_plans_df = component_loads_df.groupBy("leader").agg(
        F.max(F.struct("load", "root"))["root"].alias("main"),
        F.ceil(F.sum("load")).cast("int").alias("blocks"),
        F.ceil(F.sum("load") - F.max("load")).cast("int").alias("stray_blocks"),
    )
    unresolved_df = members.join(
        stored(tile_plans_df.where("stray_blocks > 0")), "leader"
    )
    probes_df = _assign_to_tiles(
        unresolved_df.where("root != main"),
        node_block_id("stray_blocks"),
        explode_block_ids("blocks"),
        asks=True,
    )
    return probes_df.union(
        _assign_to_tiles(
            unresolved_df,
            explode_block_ids("stray_blocks"),
            node_block_id("blocks"),
            asks=False,
        )
    )


def _assign_to_tiles(
    members: DataFrame, tile_row: Column, tile_column: Column, asks: bool
) -> DataFrame:
    tile_coords = tile_row.alias("tile_row"), tile_column.alias("tile_column")
    return members.select(
        "leader", *tile_coords, "node", "root", F.lit(asks).alias("asks")
    )


def _verify_candidate_links(
    tiles_df: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    grouped_tiles = tiles_df.join(candidates.drop("n_shingles"), "node").groupBy(
        "leader", "tile_row", "tile_column"
    )
    schema = tiles_df.select("node", "root").schema.toNullable()
    return stored(
        grouped_tiles.applyInArrow(lambda tile: _link_tile(tile, minhash), schema)
    )


def _link_tile(tile: pa.Table, minhash: MinHash) -> pa.Table:
    """Compare each probe node (``asks`` is true) with the tile's nodes in other components and return merge edges."""
    tile = tile.sort_by([("asks", "descending")])
    roots, root_indices = np.unique(tile["root"].to_numpy(), return_inverse=True)
    merged_into = np.arange(len(roots))
    signatures = np.frombuffer(b"".join(tile["signature"].to_pylist()), "<u2").reshape(
        len(tile), -1
    )
    shingle_sets = _ShingleSets(tile["text"], minhash)
    for probe_idx in range(tile["asks"].to_numpy().sum()):
        labels = merged_into[root_indices]
        candidate_indices = probe_idx + np.flatnonzero(
            labels[probe_idx:] != labels[probe_idx]
        )
        candidate_indices = candidate_indices[
            (signatures[candidate_indices] == signatures[probe_idx]).sum(axis=1)
            >= minhash.least_agreement
        ]
        if len(candidate_indices):
            labels_to_merge = np.append(
                labels[
                    candidate_indices[
                        shingle_sets.are_similar(probe_idx, candidate_indices)
                    ]
                ],
                labels[probe_idx],
            )
            merged_into[np.isin(merged_into, labels_to_merge)] = labels_to_merge.min()
    is_merged = merged_into != np.arange(len(roots))
    id_type = tile["root"].type
    return pa.table(
        {
            "node": pa.array(roots[is_merged], id_type),
            "root": pa.array(roots[merged_into[is_merged]], id_type),
        }
    )


class _ShingleSets:
    """Full shingle sets of a tile's texts, built lazily once a pair passes the signature comparison."""

    def __init__(self, texts: pa.ChunkedArray, minhash: MinHash):
        self._texts, self._minhash = texts, minhash
        self._threshold = Fraction(minhash.threshold).limit_denominator(1_000_000)

    @cached_property
    def _numbered(self) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """The shingle sets encoded as zero-based ids, their sizes, and an all-false membership mask over the ids."""
        shingle_sets = [self._minhash.shingles(text.as_py()) for text in self._texts]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingle_ids, unique_shingles = pd.factorize(np.concatenate(shingle_sets))
        return (
            np.split(shingle_ids, sizes.cumsum()[:-1]),
            sizes,
            np.zeros(len(unique_shingles), bool),
        )

    def are_similar(self, one: int, candidate_indices: np.ndarray) -> np.ndarray:
        shingle_sets, sizes, membership_mask = self._numbered
        membership_mask[shingle_sets[one]] = True
        is_shared = membership_mask[
            np.concatenate([shingle_sets[idx] for idx in candidate_indices])
        ]
        membership_mask[shingle_sets[one]] = False
        intersection_sizes = np.add.reduceat(
            is_shared,
            sizes[candidate_indices].cumsum() - sizes[candidate_indices],
            dtype=np.int64,
        )
        union_sizes = sizes[one] + sizes[candidate_indices] - intersection_sizes
        return (
            intersection_sizes * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )
