"""Near-duplicate detection with MinHash LSH, verified by exact Jaccard similarity of shingle sets.

1. Deduplicate documents with identical shingle sets, aggregating to the smallest id.
2. Build a star graph per bucket, with the smallest id as its hub, and verify only the hub's edges.
   A bucket of n documents thus costs n - 1 comparisons, spread over any number of tasks.
3. Two members of a star may be similar to each other but not to the hub. If members still span
   several components, regroup them into tighter stars by their rarest shingles, of which any
   similar pair must share one (prefix filtering). The hub is now the most central member.
4. Compare any members that remain disconnected exactly, in tiles of bounded size.

No pair that shares a bucket is missed. With the default 32 bands of 4 bins, the probability that a
pair shares no bucket is 5e-6 at a similarity of 0.75, and 5e-8 at 0.8.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm import arrays, minhash
from gridtally.operators.components import connected_components
from gridtally.operators.skew import broadcast_if_small, join_aggregate, prepare_lookup
from gridtally.storage.workspace import stage_to_parquet

# Fixed per-document overhead, in shingles, added when sizing blocks.
_SHINGLES_PER_DOCUMENT = 2048


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    min_percent: int = 75,
    bands: int = 32,
    band_bins: int = 4,
    block_shingles: int = 2**18,
) -> DataFrame:
    """Group near-duplicates, returning the id, `n_shingles`, `component_id` and `kept` per row.

    Two documents match if the Jaccard similarity of their shingle sets (see `minhash`) is at least
    `min_percent` percent. `component_id` is the smallest id in the connected component, and that
    document is marked `kept`. A task compares at most two blocks of about `block_shingles` shingles
    at a time; this setting does not affect the result. A lower `min_percent` requires fewer
    `band_bins` or more `bands`.

    Null texts and texts without words match nothing. Rows with a null id also match nothing; they
    get a null component and are kept. Duplicate rows are each returned, and different texts that
    share an id can be connected through it. Texts are never truncated, other columns are ignored,
    and empty input returns no rows.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketch = minhash.sketch("text", shingle_words, bands, band_bins).alias("sketch")
    sketches = stage_to_parquet(texts.select("id", sketch).select("id", "sketch.*"))
    valid_sketches = sketches.filter("size > 0 AND id IS NOT NULL")
    unique_sketches = stage_to_parquet(
        valid_sketches.groupBy("digest", "buckets").agg(F.min("id").alias("id"))
    )

    star_edges = stage_to_parquet(_build_star_edges(unique_sketches))
    candidate_ids = prepare_lookup(
        star_edges.select(F.explode(F.array("hub", "id")).alias("id")).distinct()
    )
    shingles = minhash.shingle_set("text", shingle_words).alias("shingles")
    shingle_sets = stage_to_parquet(
        texts.join(candidate_ids, "id", "left_semi").select("id", shingles).distinct()
    )

    hub_roots = _roots(
        _verify_hub_edges(star_edges, shingle_sets, min_percent).select("hub", "id")
    )
    members = _relabel_components(
        star_edges.withColumn("component", F.col("id")), hub_roots
    )
    prefix_edges = stage_to_parquet(
        _build_prefix_stars(
            _find_mixed_star_members(members), shingle_sets, min_percent
        )
    )
    verified_edges = _verify_hub_edges(
        prefix_edges.filter("component != hub_component"), shingle_sets, min_percent
    )
    prefix_roots = _roots(verified_edges.select("hub_component", "component"))
    members = _relabel_components(prefix_edges, prefix_roots)
    tile_roots = _roots(
        _find_cross_component_edges(members, shingle_sets, min_percent, block_shingles)
    )

    components = unique_sketches.select("digest", F.col("id").alias("component"))
    components = reduce(
        _relabel_components, (hub_roots, prefix_roots, tile_roots), components
    )
    labelled_sketches = sketches.join(components, "digest", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return labelled_sketches.select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    groups: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the documents marked `kept` in `groups`, with all their columns.

    If any row of an id is kept, one row per distinct text of that id is retained. All rows with a
    null id are retained.
    """
    keep_flags = groups.filter(F.col(id_col).isNotNull()).groupBy(id_col)
    keep_flags = keep_flags.agg(
        F.max("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_ids = stage_to_parquet(keep_flags.filter("NOT kept OR n_rows > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select(F.col(id_col).alias("listed")))
        return docs.join(ids, docs[id_col] == ids["listed"], how)

    unaffected_docs = filter_by_ids(affected_ids, "left_anti")
    duplicate_ids = affected_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    return unaffected_docs.union(
        filter_by_ids(duplicate_ids, "left_semi").dropDuplicates([id_col, text_col])
    )


def _is_similar(
    overlap: Column | np.ndarray, total_size: Column | np.ndarray, min_percent: int
) -> Column | np.ndarray:
    """Check the Jaccard threshold, given two sets' intersection size and the sum of their sizes."""
    return (100 + min_percent) * overlap >= min_percent * total_size


def _build_star_edges(unique_sketches: DataFrame) -> DataFrame:
    """Build candidate (`hub`, `id`) edges. Buckets with the same hub form one star."""
    bucket_members = unique_sketches.select("id", F.explode("buckets").alias("bucket"))
    hubs = bucket_members.groupBy("bucket").agg(
        F.min("id").alias("hub"), F.count("*").alias("size")
    )
    edges = join_aggregate(
        bucket_members, hubs.filter("size > 1").drop("size"), ["bucket"]
    )
    return edges.filter("id != hub").select("hub", "id").distinct()


def _verify_hub_edges(
    star_edges: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    pairs = star_edges.join(shingle_sets, "id").join(
        shingle_sets.toDF("hub", "hub_shingles"), "hub"
    )
    overlap = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("hub_shingles")
    return pairs.filter(_is_similar(overlap, total_size, min_percent))


def _roots(links: DataFrame) -> DataFrame:
    """Return (`component`, `root`) for components that the edge list connects to a smaller id."""
    edges = links.toDF("node", "other").withColumn("corpus", F.lit(0))
    return connected_components(edges, "corpus").select(
        F.col("node").alias("component"), "root"
    )


def _relabel_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots, "component", "left")
    return joined.withColumn("component", F.coalesce("root", "component")).drop("root")


def _find_mixed_star_members(members: DataFrame) -> DataFrame:
    """Return (`id`, `component`) for the members of stars that span multiple components."""
    hub_flags = members.groupBy("hub").agg(
        F.expr("min(component) != max(component) AS is_mixed")
    )
    mixed_members = join_aggregate(
        members, hub_flags.filter("is_mixed"), ["hub"], "left_semi"
    )
    return stage_to_parquet(mixed_members.select("id", "component").distinct())


def _build_prefix_stars(
    documents: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Build stars that cover every similar pair, using prefix filtering (Xiao et al., 2008).

    With shingles ordered from rare to frequent, the overlap of two sets is bounded by the number of
    shingles remaining (`left`) in either, counting from their first shared one. A document joins
    the star of each shingle at which that bound still meets the threshold. Among near-duplicates,
    edited shingles sort first, so a heavily edited copy is grouped only with copies that share an
    edit, and the least edited copy is the hub.
    """
    size, remaining = F.col("size"), F.col("left")
    sized_sets = shingle_sets.join(documents, "id").withColumn(
        "size", F.size("shingles").cast("long")
    )
    doc_shingles = sized_sets.select(
        "id", "component", "size", F.explode("shingles").alias("shingle")
    )
    shared_shingles = doc_shingles.groupBy("shingle").count().filter("count > 1")
    frequency_window = Window.partitionBy("id").orderBy(F.desc("count"), "shingle")
    prefixes = stage_to_parquet(
        join_aggregate(doc_shingles, shared_shingles, ["shingle"])
        .withColumn("left", F.row_number().over(frequency_window).cast("long"))
        .filter(_is_similar(remaining, size + remaining, min_percent))
    )

    hub = F.min(
        F.struct((size - remaining).alias("n_rarer"), "size", "id", "component")
    )
    hubs = prefixes.groupBy("shingle").agg(
        hub["id"].alias("hub"),
        hub["component"].alias("hub_component"),
        F.min("size").alias("smallest"),
        F.expr("min(component) != max(component) AS is_mixed"),
    )
    # Upper bound: the other set contains every remaining shingle and is as small as possible.
    is_candidate = _is_similar(
        remaining, size + F.greatest("left", "smallest"), min_percent
    )
    edges = join_aggregate(prefixes, hubs.filter("is_mixed"), ["shingle"]).filter(
        is_candidate
    )
    return (
        edges.filter("id != hub")
        .select("hub", "hub_component", "id", "component")
        .distinct()
    )


def _find_cross_component_edges(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int, block_shingles: int
) -> DataFrame:
    """Find enough edges to connect all matching components within each star.

    Each member outside a star's largest component by weight is a probe (`stray` in column names)
    and is compared with the whole star. Probes and members are hash-partitioned into blocks. The
    unit of work is a tile: one probe block paired with one member block.
    """
    sizes = shingle_sets.select("id", F.size("shingles").alias("size"))
    tiles = _tiles(stage_to_parquet(members.join(sizes, "id")), block_shingles).join(
        shingle_sets, "id"
    )
    tiles = tiles.select("hub", "component", "shingles", F.inline("tiles"))
    id_type = dict(members.dtypes)["component"]
    return tiles.groupBy("hub", "stray_block", "block").applyInArrow(
        lambda tile: _find_edges_in_tile(tile, min_percent),
        f"stray {id_type}, member {id_type}",
    )


def _tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Assign members of multi-component stars to `tiles`; `leads` marks each tile's probes."""
    weight = F.sum(F.col("size") + _SHINGLES_PER_DOCUMENT).alias("weight")
    block_plans = (
        members.groupBy("hub", "component")
        .agg(weight)
        .groupBy("hub")
        .agg(
            F.max(F.struct("weight", "component"))["component"].alias("heaviest"),
            F.ceil(F.sum("weight") / block_shingles).alias("n_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
                "n_stray_blocks"
            ),
        )
        .filter("n_stray_blocks > 0")
    )
    member_block = F.pmod(F.xxhash64("id"), F.col("n_blocks"))
    is_probe = F.col("component") != F.col("heaviest")
    probe_block = F.when(is_probe, F.pmod(F.xxhash64("id"), F.col("n_stray_blocks")))

    def build_tile(probe_index: Column, member_index: Column) -> Column:
        is_tile_probe = probe_index.eqNullSafe(probe_block).alias("leads")
        return F.struct(
            probe_index.alias("stray_block"), member_index.alias("block"), is_tile_probe
        )

    member_tiles = F.transform(
        F.expr("sequence(0, n_stray_blocks - 1)"), lambda i: build_tile(i, member_block)
    )
    probe_tiles = F.transform(
        F.expr("sequence(0, n_blocks - 1)"), lambda i: build_tile(probe_block, i)
    )
    tiles = F.when(is_probe, F.array_union(member_tiles, probe_tiles)).otherwise(
        member_tiles
    )
    return join_aggregate(members, block_plans, ["hub"]).select(
        "hub", "id", "component", tiles.alias("tiles")
    )


def _find_edges_in_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Compare each probe with every set in the tile and return only edges that merge components."""
    shingle_sets = tile["shingles"].combine_chunks()
    sizes = arrays.list_sizes(shingle_sets).astype(np.int64)
    offsets = arrays.offsets_of(sizes)
    shingles = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
    labels = (
        tile["component"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )
    edges = []
    for probe in np.flatnonzero(tile["leads"].to_numpy()):
        in_other_component = labels != labels[probe]
        if not in_other_component.any():
            break
        is_in_probe = np.zeros(len(shingles), dtype=bool)
        is_in_probe[shingles[offsets[probe] : offsets[probe + 1]]] = True
        overlap = np.add.reduceat(is_in_probe[shingles], offsets[:-1], dtype=np.int64)
        matches = np.flatnonzero(
            in_other_component & _is_similar(overlap, sizes + sizes[probe], min_percent)
        )
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        edges += [(probe, member) for member in matches[first_indices]]
        labels[np.isin(labels, matched_labels)] = labels[probe]
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        [tile["component"].take(indices) for indices in endpoints], ["stray", "member"]
    )
