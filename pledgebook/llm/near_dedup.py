"""Cluster near-duplicate documents with an inverted-index join on their MinHash signatures.

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is indexed by every (coordinate, value) item of its signature. With items sorted
   rarest first, two nodes with enough collisions must share an item in a short prefix. Most nodes
   share no prefix item with any other node and are pruned here.
3. Each remaining node is compared with one hub, the most central node near its prefix posting
   lists. This connects a large cluster of duplicates with one comparison per member.
4. Members with too many unique shingles, such as pages built from one template, cannot match any
   other member of the same hub and are excluded from those comparisons.
5. Nodes that share a posting list but are still unconnected are compared in tiles of bounded size.

Each comparison counts signature collisions first, then verifies the pair on its full shingle sets.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pledgebook.llm.cluster import lookup_join, ship_package, store, store_result
from pledgebook.llm.columns import document_key, unique_column_name, with_struct_fields
from pledgebook.llm.components import connected_components
from pledgebook.llm.minhash import SimilarityConfig
from pledgebook.llm.tables import read_table
from pledgebook.llm.words import map_chunks
from pledgebook.operators.joins import skewed_lookup_join
from pledgebook.scratch import materialized
from pledgebook.session import spread

# Target number of shingles on each side of a tile. Each node also adds a fixed overhead.
BLOCK_SHINGLES = 300_000
NODE_OVERHEAD = 500

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, min_percent=85)

_SKETCH_FIELD_TYPES = {
    "n_shingles": "long",
    "digest": "binary",
    "signature": "array<long>",
    "shingles": "array<long>",
}


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `key` for each input row.

    A component contains all documents connected by near-duplicate matches, ignoring ASCII case.
    Its id is its smallest `doc_id`, and that document is kept. Null or blank texts match nothing.
    Null ids sort last. Ties between different texts with the same id are broken by hash, and rows
    with the same id and text get the same result. Empty input returns an empty result.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(document_key().alias("key"), "text")
    doc_digests, nodes = _build_sketch_tables(texts, similarity)
    members = _with_shingle_sets(
        _assign_hubs(_shared_prefix_postings(nodes, similarity)),
        nodes,
        texts,
        similarity,
    )
    pooled = _assign_pools(_compare_with_hubs(members, similarity), similarity)
    hub_edges = pooled.filter(col("pool.linked") & (col("node") != col("pool.hub")))
    block_edges = _find_links_by_block(members, pooled, similarity, block_shingles)
    roots = connected_components(
        block_edges.union(hub_edges.select("node", "pool.hub"))
    )

    node_roots = nodes.select("node", "digest", "key").join(roots, "node", "left")
    node_roots = node_roots.withColumn("root", coalesce("root", "node"))
    canonical_keys = store(
        node_roots.groupBy("root").agg(F.min("key").alias("first")), "first-documents"
    )
    canonical_key = coalesce("first", "key")
    canonical_by_digest = node_roots.select("root", "digest").join(
        canonical_keys, "root"
    )
    return doc_digests.join(canonical_by_digest, "digest", "left").select(
        col("key.id").alias("doc_id"),
        "n_shingles",
        canonical_key["id"].alias("component_id"),
        (canonical_key == col("key")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, preserving all columns."""
    key_col = unique_column_name(docs, "key")

    def get_canonical_keys() -> DataFrame:
        return (
            near_duplicate_groups(docs, similarity)
            .filter("kept")
            .select(col("key").alias(key_col))
        )

    distinct_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return distinct_docs.join(
        store_result(get_canonical_keys, "kept-keys"), key_col, "left_semi"
    ).drop(key_col)


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% similarity on three-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), STRICT_SIMILARITY
    ).drop("key")


def _sketch_column(similarity: SimilarityConfig, *fields: str) -> Column:
    @arrow_udf(", ".join(f"{field} {_SKETCH_FIELD_TYPES[field]}" for field in fields))
    def sketch(texts: pa.Array) -> pa.Array:
        return map_chunks(lambda chunk: similarity.sketch(chunk, fields), texts)

    return sketch("text")


def _build_sketch_tables(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each text's shingle set digest, and a node id and signature for each distinct set."""
    sketched = with_struct_fields(
        texts, _sketch_column(similarity, "n_shingles", "digest", "signature")
    )
    with materialized(sketched.drop("text"), "sketches") as sketches:
        nodes = (
            sketches.filter(col("n_shingles") > 0)
            .groupBy("digest")
            .agg(F.min("key").alias("key"), first("signature").alias("signature"))
            .withColumn("node", monotonically_increasing_id())
        )
        return store(sketches.drop("signature"), "sets"), store(nodes, "distinct-sets")


def _shared_prefix_postings(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the prefix items each node shares with others, and its centrality score, `typical`."""
    postings = nodes.select("node", explode("signature").alias("item"))
    item_counts = postings.groupBy(col("item").alias("key")).agg(
        count("*").alias("n_rows")
    )
    shared_items = store(item_counts.filter(col("n_rows") > 1), "shared-lists")
    joined = lookup_join(postings, col("item"), shared_items, "list", col("node"))
    items_by_node = (
        joined.filter(col("list").isNotNull())
        .groupBy("node")
        .agg(
            sort_array(collect_list(struct("list.n_rows", "item")))["item"].alias(
                "items"
            ),
            F.sum("list.n_rows").alias("typical"),
        )
    )
    n_remaining = similarity.prefix_size - (similarity.coordinates - size("items"))
    prefix = F.slice("items", 1, greatest(n_remaining, lit(0))).alias("prefix")
    return store(
        items_by_node.filter(n_remaining > 0).select("node", prefix, "typical"),
        "prefixes",
    )


def _assign_hubs(prefixes: DataFrame) -> DataFrame:
    """Assign hubs by hopping twice to the most central neighbour, so outlying members reach theirs."""
    postings = prefixes.select("node", "typical", explode("prefix").alias("item"))
    item_stats = postings.groupBy(col("item").alias("key")).agg(
        count("*").alias("n_rows"), F.max(struct("typical", "node")).alias("best")
    )
    item_stats = store(item_stats.filter(col("n_rows") > 1), "prefix-lists")
    joined = lookup_join(postings, col("item"), item_stats, "list", col("node"))
    matches_by_node = joined.filter(col("list").isNotNull()).groupBy("node")
    hub = F.max("list.best")["node"].alias("hub")
    first_hop = store(
        matches_by_node.agg(collect_list("item").alias("prefix"), hub), "nearest-hubs"
    )
    second_hop = first_hop.select(col("node").alias("via"), "hub")
    members = store(
        first_hop.withColumnRenamed("hub", "via").join(second_hop, "via").drop("via"),
        "hubs",
    )
    hubs = members.select(
        col("hub").alias("node"), lit(True).alias("is_hub")
    ).distinct()
    return members.join(hubs, "node", "left")


def _with_shingle_sets(
    members: DataFrame, nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    keyed_members = members.join(nodes.select("node", "key"), "node")
    member_texts = keyed_members.join(texts.dropDuplicates(["key"]), "key")
    sketches = with_struct_fields(
        member_texts, _sketch_column(similarity, "n_shingles", "signature", "shingles")
    )
    return store(sketches.drop("key", "text"), "candidate-sets")


def _compare_with_hubs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute whether each member matches its hub (`linked`) and the shingles it adds (`extras`).

    Both sides of the join are read directly from a table, so AQE can split a skewed hub.
    """
    hub_sketch = struct("signature", "n_shingles", "shingles").alias("theirs")
    hubs = members.filter("is_hub").select(col("node").alias("hub"), hub_sketch)

    def count_overlap(column: str) -> Column:
        return size(array_intersect(column, f"theirs.{column}")).cast("long")

    is_linked = (
        count_overlap("signature") >= similarity.min_matches
    ) & similarity.holds(
        count_overlap("shingles"), col("n_shingles"), col("theirs.n_shingles")
    )
    is_own_hub = col("node") == col("hub")
    comparison_cols = {
        "linked": is_linked,
        "extras": array_except("shingles", "theirs.shingles"),
    }
    member_rows = (
        members.filter(~is_own_hub).join(hubs, "hub").withColumns(comparison_cols)
    )
    hub_rows = members.filter(is_own_hub).withColumn("linked", lit(True))
    comparisons = member_rows.unionByName(hub_rows, allowMissingColumns=True)
    return store(
        comparisons.select("node", "hub", "prefix", "n_shingles", *comparison_cols),
        "hub-comparisons",
    )


def _assign_pools(comparisons: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each member a `pool`: its hub, `linked` (matches it) and `apart` (cannot match peers).

    Extra shingles unique to a member occur in no other member of its hub. This gives an upper bound
    on the intersection, and the smallest non-hub member bounds what the other side adds to the union.
    """
    extras = comparisons.select("hub", "node", explode("extras").alias("shingle"))
    shingle_counts = extras.groupBy("hub", "shingle").agg(
        count("*").alias("n"), F.min("node").alias("node")
    )
    unique_counts = (
        shingle_counts.filter("n = 1").groupBy("node").agg(count("*").alias("n_own"))
    )
    members = store(
        comparisons.drop("extras")
        .join(unique_counts, "node", "left")
        .fillna({"n_own": 0}),
        "owned",
    )
    min_exprs = (F.min(name).alias(f"least_{name}") for name in ("n_shingles", "n_own"))
    hub_minimums = (
        members.filter(col("node") != col("hub")).groupBy("hub").agg(*min_exprs)
    )

    max_overlap = col("n_shingles") - col("n_own")
    min_other_size = greatest("least_n_shingles", max_overlap + col("least_n_own"))
    is_isolated = ~col("linked") & ~similarity.holds(
        max_overlap, col("n_shingles"), min_other_size
    )
    pool = struct("hub", "linked", is_isolated.alias("apart")).alias("pool")
    pooled = skewed_lookup_join(members, hub_minimums, ["hub"], "left").select(
        "node", "prefix", "n_shingles", pool
    )
    return store(pooled, "pools")


def _find_candidate_pools(postings: DataFrame) -> DataFrame:
    """Pair each `node` and its `own` pool with every unresolved `other` pool on its posting lists.

    Most posting lists in a cluster hold the same set of pools, so a node joins each set only once.
    """
    item_pools = postings.select("item", col("own").alias("other")).distinct()
    pool_set_hashes = item_pools.groupBy("item").agg(
        bit_xor(xxhash64("other")).alias("crowd")
    )
    nodes, pools = (
        skewed_lookup_join(df, pool_set_hashes, ["item"]).drop("item").distinct()
        for df in (postings, item_pools)
    )
    is_resolved = "own.hub = other.hub AND (own.apart OR other.apart OR own.linked AND other.linked)"
    return (
        nodes.join(pools, "crowd").filter(~expr(is_resolved)).drop("crowd").distinct()
    )


def _find_links_by_block(
    members: DataFrame,
    pooled: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Find the remaining edges by replicating each node to every block of its candidate pools."""
    weight = F.sum(col("n_shingles") + NODE_OVERHEAD)
    n_blocks = least(ceil(weight / block_shingles), count("*")).alias("n_blocks")
    pool_sizes = store(pooled.groupBy("pool").agg(n_blocks), "pool-sizes")
    postings = pooled.join(pool_sizes, "pool").select(
        "node",
        struct("pool.*", "n_blocks").alias("own"),
        explode("prefix").alias("item"),
    )
    candidates = _find_candidate_pools(postings)

    blocks = explode(sequence(lit(0), col("other.n_blocks") - 1))
    own_block = pmod(xxhash64("node"), "own.n_blocks").alias("block")
    source_block = struct(col("own").alias("pool"), own_block)
    target_block = struct(col("other").alias("pool"), "block")
    tiled = (
        candidates.join(members, "node")
        .withColumn("block", blocks)
        .select(
            concat_ws(
                " ", sort_array(array(source_block, target_block)).cast("array<string>")
            ).alias("tile"),
            (source_block <= target_block).alias("probes"),
            (source_block >= target_block).alias("indexed"),
            when(col("own.linked"), col("hub")).otherwise(col("node")).alias("label"),
            *("prefix", "signature", "shingles"),
        )
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return similarity.link_tile(tile)

    return (
        spread(tiled, "tile")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, "one long, other long")
    )
