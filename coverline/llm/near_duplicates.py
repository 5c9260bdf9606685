"""Near-duplicate document detection using bottom-k MinHash sketches.

1. Sketch every text in a single pass. Collapse documents with identical shingle sets into one node.
2. Build inverted lists on the sketch values to group overlapping sketches. Documents in oversized
   lists are re-indexed by the rarest shingles of their full sets. This prefix filter is exact and
   separates documents that only share a passage.
3. Compare each member of a list with the list's hub, so a large group of duplicates costs about
   one comparison per duplicate.
4. For each comparison, first estimate the similarity from the sketch of the union, then verify it
   on the full sets.
5. If a list still spans several components, compare its members against a growing number of its
   blocks until it is connected or all pairs are covered. In this step, signatures prune near misses
   before verification. Connected members are never compared, no pair is verified twice, and no
   link is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from coverline.llm import inverted_lists
from coverline.llm.columns import named, with_struct_fields, wrap_rows
from coverline.llm.key_filter import inner_join_keys, anti_join_keys
from coverline.llm.linking import find_connected_components, with_component
from coverline.llm.sketches import (
    min_sketch_overlap,
    count_shared_in_union,
    compute_shingles,
    compute_sketch,
)
from coverline.llm.tiles import verify_in_tiles
from coverline.operators.hot_keys import splittable_join
from coverline.runtime import LoopCheckpointer, materialize

# Join key that identifies a document across scans, even if its id is null or not unique.
_ROW_KEY = ["doc_id", "text_hash"]

VENUE_GROWTH = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents are linked if their word shingle sets have a Jaccard similarity of at least
    ``percent``. A sketch retains ``sketch_size`` values, of which the smallest ``listed_values``
    are indexed in the inverted lists. Indexing and estimation each miss a link at the threshold
    with probability at most ``miss_chance``. ``crowded_list`` and ``first_venues`` only tune
    performance and do not affect the result.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    listed_values: int = 32
    miss_chance: float = 1e-9
    crowded_list: int = 32
    first_venues: int = 4

    def overlap(self, size: Column, among: int | None = None) -> Column:
        """Return the minimum number of shared values required for a link.

        If ``among`` is given, only that many of the union's smallest values are considered.
        """
        min_overlap = ceil(size * self.percent / 100)
        if among is None:
            return min_overlap
        return least(
            min_overlap,
            lit(min_sketch_overlap(among, self.percent / 100, self.miss_chance)),
        )


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the document
    with that id. A text that is null or has no words is never linked. Rows that share an id are
    each classified by their own text. ``component_id`` is null only if every id in the component
    is null. Other columns are ignored, and empty input returns no rows.
    """
    classified = _classify_duplicates(_with_row_key(docs, doc_id, text), similarity)
    return classified.select(
        "doc_id", col("size").alias("n_shingles"), "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents that ``near_duplicate_classes`` keeps, with all their columns.

    Rows with the same id and text are deduplicated. ``docs`` is scanned up to five times. Only the
    texts of candidate duplicates are shuffled.
    """
    keyed = _with_row_key(docs, doc_id, text)
    key_counts = (
        _classify_duplicates(keyed, similarity).groupBy(*_ROW_KEY, "kept").count()
    )
    duplicate_keys = materialize(key_counts.where("NOT kept OR count > 1"))
    unique_docs = anti_join_keys(keyed.drop("text"), duplicate_keys, _ROW_KEY).select(
        "row.*"
    )
    repeated_keys = duplicate_keys.where("kept")
    if repeated_keys.isEmpty():
        return unique_docs
    exact_duplicates = inner_join_keys(keyed.drop("text"), repeated_keys, _ROW_KEY)
    return unique_docs.union(exact_duplicates.dropDuplicates(_ROW_KEY).select("row.*"))


def _with_row_key(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    rows = wrap_rows(docs, doc_id=named(doc_id), text=named(text))
    return rows.withColumn("text_hash", xxhash64("text"))


def _classify_duplicates(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = compute_sketch(
        col("text"), similarity.shingle_words, similarity.sketch_size
    )
    # Materialize the node ids before they are used, so a task retry cannot change them.
    sketched = materialize(
        with_struct_fields(docs, sketch)
        .select(*_ROW_KEY, "fingerprint", "size", "sketch")
        .withColumn("node", monotonically_increasing_id())
    )
    nodes = materialize(
        sketched.where("size > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("least_id"),
            min_by(struct("node", *_ROW_KEY, "size", "sketch"), "node").alias("first"),
        )
        .select("fingerprint", "least_id", "first.*")
    )
    labelled = with_component(
        nodes, _components(docs, nodes, similarity), "node", "component"
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    classes = splittable_join(labelled, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return (
        splittable_join(sketched, classes, ["fingerprint"], "left")
        .withColumn("component_id", coalesce("component_id", "doc_id"))
        .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
    )


def _components(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` for every node with at least one link."""
    candidates = _find_candidates(nodes, similarity)
    sets = _build_shingle_sets(docs, candidates, similarity)
    shingle_postings = inverted_lists.select_prefix_postings(
        sets.where("crowded"), col("shingles"), similarity.overlap(col("size"))
    )
    # A sketch does not bound the overlap, so use the full set size for the `rest` column.
    sketch_postings = candidates.select("node", "size", explode("values"), "size")
    postings = shingle_postings.select("node", "size", "value", "rest").union(
        sketch_postings
    )
    posting_lists = materialize(inverted_lists.with_hubs(postings, similarity.percent))

    verified_pairs = materialize(
        _verified(inverted_lists.build_hub_pairs(posting_lists), sets, similarity)
    )
    return _merge_linked_components(
        verified_pairs, posting_lists.where("node != hub"), sets, similarity
    )


def _merge_linked_components(
    verified_pairs: DataFrame,
    posting_lists: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Build components from ``verified_pairs`` and merge those linked within a posting list.

    Each iteration processes only the lists left unresolved by the previous one, and the shingle
    sets of their members.
    """
    components = find_connected_components(_select_linked_pairs(verified_pairs))
    checkpointer = LoopCheckpointer()
    n_blocks = max(similarity.first_venues, 1)
    while not posting_lists.isEmpty():
        posting_lists = checkpointer.advance(
            inverted_lists.filter_unresolved_lists(posting_lists, components)
        )
        if posting_lists.isEmpty():
            break
        tile_assignments, posting_lists = inverted_lists.plan_tiles(
            posting_lists, n_blocks, similarity.first_venues
        )
        rejected_by_node = verified_pairs.where("NOT linked").groupBy("node")
        rejected_neighbours = rejected_by_node.agg(
            collect_list("neighbour").alias("refuted")
        )
        members = inner_join_keys(
            sets.select("node", "shingles"), tile_assignments, ["node"]
        )
        members = splittable_join(members, rejected_neighbours, ["node"], "left")
        tile_pairs = materialize(verify_in_tiles(members, similarity.percent))
        if not _select_linked_pairs(tile_pairs).isEmpty():
            components = find_connected_components(
                _select_linked_pairs(tile_pairs).union(components)
            )
        verified_pairs = verified_pairs.union(tile_pairs)
        n_blocks = n_blocks * VENUE_GROWTH
    return components


def _select_linked_pairs(verified_pairs: DataFrame) -> DataFrame:
    return verified_pairs.where("linked").select("node", "neighbour")


def _find_candidates(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the nodes whose sketches overlap others enough for a possible link.

    ``values`` holds the keys of a node's short posting lists, and ``crowded`` flags whether it
    appears in any oversized list.
    """
    n_indexed = min(similarity.listed_values, similarity.sketch_size)
    min_overlap = similarity.overlap(col("size"), among=n_indexed)
    postings = inverted_lists.select_prefix_postings(
        nodes, F.slice("sketch", 1, n_indexed), min_overlap
    )
    is_oversized = col("holders") > similarity.crowded_list
    # Rehash each value so that its sketch and full-set posting lists have different keys.
    lists_by_node = postings.groupBy("node").agg(
        collect_list(when(~is_oversized, xxhash64("value"))).alias("values"),
        bool_or(is_oversized).alias("crowded"),
    )
    return materialize(
        nodes.select("node", "size", *_ROW_KEY).join(lists_by_node, "node")
    )


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute ``(node, crowded, shingles, size, sketch)`` from the candidates' texts only."""
    candidate_keys = candidates.select("node", "crowded", *_ROW_KEY)
    texts = inner_join_keys(docs.drop("row"), candidate_keys, _ROW_KEY).dropDuplicates(
        ["node"]
    )
    shingles = compute_shingles(col("text"), similarity.shingle_words)
    return materialize(
        texts.select("node", "crowded", shingles.alias("shingles"))
        .withColumn("size", array_size("shingles").cast("bigint"))
        .withColumn("sketch", F.slice("shingles", 1, similarity.sketch_size))
    )


def _verified(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter ``pairs(node, neighbour)`` by estimated similarity and add an exact ``linked`` flag.

    Full shingle sets are shuffled with a pair only after it has passed the estimate.
    """

    def join_neighbour_column(df: DataFrame, column: str) -> DataFrame:
        neighbours = sets.select("node", column).toDF("neighbour", f"their_{column}")
        return splittable_join(df, neighbours, ["neighbour"])

    sketches = col("sketch"), col("their_sketch")
    max_sketch_size = greatest(*map(array_size, sketches))
    min_overlap = similarity.overlap(max_sketch_size, among=similarity.sketch_size)
    candidate_pairs = splittable_join(
        join_neighbour_column(pairs, "sketch"), sets, ["node"]
    ).where(count_shared_in_union(*sketches, similarity.sketch_size) >= min_overlap)
    intersection_size = array_size(array_intersect("shingles", "their_shingles")).cast(
        "bigint"
    )
    total_size = col("size") + array_size("their_shingles")
    is_linked = (
        100 + similarity.percent
    ) * intersection_size >= similarity.percent * total_size
    return join_neighbour_column(candidate_pairs, "shingles").select(
        "node", "neighbour", is_linked.alias("linked")
    )
