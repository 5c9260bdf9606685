"""Tests for near-duplicate detection against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from itertools import chain, combinations, pairwise

import pytest
from pyspark.sql.functions import collect_list, sort_array

from coverline.llm import inverted_lists, linking, near_duplicates, queries, tiles
from coverline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from coverline.llm.sketches import min_sketch_overlap
from coverline.runtime import create_small_dataframe
from tests.llm.support import (
    assert_clashing_columns_preserved,
    assert_matches_sql,
    make_documents,
    generate_text,
    with_clashing_columns,
    split_words,
)
from tests.support import collect_sorted_rows


def brute_force_clusters(texts, threshold_pct):
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        )
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and labels[i] != labels[j]
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, doc_id == label)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        inserted = [f"w{rng.randrange(10**6)}"] * rng.choice([0, 1, 1, 1])
        words[pos : pos + rng.choice([0, 1, 1, 1])] = inserted
    return " ".join(words)


def make_form_variants(num_variants):
    """Return template copies with two words replaced; pairs match only if an edit position is similar."""
    rng = random.Random(5)
    template = generate_text(14, 200).split()
    edit_positions = (rng.sample(range(10, 190), 2) for _ in range(num_variants))
    return [
        " ".join(
            f"w{i}" if pos in positions else word for pos, word in enumerate(template)
        )
        for i, positions in enumerate(edit_positions)
    ]


def make_templated_pages(num_pages):
    """Return 400-word pages with 20 three-valued slots; nearly all pairs fall just below the threshold."""
    rng = random.Random(6)
    template = [f"t{pos}" for pos in range(400)]
    return [
        " ".join(
            w + rng.choice("abc") * (pos % 20 == 10) for pos, w in enumerate(template)
        )
        for _ in range(num_pages)
    ]


@pytest.fixture
def compared(monkeypatch):
    """Record the pairs compared in each pass: hub verification first, then tile verification."""
    passes = []
    verify_hubs = near_duplicates._verified
    verify_tiles = near_duplicates.verify_in_tiles

    def record_pairs(pairs_df):
        passes.append(
            [frozenset(pair) for pair in pairs_df.select("node", "neighbour").collect()]
        )
        return pairs_df

    monkeypatch.setattr(
        near_duplicates,
        "_verified",
        lambda df, *args: verify_hubs(record_pairs(df), *args),
    )
    monkeypatch.setattr(
        near_duplicates,
        "verify_in_tiles",
        lambda *args: record_pairs(verify_tiles(*args)),
    )
    return passes


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(85), SimilarityConfig(80, crowded_list=2)]
)
def test_clusters_match_brute_force(spark, similarity):
    rng = random.Random(2)
    texts = [
        apply_random_edits(generate_text(i % 6, 30 + 60 * (i % 6)), i % 7, rng)
        for i in range(240)
    ]
    base_words = generate_text(10, 400).split()
    texts += [" ".join(base_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        f"{generate_text(11, 80)} {generate_text(100 + i, i // 2)}" for i in range(90)
    ]
    texts += [generate_text(12, num_words) for num_words in (21, 24, 29)]
    texts += [
        None,
        "",
        " \n",
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    texts += [
        generate_text(13, 60_000),
        apply_random_edits(generate_text(13, 60_000), 300, rng),
    ]
    rng.shuffle(texts)
    clusters_df = near_duplicate_classes(make_documents(spark, texts), similarity)
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(
        texts, similarity.percent
    )


def test_duplicates_and_shared_boilerplate_need_few_comparisons(spark, compared):
    rng = random.Random(3)
    texts = [apply_random_edits(generate_text(0, 200), i % 5, rng) for i in range(1500)]
    texts += [f"{generate_text(1, 100)} {generate_text(i, 40)}" for i in range(2, 1502)]
    assert (
        near_duplicate_classes(make_documents(spark, texts)).where("kept").count()
        == 1501
    )
    assert sum(map(len, compared)) < 5 * len(texts)


def test_clustering_avoids_all_pairs_comparison_when_original_is_missing(
    spark, compared
):
    texts = make_form_variants(1500)
    clusters_df = near_duplicate_classes(
        make_documents(spark, texts), SimilarityConfig(85)
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(texts, 85)
    assert sum(map(len, compared)) < 20 * len(texts)


def test_templated_page_comparisons_are_unique_and_scale_linearly(spark, compared):
    comparison_counts = []
    for texts in (make_templated_pages(1000), make_templated_pages(2000)):
        compared.clear()
        clusters_df = near_duplicate_classes(
            make_documents(spark, texts), SimilarityConfig(85)
        )
        assert collect_sorted_rows(clusters_df) == brute_force_clusters(texts, 85)
        pairs = list(chain(*compared))
        assert len(set(pairs)) == len(pairs) < 20 * len(texts)
        comparison_counts.append(len(pairs))
    assert comparison_counts[1] < 2.5 * comparison_counts[0]


def test_clusters_are_independent_of_inverted_list_block_size(
    spark, monkeypatch, compared
):
    monkeypatch.setattr(inverted_lists, "MEMBERS_PER_BLOCK", 7)
    monkeypatch.setattr(tiles, "PARTS_PER_VALUE", 0)
    monkeypatch.setattr(tiles, "FOLDS", 1)
    texts = make_form_variants(60)
    clusters_df = near_duplicate_classes(
        make_documents(spark, texts), SimilarityConfig(85, first_venues=1)
    )
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(texts, 85)
    pairs = list(chain(*compared))
    assert len(compared) > 2 and len(set(pairs)) == len(pairs)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (1, text_a, "a"),
        (1, text_a, "a"),
        (2, text_a.title(), "b"),
        (None, text_a, "c"),
        (2, text_b, "d"),
    ]
    rows += [(None, text_c, "e"), (3, None, "f"), (4, None, "g")]
    docs = with_clashing_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert (
        "".join(source for (source,) in collect_sorted_rows(deduplicated_df, "source"))
        == "adefg"
    )
    assert_clashing_columns_preserved(deduplicated_df)


def test_empty_input_produces_no_clusters(spark):
    assert near_duplicate_classes(make_documents(spark, [])).isEmpty()


def test_rejects_sketch_size_too_small_for_threshold():
    assert (min_sketch_overlap(32, 0.85, 1e-9), min_sketch_overlap(32, 1.0, 1e-9)) == (
        12,
        32,
    )
    with pytest.raises(ValueError):
        min_sketch_overlap(8, 0.8, 1e-9)


def test_near_duplicates_match_sql_on_sample_data(spark, data_root):
    folder = data_root / "sf0.01"
    assert_matches_sql(
        queries.near_duplicates(spark, str(folder)), "near_duplicates", folder
    )


@pytest.mark.parametrize("links_per_forest", [2, 1000])
def test_connected_components_are_independent_of_batch_size(
    spark, monkeypatch, links_per_forest
):
    monkeypatch.setattr(linking, "BATCHES_PER_FOREST", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", links_per_forest)
    nodes = random.Random(4).sample(range(10**12), 40)
    components = [nodes[:25], nodes[25:38], nodes[38:]]
    edges = [edge for component in components for edge in pairwise(component)]
    edges_df = create_small_dataframe(session, edges, "node bigint, neighbour bigint")
    members_col = sort_array(collect_list("node"))
    actual = (
        linking.find_connected_components(edges_df)
        .groupBy("component")
        .agg(members_col)
        .collect()
    )
    assert sorted(members for _, members in actual) == sorted(map(sorted, components))
