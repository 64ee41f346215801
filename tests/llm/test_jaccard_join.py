import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.frames import create_small_dataframe
from farebox.llm import arrays, crowds, jaccard_join, pivots
from farebox.llm.components import connected_components
from farebox.llm.jaccard_join import (
    JaccardJoinConfig,
    drop_near_duplicates,
    find_similarity_groups,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_near_duplicate,
    make_documents_df,
    sort_rows,
    generate_text,
    with_edge_case_rows,
)


def make_near_duplicate_corpus():
    """Build small near-duplicate clusters, a large one, an edit chain and shared boilerplate."""
    rng = random.Random(4)
    cluster_text = generate_text(rng, 80)
    chain_text = generate_text(rng, 90)
    footer = generate_text(rng, 25)
    texts = [
        make_near_duplicate(rng, cluster_text, rng.randrange(3)) for _ in range(150)
    ]
    for _ in range(90):
        original = f"{generate_text(rng, rng.randrange(2, 120))} {footer}"
        texts += [
            make_near_duplicate(rng, original, rng.randrange(3))
            for _ in range(rng.randrange(1, 4))
        ]
    for _ in range(25):
        texts.append(chain_text := make_near_duplicate(rng, chain_text, 1))
    rng.shuffle(texts)
    return with_edge_case_rows(texts)


@pytest.mark.parametrize(
    "join", [JaccardJoinConfig(), JaccardJoinConfig(4, 0.85, 5000, block_bytes=20_000)]
)
def test_groups_and_link_counts_match_brute_force(spark, monkeypatch, join):
    monkeypatch.setattr(jaccard_join, "_SMALLEST_SHARE", 100)
    rows = make_near_duplicate_corpus()
    expected = brute_force.find_similarity_components(
        rows, join.shingle_words, join.similarity
    )
    assert sort_rows(
        find_similarity_groups(make_documents_df(spark, rows), join).collect()
    ) == sort_rows(expected)


def make_clustered_corpus():
    """Build two overlapping clusters and an isolated one, each with a range of edit distances."""
    rng = random.Random(8)
    base_text = generate_text(rng, 120)
    originals = [
        base_text,
        make_near_duplicate(rng, base_text, 3),
        generate_text(rng, 150),
    ]
    texts = [
        make_near_duplicate(rng, text, rng.randrange(5))
        for text in originals
        for _ in range(130)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("region_load", [3000, 1_000_000])
def test_cluster_cores_preserve_groups_and_link_counts(spark, monkeypatch, region_load):
    monkeypatch.setattr(crowds, "MIN_CROWD", 3)
    rows = make_clustered_corpus()
    config = JaccardJoinConfig(4, 0.8, region_load)
    expected = brute_force.find_similarity_components(
        rows, config.shingle_words, config.similarity
    )
    assert sort_rows(
        find_similarity_groups(make_documents_df(spark, rows), config).collect()
    ) == sort_rows(expected)
    deduplicated_rows = drop_near_duplicates(
        make_documents_df(spark, rows), config
    ).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(
        {row[2] for row in expected}
    )


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(9)
    tile_row_counts = []
    original_join_tiles = jaccard_join._join_tiles
    text = generate_text(rng, 300)
    docs_df = make_documents_df(
        spark, [(doc_id, make_near_duplicate(rng, text, 2)) for doc_id in range(3000)]
    )

    def join_tiles_spy(tiles, join):
        tile_row_counts.append(tiles.count())
        return original_join_tiles(tiles, join)

    monkeypatch.setattr(jaccard_join, "_join_tiles", join_tiles_spy)
    result_df = (
        find_similarity_groups(docs_df).groupBy("component_id", "n_links").count()
    )
    assert result_df.collect() == [(0, 2999, 3000)]
    assert tile_row_counts == [0]


def test_documents_with_same_shared_shingles_link_only_if_threshold_is_met(spark):
    def make_variants(prefix, n_shared, n_unique):
        shared_words = [f"{prefix}{i}" for i in range(n_shared)]
        return [
            shared_words + [f"{prefix}{variant}_{i}" for i in range(n_unique)]
            for variant in range(3)
        ]

    texts = [
        *make_variants("near", 18, 2),
        *make_variants("far", 17, 3),
        *make_variants("met", 17, 3),
    ]
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate([*texts, texts[-1][:17]])
    ]
    actual = sorted(
        find_similarity_groups(
            make_documents_df(spark, rows), JaccardJoinConfig(1, 0.8)
        ).collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 0, 3, 4, 5, 6, 6, 6, 6]
    assert [row.n_links for row in actual] == [2, 2, 2, 0, 0, 0, 1, 1, 1, 3]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(21)]
    texts = [words[:17], words[:20], words[4:20]]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    result_df = find_similarity_groups(
        make_documents_df(spark, rows), JaccardJoinConfig(1, 0.85)
    )
    assert sorted(result_df.collect()) == [(0, 17, 0, 1), (1, 20, 0, 1), (2, 16, 2, 0)]


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(random.Random(5), 20_000)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (3, "other"),
    ]
    rows += [(8, None), (9, None)]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"block": F.lit("b"), "a.b": F.lit(1), "_0": F.lit(2)}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        [rows[1], *rows[4:]]
    )


def test_empty_table(spark):
    assert find_similarity_groups(make_documents_df(spark, [])).count() == 0


def test_region_larger_than_tile_counts_each_link_once(monkeypatch):
    monkeypatch.setattr(pivots, "_TILE_SETS", 7)
    monkeypatch.setattr(pivots, "_TILE_SHINGLES", 5)
    rng = np.random.default_rng(6)
    shingle_sets = [
        rng.choice(14, rng.integers(6, 13), replace=False) for _ in range(160)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    in_home_region = rng.random(160) < 0.7
    sets = pivots.Sets(
        np.concatenate(shingle_sets).astype(np.uint64),
        arrays.lengths_to_offsets(sizes),
        sizes,
    )
    region = pivots.RegionJoin(
        sets, np.ones(160, int), np.zeros(160, bool), Fraction(4, 5)
    )
    region.join(np.arange(160), in_home_region, seed=0)

    def is_linked(a, b):
        left = set(shingle_sets[a])
        right = set(shingle_sets[b])
        return (
            a != b
            and in_home_region[[a, b]].any()
            and 5 * len(left & right) >= 4 * len(left | right)
        )

    assert region.links.tolist() == [
        sum(is_linked(a, b) for b in range(160)) for a in range(160)
    ]


def test_connected_components_of_long_path_and_star_graphs(spark, tmp_path):
    path = random.Random(7).sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *((120, leaf) for leaf in range(100, 121)),
    ]
    result_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), str(tmp_path)
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 121), 100)
    assert sorted(result_df.collect()) == sorted(expected.items())
