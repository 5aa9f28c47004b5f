"""Test that the Jaccard similarity join finds exactly the same pairs as a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpora import row_counter, documents, generate_text
from threadtone.llm import metric_join
from threadtone.llm.metric_join import MetricJoin
from threadtone.llm.near_duplicates import group_near_duplicates
from threadtone.storage.scratch import Workspace


def _shingles(text: str | None, size: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def _find_similar_pairs(sets: list[set], threshold_pct: int) -> list[tuple[int, int]]:
    def are_similar(left, right):
        passes_size_filter = left and 100 * min(
            len(left), len(right)
        ) >= threshold_pct * max(len(left), len(right))
        return passes_size_filter and 100 * (
            overlap := len(left & right)
        ) >= threshold_pct * (len(left) + len(right) - overlap)

    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if are_similar(sets[a], sets[b])
    ]


def _components(num_nodes: int, edges: list[tuple[int, int]]) -> list[frozenset]:
    components = [frozenset([node]) for node in range(num_nodes)]
    for a, b in edges:
        if b not in components[a]:
            for node in (merged := components[a] | components[b]):
                components[node] = merged
    return components


def _brute_force(
    rows: list[tuple], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    sets = [_shingles(text, shingle_size) for _, text in rows]
    edges = _find_similar_pairs(sets, threshold_pct)
    degrees = Counter(node for edge in edges for node in edge)
    component_doc_ids = [
        {rows[node][0] for node in component} - {None}
        for component in _components(len(rows), edges)
    ]
    return [
        (row[0], len(sets[i]), min(component_doc_ids[i], default=None), degrees[i])
        for i, row in enumerate(rows)
    ]


def _generate_near_duplicates(seed: int, num_words: int, num_copies: int) -> list[str]:
    """Generate texts that are each a small edit of an earlier one, so that many pairs are close to the threshold."""
    rng = random.Random(seed)
    versions = [generate_text(seed, num_words).split()]
    for i in range(num_copies):
        version = list(rng.choice(versions[-8:]))
        position = rng.randrange(num_words)
        version[position : position + rng.randint(0, 2)] = [f"edit{i}"] * rng.randint(
            0, 1
        )
        versions.append(version)
    return list(map(" ".join, versions))


def test_groups_match_brute_force(spark, rows):
    actual = row_counter(
        group_near_duplicates(documents(spark, rows), words=3, threshold=0.9)
    )
    assert actual == Counter(row[:3] for row in _brute_force(rows, 3, 90))


def test_link_counts_are_exact_near_threshold(spark):
    prefix_texts = [" ".join(f"w{i}" for i in range(length)) for length in range(150)]
    rows = list(
        enumerate(
            prefix_texts
            + _generate_near_duplicates(1, 120, 150)
            + _generate_near_duplicates(2, 40, 40)
            + prefix_texts[::9]
        )
    )
    assert row_counter(
        group_near_duplicates(documents(spark, rows), count_links=True)
    ) == Counter(_brute_force(rows, 5, 80))


@pytest.mark.parametrize("count_links", [True, False])
def test_region_and_tile_partitioning_neither_drops_nor_duplicates_pairs(
    spark, count_links
):
    rng = random.Random(3)
    sliding_sets = [
        set(range(start, start + rng.randint(38, 42)))
        for start in rng.sample(range(400), 200)
    ]
    dense_sets = [
        set(range(1000, 1060)) - set(rng.sample(range(1000, 1060), rng.randint(1, 5)))
        for _ in range(100)
    ]
    sets = sliding_sets + dense_sets
    node_rows = [(0, node, 1, sorted(shingles)) for node, shingles in enumerate(sets)]
    nodes_df = spark.createDataFrame(
        node_rows, "region BIGINT, node BIGINT, copies BIGINT, shingles ARRAY<BIGINT>"
    )
    join = MetricJoin(Fraction(9, 10), count_links, leaf_size=20, tile_size=16)
    with Workspace(spark) as workspace:
        edges = join.connections(nodes_df, workspace).collect()
    expected_pairs = _find_similar_pairs(sets, 90)
    assert _components(len(sets), [edge[:2] for edge in edges]) == _components(
        len(sets), expected_pairs
    )
    if count_links:
        degrees = Counter(edge.source for edge in edges for _ in range(edge.links))
        assert degrees == Counter(node for pair in expected_pairs for node in pair)


def _generate_template_pages(num_pages: int, edit_counts: range) -> list[str]:
    """Generate 250-word pages from one template, each with a few words replaced by a page-specific word."""
    rng = random.Random(num_pages)
    template = [f"w{i}" for i in range(250)]
    pages = []
    for page in range(num_pages):
        positions = rng.sample(range(2, 248, 3), rng.choice(edit_counts))
        pages.append(
            " ".join(
                f"page{page}" if i in positions else word
                for i, word in enumerate(template)
            )
        )
    return pages


def test_template_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    original_intersections = metric_join._intersections
    comparison_count = spark.sparkContext.accumulator(0)

    def count_and_intersect(left, right, is_self_join):
        comparison_count.add(len(left) * len(right))
        return original_intersections(left, right, is_self_join)

    monkeypatch.setattr(metric_join, "_intersections", count_and_intersect)
    pages = _generate_template_pages(20_000, range(5, 6))
    rows = list(enumerate([*pages, f"{pages[7]} again"]))
    groups_df = group_near_duplicates(documents(spark, rows), words=3, threshold=0.9)
    assert list(
        row_counter(groups_df.where("doc_id != component_id"), "doc_id", "component_id")
    ) == [(len(pages), 7)]
    assert 0 < comparison_count.value < 20 * len(pages)


def test_template_pages_and_recursive_partitioning_preserve_all_links(
    spark, monkeypatch
):
    original_measure, levels = MetricJoin._measure, []
    monkeypatch.setattr(
        MetricJoin,
        "_measure",
        lambda *args: levels.append(args[-1]) or original_measure(*args),
    )
    sliding_texts = [
        " ".join(f"s{i}" for i in range(start, start + 200))
        for start in range(0, 800, 3)
    ]
    rows = list(enumerate(sliding_texts + _generate_template_pages(300, range(1, 8))))
    groups_df = group_near_duplicates(
        documents(spark, rows), words=3, threshold=0.9, count_links=True
    )
    assert (
        row_counter(groups_df) == Counter(_brute_force(rows, 3, 90))
        and max(levels) >= 1
    )


def test_zero_threshold_raises_value_error(spark):
    with pytest.raises(ValueError, match="threshold"):
        group_near_duplicates(documents(spark, []), threshold=0)
