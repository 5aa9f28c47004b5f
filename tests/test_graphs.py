"""Tests for thread and account graph algorithms, using brute-force references and worst-case graph shapes."""

import random
from collections import Counter, defaultdict

import pytest

from tests.building import make_reply, table
from tests.comparing import as_dicts, as_tuples, index_by_key, run_reference_query
from threadtone.graphs import queries, threads
from threadtone.graphs.accounts import AccountGraph
from threadtone.graphs.communities import louvain_communities
from threadtone.graphs.components import connected_components
from threadtone.operators import joins
from threadtone.storage.scratch import Workspace

CHAIN_LENGTH = 1100


def load_weighted_edges(data_dir):
    return {
        (
            (edge["platform_id"], edge["from_author"]),
            (edge["platform_id"], edge["to_author"]),
        ): edge["replies"]
        for edge in as_dicts(run_reference_query(data_dir, "author_reply_graph"))
    }


def reference_components(edges):
    components = {account: {account} for edge in edges for account in edge}
    for source, target in edges:
        larger, smaller = sorted(
            (components[source], components[target]), key=len, reverse=True
        )
        if larger is not smaller:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return components


def reference_pagerank(edges):
    accounts = {account for edge in edges for account in edge}
    out_weights = Counter()
    for (source, _), weight in edges.items():
        out_weights[source] += weight
    ranks = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(20):
        contributions = dict.fromkeys(
            accounts,
            sum(ranks[account] for account in accounts if not out_weights[account])
            / len(accounts),
        )
        for (source, target), weight in edges.items():
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {
            account: 0.15 / len(accounts) + 0.85 * value
            for account, value in contributions.items()
        }
    return ranks


def compute_modularity(edges, membership):
    total_weight = sum(edges.values())
    volumes = Counter()
    for edge, weight in edges.items():
        for account in edge:
            volumes[membership[account]] += weight
    internal_weight = sum(
        weight
        for (source, target), weight in edges.items()
        if membership[source] == membership[target]
    )
    return internal_weight / total_weight - sum(
        (volume / 2 / total_weight) ** 2 for volume in volumes.values()
    )


def split_by_platform(edges):
    edges_by_platform = defaultdict(dict)
    for edge, weight in edges.items():
        edges_by_platform[edge[0][0]][edge] = weight
    return edges_by_platform.values()


def make_reply_comments(spark, author_pairs):
    """Build comments in which the first author of each pair replies to the second."""
    parents = [
        make_reply(f"q{i}", None, 0, author=author)
        for i, (_, author) in enumerate(author_pairs)
    ]
    replies = [
        make_reply(f"a{i}", f"q{i}", author=author)
        for i, (author, _) in enumerate(author_pairs)
    ]
    return table(spark, "comment_records", parents + replies)


@pytest.fixture(scope="module")
def chain(spark):
    """Build a single chain of negative replies by 700 authors."""
    return spark.range(CHAIN_LENGTH, numPartitions=2).selectExpr(
        "1 AS platform_id",
        "'p' AS post_id",
        "string(id) AS comment_id",
        "string(id - 1) AS parent_id",
        "int(id) AS depth",
        "string(id % 700) AS author",
        "'negative' AS sentiment_label",
    )


def test_find_roots_resolves_long_chain(chain):
    actual = as_tuples(
        threads.find_roots(chain),
        "hops",
        "comment_id",
        "root_id",
        "is_complete",
        "thread_size",
    )
    assert actual == [
        (hops, str(hops), "0", True, CHAIN_LENGTH) for hops in range(CHAIN_LENGTH)
    ]


def test_summarize_subtrees_counts_each_descendant_once(chain):
    actual = as_tuples(
        threads.summarize_subtrees(chain),
        "height",
        "descendants",
        "negative",
        "direct_replies",
    )
    assert actual == [(height, height, height, 1) for height in range(1, CHAIN_LENGTH)]


def test_find_negative_chains_traces_long_chain_to_first_comment(chain):
    assert as_tuples(threads.find_negative_chains(chain)) == [
        (1, str(CHAIN_LENGTH - 1), "p", "0", CHAIN_LENGTH, 700)
    ]


def test_influence_matches_pagerank_after_twenty_iterations(spark, data_dir):
    edges = load_weighted_edges(data_dir)
    replies_received = Counter()
    for (_, target), weight in edges.items():
        replies_received[target] += weight
    expected_ranks = {
        account: rank
        for subgraph in split_by_platform(edges)
        for account, rank in reference_pagerank(subgraph).items()
    }
    actual = index_by_key(
        queries.author_influence(spark, data_dir), "platform_id", "author"
    )
    assert {
        account: row["influence"] for account, row in actual.items()
    } == pytest.approx(expected_ranks, rel=1e-10)
    assert all(
        row["replies_received"] == replies_received[account]
        for account, row in actual.items()
    )


def test_components_match_union_find(spark, data_dir):
    components = reference_components(load_weighted_edges(data_dir))
    expected = sorted(
        (*account, min(members)[1], len(members))
        for account, members in components.items()
    )
    assert as_tuples(queries.author_components(spark, data_dir)) == expected


def test_long_cycle_forms_single_component(chain):
    components = connected_components(AccountGraph.from_comments(chain))
    assert as_tuples(components, "component", "component_size") == [("0", 700)] * 700


def test_communities_have_high_modularity_and_stay_within_components(spark, data_dir):
    edges = load_weighted_edges(data_dir)
    components = reference_components(edges)
    communities = defaultdict(set)
    actual = index_by_key(
        queries.author_communities(spark, data_dir), "platform_id", "author"
    )
    membership = {
        account: (row["platform_id"], row["community"])
        for account, row in actual.items()
    }
    for account, community_id in membership.items():
        communities[community_id].add(account)
    assert actual.keys() == components.keys()
    assert all(
        community_id == min(members) and members <= components[community_id]
        for community_id, members in communities.items()
    )
    assert all(
        row["community_size"] == len(communities[membership[account]])
        for account, row in actual.items()
    )
    # Skip small graphs: the dozen accounts in the edge-case dataset are fully connected, so they have no community structure.
    assert all(
        compute_modularity(subgraph, membership) > 0.6
        for subgraph in split_by_platform(edges)
        if len(subgraph) > 200
    )


def test_louvain_separates_bridged_cliques_after_repartition(spark):
    clique_edges = [
        (f"{clique}{i}", f"{clique}{j}")
        for clique in "xyz"
        for i in range(6)
        for j in range(i)
    ]
    comments = make_reply_comments(
        spark, [*clique_edges, ("x1", "y2"), ("y3", "z4")]
    ).repartition(5)
    communities = louvain_communities(AccountGraph.from_comments(comments))
    assert as_tuples(communities, "author", "community") == [
        (f"{c}{n}", f"{c}0") for c in "xyz" for n in range(6)
    ]


@pytest.mark.parametrize(
    "accounts, groups, share_inside", [(600, 2, 0.86), (1000, 4, 0.6)]
)
def test_louvain_detects_weak_planted_communities(
    spark, accounts, groups, share_inside
):
    rng, pairs = random.Random(0), []
    for author in rng.choices(range(accounts), k=10 * accounts):
        target_group = (
            author + (0 if rng.random() < share_inside else rng.randrange(1, groups))
        ) % groups
        pairs.append((str(author), str(rng.randrange(target_group, accounts, groups))))
    membership = dict(
        as_tuples(
            louvain_communities(
                AccountGraph.from_comments(make_reply_comments(spark, pairs))
            ),
            "author",
            "community",
        )
    )
    assert (
        compute_modularity(
            Counter(pair for pair in pairs if pair[0] != pair[1]), membership
        )
        >= 0.3
    )


def test_find_negative_chains_uses_near_linear_space_on_comb_graph(spark, monkeypatch):
    length = 10_000
    original_store = Workspace.store
    row_counts = []

    def store_and_count(workspace, df):
        stored_df = original_store(workspace, df)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_and_count)
    comments = spark.range(length, numPartitions=2).selectExpr(
        "1 AS platform_id",
        "'p' AS post_id",
        "string(id - 1) AS parent_id",
        "int(id) AS depth",
        "'negative' AS sentiment_label",
        "stack(2, string(id), string(id % 700), 'side' || id, '5') AS (comment_id, author)",
    )
    side_chains = [
        (f"side{n}", "0", n + 1, min(n, 700) + (n <= 5)) for n in range(2, length)
    ]
    actual = as_tuples(
        threads.find_negative_chains(comments),
        "last_id",
        "first_id",
        "chain_length",
        "authors",
    )
    assert actual == sorted([*side_chains, (str(length - 1), "0", length, 700)])
    assert sum(row_counts) < 2 * (2 * length) * (2 * length).bit_length()


def test_louvain_iterations_avoid_broadcast_joins_above_threshold(
    spark, monkeypatch, capsys
):
    graph = AccountGraph.from_comments(
        make_reply_comments(spark, [("a", "b"), ("c", "d")])
    )
    original_store = Workspace.store

    def explain_and_store(workspace, df):
        df.explain()
        return original_store(workspace, df)

    monkeypatch.setattr(joins, "_MAX_BROADCAST_BYTES_IN_LOOP", 0, raising=False)
    monkeypatch.setattr(Workspace, "store", explain_and_store)
    actual = as_tuples(louvain_communities(graph), "author", "community")
    plans = capsys.readouterr().out
    assert actual == [("a", "a"), ("b", "a"), ("c", "c"), ("d", "c")]
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_communities_are_unchanged_by_low_hub_threshold(spark, monkeypatch):
    clique_edges = [
        (f"{clique}{i}", f"{clique}{j}")
        for clique in "xy"
        for i in range(4)
        for j in range(i)
    ]
    monkeypatch.setattr("threadtone.graphs.communities._HUB_DEGREE", 2)
    communities = louvain_communities(
        AccountGraph.from_comments(
            make_reply_comments(spark, [*clique_edges, ("x1", "y2")])
        )
    )
    assert as_tuples(communities, "author", "community") == [
        (f"{c}{n}", f"{c}0") for c in "xy" for n in range(4)
    ]
