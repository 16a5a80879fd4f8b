import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from daybook.analytics import queries
from daybook.frames import create_local_df
from daybook.operators import joins
from daybook.operators.graphs import connected_components, hop_distances, page_rank
from tests.support import (
    assert_same_rows,
    click,
    measured,
    collect_rows,
    query_duckdb_rows,
    write_tables,
)

TRANSITIONS_SQL = "SELECT from_page, to_page, count(*) FROM moves WHERE from_page <> to_page GROUP BY ALL"
PAGES_SQL = "SELECT DISTINCT to_page FROM moves"


def reference_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_pagerank(nodes, edges):
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] += weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def reference_distances(start, edges):
    distances, frontier = {}, {start}
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        frontier = {
            target for source, target, *_ in edges if source in frontier
        } - distances.keys()
    return distances


def test_connected_components_of_long_chain_star_and_small_groups(spark, either_join):
    rng = random.Random(1)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((1200, leaf) for leaf in range(1000, 1300)),
        (-7, -7),
    ]
    edges += [(rng.randint(2000, 2080), rng.randint(2000, 2080)) for _ in range(40)]
    components_df = connected_components(
        create_local_df(spark, edges, "source bigint, target bigint")
    )
    assert_same_rows(
        collect_rows(components_df),
        [(n, c) for n, c in reference_components(edges).items() if n != c],
    )


def test_page_rank_with_hub_dangling_nodes_and_rank_sink(spark):
    edges = [(leaf, 0, 1) for leaf in range(1, 200)]
    edges += [(0, 1, 50), (0, 200, 1), (200, 201, 1), (201, 200, 3), (1, 202, 2)]
    nodes = list(range(205))
    ranks_df = page_rank(
        create_local_df(spark, zip(nodes), "node int"),
        create_local_df(spark, edges, "source int, target int, weight bigint"),
    )
    assert dict(collect_rows(ranks_df)) == pytest.approx(
        reference_pagerank(nodes, edges), rel=0.001
    )


def test_page_rank_with_salted_hub(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    nodes = list(range(100))
    edges = [(0, leaf, leaf) for leaf in range(1, 100)]
    ranks_df = page_rank(
        create_local_df(spark, zip(nodes), "node int"),
        create_local_df(spark, edges, "source int, target int, weight bigint"),
    )
    assert dict(collect_rows(ranks_df)) == pytest.approx(
        reference_pagerank(nodes, edges), rel=0.001
    )


def test_page_rank_does_not_collect_to_driver_every_iteration(spark):
    n_nodes = 300_000
    nodes_df = spark.range(n_nodes).toDF("node")
    ring_edges_df = nodes_df.selectExpr(
        "node AS source", f"(node + 1) % {n_nodes} AS target", "1 AS weight"
    )
    with measured(spark) as metrics:
        rank_range = (
            page_rank(nodes_df, ring_edges_df)
            .selectExpr("min(rank)", "max(rank)")
            .first()
        )
    assert list(rank_range) == pytest.approx([1 / n_nodes] * 2)
    assert metrics.bytes_returned < 40 * n_nodes


def test_hop_distances_have_no_depth_limit_and_follow_edge_direction(
    spark, either_join
):
    edges = [*((n, n + 1) for n in range(12)), (12, 0), (2, 5), (99, 0)]
    distances_df = hop_distances(
        create_local_df(spark, [(0,)], "node int"),
        create_local_df(spark, edges, "source int, target int"),
    )
    assert dict(collect_rows(distances_df)) == reference_distances(0, edges)


@pytest.mark.parametrize("tables", ["sample_tables", "odd_tables"])
class TestOnTables:
    def test_page_importance(self, spark, request, tables):
        tables_dir = request.getfixturevalue(tables)
        pages = [page for (page,) in query_duckdb_rows(tables_dir, PAGES_SQL)]
        ranks = dict(collect_rows(queries.page_importance(spark, tables_dir)))
        assert ranks == pytest.approx(
            reference_pagerank(pages, query_duckdb_rows(tables_dir, TRANSITIONS_SQL)),
            rel=0.001,
        )

    def test_page_click_depth(self, spark, request, tables):
        tables_dir = request.getfixturevalue(tables)
        depths = reference_distances(
            "/", query_duckdb_rows(tables_dir, TRANSITIONS_SQL)
        )
        expected = [
            (page, depths.get(page))
            for (page,) in query_duckdb_rows(tables_dir, PAGES_SQL)
        ]
        assert_same_rows(
            collect_rows(queries.page_click_depth(spark, tables_dir)), expected
        )

    def test_linked_accounts(self, spark, request, tables):
        tables_dir = request.getfixturevalue(tables)
        users_by_session = defaultdict(list)
        for user, session in query_duckdb_rows(
            tables_dir, "SELECT DISTINCT user_id, session_id FROM clicks"
        ):
            if user is not None:
                users_by_session[user if session is None else session].append(user)
        components = reference_components(
            [(users[0], user) for users in users_by_session.values() for user in users]
        )
        sizes = Counter(components.values())
        expected = [
            (user, component, sizes[component])
            for user, component in components.items()
        ]
        assert_same_rows(
            collect_rows(queries.linked_accounts(spark, tables_dir)), expected
        )


def test_click_depth_is_null_without_home_page(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path, clickstream_raw=[click(url="/a"), click(url="/b")]
    )
    assert collect_rows(queries.page_click_depth(spark, tables_dir)) == [
        ("/a", None),
        ("/b", None),
    ]
