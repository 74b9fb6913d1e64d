"""Test components and distances against a reference search, including graphs too large for one task."""

import random
from collections import defaultdict

import pytest

from linesift.operators.graph import ROWS_PER_TASK, components, shortest_hops
from linesift.plans.links import watchlist_link_distance
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal, fetch

SCHEMA = "member bigint, hub string"


def make_graph_memberships() -> list[tuple[int, str]]:
    """Build an ID-ordered chain attached to a high-degree hub, a second chain, and small groups."""
    rng = random.Random(1)
    chain = [
        (member + offset, f"link {member}") for member in range(24) for offset in (0, 1)
    ]
    other_chain = [
        (-member - offset, f"other {member}")
        for member in range(1, 90)
        for offset in (0, 1)
    ]
    reseller_edges = [
        (member, "reseller") for member in [0, 2**63 - 1, *range(100, 160)]
    ]
    random_edges = [
        (rng.randrange(150, 300), f"hub {rng.randrange(90)}") for _ in range(130)
    ]
    return chain + other_chain + reseller_edges + random_edges + random_edges[:9]


def search(memberships, sources) -> list[tuple[int, int, int]]:
    """Return (member, hops, nearest source) per reachable member, breaking ties by lowest source ID."""
    members_by_hub = defaultdict(set)
    for member, hub in memberships:
        members_by_hub[hub].add(member)
    nearest = {source: (0, source) for source in sources}
    changed = True
    while changed:
        changed = False
        for members in members_by_hub.values():
            if members & nearest.keys():
                hops, origin = min(
                    nearest[member] for member in members & nearest.keys()
                )
                for member in members:
                    if member not in nearest or (hops + 1, origin) < nearest[member]:
                        nearest[member], changed = (hops + 1, origin), True
    return [(member, *hops_and_source) for member, hops_and_source in nearest.items()]


@pytest.mark.parametrize("rows_per_task", [ROWS_PER_TASK, 20, 0])
def test_connected_components_match_reference(spark, rows_per_task):
    memberships = make_graph_memberships()
    members_by_component = defaultdict(list)
    for row in components(
        make_dataframe(spark, memberships, SCHEMA), rows_per_task
    ).collect():
        members_by_component[row.component].append(row.member)
    assert sum(map(len, members_by_component.values())) == len(
        {member for member, _ in memberships}
    )
    for component, members in members_by_component.items():
        assert sorted(members) == sorted(
            row[0] for row in search(memberships, [component])
        )


@pytest.mark.parametrize("rows_per_task", [ROWS_PER_TASK, 40])
def test_shortest_hops_match_reference(spark, rows_per_task):
    memberships = make_graph_memberships()
    sources = [2**63 - 1, 120, 200, 201, 250, 999]
    sources_df = make_dataframe(
        spark, [(source,) for source in sources], "member bigint"
    )
    actual_df = shortest_hops(
        make_dataframe(spark, memberships, SCHEMA), sources_df, rows_per_task
    )
    assert_rows_equal(actual_df, search(memberships, sources))


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_link_distance_traverses_shared_clients_and_sessions(spark, request, tables):
    folder = request.getfixturevalue(tables)
    links_query = """
        SELECT id_on_psx, 'c' || id_client FROM subscribers
        WHERE id_on_psx IS NOT NULL AND id_client IS NOT NULL
        UNION SELECT id_subscriber, 's' || id_session FROM clean_session_records"""
    watchlist_ids = [
        row[0] for row in fetch(folder, "SELECT id FROM watchlist WHERE id IS NOT NULL")
    ]
    assert_rows_equal(
        watchlist_link_distance(spark, folder),
        search(fetch(folder, links_query), watchlist_ids),
    )
