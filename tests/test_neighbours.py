"""Test nearest-neighbour client search against a brute-force pairwise baseline."""

import math
import random
from collections import defaultdict

import pytest

from nextcover.operators import neighbours
from tests.books import PORTFOLIO_SCHEMA
from tests.comparing import collect_tuples


def make_varied_portfolios(n_clients, n_products, max_portfolio_size):
    """Generate mostly distinct random portfolios with skewed product popularity."""
    rng = random.Random(3)
    weights = [1 / (product + 2) for product in range(n_products)]
    return {
        client: sorted(
            set(
                rng.choices(
                    range(n_products), weights, k=rng.randint(1, max_portfolio_size)
                )
            )
        )
        for client in rng.sample(range(10 * n_clients), n_clients)
    }


def cosine_similarity(left, right):
    return len(set(left) & set(right)) / math.sqrt(len(left) * len(right))


def brute_force_neighbours(portfolios, k):
    def find_nearest(client):
        candidates = [
            (other, cosine_similarity(portfolios[client], products))
            for other, products in portfolios.items()
            if other != client
        ]
        return sorted(
            candidates, key=lambda candidate: (-round(candidate[1], 9), candidate[0])
        )[:k]

    return {client: top_k for client in portfolios if (top_k := find_nearest(client))}


def search_neighbours(table, portfolios, k, search_fn):
    portfolios_df = table(portfolios.items(), PORTFOLIO_SCHEMA)
    neighbours_by_client = defaultdict(list)
    for client, rank, neighbour, similarity in sorted(
        collect_tuples(
            neighbours.rank_similar_clients(
                portfolios_df, search_fn(portfolios_df, k), k
            )
        )
    ):
        neighbours_by_client[client].append((neighbour, similarity))
        assert rank == len(neighbours_by_client[client])
    return neighbours_by_client


@pytest.mark.parametrize(
    ("portfolios", "k"),
    [
        pytest.param(make_varied_portfolios(400, 150, 45), 5, id="wide and varied"),
        pytest.param(make_varied_portfolios(400, 5, 3), 50, id="many equal"),
        pytest.param(
            {client: [client] for client in range(30)} | {40: [3, 29]},
            4,
            id="strangers fill the list",
        ),
        pytest.param({1: [1], 2: [1, 2], 3: [3]}, 50, id="fewer buyers than places"),
        pytest.param({1: [1]}, 50, id="alone"),
    ],
)
def test_exact_search_matches_brute_force(table, monkeypatch, portfolios, k):
    monkeypatch.setattr(neighbours, "_TILE_GROUPS", 3)
    assert search_neighbours(
        table, portfolios, k, neighbours.nearest_clients
    ) == brute_force_neighbours(portfolios, k)


@pytest.mark.parametrize(("n_products", "widest"), [(19, 6), (200, 20)])
def test_approximate_search_total_similarity_is_close_to_exact(
    table, n_products, widest
):
    portfolios = make_varied_portfolios(1200, n_products, widest)
    approx = search_neighbours(table, portfolios, 50, neighbours.approx_nearest_clients)
    exact = brute_force_neighbours(portfolios, 50)
    n_within_tolerance = 0
    for client, products in portfolios.items():
        neighbour_ids, similarities = zip(*approx[client], strict=True)
        assert len(set(neighbour_ids) - {client}) == 50
        assert list(similarities) == sorted(
            (cosine_similarity(products, portfolios[other]) for other in neighbour_ids),
            reverse=True,
            key=lambda s: round(s, 9),
        )
        n_within_tolerance += sum(similarities) >= 0.9 * sum(
            similarity for _, similarity in exact[client]
        )
    assert n_within_tolerance >= 0.95 * len(portfolios)


def test_comparisons_per_client_grow_sublinearly_with_client_count(table, monkeypatch):
    candidate_dfs = []
    original_nearby = neighbours._nearby
    monkeypatch.setattr(
        neighbours,
        "_nearby",
        lambda *args: candidate_dfs.append(original_nearby(*args)) or candidate_dfs[-1],
    )
    monkeypatch.delattr(neighbours, "_complete")

    def count_comparisons_per_client(n_clients):
        candidate_dfs.clear()
        neighbours.approx_nearest_clients(
            table(make_varied_portfolios(n_clients, 200, 20).items(), PORTFOLIO_SCHEMA)
        )
        return sum(df.count() for df in candidate_dfs) / n_clients

    assert count_comparisons_per_client(2000) < 2 * count_comparisons_per_client(400)
