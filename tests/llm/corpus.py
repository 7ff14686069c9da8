"""Synthetic test texts, and pure-Python reference implementations of logic shared by several operators."""

import random
import re
from collections.abc import Hashable, Iterable

DOCUMENT_SCHEMA = "doc_id long, text string"

# Inputs every operator must handle: null, empty, blank, unusual whitespace, multibyte characters and very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  Words\n",
    "a\x0bb\x0cc\x1cd\xa0e f\x00g ÉÀ İ 😀\r\n\r\nh",
    " ".join(f"long{i % 977}x{i % 31}" for i in range(60_000)),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñß", k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]


def make_random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(make_random_words(rng, n_words))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted((components[src], components[dst]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    frozen_by_id = {
        id(members): frozenset(members)
        for members in {id(c): c for c in components.values()}.values()
    }
    return {node: frozen_by_id[id(members)] for node, members in components.items()}


def runs_python(rows) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", rows._jdf.queryExecution().executedPlan().toString()
        )
    )
