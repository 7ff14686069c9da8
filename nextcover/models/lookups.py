"""Lookup tables that are fitted on training purchases and joined to candidate rows as features."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.models import running
from nextcover.models.components import EMBEDDING_SIZE, product_embeddings
from nextcover.models.segments import (
    N_SEGMENTS,
    NO_SEGMENT,
    SegmentModel,
    compute_segment_shares,
)
from nextcover.operators import products, rules, transitions
from nextcover.operators.catalogue import build_product_map
from nextcover.operators.purchases import portfolios
from nextcover.operators.skew import LookupTable
from nextcover.runtime import parallel_map, materialize
from nextcover.sources.store import Store

EMBEDDING_COLUMNS = tuple(
    f"embedding_{number}" for number in range(1, EMBEDDING_SIZE + 1)
)
CENTROID_DISTANCE_COLUMNS = tuple(
    f"centre_distance_{segment}" for segment in range(N_SEGMENTS)
)
_EMBEDDING_EXPRS = [
    f"get(embedding, {axis}) AS {name}" for axis, name in enumerate(EMBEDDING_COLUMNS)
]

Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class TrainingPeriod:
    """The only data that lookups may be fitted on. Purchases include client attributes and ``previous_product_id``."""

    purchases: DataFrame
    clients: DataFrame
    cutoff: date


def to_transition_pairs(purchases: DataFrame) -> DataFrame:
    """Convert purchases with a non-null ``previous_product_id`` into consecutive product pairs."""
    renames = {"previous_product_id": "from_product_id", "product_id": "to_product_id"}
    return purchases.filter("previous_product_id IS NOT NULL").withColumnsRenamed(
        renames
    )


def _key_by_candidate(table: DataFrame, *columns: str) -> DataFrame:
    return table.selectExpr("product_id AS candidate_id", *columns)


def _key_by_transition(table: DataFrame, *columns: str) -> DataFrame:
    return table.selectExpr(
        "from_product_id AS product_id", "to_product_id AS candidate_id", *columns
    )


def _fit_popularity(train: TrainingPeriod) -> Tables:
    return {
        "popularity": _key_by_candidate(
            products.popularity(train.purchases), "share AS popularity"
        )
    }


def _fit_regional(train: TrainingPeriod) -> Tables:
    shares = products.popularity(train.purchases, ["municipality"])
    return {
        "regional": _key_by_candidate(shares, "municipality", "share AS regional_share")
    }


def _fit_transitions(train: TrainingPeriod) -> Tables:
    probabilities = transitions.compute_decayed_transitions(
        to_transition_pairs(train.purchases), F.lit(train.cutoff)
    )
    return {
        "transitions": _key_by_transition(
            probabilities, "decayed_prob AS transition_prob"
        )
    }


def _fit_peer_transitions(train: TrainingPeriod) -> Tables:
    probabilities = transitions.compute_segment_transitions(
        to_transition_pairs(train.purchases), ["peer_group"]
    )
    return {
        "peer_transitions": _key_by_transition(
            probabilities, "peer_group", "prob AS peer_transition_prob"
        )
    }


def _fit_business_value(train: TrainingPeriod) -> Tables:
    return {
        "value": _key_by_candidate(
            products.compute_business_values(train.purchases), "business_value"
        )
    }


def _fit_embeddings(train: TrainingPeriod) -> Tables:
    return {
        "embeddings": _key_by_candidate(
            product_embeddings(portfolios(train.purchases)), *_EMBEDDING_EXPRS
        )
    }


def _fit_rules(train: TrainingPeriod) -> Tables:
    association_rules = rules.association_rules(
        materialize(portfolios(train.purchases))
    )
    return {"rules": rules.index_rules(association_rules)}


def _fit_cooccurrence(train: TrainingPeriod) -> Tables:
    return {"cooccurrence": transitions.compute_owned_to_next(train.purchases)}


def _fit_segments(train: TrainingPeriod) -> Tables:
    assignments = SegmentModel.fit(train.purchases, train.clients).assign(
        train.purchases, train.clients
    )
    distance_exprs = [
        f"get(distances, {segment}) AS {name}"
        for segment, name in enumerate(CENTROID_DISTANCE_COLUMNS)
    ]
    client_segments = materialize(
        assignments.selectExpr("client_id", "segment", *distance_exprs)
    )
    shares = compute_segment_shares(
        train.purchases, client_segments.select("client_id", "segment")
    )
    return {
        "segments": client_segments,
        "segment_shares": _key_by_candidate(shares, "segment", "segment_share"),
    }


_FITTERS: dict[str, Callable[[TrainingPeriod], Tables]] = {
    "segments": _fit_segments,
    "rules": _fit_rules,
    "value": _fit_business_value,
    "embeddings": _fit_embeddings,
    "cooccurrence": _fit_cooccurrence,
    "popularity": _fit_popularity,
    "regional": _fit_regional,
    "transitions": _fit_transitions,
    "peer_transitions": _fit_peer_transitions,
}

# Feature families that support point-in-time tables, each with its table builder and feature expressions.
_CUMULATIVE_FAMILIES = {
    "embeddings": (running.running_embeddings, _EMBEDDING_EXPRS),
    "cooccurrence": (
        running.running_owned_to_next,
        ["held_id", "candidate_id", "share AS prob"],
    ),
    "popularity": (running.running_popularity, ["share AS popularity"]),
    "regional": (
        partial(running.running_popularity, by=["municipality"]),
        ["share AS regional_share"],
    ),
    "transitions": (running.running_transitions, ["share AS transition_prob"]),
    "peer_transitions": (
        partial(running.running_transitions, by=["peer_group"]),
        ["share AS peer_transition_prob"],
    ),
}
STATIC_FAMILIES = tuple(
    family for family in _FITTERS if family not in _CUMULATIVE_FAMILIES
)

# Join keys of the small tables (at most the catalogue size times a few category codes), in join order.
_CANDIDATE_JOIN_KEYS = {
    "popularity": ("candidate_id",),
    "value": ("candidate_id",),
    "embeddings": ("candidate_id",),
    "regional": ("municipality", "candidate_id"),
    "transitions": ("product_id", "candidate_id"),
    "peer_transitions": ("peer_group", "product_id", "candidate_id"),
    "segment_shares": ("segment", "candidate_id"),
}

# Tables that are scored once per distinct portfolio, each with its scoring function and output feature name.
_PORTFOLIO_SCORERS = {
    "rules": (rules.rule_scores, "rule_score"),
    "cooccurrence": (transitions.owned_to_next_scores, "owned_to_next_score"),
}

# Fallback column for a feature whose join key has no match. All other features default to 0.
_FALLBACK_COLUMNS = {"regional_share": "popularity"}


@dataclass(frozen=True)
class FeatureLookups:
    """Fitted lookup tables for a set of feature families. Popularity and transitions are always included.

    Point-in-time (*running*) tables have a snapshot per ``day`` up to ``running_until``. Later days use the last one.
    """

    tables: Mapping[str, LookupTable]
    running_until: date | None = None

    @classmethod
    def fit(cls, train: TrainingPeriod, families: Collection[str]) -> Self:
        """Fit the tables of the given feature families in parallel."""

        def fit_family(family: str) -> dict[str, LookupTable]:
            return {
                name: LookupTable.of(table)
                for name, table in _FITTERS[family](train).items()
            }

        selected = [
            family
            for family in _FITTERS
            if family in {"popularity", "transitions", *families}
        ]
        fitted = parallel_map(train.purchases.sparkSession, fit_family, selected)
        return cls({name: table for tables in fitted for name, table in tables.items()})

    @classmethod
    def fit_running(cls, train: TrainingPeriod, families: Collection[str]) -> Self:
        """Fit point-in-time tables for each training day and the cutoff, using only data known before that day."""
        if unsupported := [family for family in STATIC_FAMILIES if family in families]:
            raise ValueError(
                f"the feature families {unsupported} cannot be kept running; leave them out"
            )
        history = running.known_purchases(train.purchases)
        snapshot_dates = F.array("issue_date", F.lit(train.cutoff))
        days = train.purchases.withColumn("day", F.explode(snapshot_dates))

        def fit_family(family: str) -> tuple[str, LookupTable]:
            fit, features = _CUMULATIVE_FAMILIES[family]
            return family, LookupTable.of(
                fit(history, days).selectExpr(
                    "day", *_CANDIDATE_JOIN_KEYS.get(family, ()), *features
                )
            )

        selected = [
            family
            for family in _CUMULATIVE_FAMILIES
            if family in {"popularity", "transitions", *families}
        ]
        return cls(
            dict(parallel_map(history.sparkSession, fit_family, selected)), train.cutoff
        )

    def attach_to_queries(self, queries: DataFrame) -> DataFrame:
        """Join client segments and portfolio scores to the queries.

        These tables grow with the number of clients, so they are joined before queries are expanded into candidates.
        """
        day_key = self._day_key()
        queries, join_keys = queries.withColumns(day_key), [*day_key, "portfolio"]

        def score_portfolios(name: str) -> LookupTable:
            scorer, _ = _PORTFOLIO_SCORERS[name]
            if day_key:
                scorer = partial(scorer, by=list(day_key))
            return LookupTable.of(
                build_product_map(
                    scorer(queries, self.tables[name]),
                    join_keys,
                    "candidate_id",
                    "score",
                    name,
                )
            )

        names = [name for name in _PORTFOLIO_SCORERS if name in self.tables]
        enriched = queries
        for scores in parallel_map(queries.sparkSession, score_portfolios, names):
            enriched = scores.attach(enriched, join_keys)
        if "segments" in self.tables:
            enriched = (
                self.tables["segments"]
                .attach(enriched, ["client_id"])
                .fillna(NO_SEGMENT, "segment")
            )
        return enriched

    def attach_to_candidates(self, candidates: DataFrame) -> DataFrame:
        """Add every table's features to candidate rows built from the output of :meth:`attach_to_queries`."""
        day_key = self._day_key()
        candidates = candidates.withColumns(day_key)
        for name in _CANDIDATE_JOIN_KEYS:
            if lookup := self.tables.get(name):
                join_keys = [*day_key, *_CANDIDATE_JOIN_KEYS[name]]
                features = [
                    column for column in lookup.table.columns if column not in join_keys
                ]
                candidates = lookup.attach(candidates, join_keys).withColumns(
                    {
                        feature: F.expr(
                            f"coalesce({feature}, {_FALLBACK_COLUMNS.get(feature, 0)})"
                        )
                        for feature in features
                    }
                )
        derived_features = {
            feature: F.expr(f"coalesce(try_element_at({name}, candidate_id), 0)")
            for name, (_, feature) in _PORTFOLIO_SCORERS.items()
            if name in self.tables
        }
        if "segments" in self.tables:
            derived_features["gap_score"] = F.expr(
                "IF(n_candidate_before > 0, 0, segment_share)"
            )
        return candidates.withColumns(derived_features)

    def _day_key(self) -> dict[str, Column]:
        return (
            {"day": F.least("issue_date", F.lit(self.running_until))}
            if self.running_until
            else {}
        )

    def save(self, store: Store) -> None:
        """Save all tables and their names. Point-in-time tables keep only the last day, which is all scoring needs."""

        def save_table(name: str) -> None:
            table = self.tables[name].table
            if self.running_until:
                table = table.filter(F.col("day") == self.running_until).drop("day")
            store.write_table(f"lookups/{name}", table)

        parallel_map(store.spark, save_table, self.tables)
        store.write_document("lookups/names", list(self.tables))

    @classmethod
    def load(cls, store: Store) -> Self:
        """Load the tables written by :meth:`save`."""
        names = store.read_document("lookups/names")
        tables = parallel_map(
            store.spark,
            lambda name: LookupTable(store.read_table(f"lookups/{name}")),
            names,
        )
        return cls(dict(zip(names, tables, strict=True)))
