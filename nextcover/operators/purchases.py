"""Build the purchase log and client portfolios from offers, parties and roles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.functions.codes import is_yes
from nextcover.functions.portfolios import collect_portfolio
from nextcover.operators.cleaning import deduplicate
from nextcover.operators.ordered import WindowMeasure, over_ordered
from nextcover.operators.skew import disable_broadcast

POLICYHOLDER_KEYWORD = "Policyholder"
YES_NO_FLAGS = ("has_claim", "has_debt", "is_replacement", "underwriting_flag")
PURCHASE_KEY = ("client_id", "offer_id")
PURCHASE_ORDER = ("issue_date", "offer_id")


def is_converted() -> Column:
    """Return whether an offer was converted into a policy."""
    return F.expr("policy_id IS NOT NULL AND policy_id != 0")


def extract_policies(
    offers: DataFrame, extra_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first offer of each issued policy with ``extra_cols``, dropping it if its product or date is null."""
    converted = offers.filter(is_converted()).select(
        "policy_id", "offer_id", "product_id", "issue_date", *extra_cols
    )
    return deduplicate(converted, ["policy_id"], ["offer_id"]).dropna(
        subset=["product_id", "issue_date"]
    )


def find_role_ids(roles: DataFrame, keyword: str = POLICYHOLDER_KEYWORD) -> DataFrame:
    """Return the IDs of roles whose description contains ``keyword`` (case-sensitive)."""
    return roles.filter(F.contains("description", F.lit(keyword))).select("role_id")


def filter_policyholders(parties: DataFrame, roles: DataFrame) -> DataFrame:
    """Keep party rows with a policyholder role and a non-null ``client_id``. Also supports streaming DataFrames."""
    return parties.filter("client_id IS NOT NULL").join(
        find_role_ids(roles), "role_id", "left_semi"
    )


def build_purchase_log(
    offers: DataFrame,
    parties: DataFrame,
    roles: DataFrame,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the purchase log, with one row per policyholder and policy.

    ``extra_cols`` lists additional offer columns (yes/no flags are converted to booleans), or ``role_id`` for the
    client's lowest policyholder role ID. Party rows are deduplicated before the join, so duplicates cannot skew it.
    """
    holders = (
        filter_policyholders(parties, roles)
        .groupBy(*PURCHASE_KEY)
        .agg(F.expr("min(role_id) AS role_id"))
    )
    offer_cols = [
        is_yes(name).alias(name) if name in YES_NO_FLAGS else name
        for name in extra_cols
        if name != "role_id"
    ]
    purchases = holders.join(
        disable_broadcast(extract_policies(offers, offer_cols)), "offer_id"
    )
    return purchases.select(*PURCHASE_KEY, "product_id", "issue_date", *extra_cols)


def portfolios(purchases: DataFrame) -> DataFrame:
    """Return one row per client with the ``portfolio`` of all products they have ever purchased."""
    return purchases.groupBy("client_id").agg(collect_portfolio().alias("portfolio"))


def last_purchase_value(value: Column | str) -> Column:
    """Return an aggregate expression that takes ``value`` from the group's latest purchase."""
    return F.max_by(value, F.struct(*PURCHASE_ORDER))


def with_history_measures(purchases: DataFrame, **measures: WindowMeasure) -> DataFrame:
    """Add window measures over each client's ordered purchase history. Safe for heavily skewed clients."""
    return over_ordered(purchases, ["client_id"], PURCHASE_ORDER, **measures)
