"""URL allowlist and blocklist filtering for any number of rules, using only built-in Spark functions.

Rules are matched against a URL's *address*: its host, path and query. A *token* is a run of ASCII letters and digits.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.llm.frames import (
    enrich_with_lookup,
    make_struct,
    text_or_empty,
    workspace,
)
from nextcover.operators.skew import LookupTable, disable_broadcast
from nextcover.runtime import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_SUBDOMAIN_PATTERN = r"\A(?:[^/?]*\.)?"
_SEPARATOR_PATTERN = r"(?:[^A-Za-z0-9]|\A|\z)"
_RULE_COLUMNS = ["rule_kind", "rule", "verdict", "regex"]


def parse_url(url: Column) -> Column:
    """Parse a URL into a struct of ``host``, ``path`` and ``query``, all empty if the URL is null or has no ``://``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    """
    host, path, query = (
        F.coalesce(F.regexp_extract(url, _URL_PATTERN, group), F.lit(""))
        for group in (1, 2, 3)
    )
    return make_struct(host=_ascii_lower(host), path=path, query=query)


def site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from rows of ``verdict``, ``host`` and ``path``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's. A null path is treated as empty.
    """
    host = _ascii_lower(F.col("host"))
    path = text_or_empty("path")
    regex = F.concat(
        F.lit(_SUBDOMAIN_PATTERN),
        _escape_regex(host),
        F.lit(r"(?=[/?]|\z)"),
        _escape_regex(path),
    )
    token_source = F.concat(F.lit("|"), host, F.lit("|"), path)
    return _compile_rules(
        rules.filter(host != ""), "site", F.concat(host, path), regex, token_source
    )


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile rows of ``verdict`` and ``pattern``. Patterns are case-insensitive and may match anywhere in the address.

    ``*`` matches any text, and ``^`` matches one non-token character or either end of the address. A leading ``||``
    anchors the pattern to the start of the host or one of its labels; ``|`` at either end anchors it to that end of
    the address.
    """
    pattern = F.col("pattern")
    body = _escape_regex(F.regexp_replace(pattern, r"\A\|{1,2}|\|\z", ""), but="*^")
    body = F.regexp_replace(
        F.replace(body, F.lit("^"), F.lit(_SEPARATOR_PATTERN)), r"\*+", ".*"
    )
    start_anchor = (
        F.when(pattern.startswith("||"), _SUBDOMAIN_PATTERN)
        .when(pattern.startswith("|"), r"\A")
        .otherwise("")
    )
    regex = F.concat(
        F.lit("(?is)"),
        start_anchor,
        body,
        F.when(pattern.endswith("|"), r"\z").otherwise(""),
    )
    return _compile_rules(
        rules.filter(pattern != ""), "pattern", pattern, regex, pattern
    )


def filter_urls(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its highest-precedence matching ``rule``, ``rule_kind`` and ``verdict``.

    ``rules`` is a union of :func:`site_rules` and :func:`compile_pattern_rules` outputs. Each rule is indexed
    by one token that every match must contain, choosing the one that occurs in the fewest addresses. Addresses are
    joined to rules on token, and only those candidates' regexes are evaluated. A rule with no complete token is
    evaluated against every address.

    Site rules take precedence over patterns; ties go to the longest rule, then ``allow``, then the last alphabetically.
    If no rule matches, as for null and malformed URLs, ``rule`` is null and the verdict is ``default``. Duplicate URLs
    are evaluated once and all rows are returned. Empty rules and rules with an unknown verdict are ignored.
    """
    url_parts = parse_url(F.col(url_col).cast("string"))
    address = F.concat(url_parts["host"], url_parts["path"], url_parts["query"])
    with workspace(pages.sparkSession) as stage:
        addresses = stage(
            pages.select(address.alias("address")).filter("address != ''").distinct()
        )
        address_tokens = F.array_union(
            F.split(_ascii_lower(F.col("address")), "[^a-z0-9]+"), F.array(F.lit(""))
        )
        tokens = addresses.select("address", F.explode(address_tokens).alias("token"))
        candidates = LookupTable(stage(index_rules(rules, tokens))).attach(
            tokens, ["token"], "inner"
        )
        precedence = F.expr(
            "struct(rule_kind = 'site', length(rule), verdict = 'allow', rule, rule_kind, verdict)"
        )
        matches = candidates.filter("regexp_like(address, regex)")
        best_matches = matches.groupBy("address").agg(F.max(precedence).alias("best"))
        verdicts = materialize(
            best_matches.select(
                "address", "best.rule", "best.rule_kind", "best.verdict"
            )
        )

    def build_result(match: Column) -> Column:
        verdict = F.coalesce(match["verdict"], F.lit(default))
        return make_struct(
            host=url_parts["host"],
            path=url_parts["path"],
            rule=match["rule"],
            rule_kind=match["rule_kind"],
            verdict=verdict,
        )

    return enrich_with_lookup(pages, address, verdicts, build_result, hot_keys=True)


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return one row per distinct compiled rule, keyed by its least frequent token in the ``token`` column."""
    rule_tokens = rules.select(*_RULE_COLUMNS, F.explode("tokens").alias("token"))
    with_counts = rule_tokens.join(
        disable_broadcast(tokens.groupBy("token").count()), "token", "left"
    )
    rarest_token = F.expr(
        "min_by(token, struct(coalesce(count, 0), -length(token), token)) AS token"
    )
    return with_counts.groupBy(*_RULE_COLUMNS).agg(rarest_token)


def _compile_rules(
    rules: DataFrame,
    rule_kind: str,
    rule_text: Column,
    regex: Column,
    token_source: Column,
) -> DataFrame:
    """Build rule rows with their complete tokens: those not next to a wildcard or unanchored end of ``token_source``."""
    padded = F.concat(F.lit("*"), _ascii_lower(token_source), F.lit("*"))
    complete_tokens = F.regexp_extract_all(
        padded, F.lit("(?<![a-z0-9*])[a-z0-9]++(?![*])"), 0
    )
    tokens = F.when(F.size(complete_tokens) > 0, complete_tokens).otherwise(
        F.array(F.lit(""))
    )
    columns = {
        "rule_kind": F.lit(rule_kind),
        "rule": rule_text,
        "regex": regex,
        "tokens": tokens,
    }
    return (
        rules.filter("verdict IN ('allow', 'block')")
        .withColumns(columns)
        .select(*_RULE_COLUMNS, "tokens")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _escape_regex(text: Column, but: str = "") -> Column:
    """Escape regex metacharacters so that the text matches literally, except for the characters in ``but``."""
    return F.regexp_replace(text, rf"[\p{{Punct}}&&[^_{but}]]", r"\\$0")
