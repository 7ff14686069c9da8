"""Detect licence notices by fuzzy matching against templates, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextcover.llm.frames import (
    enrich_with_lookup,
    document_key,
    make_struct,
    text_or_empty,
    workspace,
)
from nextcover.llm.license_templates import VARIANT_KEYWORDS, LICENSE_TEMPLATES
from nextcover.operators.skew import LookupTable
from nextcover.runtime import local_table, materialize

UNKNOWN_VARIANT = "LicenseRef-Unknown-Variant"

_DIGITS = list("123456789")
_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Patterns for the separator between two words at a line, paragraph and sentence boundary, respectively.
_PASSAGE_DELIMITERS = (r"\n", r"\n[^\n]*\n", r"[.!?][\"')]?\s|\n[^\n]*\n")
_BLOCK_WORDS = 32
_EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each document's best-matching ``license``, its ``dice`` coefficient, and a sorted list of all ``licenses``.

    ``templates`` has the columns ``license`` and ``template`` and defaults to ``LICENSE_TEMPLATES``. Texts and
    templates are lowercased and tokenized into words (runs of letters and digits). Each template is compared with
    every line, sentence and paragraph, the full text, and every sliding window with the template's word count.
    A line with no words ends a paragraph. A passage matches if the Dice coefficient over distinct word bigrams is at
    least ``threshold``. Sets of ``a`` and ``b`` bigrams score at most ``2 min(a, b) / (a + b)``, so candidate templates
    are pruned by shared bigram count for each document, and by set size for each passage.

    Variants within a licence family differ by only a word or two. For a versioned licence, a passage must therefore
    also have the same digits and ``VARIANT_KEYWORDS`` as the template, or it is reported as ``UNKNOWN_VARIANT``.

    A match is dropped if it overlaps a higher-ranked match for another licence. Known licences rank first, then higher
    coefficients, then longer matches. Remaining ties are broken alphabetically by licence. Documents with no match,
    including null or empty ones, get null, null and an empty list. Templates with fewer than two words or a null
    licence are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if templates is None:
        templates = local_table(
            docs.sparkSession, LICENSE_TEMPLATES, "license string, template string"
        )
    key = document_key(id_col, text_col)
    with workspace(docs.sparkSession) as stage:
        template_bounds = stage(_with_match_bounds(templates, threshold))
        texts = docs.select(key.alias("doc"), text_or_empty(text_col).alias("text"))
        candidates = LookupTable(
            stage(_find_candidate_templates(texts, template_bounds))
        ).attach(texts, ["doc"], "inner")
        pairs = _with_passages(_with_bigrams(candidates)).withColumn(
            "template", F.explode("templates")
        )
        pairs = LookupTable(template_bounds).attach(
            pairs.drop("text", "templates"), ["template"], "inner"
        )
        matches = _resolve_overlapping_matches(_find_matches(pairs, threshold))
        best_match_aggs = [
            F.expr("min_by(license, struct(-dice, license)) AS license"),
            F.expr("max(dice) AS dice"),
        ]
        doc_licenses = materialize(
            matches.groupBy("doc").agg(
                *best_match_aggs, F.expr("array_sort(collect_set(license)) AS licenses")
            )
        )

    def build_result(row: Column) -> Column:
        return make_struct(
            license=row["license"],
            dice=row["dice"],
            licenses=F.coalesce(row["licenses"], F.array()),
        )

    return enrich_with_lookup(docs, key, doc_licenses, build_result)


def _with_non_inlined_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column by exploding a one-element array, so the optimizer cannot inline and recompute it downstream."""
    return df.withColumn(name, F.explode(F.array(value)))


def _with_bigrams(df: DataFrame) -> DataFrame:
    """Add ``bigrams``, the ordered 64-bit hashes of the word bigrams in ``text``, and drop rows that have none.

    Also add ``marks``, which holds the digits and variant keywords at their word positions and null elsewhere.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    bigrams_sql = "transform(slice(words, 2, size(words) - 1), (word, before) -> xxhash64(words[before], word))"
    tokenized = _with_non_inlined_column(df, "words", words).filter("size(words) > 1")
    variant_tokens = F.transform(
        "words", lambda word: F.when(word.isin(*_DIGITS, *VARIANT_KEYWORDS), word)
    )
    return (
        _with_non_inlined_column(tokenized, "bigrams", F.expr(bigrams_sql))
        .withColumn("marks", variant_tokens)
        .drop("words")
    )


def _with_match_bounds(templates: DataFrame, threshold: float) -> DataFrame:
    """Compute each template's bigram count (``width``), bigram set (``expected``) and match size bounds.

    ``fewest`` and ``most`` are the minimum and maximum number of distinct bigrams in a matching passage.
    """
    min_size_ratio = threshold / (2 - threshold)
    valid_templates = templates.filter("license IS NOT NULL").selectExpr(
        "license", "template AS text"
    )
    distinct_bigrams = F.array_distinct("bigrams")
    return _with_bigrams(valid_templates).select(
        F.xxhash64("license", "text").alias("template"),
        "license",
        F.size("bigrams").alias("width"),
        distinct_bigrams.alias("expected"),
        F.when(F.col("license").rlike(r"\d\.\d"), F.array_compact("marks")).alias(
            "deciding"
        ),
        F.element_at("marks", -1).isin(_DIGITS).eqNullSafe(True).alias("ends_in_digit"),
        F.ceil(F.size(distinct_bigrams) * min_size_ratio * (1 - _EPSILON))
        .cast("int")
        .alias("fewest"),
        F.floor(F.size(distinct_bigrams) / min_size_ratio * (1 + _EPSILON)).alias(
            "most"
        ),
    )


def _find_candidate_templates(
    texts: DataFrame, template_bounds: DataFrame
) -> DataFrame:
    """Return the candidate ``templates`` for each document.

    A matching passage shares at least ``fewest`` bigrams with the template, so its document must too.
    """
    inverted_index = LookupTable(
        template_bounds.select(
            F.explode("expected").alias("bigram"), "template", "fewest"
        )
    )
    doc_bigrams = _with_bigrams(texts).select(
        "doc", F.explode(F.array_distinct("bigrams")).alias("bigram")
    )
    overlap_counts = (
        inverted_index.attach(doc_bigrams, ["bigram"], "inner")
        .groupBy("doc", "template", "fewest")
        .count()
    )
    return (
        overlap_counts.filter("count >= fewest")
        .groupBy("doc")
        .agg(F.collect_set("template").alias("templates"))
    )


def _with_passages(df: DataFrame) -> DataFrame:
    """Add ``passages``: the bigram span and distinct bigram count of each line, paragraph, sentence and full text."""

    def split_spans(pattern: str) -> Column:
        positions = F.sequence(F.lit(1), F.size("bigrams"))
        boundaries = F.filter(positions, lambda pos: F.col("gaps")[pos].rlike(pattern))
        starts = F.array_prepend(boundaries, 0)
        ends = F.array_append(boundaries, F.size("bigrams") + 1)
        return F.zip_with(
            starts,
            ends,
            lambda start, end: make_struct(start=start, length=end - start - 1),
        )

    def with_set_size(span: Column) -> Column:
        distinct_bigrams = F.array_distinct(
            F.slice("bigrams", span["start"] + 1, span["length"])
        )
        return make_struct(span=span, size=F.size(distinct_bigrams))

    full_span = F.array(make_struct(start=F.lit(0), length=F.size("bigrams")))
    with_gaps = _with_non_inlined_column(
        df, "gaps", F.split(F.lower("text"), _WORD_PATTERN)
    )
    return _with_non_inlined_column(
        with_gaps,
        "passages",
        F.transform(
            F.concat(full_span, *map(split_spans, _PASSAGE_DELIMITERS)), with_set_size
        ),
    ).drop("gaps")


def _find_matches(pairs: DataFrame, threshold: float) -> DataFrame:
    """Return the ``start``, ``length`` and ``dice`` of each matching passage or window per document-template pair.

    Only windows with at least ``fewest`` bigram hits can match. Each such window is generated once, from its first hit.
    """
    hits_sql = "filter(sequence(0, size(bigrams) - 1), place -> array_contains(expected, bigrams[place]))"
    start_ranges_sql = """transform(slice(hits, fewest, size(hits)), (last_hit, n) -> named_struct(
        'low', greatest(if(n = 0, 0, hits[n - 1] + 1), last_hit - width + 1),
        'high', least(hits[n], size(bigrams) - width)))"""
    windows_sql = f"""transform(
        flatten(transform(filter({start_ranges_sql}, run -> run.low <= run.high), run -> sequence(run.low, run.high))),
        place -> named_struct('start', place, 'length', width))"""
    candidate_spans_sql = "filter(passages, passage -> passage.size >= fewest AND passage.size <= most).span"
    bigrams_sql = "slice(bigrams, span.start + 1, span.length)"
    dice_sql = f"2 * size(array_intersect({bigrams_sql}, expected)) / (size(array_distinct({bigrams_sql})) + size(expected))"
    # Check one extra word if the template ends in a version number, which may continue in the text (2 vs. 2.1).
    same_variant_sql = "array_compact(slice(marks, span.start + 1, span.length + 1 + int(ends_in_digit))) = deciding"
    score_sql = f"named_struct('span', span, 'dice', {dice_sql}, 'agrees', coalesce({same_variant_sql}, true))"
    scored_spans_sql = (
        f"transform(concat({candidate_spans_sql}, {windows_sql}), span -> {score_sql})"
    )
    scored_spans = _with_non_inlined_column(pairs, "hits", F.expr(hits_sql)).select(
        "doc", "license", F.inline(F.expr(scored_spans_sql))
    )
    license_label = (
        F.when(F.col("agrees"), F.col("license"))
        .otherwise(UNKNOWN_VARIANT)
        .alias("license")
    )
    return (
        scored_spans.filter(F.col("dice") >= threshold)
        .select("doc", license_label, "span.*", "dice")
        .distinct()
    )


def _resolve_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop matches that overlap a higher-ranked match for another licence.

    Matches are binned into fixed-size word blocks and compared only within the blocks they share.
    """
    blocks_sql = (
        f"sequence(start DIV {_BLOCK_WORDS}, (start + length - 1) DIV {_BLOCK_WORDS})"
    )
    block_matches_sql = "collect_list(struct(license, start, length, rank)) OVER (PARTITION BY doc, block)"
    is_outranked_sql = """exists(rivals, rival -> rival.license != license AND rival.rank < rank
        AND rival.start < start + length AND start < rival.start + rival.length)"""
    rank_sql = f"struct(license = '{UNKNOWN_VARIANT}', -dice, -length, license) AS rank"
    binned = matches.selectExpr("*", rank_sql, f"explode({blocks_sql}) AS block")
    flagged = binned.withColumn("rivals", F.expr(block_matches_sql)).withColumn(
        "beaten", F.expr(is_outranked_sql)
    )
    return (
        flagged.groupBy(*matches.columns)
        .agg(F.expr("bool_or(beaten) AS beaten"))
        .filter("NOT beaten")
    )
