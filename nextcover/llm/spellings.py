"""Map rare spelling variants to frequent words at edit distance 1.

The similarity join uses asymmetric q-chunks (Qin et al., "Efficient exact edit similarity query processing with the
asymmetric signature scheme", 2011). The shorter word of a pair is split into two disjoint chunks, its halves, and a
single edit can affect only one of them. The other word contributes its positional q-grams of the same lengths. A chunk
and an equal q-gram that starts within one position of it form a candidate pair, which is then verified.

Common prefixes and suffixes produce skewed buckets. Words in a bucket can only match if their remainders do, so an
oversized bucket is not self-joined. Its remainders are recursively split into chunks and q-grams until every bucket is
small.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextcover.llm.frames import Stage, text_or_empty, workspace
from nextcover.operators.cleaning import union_all
from nextcover.operators.skew import LookupTable, disable_broadcast
from nextcover.runtime import materialize

LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
BUCKET_WORDS = 64
"""Maximum bucket size for pairwise comparison, unless all words in the bucket differ at only one position."""

# Spark's levenshtein takes quadratic time even with a threshold, so longer remainders are split again instead.
_MAX_VERIFIED_LENGTH = 256
_MAX_BUCKET_KEY_LENGTH = 100


def extract_words(
    docs: DataFrame, min_length: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row of ``doc_id`` and ``word`` per word occurrence, with A-Z lower-cased.

    A word is a maximal run of at least ``min_length`` characters matching ``LETTER_PATTERN``. Null and empty texts
    produce no rows, and duplicate documents are not deduplicated.
    """
    matches = F.regexp_extract_all(
        text_or_empty(text_col),
        F.lit(f"(?<!{LETTER_PATTERN}){LETTER_PATTERN}{{{min_length:d},}}+"),
        0,
    )
    words = docs.select(F.col(id_col).alias("doc_id"), F.explode(matches).alias("word"))
    return words.withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase)
    )


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    form_ratio: float = 10,
    word_col: str = "word",
    bucket_words: int = BUCKET_WORDS,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    ``n`` is the word's count, and ``n_near`` its number of *neighbours*: qualifying words that differ by one inserted,
    deleted or substituted code point. ``form`` is the most frequent neighbour, with ties broken by code point order,
    and ``form_n`` is its count. Both are null unless ``form_n`` is at least ``form_ratio`` times ``n``. ``root`` is the
    result of following ``form`` transitively, or the word itself if it has no form.

    Every input row counts as one occurrence, including duplicates. Null words and other columns are ignored, there is
    no maximum word length, and empty input gives empty output. All neighbours are found regardless of ``bucket_words``.
    """
    if min_length < 2 or form_ratio <= 1:
        raise ValueError(
            "words need two code points to be cut, and a form must be more frequent than its variant"
        )
    grouped_words = (
        occurrences.select(F.col(word_col).alias("word"))
        .filter(F.length("word") >= min_length)
        .groupBy("word")
    )
    with workspace(occurrences.sparkSession) as stage:
        frequent_words = stage(
            grouped_words.agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)
        )
        # Assign ids in order of preference, so the neighbour with the smallest id is the best candidate form.
        words = stage(
            frequent_words.orderBy(F.desc("n"), "word").withColumn(
                "id", F.monotonically_increasing_id()
            )
        )
        neighbour_stats = stage(
            _find_similar_pairs(words, stage, bucket_words)
            .selectExpr("stack(2, a, b, b, a) AS (id, other)")
            .groupBy("id")
            .agg(F.expr("count(*) AS n_near"), F.expr("min(other) AS form_id"))
        )
        candidate_forms = LookupTable(
            words.selectExpr("id AS form_id", "word AS form", "n AS form_n")
        ).attach(neighbour_stats, ["form_id"])
        has_form = F.col("form_n") >= form_ratio * F.col("n")
        words_with_forms = stage(
            words.join(disable_broadcast(candidate_forms), "id", "left").withColumns(
                {name: F.when(has_form, F.col(name)) for name in ("form", "form_n")}
            )
        )
        words_with_roots = words_with_forms.join(
            disable_broadcast(_resolve_roots(words_with_forms, stage)), "word", "left"
        )
        return materialize(
            words_with_roots.selectExpr(
                "word",
                "form",
                "coalesce(root, word) AS root",
                "n",
                "coalesce(n_near, 0) AS n_near",
                "form_n",
            )
        )


def _find_similar_pairs(words: DataFrame, stage: Stage, bucket_words: int) -> DataFrame:
    """Return the ids ``a`` and ``b`` of each pair of words at edit distance 1, without duplicates.

    Each word is bucketed twice: with words of the same length, and, with ``shift`` 1, with words one code point shorter.
    """
    pending = words.selectExpr(
        "id", "word AS rest", "explode(array(0, 1)) AS shift", "true AS is_ending"
    )
    pending = pending.withColumn("bucket", F.expr("string(length(rest) - shift)"))
    pair_dfs = []
    while True:
        signatures = _signatures(pending)
        bucket_stats = signatures.groupBy("bucket").agg(
            F.expr("count(*) AS n"),
            F.expr("max(length(rest) - shift) AS width"),
            F.expr("bool_or(shift = 0) AS has_chunk"),
        )
        is_oversized = f"(n > {bucket_words:d} AND width > 1) OR (n > 1 AND width > {_MAX_VERIFIED_LENGTH})"
        oversized_buckets = LookupTable(
            stage(bucket_stats.filter(is_oversized).select("bucket", "has_chunk"))
        )
        flagged_signatures = stage(oversized_buckets.attach(signatures, ["bucket"]))
        pair_dfs.append(
            stage(_verified(flagged_signatures.filter("has_chunk IS NULL")))
        )
        if not oversized_buckets.n_rows:
            return union_all(pair_dfs)
        pending = flagged_signatures.filter("has_chunk")


def _signatures(pending: DataFrame) -> DataFrame:
    """Emit two signatures per row, each moving one q-gram from ``rest`` into the ``bucket`` key.

    With ``shift`` 0, the q-grams are the row's own two chunks. For a longer word, a q-gram can only match a chunk if it
    starts at the same position (insertion after the chunk) or one position later (insertion before it), so the other
    positional q-grams are not generated.
    """
    midpoint_sql = "int((length(rest) - shift) / 2)"
    grams_sql = f"""stack(2,
        '<', left(rest, {midpoint_sql}), substr(rest, {midpoint_sql} + 1), is_ending,
        '>', substr(rest, {midpoint_sql} + shift + 1), left(rest, {midpoint_sql} + shift), false) AS (side, gram, rest, is_ending)"""
    full_key = F.concat("bucket", "side", "gram")
    bucket_key = F.when(
        F.octet_length(full_key) > _MAX_BUCKET_KEY_LENGTH, F.sha2(full_key, 256)
    ).otherwise(full_key)
    grams = pending.selectExpr("id", "shift", "bucket", grams_sql)
    return grams.select("id", "shift", bucket_key.alias("bucket"), "rest", "is_ending")


def _verified(signatures: DataFrame) -> DataFrame:
    """Join chunks to q-grams on ``bucket`` and keep the pairs whose remainders are at edit distance 1.

    Inserting a letter next to an identical one matches at several positions. Only the last counts, to avoid duplicates.
    """
    chunks = signatures.filter("shift = 0").selectExpr(
        "bucket", "id AS a", "rest AS shorter"
    )
    grams = signatures.selectExpr("bucket", "id AS b", "rest", "shift", "is_ending")
    dedup_condition = "IF(shift = 0, a < b, is_ending OR NOT startswith(rest, shorter))"
    candidates = grams.join(disable_broadcast(chunks), "bucket")
    return candidates.filter(
        f"IF({dedup_condition}, levenshtein(shorter, rest, 1) = 1, false)"
    ).select("a", "b")


def _resolve_roots(words_with_forms: DataFrame, stage: Stage) -> DataFrame:
    """Find the ``root`` of each ``word`` that has a form by pointer jumping, doubling the resolved depth each pass."""
    roots = words_with_forms.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root"
    )
    while True:
        ancestors = stage(
            LookupTable(roots.toDF("root", "above")).attach(roots, ["root"])
        )
        if ancestors.filter("above IS NOT NULL").isEmpty():
            return roots
        roots = ancestors.selectExpr("word", "coalesce(above, root) AS root")
