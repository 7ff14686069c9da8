"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last keep
their input columns, recomputing ``n_chars`` when the text changes. Null, empty and duplicate rows are handled as
documented by the stage's operator in :mod:`nextcover.llm`, and empty input produces empty output.
"""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcover.llm.jobs import PACKING_TOKENIZER, read_table, get_tokenizer_path
from nextcover.llm.line_dedup import remove_duplicate_lines
from nextcover.llm.packing import pack_documents
from nextcover.llm.quality import evaluate_quality
from nextcover.llm.simhash import drop_near_duplicates
from nextcover.llm.substrings import remove_duplicate_spans
from nextcover.runtime import releasing_scratch, scratch_tables


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the document-level or source-level quality checks, including null and empty ones."""
    evaluated_df = evaluate_quality(_pack_unused_columns(docs, "text", "source"))
    return _unpack_unused_columns(evaluated_df.filter("kept"), docs, "text", "source")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line per group of similar lines. A document that loses all its lines is kept with empty text."""
    return _transform_texts(docs, remove_duplicate_lines)


def drop_similar_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. All texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50 or more words that occur in an earlier document, then drop documents with no words left."""
    deduped_df = _transform_texts(
        docs, lambda texts: remove_duplicate_spans(texts, min_words=50)
    )
    return deduped_df.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence of at most 1024 tokens."""
    packed_df = pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER), capacity=1024, end_id=2
    )
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_similar_documents),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each intermediate result is written as Parquet to the cluster's shared directory and kept until the next is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    input_stack = ExitStack()
    *cleaning_stages, (_, pack_fn) = STAGES
    for _, clean_fn in cleaning_stages:
        with input_stack, releasing_scratch(), ExitStack() as output_stack:
            write_scratch = output_stack.enter_context(scratch_tables())
            docs, input_stack = (
                write_scratch(clean_fn(spark, docs, sf_dir)),
                output_stack.pop_all(),
            )
    with input_stack:
        # Packing materializes its pieces before returning, so its input can safely be released.
        return pack_fn(spark, docs, sf_dir)


def _pack_unused_columns(docs: DataFrame, *used_cols: str) -> DataFrame:
    """Nest the columns an operator does not use in an ``others`` struct so its output cannot overwrite them."""
    return docs.select(
        *used_cols,
        F.struct(
            *(_quote_identifier(name) for name in docs.columns if name not in used_cols)
        ).alias("others")
    )


def _unpack_unused_columns(
    df: DataFrame, original_df: DataFrame, *used_cols: str
) -> DataFrame:
    return df.select(
        *(
            name if name in used_cols else F.col("others")[name].alias(name)
            for name in original_df.columns
        )
    )


def _transform_texts(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    result_df = _unpack_unused_columns(
        transform(_pack_unused_columns(docs, "doc_id", "text")), docs, "doc_id", "text"
    )
    if "n_chars" not in docs.columns:
        return result_df
    return result_df.withColumn("n_chars", F.length("text").cast("long"))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
