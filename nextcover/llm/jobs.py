"""Each corpus operator applied to a whole table of a data folder, with the settings used in production."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextcover.llm.approximate_search import find_nearest_neighbours
from nextcover.llm.frames import text_or_empty
from nextcover.llm.licenses import scan_licenses
from nextcover.llm.line_dedup import remove_duplicate_lines
from nextcover.llm.packing import pack_documents
from nextcover.llm.quality import evaluate_quality
from nextcover.llm.sentence_pieces import encode_pieces
from nextcover.llm.simhash import group_near_duplicates
from nextcover.llm.substrings import remove_duplicate_spans
from nextcover.llm.top_k import quantize, top_k_inner_products
from nextcover.llm.toxicity import fit_toxicity
from nextcover.llm.url_filters import filter_urls, compile_pattern_rules, site_rules
from nextcover.runtime import local_table

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
QUERY_SAMPLE_INTERVAL = 50
TOXICITY_THRESHOLD = 0.3

# Verdict, host and path of the sites that are decided by hand.
SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

# What blocks any other address: adult, gambling and drug spam, advertising, and pages without content.
BLOCKED_PATTERNS = [
    "||adult^",
    "^porn^",
    "^xxx^",
    "^casino^",
    "^bets^",
    "^cheap^pills^",
    "^viagra^",
    "||ads^",
    "/wp-login.php",
    "/cart/*checkout^",
    ".exe|",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """The path of a vocabulary file, by default in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Each document's SentencePiece ids, the text that they decode to, and whether that is the original."""
    model = get_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents"), model, decoded_col="decoded"
    )
    round_trip = (F.col("decoded") == text_or_empty("text")).alias("round_trip")
    return encoded.select(
        "doc_id", F.size("ids").alias("n_tokens"), "ids", "decoded", round_trip
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Where each piece of each document lies in the sequences of 1024 tokens, with a checksum of its ids."""
    packed = pack_documents(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    return packed.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest inner product after quantizing."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(F.col("embedding"))
    )
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors, k=5
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest cosine that the hash tables find."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), vectors, k=5
    ).rows


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed, and the site ``rule`` or else the ``pattern`` that decided it."""
    sites = site_rules(
        local_table(spark, SITE_RULES, "verdict string, host string, path string")
    )
    blocked = [("block", pattern) for pattern in BLOCKED_PATTERNS]
    patterns = compile_pattern_rules(
        local_table(spark, blocked, "verdict string, pattern string")
    )
    judged = filter_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        sites.unionByName(patterns),
    )
    rule = "if(rule_kind = 'site', rule, NULL) AS rule"
    pattern = "if(rule_kind = 'pattern', rule, NULL) AS pattern"
    return judged.selectExpr("page_id", "host", "path", rule, "verdict", pattern)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity. A quarter is ``held_out``: neither its labels nor its texts are learned from.

    The other labels give the confirmed toxic examples, and their share is the class prior.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 4 = 2")
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    prior = labels.selectExpr("coalesce(avg(int(toxic = 1)), 0)").first()[0]
    scored = fit_toxicity(
        labels.filter("toxic = 1"), docs.filter(~held_out), prior
    ).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the lines that repeat, or nearly repeat, an earlier line of the corpus."""
    return remove_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences whose notices each document holds."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", "license", "dice", "licenses"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash in hexadecimal, and the smallest id in its group of near duplicates."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return grouped.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to earlier ones, and a digest of the words that it keeps."""
    cut = remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_words=50
    )
    kept = F.trim(F.regexp_replace(text_or_empty("text"), r"[\x20\x09-\x0D]+", " "))
    return cut.select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures, the verdict on its source, and whether it is kept."""
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = ["base_failed", "kept", "strict_failed", "host_rate", "host_verdict"]
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", *measures, *verdicts
    )
