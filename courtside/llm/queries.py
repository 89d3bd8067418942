"""Queries that run each operator with production settings on a data directory's full tables and report per row."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.decontamination import find_contamination
from courtside.llm.documents import sha256
from courtside.llm.exact_dedup import find_exact_duplicate_groups
from courtside.llm.html_extraction import extract_main_text
from courtside.llm.line_dedup import drop_common_lines
from courtside.llm.pieces import encode_pieces
from courtside.llm.quality import score_quality
from courtside.llm.simhash import find_near_duplicate_groups
from courtside.llm.token_counts import count_tokens
from courtside.llm.toxicity import DEFAULT_THRESHOLD, score_toxicity
from courtside.llm.url_filter import ALLOW, BLOCK, apply_url_rules

# File names in the tokenizer directory.
PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_TOKENIZER = "byte_bpe_50k.json"

CONTEXT_TOKENS = 1024
QUALITY_THRESHOLD = 0.3

# Each rule is (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by a benchmark 10-gram and the benchmark items matched."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        sha256(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
        ).alias("items_sha256"),
        "contaminated",
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    texts_df = extracted_df.select(
        "page_id", "url", F.array_join("blocks", " ").alias("text")
    )
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. ``predicted`` uses a threshold of 0.5; ``rejected`` uses a per-language one."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", "held_out", "score", predicted, "threshold", "rejected"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, and the matching rule. Unmatched pages are allowed."""
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    return apply_url_rules(
        read_table(spark, data_dir, "pages"),
        spark.tvf.inline(rules).toDF("verdict", "host", "path"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. ``predicted`` is 1 for scores of at least 0.3."""
    scored_df = score_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    encoded_df = encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL), packed=True, round_trip=True
    )
    digests = sha256("ids").alias("ids_sha256"), sha256("decoded").alias(
        "decoded_sha256"
    )
    return encoded_df.select("doc_id", "n_tokens", *digests)


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents; return each document's line counts and a cleaned-text digest."""
    cleaned_df = drop_common_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    cleaned_text = F.coalesce("document.text", F.lit(""))
    return cleaned_df.select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        sha256(cleaned_text).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 1024-token context window."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text, ignoring ASCII case."""
    return find_exact_duplicate_groups(
        read_table(spark, data_dir, "documents"), measures={"text_sha256": sha256}
    )
