"""Query plans that run each operator over its full table with production settings, given ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, expr, sha2, transform

from stillhere.llm.decontamination import find_contamination
from stillhere.llm.line_dedup import LineRules, dedup_lines
from stillhere.llm.near_dedup import find_near_duplicates
from stillhere.llm.odd_sketch import JaccardSimilarity
from stillhere.llm.piece_codec import encode
from stillhere.llm.piece_model import tokenizer_path
from stillhere.llm.quality import evaluate_quality
from stillhere.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from stillhere.llm.substring_dedup import dedup_passages
from stillhere.llm.token_counts import count_tokens
from stillhere.llm.toxicity import score_toxicity, train_toxicity
from stillhere.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from stillhere.session import create_small_dataframe
from stillhere.sources import files

TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3
BOILERPLATE_RULES = LineRules(min_chars=20, min_docs=3, keep_last=True)

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.child(data_dir, f"{name}.parquet"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of text in earlier documents."""
    return dedup_passages(_read_texts(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained without the 25% holdout set's labels."""
    docs_df = _read_texts(spark, data_dir)
    is_held_out = expr("crc32(binary(string(doc_id))) % 4 = 2")
    model = train_toxicity(
        docs_df, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return score_toxicity(docs_df, model, TOXICITY_THRESHOLD).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the model's context window."""
    counts_df = count_tokens(_read_texts(spark, data_dir), tokenizer_path(TOKENIZER))
    return counts_df.drop("text").withColumn(
        "over_limit", col("n_tokens") > CONTEXT_TOKENS
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines removed from each document and hash the remaining text."""
    deduped_df = dedup_lines(_read_texts(spark, data_dir), BOILERPLATE_RULES)
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's token ids and decoded text."""
    return tokenize(_read_texts(spark, data_dir)).drop("ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching URL rule. Pages that match no rule are allowed."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages_df, create_small_dataframe(spark, URL_RULES, RULE_SCHEMA)
    ).drop("url")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and compression ratios, and whether it passes the quality filter."""
    return evaluate_quality(_read_texts(spark, data_dir)).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on two-word shingles."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), JaccardSimilarity(shingle_words=2)
    ).drop("text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's plaintext secret spans, plus all spans, including encoded ones."""
    plaintext_secrets = expr("filter(secrets, secret -> size(secret.layers) = 0)")
    return (
        scan_secrets(_read_texts(spark, data_dir))
        .withColumn("plain", plaintext_secrets)
        .select(
            "doc_id",
            *(
                expr(
                    f"bigint(size(filter(plain.kind, kind -> kind = '{kind}'))) AS n_{kind}"
                )
                for kind in SECRET_PATTERNS
            ),
            sha2(_format_secret_spans("plain"), 256).alias("base_sha256"),
            _format_secret_spans("secrets").alias("spans"),
            "complete",
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items, with the similarity and location of the matches."""
    leaks_df = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks_df.selectExpr(
        "doc_id",
        "contaminated",
        "coalesce(array_max(leaks.similarity), 0) AS similarity",
        "leaks",
    )


def tokenize(docs_df: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids``, plus hashes of the ids and decoded text for auditing."""
    return encode(docs_df, tokenizer_path(TOKENIZER), round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _format_secret_spans(secrets_col: str) -> Column:
    return array_join(
        transform(
            secrets_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
