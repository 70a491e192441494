"""Text processing queries over the `documents`, `benchmark`, `labels` and `pages` tables.

Each query reports counts and digests instead of the full text and ID lists its operator returns.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
)

from tickerlake.llm import quality_rules, url_filter
from tickerlake.llm.context_tree import compute_code_lengths_by_key
from tickerlake.llm.corpus import KEY, join_results, store, text_bytes
from tickerlake.llm.decontamination import find_contamination
from tickerlake.llm.packing import pack_documents
from tickerlake.llm.quality_classifier import classify_quality
from tickerlake.llm.simhash import assign_near_duplicate_clusters
from tickerlake.llm.substring_dedup import remove_repeated_passages
from tickerlake.llm.suffix_dedup import remove_repeated_bytes
from tickerlake.llm.token_files import read_token_files, write_token_files
from tickerlake.llm.unigram import unigram_scores_by_key
from tickerlake.llm.url_filter import ALLOW, BLOCK, DomainRule
from tickerlake.workspace import scratch_folder

END_ID = 2
URL_LIST = (
    DomainRule(BLOCK, "net", "/"),
    DomainRule(ALLOW, "example.net", "/en/"),
    DomainRule(BLOCK, "example.com", "/de/"),
    DomainRule(ALLOW, "org", "/fr/"),
)


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents labelled as high quality and not labelled as toxic."""
    labels = read_text_table(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def default_tokenizer(tokenizer_dir: str | None = None) -> str:
    """Return the default vocabulary path in `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match a benchmark 10-gram or an entire shorter item."""
    docs, benchmark = (
        read_text_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, min_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all repeated 200-byte substrings."""
    n_bytes = length(text_bytes()).cast("bigint")
    return remove_repeated_bytes(
        read_text_table(spark, data_dir, "documents"), length=200
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to bit-packed token files, then read them back and summarise each one."""
    docs = read_text_table(spark, data_dir, "documents")
    output_dir = scratch_folder(spark)
    write_token_files(docs, output_dir, default_tokenizer(), END_ID)
    checksum = crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the 4,096-token training sequences."""
    docs = read_text_table(spark, data_dir, "documents")
    segments = pack_documents(docs, default_tokenizer(), END_ID, sequence_length=4096)
    checksum = crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's context-tree and unigram scores, using a one-seventh holdout split.

    Documents with a null ID are never held out.
    """
    docs = read_text_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 7).eqNullSafe(2)
    scores = compute_code_lengths_by_key(docs, ~held_out, lower=True)
    return join_results(
        docs, scores.join(unigram_scores_by_key(docs, ~held_out), KEY)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and `kept` flag from a model trained on trusted documents."""
    docs = read_text_table(spark, data_dir, "documents")
    classified = classify_quality(docs, read_trusted_documents(spark, data_dir))
    return classified.select(
        "doc_id", "lang", "n_tokens", "perplexity", "threshold", "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing later occurrences of 20-word passages."""
    docs = read_text_table(spark, data_dir, "documents")
    kept_text = coalesce("kept_text", lit(""))
    normalized_text = trim(regexp_replace(kept_text, r"[ \t-\r]{2,}|[\t-\r]", " "))
    return remove_repeated_passages(docs, window=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (three-word shingles) and cluster (Hamming radius 3)."""
    docs = read_text_table(spark, data_dir, "documents")
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    clusters = assign_near_duplicate_clusters(docs, shingle_words=3, radius=3)
    return clusters.select("doc_id", fingerprint_hex, "component_id")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the rule ledger and evaluate the base and current policies for each document."""
    ledger = quality_rules.build_rule_ledger(
        read_text_table(spark, data_dir, "documents")
    )
    return store(
        ledger.select("doc_id", *quality_rules.MEASUREMENTS, "failures")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes_policy(quality_rules.BASE_POLICY)).alias("base_failed"),
        quality_rules.passes_policy(quality_rules.CURRENT_POLICY).alias("kept"),
        "failures",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using `URL_LIST`, falling back to rules mined from labelled pages.

    Labels are joined on `page_id = doc_id`. Low-quality or toxic pages are labelled `BLOCK`.
    """
    pages = read_text_table(spark, data_dir, "pages").select("page_id", "url")
    should_block = (col("quality") == 0) | (col("toxic") == 1)
    labels = read_text_table(spark, data_dir, "labels").select(
        col("doc_id").alias("page_id"),
        when(should_block, BLOCK).when(~should_block, ALLOW).alias("verdict"),
    )
    mined_rules = url_filter.mine_url_rules(pages.join(labels.distinct(), "page_id"))
    mined_rule_text = array_join("mined_rule", " ").alias("mined_rule")
    classified = url_filter.classify_urls(pages, mined_rules, URL_LIST)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", mined_rule_text
    )
