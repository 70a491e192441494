"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
the `labels` and `benchmark` tables. All stages except the last preserve the input schema. A stage
that modifies a document's text also updates its `n_chars`; all other rows are left unchanged.

    spark-submit --py-files tickerlake.zip corpus_pipeline.py DATA_DIR DEST
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct, when

from tickerlake.llm.corpus import store
from tickerlake.llm.decontamination import decontaminate
from tickerlake.llm.packing import pack_documents
from tickerlake.llm.quality_classifier import classify_quality
from tickerlake.llm.queries import (
    END_ID,
    default_tokenizer,
    read_text_table,
    read_trusted_documents,
)
from tickerlake.llm.simhash import drop_near_duplicates
from tickerlake.llm.substring_dedup import remove_repeated_passages
from tickerlake.session import session_builder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out high-perplexity documents. Keep all rows if there are no trusted documents."""
    classified_df = classify_quality(
        _pack_documents(docs, "lang"), read_trusted_documents(spark, sf_dir)
    )
    return classified_df.filter("kept").select("document.*")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of any 20-word window, and drop documents emptied as a result."""
    deduplicated_df = remove_repeated_passages(_pack_documents(docs), window=20)
    return _apply_kept_text(
        deduplicated_df.filter("n_removed = 0 OR n_removed < n_words")
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages matching benchmark items, and drop documents that are mostly contaminated."""
    benchmark_df = read_text_table(spark, sf_dir, "benchmark")
    return _apply_kept_text(
        decontaminate(_pack_documents(docs), benchmark_df, min_words=10)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the segments with their token IDs."""
    segments_df = pack_documents(
        docs, default_tokenizer(), END_ID, sequence_length=4096
    )
    return segments_df.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_class),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing intermediate results."""
    docs = read_text_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _pack_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select operator inputs and nest the full row in a struct so outputs cannot overwrite it."""
    return docs.select("doc_id", "text", *extra_cols, struct("*").alias("document"))


def _apply_kept_text(result_df: DataFrame) -> DataFrame:
    """Flatten the `document` struct, setting `text` to `kept_text` and updating any `n_chars`."""
    document = col("document").withField("text", col("kept_text"))
    if "n_chars" in (document_schema := result_df.schema["document"].dataType).names:
        is_unchanged = col("kept_text").eqNullSafe(col("text"))
        new_length = length("kept_text").cast(document_schema["n_chars"].dataType)
        n_chars = when(is_unchanged, col("document.n_chars")).otherwise(new_length)
        document = document.withField("n_chars", n_chars)
    return result_df.select(document.alias("document")).select("document.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack documents."
    )
    parser.add_argument(
        "data_dir", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "dest", help="new Parquet folder for the pieces of the sequences"
    )
    args = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), args.data_dir).write.parquet(
        args.dest
    )
