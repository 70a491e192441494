"""Classify documents by perplexity under a model of trusted text, with per-language thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    exp,
    expr,
    grouping,
    length,
    lit,
    log,
    pmod,
    xxhash64,
)

from tickerlake.llm.corpus import (
    KEY,
    join_results,
    doc_id,
    keyed,
    store,
    text_bytes,
    unique_column_name,
)
from tickerlake.llm.kneser_ney import compute_perplexities_by_key, train_kneser_ney
from tickerlake.operators.joins import join_lookup

_SAMPLING_BUCKETS = 1 << 40
# Quantiles come from a histogram of log-perplexities with this many bins per unit.
_BINS = 200


def classify_quality(
    docs: DataFrame,
    trusted: DataFrame,
    order: int = 3,
    training_bytes: int = 16 << 20,
    quantile: float = 0.99,
    margin: float = 1.5,
    passes: int = 2,
) -> DataFrame:
    """Add each document's `n_tokens`, `perplexity`, the `threshold` for its `lang`, and `kept`.

    `trusted` lists the `doc_id` of known high-quality documents. A Kneser-Ney model is trained on a
    random sample of their deduplicated texts: about `training_bytes`, but at most half. The other
    trusted documents are held out for calibration. A language's threshold is the `quantile` of its
    held-out perplexities, multiplied by `margin` to allow for good but unusual text. Every document
    is scored in full, with the corpus processed in `passes` batches.

    A null language, or one with no held-out documents, falls back to the overall threshold. If
    there are no held-out documents at all, the threshold is null and everything is kept. A null or
    empty text is scored on its end token alone.
    """
    if not 0 < quantile <= 1:
        raise ValueError("quantile must be above 0 and at most 1")
    trusted = trusted.select(doc_id().alias("id"))
    # Duplicate texts hash to the same bucket, so training text cannot leak into the held-out set.
    bucket = pmod(xxhash64(text_bytes()), lit(_SAMPLING_BUCKETS))
    keyed_docs = keyed(
        docs, id=doc_id(), language=col("lang").cast("string"), lot=bucket
    )
    examples = (
        keyed_docs.withColumn("size", length("text"))
        .drop("text")
        .join(trusted, "id", "semi")
    )
    examples = store(examples.dropDuplicates(["lot", "size", "language"]))
    trusted_bytes = examples.agg(F.sum("size")).first()[0] or 1
    is_training = col("lot") < int(
        _SAMPLING_BUCKETS * min(0.5, training_bytes / trusted_bytes)
    )

    training_texts = (
        keyed_docs.filter(is_training)
        .join(trusted, "id", "semi")
        .select("text")
        .distinct()
    )
    scores = compute_perplexities_by_key(
        docs, train_kneser_ney(training_texts, order), passes
    )
    held_out = examples.filter(~is_training).join(scores, KEY)
    thresholds = store(_compute_thresholds(held_out, quantile, margin))
    overall_threshold = (
        thresholds.filter("is_overall").agg(F.max("threshold")).first()[0]
    )

    language_key = unique_column_name(docs, "language")
    language_thresholds = thresholds.select(
        col("language").alias(language_key), "threshold"
    )
    scored = docs.drop("threshold").withColumn(language_key, col("lang").cast("string"))
    scored = join_results(
        join_lookup(scored, language_thresholds, language_key, "left").drop(
            language_key
        ),
        scores,
    )
    scored = scored.withColumn(
        "threshold", coalesce("threshold", lit(overall_threshold))
    )
    return scored.withColumn(
        "kept", expr("threshold IS NULL OR perplexity <= threshold")
    )


def _compute_thresholds(scored: DataFrame, quantile: float, margin: float) -> DataFrame:
    """Compute the `threshold` for each `language`, plus an overall row flagged by `is_overall`.

    Each task counts its documents per bin, so only a few thousand counts need to be merged.
    """
    binned = scored.withColumn("bin", ceil(log("perplexity") * _BINS))
    quantile_bin = expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY bin)")
    return binned.rollup("language").agg(
        (margin * exp(quantile_bin / _BINS)).alias("threshold"),
        (grouping("language") == 1).alias("is_overall"),
    )
