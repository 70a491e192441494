import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.corpora import documents, generate_text
from tests.support.compare import assert_matches_sql, assert_same_rows, to_rows
from tickerlake.llm import queries
from tickerlake.llm.corpus import store
from tickerlake.statements import plain_sql

QUERIES = [
    queries.benchmark_contamination,
    queries.repeated_bytes,
    queries.packed_token_ids,
    queries.packed_sequences,
    queries.language_model_scores,
    queries.perplexity_verdicts,
    queries.repeated_passages,
    queries.near_duplicates,
    queries.rule_verdicts,
    queries.url_verdicts,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", list(filter(plain_sql, QUERIES)))
def test_query_matches_plain_sql(spark, typical_corpus, query):
    assert_matches_sql(query(spark, typical_corpus), query, typical_corpus)


def test_each_stage_removes_only_its_injected_defects(spark, tmp_path):
    # The low-quality text, duplicates and benchmark contamination are all synthetic.
    texts = {n: generate_text(n, 150) for n in range(60)} | {
        60: generate_text("long", 4000)
    }
    item = generate_text("item", 25)
    passage = " ".join(texts[1].split()[40:100])
    injected_texts = {
        70: generate_text(70, 100).replace(" ", "### "),
        71: texts[0],
        72: texts[60] + " kaka",
        73: f"{generate_text(73, 80)} {passage} {generate_text(730, 5)}",
        74: f"{generate_text(74, 80)}\n{item}",
        75: passage,
    }
    labels_df = spark.range(50).selectExpr("id AS doc_id", "1 AS quality", "0 AS toxic")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = spark.createDataFrame([(1, item)], ["item_id", "text"])
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    expected_changes = [
        {70: None},
        {71: None, 72: None},
        {73: f"{generate_text(73, 80)} {generate_text(730, 5)}", 75: None},
        {74: f"{generate_text(74, 80)}\n"},
    ]
    texts |= injected_texts
    docs = documents(spark, texts.items())
    for (_, stage), stage_changes in zip(corpus_pipeline.STAGES, expected_changes):
        docs = store(stage(spark, docs, str(tmp_path)))
        texts = {
            doc_id: text for doc_id, text in (texts | stage_changes).items() if text
        }
        assert_same_rows(docs, to_rows(documents(spark, texts.items())))
    segments_df = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert {row.doc_id for row in segments_df.collect()} == set(texts)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_cases_and_preserves_conflicting_columns(
    spark, odd_corpus, stage
):
    docs = queries.read_text_table(spark, odd_corpus, "documents")
    result_df = stage(spark, docs, odd_corpus)
    assert result_df.dtypes == docs.dtypes
    assert {row[5:] for row in to_rows(result_df)} == {
        ("extra",) * (len(docs.columns) - 5)
    }


def test_full_pipeline_retains_most_but_not_all_documents(spark, corpus, texts):
    n_packed = corpus_pipeline.run(spark, corpus).filter(col("start") == 0).count()
    assert len(texts) / 2 < n_packed < len(texts)
