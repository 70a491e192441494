import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    BENCHMARK_ITEMS,
    documents,
    make_edge_case_texts,
    collect_sorted_texts,
)
from tickerlake.llm.queries import read_text_table

# Synthetic test URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "://",
    "http://net",
    "http://net/",
    "http://a.NET?x=/en/",
    "HTTP://WWW.Example.NET/en/1?q=2#3",
    "http://example.net/EN/",
    "http://badexample.net/en/",
    "http://example.net:80/en/",
    "http://planet/",
    "http://Ä.example.com/de/ä\nb",
    "http://example.com/de",
    "http://example.com#/de/",
    "x?next=https://a.org/fr/://b.net/",
]


def _write_corpus_dir(spark, output_dir, texts, benchmark_items, urls) -> str:
    labels = [(doc_id, 1, 0) for doc_id, _ in texts[::2]] + [
        (3, None, None),
        (None, 1, 1),
    ]
    tables = {
        "documents": documents(spark, texts),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id bigint, text string"
        ),
        "labels": spark.createDataFrame(
            labels * 2, "doc_id bigint, quality int, toxic int"
        ),
        "pages": spark.createDataFrame(urls, "page_id bigint, url string"),
    }
    extra_cols = [
        lit("extra").alias(name)
        for name in (*CONFLICTING_COLUMN_NAMES, "host", "verdict", "address")
    ]
    for name, df in tables.items():
        df.select("*", *extra_cols).coalesce(3).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    urls = [*enumerate(EDGE_CASE_URLS), (5, "http://net/"), (None, "http://a.org/fr/")]
    return _write_corpus_dir(
        spark,
        tmp_path_factory.mktemp("odd"),
        make_edge_case_texts(),
        BENCHMARK_ITEMS,
        urls,
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return _write_corpus_dir(spark, tmp_path_factory.mktemp("empty"), [], [], [])


@pytest.fixture(scope="session")
def typical_corpus(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(params=["typical", "odd"])
def corpus(request, monkeypatch, configure) -> str:
    """Parametrize over a typical corpus and one with edge-case rows and conflicting column names.

    Arrow batch and chunk sizes are reduced so each task processes several, as it would on real data.
    """
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    monkeypatch.setattr("tickerlake.llm.corpus._CHUNK_BYTES", 20_000)
    return request.getfixturevalue(f"{request.param}_corpus")


@pytest.fixture
def texts(spark, corpus) -> list[tuple]:
    return collect_sorted_texts(read_text_table(spark, corpus, "documents"))
