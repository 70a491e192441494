"""Helpers for keying documents, processing their texts in chunks, and joining results back."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerlake.llm.arrays import flatten, split_by_size
from tickerlake.llm.texts import SPANS_TYPE, TextBuffer
from tickerlake.workspace import unique_name, scratch_folder, temporary_folder

# Composite key of two non-null integers. It distinguishes different documents even if they share
# an id, and sorts in document order.
KEY = ["doc_key", "variant"]

_NULL_ID_KEY = 2**63 - 1
_CHUNK_BYTES = 2 << 20
# Per-row overhead added to the text size, which caps the row count in chunks of very short texts.
_ROW_BYTES = 512
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def doc_id() -> Column:
    """Return `doc_id` as a 64-bit integer."""
    return col("doc_id").cast("bigint")


def _key_values() -> list[Column]:
    return [coalesce(doc_id(), lit(_NULL_ID_KEY)), xxhash64(doc_id(), text_bytes())]


def keyed(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Select only `KEY`, `text` as bytes and `extra_columns`, to avoid column name collisions."""
    columns = {**dict(zip(KEY, _key_values())), "text": text_bytes(), **extra_columns}
    return docs.select(*(column.alias(name) for name, column in columns.items()))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix `name` with underscores until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_key(docs: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add the `KEY` columns under unused names, and return the DataFrame and those names."""
    key_names = [unique_column_name(docs, name) for name in KEY]
    return docs.withColumns(dict(zip(key_names, _key_values()))), key_names


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join `results`, which must have at most one row per `KEY`, onto `docs`.

    Texts are shuffled only if they are used downstream and the results are too large for Spark to
    broadcast. Duplicate texts have different keys, so they do not skew the join.
    """
    docs, join_keys = with_key(docs)
    docs = docs.drop(*(name for name in results.columns if name not in KEY))
    return docs.join(
        results.withColumnsRenamed(dict(zip(KEY, join_keys))), join_keys, "left"
    ).drop(*join_keys)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct)
    return df.drop(*df.schema[name].dataType.names).select("*", f"{name}.*").drop(name)


def store(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage, where it survives executor loss, and read it back.

    Upstream shuffle files are cleaned up immediately, so a multi-step job needs only the disk
    space of its largest step.
    """
    return _materialize_to_parquet(scratch_folder(df.sparkSession), df)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `store` for temporary tables scoped to the `with` block."""
    with temporary_folder(spark) as folder:
        yield partial(_materialize_to_parquet, folder)


def _materialize_to_parquet(folder: str, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    path = f"{folder}/{unique_name('rows')}"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def split_into_chunks(texts: pa.Array) -> list[slice]:
    """Return row slices small enough that task memory does not depend on Spark's batch size."""
    return split_by_size(pc.binary_length(texts).to_numpy() + _ROW_BYTES, _CHUNK_BYTES)


def _to_record_batch(columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def make_document_udf(func: Callable, fields: str) -> Callable[..., Column]:
    """Create an Arrow UDF that returns a struct of `fields`.

    `func` receives a chunk of each argument as an Arrow array, texts first, and returns one
    sequence per field with a value for each row.
    """
    spark_schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(*columns: pa.Array) -> pa.Array:
        chunk_results = (
            _to_record_batch(
                func(*(column[chunk] for column in columns)), arrow_schema
            ).to_struct_array()
            for chunk in split_into_chunks(columns[0])
        )
        return pa.concat_arrays(list(chunk_results))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in every filter on its result.
    return arrow_udf(apply, spark_schema).asNondeterministic()


def flat_map_arrow(df: DataFrame, func: Callable, fields: str, keep=KEY) -> DataFrame:
    """Map each input row to zero or more rows with the `keep` columns followed by `fields`.

    `func` receives a chunk of each column not in `keep` as an Arrow array, texts first. It yields
    pairs of source row indices within the chunk and output columns, one sequence per field.
    """
    spark_schema = StructType(
        [df.schema[name] for name in keep] + StructType.fromDDL(fields).fields
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arguments = batch.drop_columns(keep).columns
            for chunk in split_into_chunks(arguments[0]):
                for row_indices, columns in func(
                    *(column[chunk] for column in arguments)
                ):
                    passthrough_columns = [
                        batch[name][chunk].take(row_indices) for name in keep
                    ]
                    yield _to_record_batch(
                        [*passthrough_columns, *columns], arrow_schema
                    )

    return df.mapInArrow(apply, spark_schema)


def find_unique_anchors(anchors: DataFrame) -> DataFrame:
    """For each `KEY`, collect into `unshared` every `position` whose `anchor` is globally unique.

    Finding unique anchors instead of duplicated ones avoids a join back to the occurrences: one
    partial aggregation is enough, regardless of how frequent an anchor is.
    """
    location_aggs = (F.min(name).alias(name) for name in (*KEY, "position"))
    unique_anchors = (
        anchors.groupBy("anchor")
        .agg(count("*").alias("n"), *location_aggs)
        .where("n = 1")
    )
    return unique_anchors.groupBy(KEY).agg(
        sort_array(collect_list("position")).alias("unshared")
    )


def remove_spans(spans: Column) -> Column:
    """Remove `spans` from `text`, returning a struct of `kept_bytes` and merged `removed_spans`."""
    return make_document_udf(
        _remove_spans_chunk, f"kept_bytes binary, removed_spans {SPANS_TYPE}"
    )(text_bytes(), spans)


def _remove_spans_chunk(text: pa.Array, spans: pa.Array):
    texts, (row_indices, spans) = TextBuffer(text), flatten(spans)
    return texts.without(
        *(texts.starts[row_indices] + offsets.to_numpy() for offsets in spans.flatten())
    )
