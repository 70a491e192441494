"""Union Parquet files with differing column names, order and types.

A Spark scan can handle any naming, order and subset of columns, but only one stored type per
column. Files are therefore grouped by *layout* (the stored types of the requested fields), and each
layout is scanned natively, with pruning and pushdown. Arrow is the fallback for files that Spark
cannot open and for rare layouts, which get no dedicated scan so that the query plan stays small.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache, partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerlake.functions.names import quote, to_scan_path
from tickerlake.functions.values import DATE_FORMATS, try_parse_value
from tickerlake.operators.file_tasks import map_file_columns, split_by_size, spread
from tickerlake.schemas import ARROW_TYPES, PRICE_FIELDS, Field
from tickerlake.sources.hidden_files import spark_can_open
from tickerlake.sources.parquet_files import (
    SPLIT_BYTES,
    iter_split_batches,
    get_split_row_groups,
)
from tickerlake.storage import open_native
from tickerlake.workspace import scan_parquet

RARE_LAYOUT_SHARE = 0.02
FILES_PER_BATCH = 20_000

# For each field type, map the stored types that can be scanned natively to their read types.
_INTEGRAL_TYPES = {
    "byte": "tinyint",
    "short": "smallint",
    "integer": "int",
    "long": "bigint",
}
_NUMERIC_TYPES = {**_INTEGRAL_TYPES, "float": "float", "double": "double"}
_SCAN_TYPES = {
    "string": {"string": "string", **_INTEGRAL_TYPES},
    "date": {"date": "date", "string": "string", **_INTEGRAL_TYPES},
    "bigint": {"string": "string", **_NUMERIC_TYPES},
    "double": {"string": "string", **_NUMERIC_TYPES},
}
_UPCAST_SOURCE_TYPES = {
    "string": [],
    "date": ["date"],
    "bigint": [*_INTEGRAL_TYPES.values()],
    "double": [*_NUMERIC_TYPES.values()],
}


def union_files(
    files: DataFrame,
    keep: Sequence[str] = (),
    fields: Sequence[Field] = PRICE_FIELDS,
    by: str = "name",
    date_formats: Sequence[str] = DATE_FORMATS,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Union readable, inspected files into the manifest's `keep` columns, `position` and `fields`.

    `by="name"` matches any of a field's aliases, case-insensitively. `by="position"` maps a file's
    columns to `fields` in order, ignoring names. Numbers are upcast without rounding; values of
    other types are parsed from their string form. Missing columns and missing or unparseable
    values become null. No rows are dropped, deduplicated or shuffled.

    Planning a scan requires file paths, so the manifest is fetched to the driver in bounded batches.
    """
    if by not in ("name", "position"):
        raise ValueError(f"by must be 'name' or 'position', not {by!r}")
    spark = files.sparkSession
    manifest = files.select(*dict.fromkeys([*keep, "path", "size_bytes"]))
    file_iter = files.select(*manifest.columns, "columns").toLocalIterator(
        prefetchPartitions=True
    )
    dfs, fallback_dfs = [], []
    while batch := list(islice(file_iter, FILES_PER_BATCH)):
        layouts, fallback = _group_by_layout(batch, fields, by)
        if layouts:
            dfs.append(_scan(spark, layouts, manifest.schema, fields, date_formats))
        if fallback:
            fallback_dfs.append(
                _to_dataframe(
                    spark, [file.asDict() for file in fallback], manifest.schema
                )
            )
    if fallback_dfs or not dfs:
        fallback_df = (
            reduce(DataFrame.union, fallback_dfs) if fallback_dfs else manifest.limit(0)
        )
        dfs.append(
            _decode_files(fallback_df, keep, fields, by, date_formats, split_bytes)
        )
    columns = [*keep, "position", *(field.name for field in fields)]
    return reduce(DataFrame.union, (df.select(columns) for df in dfs))


def _group_by_layout(
    files: list[Row], fields: Sequence[Field], by: str
) -> tuple[dict[tuple, list[Row]], list[Row]]:
    """Return the files to scan natively, grouped by layout, and the files to read with Arrow."""
    groups = defaultdict(list)
    for file in files:
        groups[_resolve_scan_layout(file, fields, by)].append(file)
    min_bytes = RARE_LAYOUT_SHARE * sum(file.size_bytes for file in files)
    layouts = {
        layout: group
        for layout, group in groups.items()
        if layout is not None and sum(file.size_bytes for file in group) >= min_bytes
    }
    return layouts, [
        file for layout in groups if layout not in layouts for file in groups[layout]
    ]


def _resolve_scan_layout(
    file: Row, fields: Sequence[Field], by: str
) -> tuple[str, ...] | None:
    """Return each field's scan type, or None if a native scan by name cannot read the file."""
    names = [column.name for column in file["columns"]]
    columns = dict(zip(names, file["columns"]))
    sources = _resolve_source_columns(names, fields, "name")
    aliases = {header.lower() for field in fields for header in field.headers}
    is_ambiguous = sum(name.lower() in aliases for name in names) > len(sources)
    if is_ambiguous or sources != _resolve_source_columns(names, fields, by):
        return None

    def get_scan_type(field: Field) -> str | None:
        column = columns.get(sources.get(field))
        if column is None or (column.kind == "null" and field.type != "string"):
            return field.type
        return _SCAN_TYPES[field.type].get((column.type or "").strip('"'))

    layout = tuple(map(get_scan_type, fields))
    return layout if None not in layout and spark_can_open(file.path) else None


def _scan(
    spark: SparkSession,
    layouts: dict[tuple, list[Row]],
    manifest: StructType,
    fields: Sequence[Field],
    date_formats: Sequence[str],
) -> DataFrame:
    scans = []
    cast_field = cache(partial(_cast_scanned_field, date_formats))
    for layout, files in layouts.items():
        field_types = list(zip(fields, layout))
        schema = ", ".join(
            f"{quote(name)} {dtype}" for f, dtype in field_types for name in f.headers
        )
        scan = scan_parquet(spark, [file.path for file in files], schema)
        metadata_cols = col("_metadata.file_path").alias("_file"), col(
            "_metadata.row_index"
        )
        scans.append(
            scan.select(*metadata_cols, *(cast_field(*pair) for pair in field_types))
        )

    manifest_rows = [
        {**file.asDict(), "_file": to_scan_path(file.path)}
        for files in layouts.values()
        for file in files
    ]
    # The broadcast lookup table has only one row per file in the batch.
    lookup_df = _to_dataframe(
        spark, manifest_rows, StructType([*manifest]).add("_file", "string")
    )
    joined_df = reduce(DataFrame.union, scans).join(
        broadcast(lookup_df), "_file", "left"
    )
    unmatched_error = raise_error(concat("_file", lit(" is not in the manifest")))
    position = when(col("size_bytes").isNull(), unmatched_error).otherwise(
        col("row_index")
    )
    return joined_df.withColumn("position", position)


def _cast_scanned_field(
    date_formats: Sequence[str], field: Field, stored: str
) -> Column:
    """Coalesce a field's aliases, then upcast the value if possible or parse it as a string."""
    value = coalesce(*map(quote, field.headers))
    if stored == "float":
        value = value.cast("double")
    if stored in _UPCAST_SOURCE_TYPES[field.type]:
        return value.cast(field.type).alias(field.name)
    return try_parse_value(value.cast("string"), field.type, date_formats).alias(
        field.name
    )


def _to_dataframe(
    spark: SparkSession, rows: list[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def _decode_files(
    files: DataFrame,
    keep: Sequence[str],
    fields: Sequence[Field],
    by: str,
    date_formats: Sequence[str],
    split_bytes: int,
) -> DataFrame:
    """Read each file with Arrow using its own schema, then parse any fields emitted as strings."""
    splits = spread(split_by_size(files, split_bytes), "path", piece="split_no")
    ddl = ", ".join(
        f"{field.name} {field.type}, {field.name}_text string" for field in fields
    )
    decode_fn = partial(_decode_splits, fields, by)
    decoded_df = map_file_columns(splits, decode_fn, keep, f"position bigint, {ddl}")
    parsed = {
        f.name: try_parse_value(col(f"{f.name}_text"), f.type, date_formats)
        for f in fields
    }
    return decoded_df.withColumns(
        {name: coalesce(name, value) for name, value in parsed.items()}
    )


def _decode_splits(
    fields: Sequence[Field], by: str, splits: Iterator[dict]
) -> Iterator[tuple[dict, dict]]:
    for split in splits:
        with open_native(split["path"]) as stream:
            file = pq.ParquetFile(stream)
            sources = _resolve_source_columns(file.schema_arrow.names, fields, by)
            preceding_row_groups = range(get_split_row_groups(file, split).start)
            row_offset = sum(
                file.metadata.row_group(i).num_rows for i in preceding_row_groups
            )
            for batch in iter_split_batches(file, split, list(sources.values())):
                columns = {
                    "position": row_offset + np.arange(batch.num_rows, dtype=np.int64)
                }
                for field, name in sources.items():
                    columns.update(_upcast_or_stringify(batch[name], field))
                yield split, columns
                row_offset += batch.num_rows


def _resolve_source_columns(
    names: list[str], fields: Sequence[Field], by: str
) -> dict[Field, str]:
    if by == "position":
        return dict(zip(fields, names))
    indexes = {field: field.place_in(names) for field in fields}
    return {field: names[i] for field, i in indexes.items() if i is not None}


def _upcast_or_stringify(values: pa.Array, field: Field) -> dict[str, pa.Array]:
    """Upcast values to the field's type if possible, or cast them to strings for Spark to parse."""
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    if pa.types.is_floating(values.type) and values.type != pa.float64():
        values = values.cast(pa.float64())
    source_type = values.type
    target_type = ARROW_TYPES[field.type]
    if source_type == target_type:
        return {f"{field.name}_text" if field.type == "string" else field.name: values}
    if (
        (field.type == "double" and pa.types.is_integer(source_type))
        or (field.type == "bigint" and pa.types.is_signed_integer(source_type))
        or (field.type == "date" and pa.types.is_date(source_type))
    ):
        return {field.name: values.cast(target_type, safe=False)}
    try:
        return {f"{field.name}_text": values.cast(pa.string())}
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return {}
