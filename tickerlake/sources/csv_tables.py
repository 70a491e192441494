"""Read multiple CSV files as one table, even when their headers differ."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    get,
    lit,
    lower,
    posexplode,
    struct,
)

from tickerlake.sinks.problems import problems, report_problems
from tickerlake.sources.csv_blocks import Block, CsvBlocks
from tickerlake.sources.csv_types import resolve_common_type, infer_column_type
from tickerlake.sources.listing import list_files
from tickerlake.storage import file_info
from tickerlake.workspace import materialize, qualify_path


def list_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a manifest for a single file, or for all `.csv` files under a folder."""
    path = qualify_path(spark, path)
    if (info := file_info(path)).is_file:
        entry = {"path": path, "file_path": info.base_name, "size_bytes": info.size}
        return spark.range(1).select(
            *(lit(value).alias(name) for name, value in entry.items())
        )
    return materialize(
        list_files(spark, path).filter(col("file_path").endswith(".csv"))
    )


def resolve_table_schema(
    blocks: CsvBlocks,
    file_name: Column,
    problems_dir: str | None,
    null_markers: Sequence[str] | None = None,
) -> dict[str, str]:
    """Merge all headers case-insensitively into a name-to-type mapping, in order of appearance.

    Types are inferred only if `null_markers` is given; otherwise they are `string`. Records whose
    field count differs from their header are reported to `problems_dir`, or raise if it is None.
    """

    def inspect_block(block: Block) -> dict:
        names = _deduplicate_column_names(block.column_names)
        types = [
            (
                "string"
                if null_markers is None
                else infer_column_type(column, null_markers)
            )
            for column in block.texts.columns
        ]
        errors = [
            f"{record.actual_columns} fields instead of {len(names)} in {record.text!r}"
            for record in block.malformed
        ]
        return {"names": names, "types": types, "malformed": errors}

    added_schema = "names array<string>, types array<string>, malformed array<string>"
    profiles = materialize(blocks.summarise(inspect_block, added_schema))
    malformed = profiles.withColumn("record", explode("malformed"))
    report_problems(problems(malformed, file_name, col("record")), problems_dir)

    exploded = profiles.select(
        *blocks.keep, "types", posexplode("names").alias("place", "name")
    )
    columns = exploded.groupBy(lower("name")).agg(
        F.min(struct(*blocks.keep, "place", "name")).alias("first"),
        resolve_common_type(
            collect_set(get("types", "place")), if_no_values="string"
        ).alias("type"),
    )
    return {
        row.first.name: row.type
        for row in sorted(columns.collect(), key=lambda r: r.first)
    }


def read_raw_columns(blocks: CsvBlocks, names: Sequence[str]) -> DataFrame:
    """Read well-formed records with the `keep` columns and each named column as a raw string."""
    fields_ddl = ", ".join(f"_{i}: string" for i in range(len(names)))
    extract_fn = partial(_extract_raw_columns, [name.lower() for name in names])
    return blocks.expand(extract_fn, f"struct<{fields_ddl}>").toDF(*blocks.keep, *names)


def _extract_raw_columns(names: list[str], block: Block) -> Iterator[dict]:
    header = (name.lower() for name in _deduplicate_column_names(block.column_names))
    columns = {
        name: column.combine_chunks()
        for name, column in zip(header, block.texts.columns)
    }
    null_column = pa.nulls(block.texts.num_rows, pa.string())
    yield {f"_{i}": columns.get(name, null_column) for i, name in enumerate(names)}


def _deduplicate_column_names(header: list[str]) -> list[str]:
    """Suffix empty or duplicate names with their column number so that no column is dropped."""
    names = {}
    for column_no, name in enumerate(header, start=1):
        while not name or name.lower() in names:
            name = f"{name}_{column_no}"
        names[name.lower()] = name
    return list(names.values())
