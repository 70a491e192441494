"""Convert CSV blocks to rows. Tasks emit raw strings, which Spark expressions then cast."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tickerlake.functions.values import try_parse_value
from tickerlake.schemas import METADATA_CSV, STOCK_TOPIC, Field
from tickerlake.sources.csv_blocks import Block, CsvBlocks

# A record's `position` is block_no * POSITIONS_PER_BLOCK + its index within the block.
POSITIONS_PER_BLOCK = 1 << 32


def is_price_csv(name_col: str) -> Column:
    """Return whether the file named in `name_col` is a price CSV in a stock dataset."""
    is_data_csv = col(name_col).endswith(".csv") & (col(name_col) != METADATA_CSV)
    return (col("topic") == STOCK_TOPIC) & is_data_csv


def read_raw_fields(blocks: CsvBlocks, fields: Sequence[Field]) -> DataFrame:
    """Return one row per record, with its `position` in the file and `fields` as raw strings.

    Fields are resolved against each file's header, and missing columns are null. Malformed records
    have null fields and populate `malformed_record` and `extra_fields` (negative if too few).
    """
    fields_ddl = ", ".join(f"{field.name} string" for field in fields)
    added_schema = (
        f"position bigint, malformed_record string, extra_fields int, {fields_ddl}"
    )
    return blocks.expand(partial(_extract_raw_fields, fields), added_schema)


def is_well_formed() -> Column:
    """Return whether a row from `read_raw_fields` has the same field count as its header."""
    return col("extra_fields").isNull()


def cast_fields(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Drop malformed records from `read_raw_fields` output and cast fields to their declared types.

    Missing and unparseable values become null; their rows are kept.
    """
    casts = {
        field.name: try_parse_value(col(field.name), field.type) for field in fields
    }
    valid_df = raw_df.filter(is_well_formed()).drop("malformed_record", "extra_fields")
    return valid_df.withColumns(casts)


def read_csv_fields(blocks: CsvBlocks, fields: Sequence[Field]) -> DataFrame:
    """Read well-formed records with their file's `keep` columns, `position` and typed `fields`."""
    return cast_fields(read_raw_fields(blocks, fields), fields)


def read_raw_records(blocks: CsvBlocks) -> DataFrame:
    """Read well-formed records of any schema as `position`, `column_names` and `field_values`."""
    added_schema = (
        "position bigint, column_names array<string>, field_values array<string>"
    )
    return blocks.expand(_extract_raw_records, added_schema)


def _record_positions(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's record positions as a (well-formed, malformed) pair of arrays."""
    indexes = np.arange(block.texts.num_rows + len(block.malformed), dtype=np.int64)
    positions = block.block_no * POSITIONS_PER_BLOCK + indexes
    malformed_indexes = [record.number - 1 for record in block.malformed]
    return np.delete(positions, malformed_indexes), positions[malformed_indexes]


def _extract_raw_fields(fields: Sequence[Field], block: Block) -> Iterator[dict]:
    valid_positions, malformed_positions = _record_positions(block)
    indexes = {field.name: field.place_in(block.column_names) for field in fields}
    cols = {
        name: block.texts[i].combine_chunks()
        for name, i in indexes.items()
        if i is not None
    }
    yield {"position": valid_positions, **cols}
    yield {
        "position": malformed_positions,
        "malformed_record": [record.text for record in block.malformed],
        "extra_fields": [
            r.actual_columns - r.expected_columns for r in block.malformed
        ],
    }


def _extract_raw_records(block: Block) -> Iterator[dict]:
    n_rows, n_columns = block.texts.shape
    if n_rows == 0:
        return
    col_major = pa.concat_arrays(
        [column.combine_chunks() for column in block.texts.columns]
    )
    row_major = col_major.take(
        np.arange(n_rows * n_columns).reshape(n_columns, n_rows).T.ravel()
    )
    yield {
        "position": _record_positions(block)[0],
        "column_names": pa.repeat(block.column_names, n_rows),
        "field_values": pa.ListArray.from_arrays(
            np.arange(n_rows + 1) * n_columns, row_major
        ),
    }
