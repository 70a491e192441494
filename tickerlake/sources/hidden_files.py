"""Data source for Parquet files whose names Spark's built-in sources skip or reject."""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tickerlake.storage import open_native, list_parquet_parts
from tickerlake.workspace import adopt_store_settings

HIDDEN_PARQUET_FORMAT = "tickerlake_parquet"

_LOCATION_METADATA_KEY = "tickerlake.location"


def spark_can_open(qualified_path: str) -> bool:
    """Return whether Spark's built-in file sources can read the given path.

    They skip names that start with `_` or `.`. Hadoop treats a colon as a URI scheme separator in
    the file name, and also in folder names if the path needs glob escaping.
    """
    path = re.sub(r"\A[\w+.-]+:(//[^/]*)?", "", qualified_path)
    file_name = path.rpartition("/")[2]
    part_to_check = path if re.search(r"[\\*?\[\]{}]", path) else file_name
    return not file_name.startswith(("_", ".")) and ":" not in part_to_check


def enable_hidden_files(spark: SparkSession) -> None:
    """Register the data source so the session can read catalog tables backed by hidden files."""
    adopt_store_settings(spark)
    spark.dataSource.register(_HiddenParquetDataSource)


def schema_with_location(location: str, schema: StructType | None) -> StructType:
    """Return `schema`, or the file's schema if None, with `location` in each field's metadata.

    The catalog passes a table's schema to a Python data source, but not its options or location.
    """
    if schema is None:
        (first_path, _), *_ = list_parquet_parts(location)
        with open_native(first_path) as stream:
            schema = from_arrow_schema(
                pq.read_schema(stream), prefer_timestamp_ntz=True
            )
    metadata = {_LOCATION_METADATA_KEY: location}
    return StructType(
        [StructField(field.name, field.dataType, True, metadata) for field in schema]
    )


class _HiddenParquetDataSource(DataSource):
    """Reads the file or folder set by `schema_with_location`, with one partition per row group."""

    @classmethod
    def name(cls) -> str:
        return HIDDEN_PARQUET_FORMAT

    def reader(self, schema: StructType) -> DataSourceReader:
        return _RowGroupReader(
            schema[0].metadata[_LOCATION_METADATA_KEY], to_arrow_schema(schema)
        )


class _RowGroupReader(DataSourceReader):
    def __init__(self, location: str, schema: pa.Schema):
        self.location, self.schema = location, schema

    def partitions(self) -> list[InputPartition]:
        partitions = []
        for path, _ in list_parquet_parts(self.location):
            with open_native(path) as stream:
                row_groups = [[i] for i in range(pq.ParquetFile(stream).num_row_groups)]
            partitions += [
                InputPartition((path, group)) for group in row_groups or [[]]
            ]
        return partitions

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        path, row_groups = partition.value
        with open_native(path) as stream:
            table = pq.ParquetFile(stream).read_row_groups(
                row_groups, use_threads=False
            )
        yield from table.cast(self.schema).to_batches()
