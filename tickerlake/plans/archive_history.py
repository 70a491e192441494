"""Load downloaded stock archives into the Parquet lake and publish the stock history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tickerlake.operators.joins import join_lookup
from tickerlake.plans.history import stock_history
from tickerlake.schemas import COMPANY_FIELDS, METADATA_CSV, PRICE_FIELDS, STOCK_TOPIC
from tickerlake.sinks.commits import AppendOnlyTables
from tickerlake.sinks.problems import problems, lake_problems_dir, report_problems
from tickerlake.sinks.writers import ERROR_IF_EXISTS, write_table
from tickerlake.sources.archives import (
    check_archives,
    find_damaged_archives,
    member_blocks,
)
from tickerlake.sources.csv_records import is_price_csv, read_csv_fields
from tickerlake.workspace import materialize

# Unique key of a loaded file. A member that is unchanged in a new download keeps the same key.
_FILE_KEY = ["dataset", "member", "sha256"]


def read_archive_prices(members: DataFrame) -> DataFrame:
    """Read typed price rows from validated archives, with `archive_id`, `member` and `position`."""
    blocks = member_blocks(
        members.filter(is_price_csv("member")), ["archive_id", "member"]
    )
    return read_csv_fields(blocks, PRICE_FIELDS)


def archives_to_history(
    archives: DataFrame,
    lake: str,
    output: str,
    mode: str = ERROR_IF_EXISTS,
    **options: str,
) -> None:
    """Load each dataset's latest intact archive into `lake` and publish its history.

    Rerunning after an interruption does not load any file twice. `mode` and `options` are passed
    to `write_table`.
    """
    current_files = load_archives(archives, lake)
    write_table(build_history_from_lake(current_files, lake), output, mode, **options)


def load_archives(archives: DataFrame, lake: str) -> DataFrame:
    """Append the current archives' price and metadata files to the lake, skipping loaded files.

    Rows are written with the declared schemas, in the same commit as the file manifest.
    Returns the keys of the current files.
    """
    members = check_archives(archives.filter(col("topic") == STOCK_TOPIC))
    current = members.filter(col("status") == "current")
    is_metadata = col("member") == METADATA_CSV
    datasets = current.groupBy("dataset").agg(count_if(is_metadata).alias("n_metadata"))
    incomplete = datasets.filter(col("n_metadata") == 0)
    metadata_problems = problems(
        incomplete, "dataset", f"has no {METADATA_CSV}, so it gets no history"
    )
    report_problems(
        find_damaged_archives(members).unionByName(metadata_problems),
        lake_problems_dir(lake),
    )

    tables = AppendOnlyTables(archives.sparkSession, lake)
    new_files = files = current.filter(col("member").endswith(".csv"))
    if tables.exists():
        new_files = materialize(
            files.join(tables.read("files"), _FILE_KEY, "left_anti")
        )
    if not tables.exists() or not new_files.isEmpty():
        tables.append(
            prices=read_csv_fields(
                member_blocks(new_files.filter(~is_metadata), _FILE_KEY), PRICE_FIELDS
            ),
            companies=read_csv_fields(
                member_blocks(new_files.filter(is_metadata), _FILE_KEY), COMPANY_FIELDS
            ),
            files=new_files.select(_FILE_KEY),
        )
    return files.select(_FILE_KEY)


def build_history_from_lake(files: DataFrame, lake: str) -> DataFrame:
    """Build each dataset's history from the lake rows that were loaded from `files`."""
    tables = AppendOnlyTables(files.sparkSession, lake)
    prices = join_lookup(tables.read("prices"), files, _FILE_KEY, "left_semi")
    companies = join_lookup(tables.read("companies"), files, _FILE_KEY, "left_semi")
    return stock_history(
        prices,
        companies.withColumnRenamed("position", "company_position"),
        within=["dataset"],
        tiebreak=["member", "position", "company_position"],
    )
