"""Report the inputs that a job had to skip."""

import hashlib
import json
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, concat_ws, count, lit, xxhash64

from tickerlake.sources.listing import CONTROL_FOLDER
from tickerlake.storage import exists, write_text
from tickerlake.workspace import qualify_path

_LOG = logging.getLogger("tickerlake")
_MAX_LOGGED_PROBLEMS = 50


def problems(df: DataFrame, subject: Column | str, problem: Column | str) -> DataFrame:
    """Map each row of `df` to a `subject` and a `problem`, which is a column or literal message."""
    return df.select(
        concat_ws("", subject).alias("subject"), lit(problem).alias("problem")
    )


def lake_problems_dir(lake: str) -> str:
    """Return the problem report directory for jobs that write to a lake."""
    return f"{lake}/{CONTROL_FOLDER}/problems"


def table_problems_dir(table_dir: str) -> str:
    """Return the problem report directory for a job that writes a single table."""
    return f"{table_dir.rstrip('/')}_problems"


def report_problems(problems_df: DataFrame, report_dir: str | None) -> None:
    """Write all problems as JSON under `report_dir` and log up to `_MAX_LOGGED_PROBLEMS` of them.

    Raises `ValueError` if there are problems and `report_dir` is None. Reports are named by content
    hash, so a rerun with the same problems writes nothing new.
    """
    first_rows = problems_df.orderBy("subject", "problem").take(_MAX_LOGGED_PROBLEMS)
    if not first_rows:
        return
    if report_dir is None:
        raise ValueError(f"{first_rows[0].subject}: {first_rows[0].problem}")
    for subject, problem in first_rows:
        _LOG.warning("%s: %s", subject, problem)
    json_lines = hash_input = "".join(
        json.dumps(row.asDict()) + "\n" for row in first_rows
    )
    if may_have_more := len(first_rows) == _MAX_LOGGED_PROBLEMS:
        hash_input += repr(
            problems_df.agg(count("*"), bit_xor(xxhash64(*problems_df.columns))).first()
        )
    report_id = hashlib.sha256(hash_input.encode()).hexdigest()[:16]
    path = f"{qualify_path(problems_df.sparkSession, report_dir)}/{report_id}"
    if not exists(f"{path}/_SUCCESS"):
        if may_have_more:
            problems_df.write.mode("append").json(path)
        else:
            # All rows are already on the driver, so write them directly to avoid recomputation.
            write_text(f"{path}/part-00000.json", json_lines)
            write_text(f"{path}/_SUCCESS", "")
    _LOG.warning("The whole list of these problems is in %s", path)
