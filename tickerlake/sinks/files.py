"""Export the values of a DataFrame column as individual files."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tickerlake.operators.file_tasks import map_files
from tickerlake.storage import create_file, safe_join, make_folder
from tickerlake.workspace import materialize, qualify_path


def export_files(
    df: DataFrame,
    root: str,
    file_path: Column,
    content_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Write each row's `content_col` (bytes or UTF-8 text) to its `file_path` under `root`.

    Files are written by the tasks that scan the rows, so contents are never shuffled. Returns a
    manifest with the `keep` columns, `file_path`, `path` and `size_bytes`.
    """
    root = qualify_path(df.sparkSession, root)
    make_folder(root)
    files_df = df.select(
        *keep,
        file_path.alias("file_path"),
        col(content_col).cast("binary").alias("content")
    )
    write_files = partial(_write_files, root)
    return materialize(
        map_files(
            files_df,
            write_files,
            [*keep, "file_path"],
            "path string, size_bytes bigint",
        )
    )


def _write_files(root: str, files: Iterator[dict]) -> Iterator[dict]:
    for file in files:
        content = file.pop("content")
        path = safe_join(root, file["file_path"])
        with create_file(path) as stream:
            stream.write(content)
        yield {**file, "path": path, "size_bytes": len(content)}
