"""Helpers for escaping and normalizing file, table and column names."""

import hashlib
import re
import string
from urllib import parse

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate


def quote(name: str) -> str:
    """Quote an identifier so that Spark treats its dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def literal_path(path: str) -> str:
    """Escape glob metacharacters, since Spark interprets paths as glob patterns."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def to_scan_path(path: str) -> str:
    """Percent-encode a fully qualified path to match a scan's `_metadata.file_path`."""
    unsafe_chars = r'[\x00-\x20"#%<>?\[\\\]^`{|}\x7f-\x9f]|\s'
    return re.sub(unsafe_chars, lambda match: parse.quote(match[0]), path)


def strip_suffix(name: Column, suffix: str) -> Column:
    """Remove one trailing `suffix` from the name, if present."""
    return regexp_replace(name, re.escape(suffix) + r"\z", "")


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def table_name(stem: Column) -> Column:
    """Build a valid lowercase table name, replacing all but ASCII letters and digits with `_`."""
    return lower(regexp_replace(stem, "[^A-Za-z0-9]", "_"))


def namespace_name(prefix: str, dataset: str) -> str:
    """Build a valid dataset namespace. A hash suffix prevents collisions such as `a-b` and `a_b`."""
    sanitized = re.sub("[^a-z0-9]", "_", dataset.lower())
    if sanitized != dataset:
        sanitized += "_" + hashlib.sha256(dataset.encode()).hexdigest()[:10]
    return f"{prefix}_{sanitized}"
