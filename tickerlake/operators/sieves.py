"""Prefilter rows against a large key set with a Bloom filter, without shuffling the rows.

The keys are aggregated into a blocked Bloom filter (Putze, Sanders and Singler, 2007), which has a
bounded size and can always be broadcast. There are no false negatives, but the false positive rate
grows with the number of keys. An exact check must follow, but only on the candidate rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tickerlake.functions.names import quote

_WORDS = 1 << 20
_BITS_PER_KEY = 4


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible null-safe matches of `keys` on the `on` columns, and the rest."""
    statements = split_by_bloom_filter_sql(
        "{rows}", "{keys}", [rows.schema[name] for name in on]
    )
    candidates, unmatched = (
        rows.sparkSession.sql(sql, rows=rows, keys=keys) for sql in statements
    )
    return candidates, unmatched


def split_by_bloom_filter_sql(
    rows: str, keys: str, on: Sequence[StructField]
) -> tuple[str, str]:
    """Build `split_by_bloom_filter` as two SQL subqueries over the given tables or subqueries."""
    casts = (
        f"CAST({quote(field.name)} AS {field.dataType.simpleString()})" for field in on
    )
    key_hash = f"xxhash64({', '.join(casts)})"
    word_index = f"pmod({key_hash}, {_WORDS})"
    bit_positions = (
        f"int(shiftright({key_hash}, {58 - 6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    mask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    filter_sql = f"SELECT {word_index} AS _word, bit_or({mask}) AS _bits FROM {keys} GROUP BY {word_index}"
    candidates_sql, unmatched_sql = (f"""(
            SELECT /*+ BROADCAST(sieve) */ * FROM {rows} sifted {join_type} JOIN ({filter_sql}) sieve
            ON sieve._word = {word_index} AND (~sieve._bits & ({mask})) = 0
        )""" for join_type in ("LEFT SEMI", "LEFT ANTI"))
    return candidates_sql, unmatched_sql
