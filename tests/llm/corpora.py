"""Small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame

from tests.support.compare import to_rows
from tickerlake.llm.corpus import with_key

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# The operators' internal and output column names, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "doc_key _doc_key Variant fields marks spans language id row position bucket count feature "
    "local n_words n_tokens kept kept_text threshold fingerprint first hits document a.b"
).split()

_SYLLABLES = "ka lo mi ne su ta ré zö pi du".split()
_VOCABULARY = [
    a + b + c for c in ("", *_SYLLABLES) for a in _SYLLABLES for b in _SYLLABLES
]
_WEIGHTS = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]


def generate_text(seed, n_words: int) -> str:
    return " ".join(random.Random(seed).choices(_VOCABULARY, _WEIGHTS, k=n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


BENCHMARK_ITEMS = [
    (10, generate_text("long item", 30)),
    (9, generate_text("long item", 12) + " with another ending"),
    (2, "Two words!"),
    (2, generate_text("same id", 11)),
    (None, generate_text("no id", 10)),
    (4, None),
    (5, " ?! "),
    (6, "wörds"),
]


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    passage = generate_text("passage", 70)
    base_text = generate_text("story", 400)
    return [
        *(
            (n, f"{generate_text(n, 5 + n)} {passage}\n{generate_text(10 * n, n % 23)}")
            for n in range(100, 130)
        ),
        *((n, generate_text(n, 40 + n % 90)) for n in range(200, 260)),
        (0, None),
        (1, ""),
        (2, " \t\n\v\f\r"),
        (3, "one"),
        (4, "two WORDS"),
        (5, base_text),
        (6, base_text),
        (7, base_text.replace("kaka", "Kaka", 1).replace("kalo", "other", 1)),
        (8, generate_text("twice", 50)),
        (8, generate_text("twice", 50)),
        (9, generate_text("tie", 45) + " left"),
        (9, "right " + generate_text("tie", 45)),
        (None, passage + " without an id"),
        (None, None),
        (-3, f"Ünï cödé 😀 \x00 é <|endoftext|> İ it's #$% {passage[:150]}"),
        (10, "ab " * 500),
        (11, "z" * 700),
        (
            12,
            "same line\nsame line\n \n \nsame line \r\nsame line\n"
            + generate_text(12, 30),
        ),
        (
            13,
            f"{generate_text(13, 60)} {BENCHMARK_ITEMS[0][1].replace(' ', ', ').title()}. {generate_text(14, 9)}",
        ),
        (
            14,
            f"{generate_text('long item', 9)} - two_words: {generate_text('no id', 10)} wörds, WÖRDS",
        ),
        (
            15,
            f"{generate_text('own', 25)}\t{generate_text(15, 7)}\n\n{generate_text('own', 25)} {generate_text('same id', 11)}",
        ),
        (2**40, generate_text("long", 12_000) + " " + passage),
    ]


def documents(spark, texts, languages=("en", "de", None)) -> DataFrame:
    rows = [
        (
            doc_id,
            text,
            languages[(doc_id or 0) % len(languages)],
            None,
            text and len(text) or None,
        )
        for doc_id, text in texts
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


def collect_sorted_texts(docs: DataFrame) -> list[tuple[int | None, str | None]]:
    """Collect sorted (doc_id, text) pairs, using the same tie-breaking as the operators."""
    docs, key_cols = with_key(docs)
    return to_rows(docs.orderBy(key_cols).select("doc_id", "text"))
