"""Column names and types for price and company data at every stage of the data lake."""

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa


class Field(NamedTuple):
    """A column definition: internal name, type, published name and source header aliases."""

    name: str
    type: str
    published: str
    headers: tuple[str, ...]

    def place_in(self, column_names: Sequence[str]) -> int | None:
        """Return the index of the first column matching a header alias (ignoring case), or None."""
        aliases = [header.lower() for header in self.headers]
        return next(
            (i for i, name in enumerate(column_names) if name.lower() in aliases), None
        )


# The columns of a price file in their usual order, with every header the exchange has used.
PRICE_FIELDS = (
    Field("trade_date", "date", "Date", ("Date",)),
    Field("symbol", "string", "Symbol", ("Symbol",)),
    Field("series", "string", "Series", ("Series",)),
    Field("prev_close", "double", "PrevClose", ("Prev Close", "Prev_Close")),
    Field("open_price", "double", "Open", ("Open",)),
    Field("high_price", "double", "High", ("High",)),
    Field("low_price", "double", "Low", ("Low",)),
    Field("last_price", "double", "Last", ("Last",)),
    Field("close_price", "double", "Close", ("Close",)),
    Field("vwap", "double", "VWAP", ("VWAP",)),
    Field("volume", "bigint", "Volume", ("Volume",)),
    Field("turnover", "double", "Turnover", ("Turnover",)),
    Field("trades", "double", "Trades", ("Trades",)),
    Field(
        "deliverable_volume",
        "double",
        "DeliverableVolume",
        ("Deliverable Volume", "Deliverable_Volume"),
    ),
    Field(
        "pct_deliverable",
        "double",
        "PercentDeliverable",
        ("%Deliverble", "%Deliverable", "_Deliverable"),
    ),
)

# The columns of a company metadata file.
COMPANY_FIELDS = (
    Field("company_name", "string", "CompanyName", ("Company Name",)),
    Field("industry", "string", "Industry", ("Industry",)),
    Field("symbol", "string", "Symbol", ("Symbol",)),
    Field("series", "string", "Series", ("Series",)),
    Field("isin_code", "string", "ISINCode", ("ISIN Code",)),
)

DATE_FIELD = PRICE_FIELDS[0]
PRICE_COLUMNS = tuple(field.name for field in PRICE_FIELDS)
NUMBER_COLUMNS = PRICE_COLUMNS[3:]
QUOTED_PRICES = PRICE_COLUMNS[3:10]
PRICE_KEY = ("symbol", "series", "trade_date")
COMPANY_DETAILS = ("company_name", "industry", "isin_code")

# Company metadata file names within a stock dataset.
METADATA_CSV = "stock_metadata.csv"
METADATA_PARQUET = "stock_metadata.parquet"
STOCK_TOPIC = "stocks"

# Published and repaired tables downcast numeric columns to these 32-bit types.
NARROW_TYPES = {"double": "float", "bigint": "int"}

# Maps Spark type names to the Arrow types that tasks write.
ARROW_TYPES = {
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "string": pa.string(),
}

# Maps internal column names and source headers to their published names.
PUBLISHED_NAMES = {
    alias: field.published
    for field in PRICE_FIELDS + COMPANY_FIELDS
    for alias in (field.name, *field.headers)
}

# The declared schema of a repaired price file.
REPAIRED_SCHEMA = """
    Date date, Symbol string, Series string, Prev_Close float, Open float, High float, Low float,
    Last float, Close float, VWAP float, Volume int, Turnover float, Trades float,
    Deliverable_Volume float, _Deliverable float
"""

PRICE_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in PRICE_FIELDS)

# Schemas of the tables in an exchange's data directory, each stored as <name>.parquet.
TABLE_SCHEMAS = {
    "daily_prices": f"row_id bigint, {PRICE_SCHEMA}",
    "price_feed": f"message_id bigint, received_at timestamp_ntz, {PRICE_SCHEMA}",
    "stock_metadata": """
        meta_id bigint, company_name string, industry string, symbol string, series string,
        isin_code string, listing_date date, market_cap double
    """,
    "dataset_archives": """
        archive_id bigint, dataset string, topic string, fetched_at timestamp_ntz, payload binary
    """,
    "landing_files": """
        file_id bigint, dataset string, topic string, file_name string,
        modified_at timestamp_ntz, file_text string
    """,
    "lake_objects": """
        object_id bigint, dataset string, object_name string, updated_at timestamp_ntz,
        payload binary
    """,
    "symbol_changes": "change_id bigint, old_symbol string, new_symbol string, effective_date date",
    "corporate_actions": """
        action_id bigint, symbol string, ex_date date, action_type string, share_ratio double,
        cash_amount double
    """,
    "market_holidays": "holiday_date date, holiday_name string",
    "market_events": """
        event_id bigint, event_name string, category string, industry string, start_date date,
        end_date date
    """,
    "fx_rates": "quote_id bigint, currency string, rate_date date, rate double",
}
