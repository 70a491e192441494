"""Load price data into pandas DataFrames for computing expected results."""

import pandas as pd

from tests.support.compare import run_duckdb_query, to_rows


def load_industries(data_dir: str) -> dict[str, str | None]:
    statement = "SELECT symbol, industry FROM stock_metadata WHERE symbol NOTNULL ORDER BY meta_id"
    return dict(to_rows(run_duckdb_query(data_dir, statement)))


def load_prices_pdf(data_dir: str) -> pd.DataFrame:
    """Load all price rows, filling null `trade_year` with 0 and null `industry` with "unknown"."""
    statement = (
        "SELECT *, coalesce(year(trade_date), 0) AS trade_year FROM daily_prices"
    )
    prices_pdf = run_duckdb_query(data_dir, statement).to_pandas()
    return prices_pdf.assign(
        industry=prices_pdf.symbol.map(load_industries(data_dir)).fillna("unknown")
    )


def load_bars_pdf(data_dir: str) -> pd.DataFrame:
    """Load sorted, deduplicated bars with zero-based `bar_no`, `last_close` and clipped `ret`."""
    valid_pdf = (
        load_prices_pdf(data_dir)
        .dropna(subset=["symbol", "trade_date"])
        .query("close_price > 0")
    )
    bars_pdf = valid_pdf.sort_values(["symbol", "trade_date", "row_id"])
    bars_pdf = bars_pdf.drop_duplicates(["symbol", "trade_date"], keep="last")
    closes = bars_pdf.groupby("symbol").close_price
    returns = (bars_pdf.close_price / closes.shift() - 1).clip(-0.2, 0.2)
    return bars_pdf.assign(
        bar_no=closes.cumcount(), last_close=closes.shift(), ret=returns
    )


def load_returns_matrix(data_dir: str) -> pd.DataFrame:
    """Pivot clipped returns into a date-by-symbol matrix of symbols with at least 60 returns."""
    matrix = load_bars_pdf(data_dir).pivot(
        index="trade_date", columns="symbol", values="ret"
    )
    return matrix.loc[:, matrix.count() >= 60]
