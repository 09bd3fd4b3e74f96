"""Fixed vocabularies of the vendor API and of the model.

These lists define what the stored responses mean: endpoint names the
completeness audit expects, the statement fields of a report payload, the
country ids of the Nordic universe and the names of the model's features.
The KPI catalogue itself (ids, column names, decimal types) is data and is
read from the ``kpi_catalog`` table.
"""

from __future__ import annotations

# Metadata endpoints that every ingest run should refresh.
METADATA_ENDPOINTS = [
    "instruments", "instruments_updated", "markets", "branches", "sectors",
    "countries", "translation_metadata", "kpi_metadata", "kpi_metadata_updated",
]

# Global (not per-instrument) endpoints.
GLOBAL_ENDPOINTS = [
    "stockprices_last", "stockprices_by_date", "calendar_report", "calendar_dividend",
    "stocksplits", "holdings_insider", "holdings_shorts", "holdings_buyback",
]

# Endpoints that take a list of instruments in one call.
ARRAY_ENDPOINTS = ["stockprices_array", "reports_array"]

# Per-instrument feeds; a response is named <feed>_<instrument id>.
INSTRUMENT_FEEDS = ["stockprices", "reports_year", "reports_r12", "reports_quarter", "reports_all"]

# Country ids of the Nordic universe and their names.
COUNTRY_NAMES = {1: "Sweden", 2: "Norway", 3: "Finland", 4: "Denmark"}

# Name prefixes (case ignored) that mark an index or a market list rather than a stock.
INDEX_NAME_PREFIXES = ["OMX", "OBX", "OSEBX", "OB Oslo", "First North"]

# The 21 statement fields of a report payload, spelled as delivered.
REPORT_FIELDS = [
    "revenues", "net_Sales", "gross_Income", "operating_Income", "profit_Before_Tax",
    "profit_To_Equity_Holders", "earnings_Per_Share", "dividend", "number_Of_Shares",
    "total_Assets", "total_Equity", "net_Debt", "cash_And_Equivalents", "current_Assets",
    "non_Current_Assets", "current_Liabilities", "non_Current_Liabilities", "free_Cash_Flow",
    "cash_Flow_From_Operating_Activities", "cash_Flow_From_Investing_Activities",
    "cash_Flow_From_Financing_Activities",
]

# Short-term price indicators shared by the pre-report and month-end windows.
PRICE_INDICATORS = [
    "price_change_5d", "price_change_10d", "price_change_20d", "price_change_30d",
    "volume_ratio_5d_20d", "volatility_5d", "volatility_20d",
    "was_rising_5d", "was_rising_10d", "was_rising_20d",
    "pct_from_20d_high", "pct_from_20d_low",
]

HOLDINGS_FEATURES = [
    "insider_buy_count", "insider_sell_count", "insider_transaction_count",
    "insider_buy_ratio", "buyback_count",
]

NORMALISED_FEATURES = [
    "total_assets_to_mcap", "net_debt_to_mcap", "ocf_to_mcap", "capex_to_mcap",
    "insider_amount_to_mcap", "insider_shares_to_total", "buyback_shares_to_total",
]

YIELD_FEATURES = ["div_yield_2y_avg", "div_yield_3y_avg", "div_yield_trend"]

LONG_TERM_FEATURES = [
    "price_change_3m", "price_change_6m", "price_change_12m", "momentum_2_12m",
    "price_change_24m", "pct_from_52w_high", "pct_from_52w_low", "volatility_52w",
]

ASSET_QUALITY_FEATURES = ["intangibles_to_total_assets", "price_to_tangible_book", "intangibles_growth"]

SIZE_FEATURES = ["log_market_cap"]


def model_features(fundamental_features: list[str]) -> list[str]:
    """The 73 model features in order: the 34 catalogue KPIs first."""
    return (list(fundamental_features) + PRICE_INDICATORS + HOLDINGS_FEATURES
            + NORMALISED_FEATURES + YIELD_FEATURES + LONG_TERM_FEATURES
            + ASSET_QUALITY_FEATURES + SIZE_FEATURES)
