"""Parameters and fixed vocabularies shared by the jobs."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class PanelSettings:
    """Numeric settings of the cleaning, return and beta jobs."""

    sample_start: _dt.date = _dt.date(1985, 1, 1)
    sample_end: _dt.date = _dt.date(2025, 12, 31)
    action_start: _dt.date = _dt.date(1970, 1, 1)
    vol_window: int = 252
    vol_min: int = 120
    corr_window: int = 1260
    corr_min: int = 750
    shrink_weight: float = 0.6
    shrink_prior: float = 1.0
    sentinel_price: float = 99000.0
    extreme_return: float = 2.0
    thin_days: int = 10


DEFAULT_SETTINGS = PanelSettings()

# Reference date of the quality scores: scores never read the wall clock.
DEFAULT_AS_OF = _dt.date(2026, 1, 10)

# Parameters of the example research queries.
RESEARCH_VENUE = "USX"
RESEARCH_START = _dt.date(2020, 1, 1)
RESEARCH_MONTH = _dt.date(2024, 12, 1)
PRICE_HISTORY_ASSET = "USX:BRDMX:etf"

# Venue codes the symbol-list job never processes.
UNIVERSE_SKIP_VENUES = ("FOREX", "CC", "COMM", "BOND", "MONEY")

# Venue codes left out of the trading calendar, the betas and the panel.
NON_EQUITY_VENUES = ("FOREX", "CC", "INDX", "COMM", "BOND", "MONEY")

# Venue codes the end-of-day bulk update skips (besides blacklisted venues).
BULK_SKIP_VENUES = ("FOREX", "CC", "INDX", "COMM", "BOND", "MONEY", "GBOND")

# Venue codes never downloaded by the instrument-level worklists.
WORKLIST_SKIP_VENUES = ("FOREX", "CC")

# Special symbol lists and the fixed class each gives its instruments.
SPECIAL_LIST_VENUES = ("FOREX", "CC", "INDX", "GBOND")

# Vendor security type -> asset class.  Matching is exact: case and blanks
# count; any other type maps to "other".
VENDOR_TYPE_CLASSES = {
    "Common Stock": "equity",
    "Preferred Stock": "equity",
    "ETF": "etf",
    "Fund": "fund",
    "FUND": "fund",
    "Bond": "bond",
    "BOND": "bond",
    "Index": "index",
    "INDEX": "index",
    "Currency": "forex",
    "FOREX": "forex",
    "Crypto": "crypto",
    "CRYPTO": "crypto",
    "Warrant": "warrant",
    "Right": "right",
    "Unit": "unit",
    "Note": "structured",
    "Structured Product": "structured",
}

# Minor currency units and the ISO currency their FX series is quoted in.
CURRENCY_ALIASES = {"GBX": "GBP", "ILA": "ILS"}

# Major currencies whose USD series is always loaded, even when no instrument
# trades in them.
CORE_CURRENCIES = (
    "EUR", "GBP", "JPY", "CHF", "CAD", "AUD", "NZD", "SEK", "NOK", "DKK",
    "HKD", "SGD", "KRW", "TWD", "INR", "BRL", "ZAR", "MXN", "TRY", "PLN",
    "CZK", "HUF", "ILS", "SAR", "AED", "THB", "MYR", "IDR", "PHP", "CNY",
    "RUB", "CLP", "COP", "PEN", "ARS", "EGP", "NGN", "KES", "PKR", "BDT",
    "LKR", "VND", "QAR", "KWD",
)

# Venue of the CSV exports that an older system left behind.
LEGACY_EXPORT_VENUE = "USX"

# Regions whose name is kept by the universe-growth chart; others are "Other".
MAIN_REGION_GROUPS = ("North America", "Europe", "Asia-Pacific")

# Fama-French value columns named by how many there are in a data row.
FF_COLUMNS_BY_COUNT = {
    1: ("umd",),
    2: ("umd", "rf"),
    4: ("mkt_rf", "smb", "hml", "rf"),
    6: ("mkt_rf", "smb", "hml", "rmw", "cma", "rf"),
}

# q-factor CSV columns (lower-cased header name) -> factor name.
Q_FACTOR_COLUMNS = {"r_me": "q_me", "r_ia": "q_ia", "r_roe": "q_roe", "r_eg": "q_eg"}

# Quality score weights, in the order the dimensions are reported.
QUALITY_WEIGHTS = (
    ("completeness", 0.30),
    ("consistency", 0.25),
    ("timeliness", 0.15),
    ("accuracy", 0.20),
    ("depth", 0.10),
)
