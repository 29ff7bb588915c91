"""The build's tables as one lazy dependency graph.

A :class:`Warehouse` wraps the landed inputs under one root folder and exposes
every derived table (instrument dimension, raw prices, cleaned prices, the
panel, ...) as a lazily built DataFrame.  Each table is defined once, so a job
that needs the panel and the cleaned prices shares one plan for both and Spark
reuses the common exchanges.  Nothing runs until an action is called.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.params import DEFAULT_AS_OF, DEFAULT_SETTINGS, PanelSettings
from tessera.plans import clean as clean_plan
from tessera.plans import factors as factor_plan
from tessera.plans import fundamentals, ingest, macro, panel, returns, risk, universe
from tessera.session import checkpoint_dir
from tessera.sources.landed import Landed


class Warehouse:
    """Derived tables over the landed inputs at ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        settings: PanelSettings = DEFAULT_SETTINGS,
        as_of: _dt.date = DEFAULT_AS_OF,
        materialize: bool = True,
        before: _dt.datetime | None = None,
    ):
        self.spark = spark
        self.as_of = as_of
        self.root = root
        self.settings = settings
        self.landed = Landed(spark, root, before)
        self.materialize = materialize
        if materialize:
            checkpoint_dir(spark)

    def with_raw_prices(self, raw_prices: DataFrame) -> "Warehouse":
        """A warehouse over the same inputs whose raw price table is replaced."""
        child = Warehouse(self.spark, self.root, self.settings, self.as_of, self.materialize, self.landed.before)
        for shared in ("universe_built", "universe_special", "dim_asset", "factors", "raw_fx", "market"):
            if shared in self.__dict__:
                child.__dict__[shared] = self.__dict__[shared]
        child.__dict__["raw_prices"] = raw_prices
        return child

    def of_venues(self, venues: Sequence[str]) -> "Warehouse":
        """A warehouse with the prices of some venues only.

        Instruments are named by venue first, so the choice reaches the scan of the bars.
        """
        own = F.lit(False)
        for v in venues:
            own = own | F.col("asset_id").startswith(f"{v}:")
        return self.with_raw_prices(self.raw_prices.filter(own))

    def _stored(self, df: DataFrame) -> DataFrame:
        """A table later stages read many times: written once to the checkpoint
        folder, so downstream plans start from it instead of re-planning (and
        possibly re-running) its whole lineage."""
        return df.checkpoint(eager=True) if self.materialize else df

    # -- dimensions -------------------------------------------------------
    @cached_property
    def universe_built(self) -> DataFrame:
        return universe.universe_build(self.landed.listings)

    @cached_property
    def universe_special(self) -> DataFrame:
        return universe.universe_special_lists(self.landed.listings, self.universe_built)

    @cached_property
    def dim_asset(self) -> DataFrame:
        return self._stored(self.universe_built.unionByName(self.universe_special))

    @cached_property
    def dim_exchange(self) -> DataFrame:
        return universe.dim_exchange(self.landed.venues)

    # -- raw facts --------------------------------------------------------
    @cached_property
    def raw_prices(self) -> DataFrame:
        return ingest.price_history_ingest(self.landed.bars, self.settings)

    @cached_property
    def raw_splits(self) -> DataFrame:
        return ingest.split_ingest(self.landed.splits, self.settings)

    @cached_property
    def raw_dividends(self) -> DataFrame:
        return ingest.dividend_ingest(self.landed.dividends, self.settings)

    @cached_property
    def fx_currencies(self) -> DataFrame:
        return ingest.fx_currency_set(self.dim_asset, self.spark)

    @cached_property
    def raw_fx(self) -> DataFrame:
        return ingest.fx_ingest(self.landed.fx_quotes, self.fx_currencies, self.settings)

    @cached_property
    def factors(self) -> DataFrame:
        return self._stored(factor_plan.factor_ingest(self.landed.factor_files))

    # -- cleaned ----------------------------------------------------------
    @cached_property
    def clean_prices(self) -> DataFrame:
        return self._stored(clean_plan.clean_prices(self.raw_prices, self.dim_asset, self.settings))

    @cached_property
    def clean_fx(self) -> DataFrame:
        return clean_plan.clean_fx(self.raw_fx)

    @cached_property
    def trading_calendar(self) -> DataFrame:
        return clean_plan.trading_calendar(self.raw_prices, self.dim_asset)

    # -- returns, risk, panel ---------------------------------------------
    @cached_property
    def monthly_returns(self) -> DataFrame:
        return returns.monthly_returns(self.clean_prices, self.dim_asset, self.clean_fx)

    @cached_property
    def market(self) -> DataFrame:
        s = self.settings
        return self._stored(factor_plan.market_series(self.factors, self.landed.venues, s.vol_window, s.vol_min))

    @cached_property
    def daily_betas(self) -> DataFrame:
        return risk.daily_betas(self.clean_prices, self.landed.venues, self.market, self.settings)

    @cached_property
    def monthly_betas(self) -> DataFrame:
        return risk.monthly_beta(self.daily_betas)

    @cached_property
    def rf_monthly(self) -> DataFrame:
        return factor_plan.monthly_rf(self.factors)

    @cached_property
    def panel(self) -> DataFrame:
        return self._stored(
            panel.panel_build(
                self.monthly_returns, self.monthly_betas, self.rf_monthly, self.landed.venues, self.settings
            )
        )

    # -- quality ------------------------------------------------------------
    @cached_property
    def quality_scores(self) -> DataFrame:
        from tessera.plans import quality

        return quality.quality_scores(self.clean_prices, self.dim_asset, self.trading_calendar, self.as_of)

    # -- fundamentals and macro ----------------------------------------------
    @cached_property
    def financials(self) -> DataFrame:
        return fundamentals.financials_load(self.landed.fundamentals)

    @cached_property
    def earnings(self) -> DataFrame:
        return fundamentals.earnings_load(self.landed.fundamentals)

    @cached_property
    def shares_outstanding(self) -> DataFrame:
        return fundamentals.shares_outstanding_load(self.landed.fundamentals)

    @cached_property
    def insiders(self) -> DataFrame:
        return fundamentals.insider_load(self.landed.fundamentals)

    @cached_property
    def etf_holdings(self) -> DataFrame:
        return fundamentals.etf_holdings_load(self.landed.fundamentals)

    @cached_property
    def macro(self) -> DataFrame:
        return macro.macro_ingest(self.landed.macro_series, self.landed.venues)

    # -- point in time and identity ---------------------------------------------
    @cached_property
    def pit(self) -> DataFrame:
        from tessera.plans import pit

        return self._stored(pit.pit_total_return(self.raw_prices, self.raw_splits, self.raw_dividends))

    @cached_property
    def mktcap(self) -> DataFrame:
        from tessera.plans import pit

        return pit.lagged_market_cap(self.clean_prices, self.shares_outstanding)

    @cached_property
    def fundamentals_as_of(self) -> DataFrame:
        from tessera.plans import pit

        return pit.fundamentals_as_of(self.panel, self.financials)

    @cached_property
    def entities(self) -> DataFrame:
        from tessera.plans import identity

        iv = identity.listing_intervals(self.raw_prices)
        iv = identity.interval_isins(iv, self.landed.listings, self.dim_asset)
        return identity.entity_resolution(identity.with_issuers(iv, self.dim_asset))
