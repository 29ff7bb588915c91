"""DuckDB SQL stating what the jobs return, written independently of the Spark
code, over the landed tables registered as views under their names.

Tests run each statement and compare it with the job's output.  Shared
building blocks are CTE constants; each query constant is a complete statement.
"""

from __future__ import annotations

# Vendor type to asset class, exact match.
_CLASS_CASE = """CASE vendor_type
  WHEN 'Common Stock' THEN 'equity' WHEN 'Preferred Stock' THEN 'equity'
  WHEN 'ETF' THEN 'etf' WHEN 'Fund' THEN 'fund' WHEN 'FUND' THEN 'fund'
  WHEN 'Bond' THEN 'bond' WHEN 'BOND' THEN 'bond' WHEN 'Index' THEN 'index' WHEN 'INDEX' THEN 'index'
  WHEN 'Currency' THEN 'forex' WHEN 'FOREX' THEN 'forex' WHEN 'Crypto' THEN 'crypto' WHEN 'CRYPTO' THEN 'crypto'
  WHEN 'Warrant' THEN 'warrant' WHEN 'Right' THEN 'right' WHEN 'Unit' THEN 'unit'
  WHEN 'Note' THEN 'structured' WHEN 'Structured Product' THEN 'structured' ELSE 'other' END"""

UNIVERSE_CTE = f"""
u_lst AS (SELECT * FROM listings WHERE exchange_code NOT IN ('FOREX','CC','COMM','BOND','MONEY')),
u_act AS (SELECT * FROM u_lst WHERE list_kind = 'active'),
u_ent AS (
  SELECT *, true AS is_active FROM u_act
  UNION ALL
  SELECT d.*, false AS is_active FROM u_lst d WHERE d.list_kind = 'delisted' AND NOT EXISTS (
    SELECT 1 FROM u_act a WHERE a.exchange_code = d.exchange_code AND a.landed_on = d.landed_on AND a.code = d.code)
),
u_e AS (
  SELECT exchange_code || ':' || code || ':' || ({_CLASS_CASE}) AS asset_id, code AS ticker, exchange_code,
         NULLIF(isin, '') AS isin, name, ({_CLASS_CASE}) AS asset_class, vendor_type, currency,
         NULLIF(country, '') AS country_domicile, is_active, code || '.' || exchange_code AS ticker_api,
         landed_on AS run_date
  FROM u_ent
),
u_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY run_date, ticker NULLS FIRST,
      exchange_code NULLS FIRST, asset_class NULLS FIRST, vendor_type NULLS FIRST, currency NULLS FIRST,
      country_domicile NULLS FIRST, ticker_api NULLS FIRST, is_active NULLS FIRST, name NULLS FIRST,
      isin NULLS FIRST) AS rn FROM u_e) WHERE rn = 1
),
u_last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY run_date DESC,
      is_active DESC NULLS LAST, name DESC NULLS LAST) AS rn FROM u_e) WHERE rn = 1
),
u_isin AS (
  SELECT asset_id, isin FROM (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY run_date DESC,
      isin DESC) AS rn FROM u_e WHERE isin IS NOT NULL) WHERE rn = 1
),
universe_build AS (
  SELECT f.asset_id, f.ticker, f.exchange_code, i.isin, l.name, f.asset_class, f.vendor_type, f.currency,
         f.country_domicile, l.is_active, f.ticker_api, f.run_date AS first_seen, l.run_date AS last_seen
  FROM u_first f JOIN u_last l USING (asset_id) LEFT JOIN u_isin i USING (asset_id)
),
s_lst AS (SELECT * FROM listings WHERE exchange_code IN ('FOREX','CC','INDX','GBOND')),
s_e AS (
  SELECT exchange_code || ':' || code || ':' || cls AS asset_id, code AS ticker, exchange_code,
         CAST(NULL AS VARCHAR) AS isin, name, cls AS asset_class, vt AS vendor_type, cur AS currency,
         CAST(NULL AS VARCHAR) AS country_domicile, true AS is_active, code || '.' || exchange_code AS ticker_api,
         landed_on AS run_date
  FROM (
    SELECT *,
      CASE exchange_code WHEN 'FOREX' THEN 'forex' WHEN 'CC' THEN 'crypto' WHEN 'INDX' THEN 'index'
        ELSE (CASE coalesce(vendor_type, 'Bond')
          WHEN 'Common Stock' THEN 'equity' WHEN 'Preferred Stock' THEN 'equity'
          WHEN 'ETF' THEN 'etf' WHEN 'Fund' THEN 'fund' WHEN 'FUND' THEN 'fund'
          WHEN 'Bond' THEN 'bond' WHEN 'BOND' THEN 'bond' WHEN 'Index' THEN 'index' WHEN 'INDEX' THEN 'index'
          WHEN 'Currency' THEN 'forex' WHEN 'FOREX' THEN 'forex' WHEN 'Crypto' THEN 'crypto' WHEN 'CRYPTO' THEN 'crypto'
          WHEN 'Warrant' THEN 'warrant' WHEN 'Right' THEN 'right' WHEN 'Unit' THEN 'unit'
          WHEN 'Note' THEN 'structured' WHEN 'Structured Product' THEN 'structured' ELSE 'other' END) END AS cls,
      CASE exchange_code WHEN 'FOREX' THEN 'Currency' WHEN 'CC' THEN 'Crypto' WHEN 'INDX' THEN coalesce(vendor_type, 'Index')
        ELSE coalesce(vendor_type, 'Bond') END AS vt,
      CASE exchange_code WHEN 'CC' THEN 'USD' ELSE coalesce(currency, 'USD') END AS cur
    FROM s_lst)
),
universe_special_lists AS (
  SELECT asset_id, ticker, exchange_code, isin, name, asset_class, vendor_type, currency, country_domicile,
         is_active, ticker_api, run_date AS first_seen, run_date AS last_seen
  FROM (SELECT *, row_number() OVER (PARTITION BY asset_id ORDER BY run_date, ticker NULLS FIRST,
      exchange_code NULLS FIRST, isin NULLS FIRST, name NULLS FIRST, asset_class NULLS FIRST,
      vendor_type NULLS FIRST, currency NULLS FIRST) AS rn
    FROM s_e WHERE asset_id NOT IN (SELECT asset_id FROM universe_build)) WHERE rn = 1
),
dim_asset AS (SELECT * FROM universe_build UNION ALL SELECT * FROM universe_special_lists)
"""

RAW_PRICES_CTE = """
raw_nan AS (
  SELECT asset_id, date,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
    CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
    CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(adjusted_close) THEN NULL ELSE adjusted_close END AS adjusted_close,
    volume, landed_at, batch_id
  FROM bars WHERE date BETWEEN DATE '1985-01-01' AND DATE '2025-12-31'
),
raw_prices AS (
  SELECT asset_id, date, open, high, low, close, adjusted_close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY asset_id, date ORDER BY landed_at NULLS FIRST, batch_id NULLS FIRST,
      open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, adjusted_close NULLS FIRST,
      volume NULLS FIRST) AS rn
    FROM raw_nan)
  WHERE rn = 1
)
"""

CLEAN_PRICES_CTE = """
clean_prices AS (
  SELECT asset_id, date, open, high, low, close, adjusted_close, volume,
         adjusted_close / lag(adjusted_close) OVER w - 1 AS daily_return,
         ln(adjusted_close / lag(adjusted_close) OVER w) AS log_return,
         CASE WHEN close > 99000 OR adjusted_close > 99000 THEN 'sentinel'
              WHEN abs(adjusted_close / lag(adjusted_close) OVER w - 1) > 2 THEN 'extreme'
              ELSE 'clean' END AS return_flag
  FROM raw_prices
  WHERE close > 0 AND adjusted_close > 0 AND date IS NOT NULL
    AND asset_id IN (SELECT asset_id FROM dim_asset)
  WINDOW w AS (PARTITION BY asset_id ORDER BY date)
)
"""

FX_CTE = """
fx_cur AS (
  SELECT DISTINCT CASE currency WHEN 'GBX' THEN 'GBP' WHEN 'ILA' THEN 'ILS' ELSE currency END AS c
  FROM (SELECT currency FROM dim_asset WHERE currency IS NOT NULL AND currency <> ''
        UNION ALL SELECT unnest(['EUR','GBP','JPY','CHF','CAD','AUD','NZD','SEK','NOK','DKK','HKD','SGD',
          'KRW','TWD','INR','BRL','ZAR','MXN','TRY','PLN','CZK','HUF','ILS','SAR','AED','THB','MYR','IDR',
          'PHP','CNY','RUB','CLP','COP','PEN','ARS','EGP','NGN','KES','PKR','BDT','LKR','VND','QAR','KWD']))
),
fx_set AS (SELECT c FROM fx_cur WHERE c <> 'USD' UNION SELECT 'EUR'),
fx_q AS (
  SELECT base_currency, quote_currency, date,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(adjusted_close) THEN NULL ELSE adjusted_close END AS adjusted_close, volume, landed_at
  FROM fx_quotes WHERE date BETWEEN DATE '1985-01-01' AND DATE '2025-12-31'
),
fx_direct AS (SELECT * FROM fx_q WHERE quote_currency = 'USD' AND base_currency IN (SELECT c FROM fx_set)),
fx_inv AS (
  SELECT quote_currency AS base_currency, 'USD' AS quote_currency, date,
    1.0 / NULLIF(open, 0) AS open, 1.0 / NULLIF(low, 0) AS high, 1.0 / NULLIF(high, 0) AS low,
    1.0 / NULLIF(close, 0) AS close, 1.0 / NULLIF(adjusted_close, 0) AS adjusted_close, volume, landed_at
  FROM fx_q WHERE base_currency = 'USD' AND quote_currency IN (SELECT c FROM fx_set)
    AND quote_currency NOT IN (SELECT base_currency FROM fx_quotes WHERE quote_currency = 'USD')
),
fx_raw AS (
  SELECT date, base_currency, quote_currency, open, high, low, close, adjusted_close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY date, base_currency, quote_currency ORDER BY landed_at NULLS FIRST,
      open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, adjusted_close NULLS FIRST,
      volume NULLS FIRST) AS rn
    FROM (SELECT * FROM fx_direct UNION ALL SELECT * FROM fx_inv)) WHERE rn = 1
),
clean_fx AS (
  SELECT date, base_currency, quote_currency, close AS rate,
         ln(close / lag(close) OVER (PARTITION BY base_currency, quote_currency ORDER BY date)) AS log_return
  FROM fx_raw WHERE close IS NOT NULL AND close > 0
)
"""

MONTHLY_CTE = """
m_local AS (
  SELECT asset_id, CAST(date_trunc('month', date) AS DATE) AS month,
         arg_max(adjusted_close, date) / arg_min(adjusted_close, date) - 1 AS return_local,
         median(close) AS median_price_local, avg(volume) AS mean_volume, CAST(count(*) AS INTEGER) AS trading_days
  FROM clean_prices GROUP BY ALL
),
m_fx AS (
  SELECT base_currency AS c, CAST(date_trunc('month', date) AS DATE) AS month,
         arg_max(rate, date) / arg_min(rate, date) - 1 AS fx
  FROM clean_fx WHERE quote_currency = 'USD' GROUP BY ALL
),
monthly_returns AS (
  SELECT m.asset_id, m.month, d.exchange_code, d.asset_class, d.currency, m.return_local,
         u.return_usd, (1 + u.return_usd) / (1 + e.fx) - 1 AS return_eur,
         m.median_price_local, m.mean_volume, m.trading_days
  FROM m_local m JOIN dim_asset d USING (asset_id)
  LEFT JOIN m_fx x ON x.month = m.month AND x.c = CASE d.currency WHEN 'GBX' THEN 'GBP' WHEN 'ILA' THEN 'ILS' ELSE d.currency END
  LEFT JOIN m_fx e ON e.month = m.month AND e.c = 'EUR'
  CROSS JOIN LATERAL (SELECT CASE WHEN d.currency = 'USD' THEN m.return_local
                                  ELSE (1 + m.return_local) * (1 + x.fx) - 1 END AS return_usd) u
)
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


UNIVERSE_BUILD_SQL = _with(UNIVERSE_CTE) + "SELECT * FROM universe_build"
UNIVERSE_SPECIAL_LISTS_SQL = _with(UNIVERSE_CTE) + "SELECT * FROM universe_special_lists"
PRICE_HISTORY_INGEST_SQL = _with(RAW_PRICES_CTE) + "SELECT * FROM raw_prices"
CLEAN_PRICES_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE, CLEAN_PRICES_CTE) + "SELECT * FROM clean_prices"
FX_INGEST_SQL = _with(UNIVERSE_CTE, FX_CTE) + "SELECT * FROM fx_raw"
CLEAN_FX_SQL = _with(UNIVERSE_CTE, FX_CTE) + "SELECT * FROM clean_fx"
MONTHLY_RETURNS_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE, CLEAN_PRICES_CTE, FX_CTE, MONTHLY_CTE) + "SELECT * FROM monthly_returns"

SPLIT_INGEST_SQL = """
SELECT asset_id, date, split AS split_ratio FROM (
  SELECT *, row_number() OVER (PARTITION BY asset_id, date ORDER BY landed_at NULLS FIRST, split NULLS FIRST) AS rn
  FROM splits WHERE date BETWEEN DATE '1970-01-01' AND DATE '2025-12-31') WHERE rn = 1
"""

TRADING_CALENDAR_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE) + """
, days AS (
  SELECT DISTINCT d.exchange_code, r.date FROM raw_prices r JOIN dim_asset d USING (asset_id)
  WHERE d.exchange_code NOT IN ('FOREX','CC','INDX','COMM','BOND','MONEY') AND r.date IS NOT NULL
),
spans AS (SELECT exchange_code, min(date) AS lo, max(date) AS hi FROM days GROUP BY 1),
every AS (SELECT exchange_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM spans)
SELECT e.date, e.exchange_code, (d.date IS NOT NULL) AS is_trading_day
FROM every e LEFT JOIN days d USING (exchange_code, date)
"""

AUDIT_RAW_PRICES_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE) + """
SELECT count(*) AS n_rows, count(DISTINCT asset_id) AS n_assets, min(date) AS min_date, max(date) AS max_date,
  count(*) FILTER (WHERE close IS NULL) AS null_close,
  count(*) FILTER (WHERE adjusted_close IS NULL) AS null_adjusted_close,
  count(*) FILTER (WHERE adjusted_close <= 0) AS nonpositive_adjusted_close,
  count(*) FILTER (WHERE volume IS NULL) AS null_volume
FROM raw_prices WHERE asset_id IN (SELECT asset_id FROM dim_asset)
"""

AUDIT_FLAG_COUNTS_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE, CLEAN_PRICES_CTE) + """
SELECT count(*) AS n_total, count(*) FILTER (WHERE return_flag = 'clean') AS n_clean,
  count(*) FILTER (WHERE return_flag = 'extreme') AS n_extreme,
  count(*) FILTER (WHERE return_flag = 'sentinel') AS n_sentinel
FROM clean_prices WHERE asset_id IN (SELECT asset_id FROM dim_asset)
"""

AUDIT_LOAD_COVERAGE_SQL = """
SELECT data_type, count(*) FILTER (WHERE status = 'ok') AS n_ok, count(*) FILTER (WHERE status = 'failed') AS n_failed,
  count(*) FILTER (WHERE status = 'no_data') AS n_no_data, count(*) AS n_total,
  (count(*) FILTER (WHERE status = 'ok')) / count(*) AS audit_rate,
  CASE WHEN count(*) FILTER (WHERE status IN ('ok', 'failed')) = 0 THEN NULL
       ELSE (count(*) FILTER (WHERE status = 'ok')) / count(*) FILTER (WHERE status IN ('ok', 'failed')) END AS figure_rate
FROM download_log GROUP BY data_type
"""

AUDIT_MISSING_FX_SQL = _with(UNIVERSE_CTE, FX_CTE) + """
SELECT DISTINCT currency FROM dim_asset
WHERE currency IS NOT NULL AND currency <> 'USD'
  AND (CASE currency WHEN 'GBX' THEN 'GBP' WHEN 'ILA' THEN 'ILS' ELSE currency END)
      NOT IN (SELECT base_currency FROM fx_raw)
"""

EXIT_YEARS_SQL = _with(RAW_PRICES_CTE) + """
SELECT CAST(year(last) AS INTEGER) AS last_year, count(*) AS n_assets
FROM (SELECT asset_id, max(date) AS last FROM raw_prices GROUP BY 1) WHERE last IS NOT NULL GROUP BY 1
"""

CURRENCY_RANKING_SQL = _with(UNIVERSE_CTE) + """
SELECT CAST(rank AS INTEGER) AS rank, currency, n_assets FROM (
  SELECT currency, count(DISTINCT asset_id) AS n_assets,
         row_number() OVER (ORDER BY count(DISTINCT asset_id) DESC, currency) AS rank
  FROM dim_asset WHERE currency IS NOT NULL GROUP BY currency) WHERE rank <= 15
"""

SURVIVORSHIP_SQL = _with(UNIVERSE_CTE) + """
, s AS (SELECT asset_class, count(*) FILTER (WHERE is_active) AS n_active,
               count(*) FILTER (WHERE NOT coalesce(is_active, false)) AS n_delisted
        FROM dim_asset WHERE asset_class IN ('equity', 'etf', 'fund') GROUP BY 1
        UNION ALL
        SELECT 'all', count(*) FILTER (WHERE is_active), count(*) FILTER (WHERE NOT coalesce(is_active, false))
        FROM dim_asset WHERE asset_class IN ('equity', 'etf', 'fund'))
SELECT asset_class, n_active, n_delisted, n_delisted / (n_active + n_delisted) AS delisted_share FROM s
"""

LISTING_INTERVALS_SQL = _with(RAW_PRICES_CTE) + """
, r AS (SELECT asset_id, date, CASE WHEN date - lag(date) OVER (PARTITION BY asset_id ORDER BY date) > 90
          OR lag(date) OVER (PARTITION BY asset_id ORDER BY date) IS NULL THEN 1 ELSE 0 END AS s
        FROM raw_prices WHERE date IS NOT NULL),
n AS (SELECT *, sum(s) OVER (PARTITION BY asset_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS k FROM r)
SELECT asset_id, CAST(k AS INTEGER) AS interval_no, split_part(asset_id, ':', 1) AS exchange_code,
       split_part(asset_id, ':', 2) AS ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows
FROM n GROUP BY asset_id, k
"""

INGEST_WORKLIST_SQL = _with(UNIVERSE_CTE) + """
, done AS (SELECT DISTINCT data_type, asset_id FROM download_log WHERE status = 'ok'),
bl AS (SELECT exchange_code FROM venues WHERE blacklisted)
SELECT 'prices' AS data_type, asset_id, exchange_code FROM dim_asset
WHERE exchange_code NOT IN ('FOREX', 'CC') AND exchange_code NOT IN (SELECT exchange_code FROM bl)
  AND asset_id NOT IN (SELECT asset_id FROM done WHERE data_type = 'prices')
UNION ALL
SELECT 'fundamentals', asset_id, exchange_code FROM dim_asset
WHERE asset_class IN ('equity', 'etf') AND exchange_code NOT IN ('FOREX', 'CC')
  AND asset_id NOT IN (SELECT asset_id FROM done WHERE data_type = 'fundamentals')
"""

ACTION_WORKLIST_SQL = _with(UNIVERSE_CTE) + """
, done AS (SELECT DISTINCT data_type, asset_id FROM download_log WHERE status = 'ok'),
cand AS (SELECT asset_id, exchange_code FROM dim_asset
  WHERE asset_class IN ('equity', 'etf') AND exchange_code NOT IN ('FOREX', 'CC')
    AND exchange_code NOT IN (SELECT exchange_code FROM venues WHERE blacklisted)
    AND asset_id IN (SELECT asset_id FROM done WHERE data_type = 'prices'))
SELECT t.data_type, c.asset_id, c.exchange_code FROM cand c CROSS JOIN (VALUES ('splits'), ('dividends')) t(data_type)
WHERE c.asset_id NOT IN (SELECT asset_id FROM done WHERE data_type = t.data_type)
"""

FX_CONSISTENCY_SQL = """
WITH q AS (
  SELECT base_currency, quote_currency, date, CASE WHEN isnan(close) THEN NULL ELSE close END AS close FROM (
    SELECT *, row_number() OVER (PARTITION BY base_currency, quote_currency, date ORDER BY landed_at NULLS FIRST,
      CASE WHEN isnan(close) THEN NULL ELSE close END NULLS FIRST) AS rn
    FROM fx_quotes) WHERE rn = 1
)
SELECT d.base_currency AS currency, d.date, d.close AS direct_rate, i.close AS inverse_rate,
       d.close * i.close - 1 AS residual, abs(d.close * i.close - 1) > 0.001 AS flagged
FROM q d JOIN q i ON i.base_currency = 'USD' AND i.quote_currency = d.base_currency AND i.date = d.date
WHERE d.quote_currency = 'USD' AND d.close > 0 AND i.close > 0
"""

PLACEHOLDER_RUNS_SQL = _with(RAW_PRICES_CTE) + """
, r AS (SELECT asset_id, date, close, volume, min(date) OVER (PARTITION BY asset_id) AS first_date,
          lag(close) OVER (PARTITION BY asset_id ORDER BY date) AS pc,
          lag(volume) OVER (PARTITION BY asset_id ORDER BY date) AS pv
        FROM raw_prices WHERE date IS NOT NULL),
f AS (SELECT *, sum(CASE WHEN close IS NOT NULL AND close = pc THEN 0 ELSE 1 END)
          OVER (PARTITION BY asset_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS fr,
        sum(CASE WHEN volume = 0 AND pv = 0 THEN 0 ELSE 1 END)
          OVER (PARTITION BY asset_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS zr FROM r)
SELECT asset_id, 'flat' AS kind, min(date) AS start_date, max(date) AS end_date, count(*) AS n_rows,
       min(date) - min(first_date) <= 365 AS early
FROM f WHERE close IS NOT NULL GROUP BY asset_id, fr HAVING count(*) >= 5
UNION ALL
SELECT asset_id, 'zero_volume', min(date), max(date), count(*), min(date) - min(first_date) <= 365
FROM f WHERE volume = 0 GROUP BY asset_id, zr HAVING count(*) >= 5
"""

REFERENCE_SQL: dict[str, str] = {
    "universe_build": UNIVERSE_BUILD_SQL,
    "universe_special_lists": UNIVERSE_SPECIAL_LISTS_SQL,
    "price_history_ingest": PRICE_HISTORY_INGEST_SQL,
    "split_ingest": SPLIT_INGEST_SQL,
    "clean_prices": CLEAN_PRICES_SQL,
    "fx_ingest": FX_INGEST_SQL,
    "clean_fx": CLEAN_FX_SQL,
    "monthly_returns": MONTHLY_RETURNS_SQL,
    "trading_calendar": TRADING_CALENDAR_SQL,
    "audit_raw_prices": AUDIT_RAW_PRICES_SQL,
    "audit_flag_counts": AUDIT_FLAG_COUNTS_SQL,
    "audit_load_coverage": AUDIT_LOAD_COVERAGE_SQL,
    "audit_missing_fx": AUDIT_MISSING_FX_SQL,
    "exit_years": EXIT_YEARS_SQL,
    "currency_ranking": CURRENCY_RANKING_SQL,
    "survivorship": SURVIVORSHIP_SQL,
    "listing_intervals": LISTING_INTERVALS_SQL,
    "ingest_worklist": INGEST_WORKLIST_SQL,
    "action_worklist": ACTION_WORKLIST_SQL,
    "fx_consistency": FX_CONSISTENCY_SQL,
    "placeholder_runs": PLACEHOLDER_RUNS_SQL,
}


FACTOR_CTE = """
ff AS (SELECT * FROM factor_files WHERE model IN ('FF3', 'FF5', 'MOM')),
ff_b AS (SELECT file_name, min(line_no) FILTER (WHERE regexp_matches(trim(line), '^[0-9]')) AS s FROM ff GROUP BY 1),
ff_e AS (
  SELECT f.file_name, b.s,
         min(f.line_no) FILTER (WHERE f.line_no > b.s AND NOT regexp_matches(trim(f.line), '^[0-9]')) AS e
  FROM ff f JOIN ff_b b USING (file_name) GROUP BY 1, 2
),
ff_rows AS (
  SELECT f.file_name, f.line_no, f.frequency, f.region, f.model, list_transform(string_split(f.line, ','), lambda x: trim(x)) AS fl
  FROM ff f JOIN ff_e b USING (file_name) WHERE f.line_no >= b.s AND (b.e IS NULL OR f.line_no < b.e)
),
ff_long AS (
  SELECT file_name, line_no, frequency, region, model,
    CASE WHEN NOT regexp_matches(fl[1], '^[0-9]+$') THEN NULL
         WHEN length(fl[1]) = 8 THEN CAST(try_strptime(fl[1], '%Y%m%d') AS DATE)
         WHEN length(fl[1]) = 6 THEN CAST(try_strptime(fl[1] || '01', '%Y%m%d') AS DATE) END AS date,
    (CASE len(fl) - 1 WHEN 1 THEN ['umd'] WHEN 2 THEN ['umd', 'rf'] WHEN 4 THEN ['mkt_rf', 'smb', 'hml', 'rf']
       WHEN 6 THEN ['mkt_rf', 'smb', 'hml', 'rmw', 'cma', 'rf'] END)[pos - 1] AS factor_name,
    TRY_CAST(fl[pos] AS DOUBLE) / 100 AS value
  FROM (SELECT *, unnest(range(2, len(fl) + 1)) AS pos FROM ff_rows)
),
q_f AS (SELECT * FROM factor_files WHERE model = 'Q'),
q_h AS (SELECT file_name, min(line_no) AS h FROM q_f GROUP BY 1),
q_rows AS (
  SELECT f.file_name, f.line_no, f.frequency, f.region, f.model,
         list_transform(string_split(hl.line, ','), lambda x: lower(trim(x))) AS hdr,
         list_transform(string_split(f.line, ','), lambda x: trim(x)) AS fl
  FROM q_f f JOIN q_h USING (file_name) JOIN q_f hl ON hl.file_name = f.file_name AND hl.line_no = q_h.h
  WHERE f.line_no > q_h.h AND trim(f.line) <> ''
),
q_long AS (
  SELECT file_name, line_no, frequency, region, model,
    CAST(try_strptime(TRY_CAST(fl[list_position(hdr, 'year')] AS INTEGER) || '-' ||
                      TRY_CAST(fl[list_position(hdr, 'month')] AS INTEGER) || '-1', '%Y-%m-%d') AS DATE) AS date,
    n AS factor_name,
    TRY_CAST(fl[list_position(hdr, col)] AS DOUBLE) / 100 AS value
  FROM (SELECT *, unnest([list_filter(hdr, lambda x: contains(x, 'mkt'))[1], 'r_me', 'r_ia', 'r_roe', 'r_eg']) AS col,
               unnest(['q_mkt', 'q_me', 'q_ia', 'q_roe', 'q_eg']) AS n FROM q_rows)
),
t_f AS (SELECT * FROM factor_files WHERE model = 'Spread'),
t_h AS (SELECT file_name, min(line_no) AS h FROM t_f GROUP BY 1),
t_long AS (
  SELECT f.file_name, f.line_no, f.frequency, f.region, f.model,
    CASE WHEN regexp_matches(trim(split_part(f.line, ',', 1)), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN CAST(try_strptime(trim(split_part(f.line, ',', 1)), '%Y-%m-%d') AS DATE) END AS date,
    'ted' AS factor_name, TRY_CAST(trim(split_part(f.line, ',', 2)) AS DOUBLE) AS value
  FROM t_f f JOIN t_h USING (file_name) WHERE f.line_no > t_h.h AND trim(f.line) <> ''
),
factor_ingest AS (
  SELECT date, frequency, region, model, factor_name, value FROM (
    SELECT *, row_number() OVER (PARTITION BY date, frequency, region, model, factor_name
                                 ORDER BY file_name, line_no, value) AS rn
    FROM (SELECT * FROM ff_long UNION ALL SELECT * FROM q_long UNION ALL SELECT * FROM t_long)
    WHERE date IS NOT NULL AND factor_name IS NOT NULL AND value IS NOT NULL AND NOT isnan(value))
  WHERE rn = 1
)
"""

MARKET_CTE = """
mk_daily AS (
  SELECT region, date, factor_name, value FROM (
    SELECT *, row_number() OVER (PARTITION BY region, date, factor_name
                                 ORDER BY CASE model WHEN 'FF3' THEN 0 ELSE 1 END, value) AS rn
    FROM factor_ingest WHERE frequency = 'daily' AND model IN ('FF3', 'FF5') AND factor_name IN ('mkt_rf', 'rf'))
  WHERE rn = 1
),
mk_regions AS (SELECT DISTINCT coalesce(beta_region, 'Global') AS region FROM venues UNION SELECT 'Global'),
mk_src AS (
  SELECT region, CASE WHEN region IN (SELECT region FROM mk_daily WHERE factor_name = 'mkt_rf') THEN region
                      ELSE 'Global' END AS src FROM mk_regions
),
mk_ser AS (
  SELECT s.region, m.date, m.value AS mkt_rf, coalesce(f.value, 0) AS rf
  FROM mk_src s JOIN mk_daily m ON m.region = s.src AND m.factor_name = 'mkt_rf'
  LEFT JOIN mk_daily f ON f.region = s.region AND f.date = m.date AND f.factor_name = 'rf'
),
market_series AS (
  SELECT region, date, mkt_rf, rf,
    CASE WHEN row_number() OVER w >= 3 THEN sum(ln(1 + mkt_rf + rf)) OVER (w ROWS 2 PRECEDING) END AS r3_mkt,
    CASE WHEN count(mkt_rf) OVER (w ROWS 251 PRECEDING) >= 120 THEN stddev_samp(mkt_rf) OVER (w ROWS 251 PRECEDING) END AS sigma_m
  FROM mk_ser WINDOW w AS (PARTITION BY region ORDER BY date)
)
"""

BETA_CTE = """
b_reg AS (
  SELECT d.asset_id, coalesce(v.beta_region, 'Global') AS region FROM dim_asset d
  LEFT JOIN venues v ON v.exchange_code = d.exchange_code
  WHERE d.exchange_code NOT IN ('FOREX', 'CC', 'INDX', 'COMM', 'BOND', 'MONEY')
),
b_j AS (
  SELECT c.asset_id, c.date, c.daily_return, m.rf, m.r3_mkt, m.sigma_m
  FROM clean_prices c JOIN b_reg r ON r.asset_id = c.asset_id JOIN market_series m ON m.region = r.region AND m.date = c.date
  WHERE c.adjusted_close > 0
),
b_j2 AS (
  SELECT *, count(*) OVER (PARTITION BY asset_id) AS nr, row_number() OVER w AS rn, daily_return - rf AS x,
    CASE WHEN row_number() OVER w >= 3 THEN ln(1 + daily_return) + lag(ln(1 + daily_return), 1) OVER w
                                            + lag(ln(1 + daily_return), 2) OVER w END AS r3
  FROM b_j WINDOW w AS (PARTITION BY asset_id ORDER BY date)
),
b_w AS (
  SELECT asset_id, date, sigma_m, rn,
    count(x) OVER w1 AS nx, stddev_samp(x) OVER w1 AS sx,
    count(r3 * r3_mkt) OVER w2 AS np, corr(r3, r3_mkt) OVER w2 AS c, count(r3) OVER w2 AS n3,
    var_samp(CASE WHEN r3_mkt IS NOT NULL THEN r3 END) OVER w2 AS va,
    var_samp(CASE WHEN r3 IS NOT NULL THEN r3_mkt END) OVER w2 AS vb
  FROM b_j2 WHERE nr >= 120
  WINDOW w1 AS (PARTITION BY asset_id ORDER BY date ROWS 251 PRECEDING),
         w2 AS (PARTITION BY asset_id ORDER BY date ROWS 1259 PRECEDING)
),
daily_betas AS (
  SELECT asset_id, date, sigma_i, sigma_m, rho_im, rho_im * sigma_i / sigma_m AS beta_local_ts,
         0.6 * (rho_im * sigma_i / sigma_m) + 0.4 AS beta_local, n_daily, n_3day
  FROM (SELECT asset_id, date, sigma_m,
          CASE WHEN nx >= 120 THEN sx END AS sigma_i,
          CASE WHEN np >= 750 AND va > 0 AND vb > 0 AND NOT isnan(c) THEN c END AS rho_im,
          CASE WHEN least(rn, 252) >= 120 THEN CAST(nx AS INTEGER) END AS n_daily,
          CASE WHEN least(rn, 1260) >= 750 THEN CAST(n3 AS INTEGER) END AS n_3day
        FROM b_w)
),
monthly_beta AS (
  SELECT * FROM (
    SELECT asset_id, CAST(date_trunc('month', date) AS DATE) AS month,
      arg_max(beta_local, date) FILTER (WHERE beta_local IS NOT NULL) AS beta_local,
      arg_max(beta_local_ts, date) FILTER (WHERE beta_local_ts IS NOT NULL) AS beta_local_ts,
      arg_max(sigma_i, date) FILTER (WHERE sigma_i IS NOT NULL) AS sigma_i,
      arg_max(sigma_m, date) FILTER (WHERE sigma_m IS NOT NULL) AS sigma_m,
      arg_max(rho_im, date) FILTER (WHERE rho_im IS NOT NULL) AS rho_im,
      arg_max(n_daily, date) FILTER (WHERE n_daily IS NOT NULL) AS n_daily,
      arg_max(n_3day, date) FILTER (WHERE n_3day IS NOT NULL) AS n_3day
    FROM daily_betas GROUP BY ALL)
  WHERE beta_local IS NOT NULL AND sigma_i IS NOT NULL
)
"""

PANEL_CTE = """
p_rf AS (
  SELECT region, CAST(date_trunc('month', date) AS DATE) AS month, sum(value) AS rf_month
  FROM mk_daily WHERE factor_name = 'rf' GROUP BY ALL
),
panel_build AS (
  SELECT m.asset_id, m.month, m.exchange_code, m.asset_class, m.currency, m.return_local,
    m.return_local - coalesce(r.rf_month, 0) AS excess_return_local, m.return_usd,
    m.return_usd - coalesce(r.rf_month, 0) AS excess_return_usd, m.return_eur, m.return_eur AS excess_return_eur,
    b.beta_local, b.beta_local_ts, b.sigma_i, b.sigma_m, b.rho_im, CAST(NULL AS DOUBLE) AS beta_global,
    m.median_price_local, m.mean_volume, m.trading_days, CAST(NULL AS DOUBLE) AS turnover_ratio, b.n_daily, b.n_3day,
    CASE WHEN b.beta_local IS NULL THEN 'no_beta' WHEN abs(m.return_local) > 2 THEN 'extreme'
         WHEN m.trading_days < 10 THEN 'thin' ELSE 'clean' END AS data_quality_flag
  FROM monthly_returns m
  LEFT JOIN monthly_beta b ON b.asset_id = m.asset_id AND b.month = m.month
  LEFT JOIN venues v ON v.exchange_code = m.exchange_code
  LEFT JOIN p_rf r ON r.region = coalesce(v.rf_region, 'Global') AND r.month = m.month
  WHERE m.exchange_code NOT IN ('FOREX', 'CC', 'INDX', 'COMM', 'BOND', 'MONEY')
)
"""

_PANEL_CHAIN = (UNIVERSE_CTE, RAW_PRICES_CTE, CLEAN_PRICES_CTE, FX_CTE, MONTHLY_CTE, FACTOR_CTE, MARKET_CTE, BETA_CTE, PANEL_CTE)

FACTOR_INGEST_SQL = _with(FACTOR_CTE) + "SELECT * FROM factor_ingest"
MARKET_SERIES_SQL = _with(FACTOR_CTE, MARKET_CTE) + "SELECT * FROM market_series"
DAILY_BETAS_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE, CLEAN_PRICES_CTE, FACTOR_CTE, MARKET_CTE, BETA_CTE) + "SELECT * FROM daily_betas"
MONTHLY_BETA_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE, CLEAN_PRICES_CTE, FACTOR_CTE, MARKET_CTE, BETA_CTE) + "SELECT * FROM monthly_beta"
PANEL_BUILD_SQL = _with(*_PANEL_CHAIN) + "SELECT * FROM panel_build"

REFERENCE_SQL.update({
    "factor_ingest": FACTOR_INGEST_SQL,
    "market_series": MARKET_SERIES_SQL,
    "daily_betas": DAILY_BETAS_SQL,
    "monthly_beta": MONTHLY_BETA_SQL,
    "panel_build": PANEL_BUILD_SQL,
})

DIVIDEND_INGEST_SQL = """
WITH d AS (
  SELECT asset_id, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, unadjusted_value, currency,
    CASE WHEN regexp_matches(trim(declaration_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN CAST(try_strptime(trim(declaration_date), '%Y-%m-%d') AS DATE) END AS declaration_date,
    CASE WHEN regexp_matches(trim(record_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN CAST(try_strptime(trim(record_date), '%Y-%m-%d') AS DATE) END AS record_date,
    CASE WHEN regexp_matches(trim(payment_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN CAST(try_strptime(trim(payment_date), '%Y-%m-%d') AS DATE) END AS payment_date,
    period, landed_at
  FROM dividends WHERE date BETWEEN DATE '1970-01-01' AND DATE '2025-12-31'
)
SELECT asset_id, date, value, unadjusted_value, currency, declaration_date, record_date, payment_date, period FROM (
  SELECT *, row_number() OVER (PARTITION BY asset_id, date, value ORDER BY landed_at NULLS FIRST,
    unadjusted_value NULLS FIRST, currency NULLS FIRST, declaration_date NULLS FIRST, record_date NULLS FIRST,
    payment_date NULLS FIRST, period NULLS FIRST) AS rn
  FROM d WHERE value IS NOT NULL) WHERE rn = 1
"""

PRICE_REVISION_UPSERT_SQL = """
WITH b AS (
  SELECT asset_id, date,
    CASE WHEN isnan(open) THEN NULL ELSE open END AS open, CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
    CASE WHEN isnan(low) THEN NULL ELSE low END AS low, CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
    CASE WHEN isnan(adjusted_close) THEN NULL ELSE adjusted_close END AS adjusted_close, volume, landed_at, batch_id
  FROM bars WHERE date BETWEEN DATE '1985-01-01' AND DATE '2025-12-31'
),
k AS (
  SELECT asset_id, date, count(*) AS n_landings,
         count(DISTINCT (open, high, low, close, adjusted_close, volume)) > 1 AS revised
  FROM b GROUP BY 1, 2
),
l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY asset_id, date ORDER BY landed_at DESC NULLS LAST,
      batch_id DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
      close DESC NULLS LAST, adjusted_close DESC NULLS LAST, volume DESC NULLS LAST) AS rn FROM b) WHERE rn = 1
)
SELECT l.asset_id, l.date, open, high, low, close, adjusted_close, volume, n_landings, revised
FROM l JOIN k USING (asset_id, date)
"""

_BULK_CTE = """
bq AS (
  SELECT q.*, m.asset_id FROM bulk_quotes q
  JOIN (SELECT exchange_code, ticker AS code, asset_id FROM (
          SELECT *, row_number() OVER (PARTITION BY exchange_code, ticker ORDER BY NOT is_active NULLS FIRST, asset_id) AS rn
          FROM dim_asset) WHERE rn = 1) m USING (exchange_code, code)
  WHERE q.exchange_code NOT IN ('FOREX', 'CC', 'INDX', 'COMM', 'BOND', 'MONEY', 'GBOND')
    AND q.exchange_code NOT IN (SELECT exchange_code FROM venues WHERE blacklisted)
),
bq_best AS (
  SELECT asset_id, date, open, high, low, close, adjusted_close, volume FROM (
    SELECT asset_id, date, CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
      CASE WHEN isnan(high) THEN NULL ELSE high END AS high, CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
      CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
      CASE WHEN isnan(adjusted_close) THEN NULL ELSE adjusted_close END AS adjusted_close, volume, landed_at
    FROM bq)
  QUALIFY row_number() OVER (PARTITION BY asset_id, date ORDER BY landed_at NULLS FIRST, open NULLS FIRST,
      high NULLS FIRST, low NULLS FIRST, close NULLS FIRST, adjusted_close NULLS FIRST, volume NULLS FIRST) = 1
),
bulk_added AS (
  SELECT * FROM bq_best b WHERE NOT EXISTS (SELECT 1 FROM raw_prices r WHERE r.asset_id = b.asset_id AND r.date = b.date)
)
"""

PRICE_BULK_UPDATE_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE, _BULK_CTE) + "SELECT * FROM bulk_added"

PURGE_EXCHANGES_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE) + """
, t AS (SELECT exchange_code FROM venues WHERE blacklisted),
p AS (SELECT d.exchange_code, count(*) AS price_rows FROM raw_prices r JOIN dim_asset d USING (asset_id)
      WHERE d.exchange_code IN (SELECT exchange_code FROM t) GROUP BY 1),
l AS (SELECT exchange_code, count(*) AS log_rows FROM download_log WHERE exchange_code IN (SELECT exchange_code FROM t) GROUP BY 1)
SELECT p.exchange_code, p.price_rows, coalesce(l.log_rows, 0) AS log_rows FROM p LEFT JOIN l USING (exchange_code)
WHERE p.price_rows > 0
"""

UNIVERSE_SUMMARY_SQL = _with(UNIVERSE_CTE) + """
, g AS (
  SELECT 'all' AS grouping, 'all' AS group_value, count(*) AS n_total, count(*) FILTER (WHERE is_active) AS n_active FROM dim_asset
  UNION ALL
  SELECT 'asset_class', asset_class, count(*), count(*) FILTER (WHERE is_active) FROM dim_asset GROUP BY asset_class
  UNION ALL
  SELECT 'exchange_code', exchange_code, n, a FROM (
    SELECT exchange_code, count(*) AS n, count(*) FILTER (WHERE is_active) AS a,
           row_number() OVER (ORDER BY count(*) DESC, exchange_code) AS r
    FROM dim_asset GROUP BY exchange_code) WHERE r <= 20
)
SELECT grouping, group_value, n_total, n_active, n_total - n_active AS n_inactive FROM g
"""

AUDIT_CORPORATE_ACTIONS_SQL = _with(UNIVERSE_CTE) + """
, s AS (SELECT * FROM (""" + SPLIT_INGEST_SQL + """) WHERE asset_id IN (SELECT asset_id FROM dim_asset)),
d AS (SELECT * FROM (""" + DIVIDEND_INGEST_SQL + """) WHERE asset_id IN (SELECT asset_id FROM dim_asset))
SELECT (SELECT count(*) FROM s) AS n_splits, (SELECT count(DISTINCT asset_id) FROM s) AS n_split_assets,
       (SELECT count(*) FROM d) AS n_dividends, (SELECT count(DISTINCT asset_id) FROM d) AS n_dividend_assets,
       (SELECT count(*) FROM d WHERE value > 99000) AS n_sentinel_dividends
"""

AUDIT_FX_COVERAGE_SQL = _with(UNIVERSE_CTE, FX_CTE) + """
, g AS (SELECT base_currency, quote_currency, count(*) AS n_days, min(date) AS min_date, max(date) AS max_date
        FROM fx_raw GROUP BY 1, 2)
SELECT base_currency, quote_currency, n_days, min_date, max_date,
  CAST(CASE WHEN quote_currency = 'USD' THEN row_number() OVER (
    PARTITION BY quote_currency = 'USD' ORDER BY n_days DESC, base_currency) END AS INTEGER) AS days_rank
FROM g
"""

AUDIT_FACTOR_COVERAGE_SQL = _with(FACTOR_CTE) + """
SELECT region, model, frequency, count(*) AS n_obs, min(date) AS min_date, max(date) AS max_date
FROM factor_ingest GROUP BY 1, 2, 3
"""

AUDIT_PANEL_SQL = _with(*_PANEL_CHAIN) + """
SELECT count(*) AS n_rows, count(DISTINCT asset_id) AS n_assets, min(month) AS min_month, max(month) AS max_month,
  avg(return_local) AS mean_return, avg(beta_local) AS mean_beta,
  count(*) FILTER (WHERE return_local IS NULL) AS null_return, count(*) FILTER (WHERE beta_local IS NULL) AS null_beta
FROM panel_build
"""

EXCHANGE_RANKING_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE) + """
, g AS (
  SELECT d.exchange_code, count(DISTINCT r.asset_id) AS instruments, count(*) AS observations,
         min(r.date) AS first_date, max(r.date) AS last_date
  FROM raw_prices r JOIN dim_asset d USING (asset_id) GROUP BY 1
)
SELECT CAST(rank AS INTEGER) AS rank, exchange_code, exchange_name, region, instruments, observations, first_date, last_date
FROM (SELECT g.*, v.exchange_name, v.region, row_number() OVER (ORDER BY observations DESC, exchange_code) AS rank
      FROM g JOIN venues v USING (exchange_code)
      WHERE v.exchange_code NOT IN ('FOREX', 'CC', 'COMM', 'BOND', 'MONEY'))
WHERE rank <= 20
"""

UNIVERSE_GROWTH_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE) + """
, c AS (
  SELECT CAST(year(r.date) AS INTEGER) AS year,
         CASE WHEN v.region IN ('North America', 'Europe', 'Asia-Pacific') THEN v.region ELSE 'Other' END AS region_group,
         count(DISTINCT r.asset_id) AS n_assets
  FROM raw_prices r JOIN dim_asset d USING (asset_id) JOIN venues v ON v.exchange_code = d.exchange_code
  WHERE v.region IS NOT NULL AND r.date IS NOT NULL
    AND v.exchange_code NOT IN ('FOREX', 'CC', 'COMM', 'BOND', 'MONEY')
  GROUP BY 1, 2
)
SELECT y.year, g.region_group, coalesce(c.n_assets, 0) AS n_assets
FROM (SELECT DISTINCT year FROM c) y CROSS JOIN (SELECT DISTINCT region_group FROM c) g
LEFT JOIN c USING (year, region_group)
"""

PRICE_HISTORY_SQL = _with(RAW_PRICES_CTE) + """
SELECT date, open, high, low, close, adjusted_close, volume FROM raw_prices
WHERE asset_id = 'USX:BRDMX:etf' AND date >= DATE '2020-01-01'
"""

PANEL_SLICE_SQL = _with(*_PANEL_CHAIN) + """
SELECT asset_id, month, return_local, beta_local FROM panel_build
WHERE exchange_code = 'USX' AND month >= DATE '2020-01-01' AND data_quality_flag IN ('clean', 'no_beta')
  AND return_local BETWEEN -1.0 AND 2.0
"""

CROSS_SECTION_TOP_SQL = _with(*_PANEL_CHAIN) + """
SELECT CAST(rank AS INTEGER) AS rank, asset_id, name, return_local, beta_local, median_price_local, mean_volume FROM (
  SELECT p.*, d.name, row_number() OVER (ORDER BY p.return_local DESC, p.asset_id) AS rank
  FROM panel_build p JOIN dim_asset d USING (asset_id)
  WHERE p.exchange_code = 'USX' AND p.month = DATE '2024-12-01' AND p.data_quality_flag IN ('clean', 'no_beta')
    AND p.return_local BETWEEN -1.0 AND 2.0)
WHERE rank <= 5
"""

FACTOR_PIVOT_SQL = _with(FACTOR_CTE) + """
SELECT date, max(value) FILTER (WHERE factor_name = 'mkt_rf') AS mkt_rf, max(value) FILTER (WHERE factor_name = 'smb') AS smb,
       max(value) FILTER (WHERE factor_name = 'hml') AS hml, max(value) FILTER (WHERE factor_name = 'rf') AS rf
FROM factor_ingest WHERE model = 'FF3' AND region = 'US' AND frequency = 'daily' AND date >= DATE '2020-01-01'
GROUP BY date
"""

MONTHLY_BREADTH_SQL = _with(*_PANEL_CHAIN) + """
, per AS (SELECT month, exchange_code, count(DISTINCT asset_id) AS n_assets FROM panel_build GROUP BY 1, 2),
tot AS (SELECT month, CAST(NULL AS VARCHAR) AS exchange_code, sum(n_assets) AS n_assets FROM per GROUP BY 1)
SELECT month, exchange_code, CAST(n_assets AS BIGINT) AS n_assets, false AS is_peak FROM per
UNION ALL
SELECT month, exchange_code, CAST(n_assets AS BIGINT), row_number() OVER (ORDER BY n_assets DESC, month) = 1 FROM tot
"""

RETURN_MOMENTS_SQL = _with(*_PANEL_CHAIN) + """
, r AS (SELECT return_local AS x FROM panel_build WHERE return_local IS NOT NULL AND return_local BETWEEN -1.0 AND 2.0),
m AS (SELECT count(*) AS n, avg(x) AS mu FROM r),
c AS (SELECT m.n, m.mu, avg((x - m.mu) ^ 2) AS m2, avg((x - m.mu) ^ 3) AS m3, avg((x - m.mu) ^ 4) AS m4
      FROM r, m GROUP BY m.n, m.mu)
SELECT n, CASE WHEN n > 0 THEN mu END AS mean, CASE WHEN n > 0 THEN sqrt(m2) END AS std,
  CASE WHEN n >= 3 AND m2 > 0 THEN (m3 / m2 ^ 1.5) * sqrt(n * (n - 1.0)) / (n - 2.0) END AS skew,
  CASE WHEN n >= 4 AND m2 > 0 THEN ((n + 1.0) * (m4 / (m2 * m2) - 3) + 6) * (n - 1.0) / ((n - 2.0) * (n - 3.0)) END AS kurt
FROM c
"""

OUTLIER_SENSITIVITY_SQL = _with(*_PANEL_CHAIN) + """
, r AS (SELECT month, return_local AS x FROM panel_build WHERE return_local IS NOT NULL),
b AS (SELECT month, quantile_cont(x, 0.01) AS p01, quantile_cont(x, 0.99) AS p99 FROM r GROUP BY 1)
SELECT month, count(*) AS n, any_value(p01) AS p01, any_value(p99) AS p99,
  count(*) FILTER (WHERE x < p01 OR x > p99) AS n_outliers, avg(x) AS mean_all,
  avg(x) FILTER (WHERE NOT (x < p01 OR x > p99)) AS mean_trimmed, avg(least(greatest(x, p01), p99)) AS mean_winsorized
FROM r JOIN b USING (month) GROUP BY month
"""

QUALITY_CTE = """
q_cal AS (""" + TRADING_CALENDAR_SQL.split("WITH", 1)[1].split(", days AS", 1)[0].strip() + """),
q_days AS (
  SELECT DISTINCT d.exchange_code, r.date FROM raw_prices r JOIN dim_asset d USING (asset_id)
  WHERE d.exchange_code NOT IN ('FOREX','CC','INDX','COMM','BOND','MONEY') AND r.date IS NOT NULL
),
q_t AS (SELECT exchange_code, count(*) AS t FROM q_days GROUP BY 1),
q_s AS (
  SELECT c.asset_id, min(date) AS first_date, max(date) AS last_date, count(*) AS n,
         count(*) FILTER (WHERE return_flag = 'extreme') AS e, count(*) FILTER (WHERE return_flag = 'sentinel') AS s
  FROM clean_prices c GROUP BY 1
),
q_w AS (
  SELECT q.*, coalesce(t.t, 0) AS t, (last_date - first_date) / 365.25 AS years, DATE '2026-01-10' - last_date AS age
  FROM q_s q LEFT JOIN dim_asset d USING (asset_id) LEFT JOIN q_t t ON t.exchange_code = d.exchange_code
),
q_v AS (
  SELECT asset_id, n, e, s,
    CASE WHEN t > 0 THEN (CASE WHEN first_date >= DATE '2026-01-10' THEN 0.0 ELSE least(n / t, 1.0) END)
         ELSE least(n / (252.0 * greatest(years, 0.1)), 1.0) END AS completeness,
    CASE WHEN n <= 1 THEN 0.0 ELSE 1.0 - e / (n - 1.0) END AS consistency,
    CASE WHEN age <= 5 THEN 1.0 WHEN age <= 30 THEN 0.8 WHEN age <= 90 THEN 0.6 WHEN age <= 365 THEN 0.3 ELSE 0.1 END AS timeliness,
    greatest(1.0 - 10.0 * s / n, 0.0) AS accuracy,
    CASE WHEN years >= 20 THEN 1.0 WHEN years >= 10 THEN 0.8 WHEN years >= 5 THEN 0.6 WHEN years >= 2 THEN 0.4
         WHEN years >= 1 THEN 0.2 ELSE 0.1 END AS depth
  FROM q_w
),
quality_scores AS (
  SELECT asset_id, dimension, floor(score * 10000 + 0.5) / 10000 AS score,
         'n_obs=' || n || ', extreme=' || e || ', sentinel=' || s AS detail
  FROM (SELECT *, 0.30 * completeness + 0.25 * consistency + 0.15 * timeliness + 0.20 * accuracy + 0.10 * depth AS total FROM q_v)
  UNPIVOT (score FOR dimension IN (completeness, consistency, timeliness, accuracy, depth, total))
)
"""
QUALITY_CTE = QUALITY_CTE.replace('q_cal AS (' + TRADING_CALENDAR_SQL.split("WITH", 1)[1].split(", days AS", 1)[0].strip() + '),\n', "")

QUALITY_SCORES_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE, CLEAN_PRICES_CTE, QUALITY_CTE) + "SELECT * FROM quality_scores"
QUALITY_SUMMARY_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE, CLEAN_PRICES_CTE, QUALITY_CTE) + """
SELECT dimension, avg(score) AS mean_score, median(score) AS median_score, min(score) AS min_score,
       max(score) AS max_score, quantile_cont(score, 0.1) AS p10_score
FROM quality_scores GROUP BY dimension
"""

REFERENCE_SQL.update({
    "dividend_ingest": DIVIDEND_INGEST_SQL,
    "price_revision_upsert": PRICE_REVISION_UPSERT_SQL,
    "price_bulk_update": PRICE_BULK_UPDATE_SQL,
    "purge_exchanges": PURGE_EXCHANGES_SQL,
    "universe_summary": UNIVERSE_SUMMARY_SQL,
    "audit_corporate_actions": AUDIT_CORPORATE_ACTIONS_SQL,
    "audit_fx_coverage": AUDIT_FX_COVERAGE_SQL,
    "audit_factor_coverage": AUDIT_FACTOR_COVERAGE_SQL,
    "audit_panel": AUDIT_PANEL_SQL,
    "exchange_ranking": EXCHANGE_RANKING_SQL,
    "universe_growth": UNIVERSE_GROWTH_SQL,
    "price_history": PRICE_HISTORY_SQL,
    "panel_slice": PANEL_SLICE_SQL,
    "cross_section_top": CROSS_SECTION_TOP_SQL,
    "factor_pivot": FACTOR_PIVOT_SQL,
    "monthly_breadth": MONTHLY_BREADTH_SQL,
    "return_moments": RETURN_MOMENTS_SQL,
    "outlier_sensitivity": OUTLIER_SENSITIVITY_SQL,
    "quality_scores": QUALITY_SCORES_SQL,
    "quality_summary": QUALITY_SUMMARY_SQL,
})

AUDIT_VERDICT_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE, FX_CTE) + """
, a AS (SELECT count(*) FILTER (WHERE adjusted_close IS NULL) AS nn, count(*) FILTER (WHERE adjusted_close <= 0) AS np
        FROM raw_prices WHERE asset_id IN (SELECT asset_id FROM dim_asset)),
dv AS (SELECT count(*) AS ns FROM (""" + DIVIDEND_INGEST_SQL + """) WHERE value > 99000
       AND asset_id IN (SELECT asset_id FROM dim_asset)),
mf AS (SELECT count(*) AS nm FROM (SELECT DISTINCT currency FROM dim_asset WHERE currency IS NOT NULL AND currency <> 'USD'
        AND (CASE currency WHEN 'GBX' THEN 'GBP' WHEN 'ILA' THEN 'ILS' ELSE currency END) NOT IN (SELECT base_currency FROM fx_raw))),
c AS (
  SELECT 'null_adjusted_close' AS "check", nn AS n, nn = 0 AS passed FROM a
  UNION ALL SELECT 'nonpositive_adjusted_close', np, np <= 100 FROM a
  UNION ALL SELECT 'sentinel_dividends', ns, ns = 0 FROM dv
  UNION ALL SELECT 'currencies_without_fx', nm, nm = 0 FROM mf
)
SELECT "check", CAST(n AS BIGINT) AS n, passed FROM c
UNION ALL SELECT 'verdict', CAST(count(*) FILTER (WHERE NOT passed) AS BIGINT), count(*) FILTER (WHERE NOT passed) = 0 FROM c
"""

HISTORY_DEPTH_SQL = _with(RAW_PRICES_CTE) + """
, per AS (SELECT asset_id, CAST(year(max(date)) - year(min(date)) AS DOUBLE) AS years, CAST(count(*) AS DOUBLE) AS trading_days
          FROM raw_prices GROUP BY 1),
v AS (SELECT 'years' AS measure, years AS x, 40 AS bins FROM per WHERE years IS NOT NULL
      UNION ALL SELECT 'trading_days', trading_days, 50 FROM per),
s AS (SELECT measure, min(x) AS lo, max(x) AS hi, any_value(bins) AS bins, median(x) AS med FROM v GROUP BY 1),
b AS (SELECT v.measure, CASE WHEN s.hi > s.lo THEN least(CAST(floor((x - s.lo) / ((s.hi - s.lo) / s.bins)) AS BIGINT) + 1, s.bins) ELSE 1 END AS bin
      FROM v JOIN s USING (measure)),
g AS (SELECT measure, bin, count(*) AS n FROM b GROUP BY 1, 2),
grid AS (SELECT measure, CAST(unnest(range(1, bins + 1)) AS INTEGER) AS bin, lo, hi, bins, med FROM s)
SELECT grid.measure, grid.bin, lo + (grid.bin - 1) * ((hi - lo) / bins) AS lower, lo + grid.bin * ((hi - lo) / bins) AS upper,
       coalesce(g.n, 0) AS n_assets, med AS median
FROM grid LEFT JOIN g ON g.measure = grid.measure AND g.bin = grid.bin
"""

RETURN_QUANTILES_SQL = _with(*_PANEL_CHAIN) + """
, r AS (SELECT return_local AS x FROM panel_build WHERE return_local IS NOT NULL AND return_local BETWEEN -1.0 AND 2.0),
s AS (SELECT count(*) AS n, avg(x) AS mu, stddev_pop(x) AS sd FROM r),
o AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS k FROM r),
t AS (SELECT CAST(i AS INTEGER) AS i, CAST((i * (n - 1)) // 1999 AS BIGINT) AS rank, n, mu, sd
      FROM s, range(2000) g(i) WHERE n > 0)
SELECT t.i, t.rank, o.x AS sample_value, NULL AS normal_quantile FROM t JOIN o ON o.k = t.rank
"""

STATIC_SCREEN_SQL = _with(UNIVERSE_CTE) + """
, w AS (SELECT asset_id, vendor_type, regexp_extract_all(upper(coalesce(name, '')), '[\\pL\\p{Nd}]+') AS ws FROM dim_asset),
r AS (
  SELECT asset_id, CASE
    WHEN vendor_type IS NULL OR vendor_type <> 'Common Stock' THEN 'type'
    WHEN len(list_filter(ws, lambda x: starts_with(x, 'PREF'))) > 0 THEN 'PREF'
    WHEN list_has_any(ws, ['WARRANT', 'WARRANTS']) THEN 'WARRANT'
    WHEN list_has_any(ws, ['RIGHT', 'RIGHTS']) THEN 'RIGHT'
    WHEN list_has_any(ws, ['UNIT', 'UNITS']) THEN 'UNIT'
    WHEN list_has_any(ws, ['ETF', 'ETFS']) THEN 'ETF'
    WHEN list_has_any(ws, ['FUND', 'FUNDS']) THEN 'FUND'
    WHEN list_has_any(ws, ['BOND', 'BONDS']) THEN 'BOND'
    WHEN list_has_any(ws, ['DUPLICATE']) THEN 'DUPLICATE'
    WHEN list_has_any(ws, ['ADR', 'ADRS']) THEN 'ADR' END AS screen_reason
  FROM w
)
SELECT asset_id, screen_reason IS NULL AS is_common_equity, screen_reason FROM r
"""

DYNAMIC_SCREENS_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE, CLEAN_PRICES_CTE) + """
, a AS (
  SELECT asset_id, date, close, daily_return,
    coalesce(lag(close) OVER w < 1.0, false) AS low,
    lag(daily_return) OVER w AS p, lead(daily_return) OVER w AS q,
    CASE WHEN close IS NOT DISTINCT FROM lag(close) OVER w THEN 0 ELSE 1 END AS brk
  FROM clean_prices WINDOW w AS (PARTITION BY asset_id ORDER BY date)
),
b AS (SELECT *, sum(brk) OVER (PARTITION BY asset_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS run FROM a),
c AS (SELECT *, count(*) OVER (PARTITION BY asset_id, run) AS run_len,
  coalesce(p IS NOT NULL AND daily_return IS NOT NULL AND greatest(p, daily_return) >= 3 AND (1 + p) * (1 + daily_return) - 1 < 0.5, false)
  OR coalesce(q IS NOT NULL AND daily_return IS NOT NULL AND greatest(daily_return, q) >= 3 AND (1 + daily_return) * (1 + q) - 1 < 0.5, false) AS rev
  FROM b)
SELECT asset_id, date, daily_return, CASE WHEN rev THEN NULL ELSE daily_return END AS screened_return,
  CAST((CASE WHEN low THEN 1 ELSE 0 END) + (CASE WHEN rev THEN 2 ELSE 0 END)
     + (CASE WHEN coalesce(abs(daily_return) > 2.0, false) THEN 4 ELSE 0 END) + (CASE WHEN run_len >= 5 THEN 8 ELSE 0 END) AS INTEGER) AS flags
FROM c
"""

COVERAGE_GATE_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE, CLEAN_PRICES_CTE) + """
, span AS (
  SELECT asset_id, min(date) AS lo, max(date) AS hi, count(*) AS n_rows,
         count(*) FILTER (WHERE return_flag = 'sentinel') AS n_sentinel FROM clean_prices GROUP BY 1
),
days AS (SELECT asset_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
opened AS (
  SELECT d.asset_id, d.date, c.date IS NOT NULL AS held
  FROM days d JOIN dim_asset a USING (asset_id)
  LEFT JOIN venue_calendar v ON v.exchange_code = a.exchange_code AND v.date = d.date
  LEFT JOIN clean_prices c ON c.asset_id = d.asset_id AND c.date = d.date
  WHERE coalesce(v.is_trading_day, isodow(d.date) <= 5)
),
runs AS (SELECT *, sum(CAST(held AS INT)) OVER (PARTITION BY asset_id ORDER BY date) AS run FROM opened),
missing AS (SELECT asset_id, run, count(*) FILTER (WHERE NOT held) AS n, count(*) AS n_open FROM runs GROUP BY 1, 2),
total AS (SELECT asset_id, max(n) AS max_gap, sum(n_open) AS expected FROM missing GROUP BY 1)
SELECT asset_id, CAST(coalesce(expected, 0) AS BIGINT) AS expected, n_rows,
       n_rows / nullif(CAST(expected AS DOUBLE), 0) AS completeness, CAST(coalesce(max_gap, 0) AS BIGINT) AS max_gap,
       n_sentinel / CAST(n_rows AS DOUBLE) AS sentinel_share
FROM span LEFT JOIN total USING (asset_id)
"""

PIT_CTE = """
pit_priced AS (SELECT asset_id, date, close FROM raw_prices WHERE close > 0),
pit_sp AS (
  SELECT asset_id, date, TRY_CAST(regexp_extract(split_ratio, '^\\s*([0-9]*\\.?[0-9]+)\\s*[/:]\\s*([0-9]*\\.?[0-9]+)\\s*$', 1) AS DOUBLE) AS a,
         TRY_CAST(regexp_extract(split_ratio, '^\\s*([0-9]*\\.?[0-9]+)\\s*[/:]\\s*([0-9]*\\.?[0-9]+)\\s*$', 2) AS DOUBLE) AS b
  FROM (""" + SPLIT_INGEST_SQL + """)
),
pit_ev AS (
  SELECT asset_id, date, a / b AS factor, CAST(NULL AS DOUBLE) AS amount FROM pit_sp WHERE a > 0 AND b > 0
  UNION ALL
  SELECT asset_id, date, NULL, amt FROM (SELECT asset_id, date,
     coalesce(CASE WHEN isnan(unadjusted_value) THEN NULL ELSE unadjusted_value END, value) AS amt
     FROM (""" + DIVIDEND_INGEST_SQL + """)) WHERE amt IS NOT NULL AND amt <= 99000
),
pit_roll AS (
  SELECT e.asset_id, (SELECT min(p.date) FROM pit_priced p WHERE p.asset_id = e.asset_id AND p.date >= e.date) AS date,
         e.factor, e.amount
  FROM pit_ev e
),
pit_agg AS (SELECT asset_id, date, product(factor) AS sf, sum(amount) AS dv FROM pit_roll WHERE date IS NOT NULL GROUP BY 1, 2),
pit_j AS (
  SELECT p.asset_id, p.date, p.close, coalesce(a.sf, 1.0) AS split_factor, coalesce(a.dv, 0.0) AS dividend,
         lag(p.close) OVER (PARTITION BY p.asset_id ORDER BY p.date) AS prev_close
  FROM pit_priced p LEFT JOIN pit_agg a USING (asset_id, date)
),
pit AS (
  SELECT *, (close + dividend) * split_factor / prev_close - 1 AS total_return FROM pit_j
),
pit_total_return AS (
  SELECT asset_id, date, close, split_factor, dividend, total_return,
    coalesce(product(1 + total_return) OVER (PARTITION BY asset_id ORDER BY date ROWS UNBOUNDED PRECEDING), 1.0) AS tr_index
  FROM pit
)
"""

PIT_TOTAL_RETURN_SQL = _with(RAW_PRICES_CTE, PIT_CTE) + "SELECT * FROM pit_total_return"

VENDOR_RETURN_CHECK_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE, CLEAN_PRICES_CTE, PIT_CTE) + """
, pr AS (SELECT p.asset_id, p.total_return AS a, c.daily_return AS b FROM pit p JOIN clean_prices c USING (asset_id, date)
         WHERE p.total_return IS NOT NULL AND c.daily_return IS NOT NULL),
g AS (SELECT asset_id, count(*) AS n_pairs, corr(a, b) AS c, var_samp(a) AS va, var_samp(b) AS vb,
             count(*) FILTER (WHERE abs(a - b) > 0.01) AS n_divergent FROM pr GROUP BY 1),
sp AS (SELECT asset_id, count(*) AS n_splits,
              count(*) FILTER (WHERE close * split_factor / prev_close BETWEEN 0.5 AND 2) AS n_splits_shown
       FROM pit WHERE split_factor <> 1 GROUP BY 1)
SELECT asset_id, n_pairs, rho AS corr, coalesce(rho > 0.999, false) AS passed, n_divergent,
       coalesce(n_splits, 0) AS n_splits, coalesce(n_splits_shown, 0) AS n_splits_shown
FROM (SELECT *, CASE WHEN n_pairs >= 3 AND va > 0 AND vb > 0 AND NOT isnan(c) THEN c END AS rho FROM g)
LEFT JOIN sp USING (asset_id)
"""

DELISTING_RETURNS_SQL = _with(*_PANEL_CHAIN) + """
, last AS (SELECT asset_id, max(month) AS month, arg_max(return_local, month) AS return_local FROM panel_build GROUP BY 1),
d AS (SELECT l.asset_id, l.month, x.reason, x.venue_group, l.return_local,
         CASE WHEN isnan(x.delisting_return) THEN NULL ELSE x.delisting_return END AS vendor,
         CASE WHEN x.reason = 'performance' AND x.venue_group = 'nyse_amex' THEN -0.30
              WHEN x.reason = 'performance' AND x.venue_group IN ('nasdaq', 'otc') THEN -0.55 END AS imputed
      FROM delistings x JOIN last l USING (asset_id))
SELECT asset_id, month, reason, venue_group, return_local, coalesce(vendor, imputed) AS delisting_return,
  CASE WHEN vendor IS NOT NULL THEN 'vendor' WHEN imputed IS NOT NULL THEN 'imputed' ELSE 'none' END AS delisting_flag,
  CASE WHEN coalesce(vendor, imputed) IS NULL THEN return_local
       ELSE (1 + return_local) * (1 + coalesce(vendor, imputed)) - 1 END AS return_with_delisting
FROM d
"""

FACTOR_ALIGNMENT_SQL = _with(*_PANEL_CHAIN) + """
, m AS (SELECT month, avg(excess_return_usd) AS m FROM panel_build
        WHERE exchange_code = 'USX' AND data_quality_flag IN ('clean', 'no_beta') AND return_local BETWEEN -1.0 AND 2.0
        GROUP BY 1 HAVING avg(excess_return_usd) IS NOT NULL),
f AS (SELECT date AS fm, value AS f FROM factor_ingest WHERE region = 'US' AND model = 'FF3' AND frequency = 'monthly' AND factor_name = 'mkt_rf'),
l AS (SELECT CAST(unnest(range(-3, 4)) AS INTEGER) AS lag),
j AS (SELECT l.lag, m.m, f.f FROM l JOIN f ON true JOIN m ON m.month = CAST(f.fm + to_months(l.lag) AS DATE)),
g AS (SELECT l.lag, count(j.m) AS n, corr(j.m, j.f) AS c, var_samp(j.m) AS va, var_samp(j.f) AS vb
      FROM l LEFT JOIN j USING (lag) GROUP BY l.lag),
lr AS (SELECT lag, n, CASE WHEN n >= 3 AND va > 0 AND vb > 0 AND NOT isnan(c) THEN c END AS corr FROM g),
an AS (SELECT (SELECT f FROM f WHERE fm = DATE '2020-03-01') AS anchor)
SELECT lag, CAST(n AS BIGINT) AS n, corr, CAST(NULL AS DOUBLE) AS anchor, CAST(NULL AS BOOLEAN) AS passed FROM lr
UNION ALL
SELECT NULL, NULL, NULL, anchor,
  coalesce(abs(anchor + 0.1335) <= 0.005 AND (SELECT corr FROM lr WHERE lag = 0) >= 0.95, false) FROM an
"""

GLOBAL_BETA_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE, CLEAN_PRICES_CTE, FACTOR_CTE, MARKET_CTE,
                        BETA_CTE.replace("coalesce(v.beta_region, 'Global') AS region", "'Global' AS region")) + \
    "SELECT asset_id, month, beta_local AS beta_global FROM monthly_beta"

LOAD_STATUS_STREAM_SQL = """
SELECT asset_id, data_type, count(*) AS n_attempts, arg_max(status, (started_at, status)) AS last_status,
  bool_or(status = 'ok') AS ever_ok, min(started_at) FILTER (WHERE status = 'ok') AS first_ok_at,
  arg_min(record_count, (started_at, record_count)) FILTER (WHERE status = 'ok') AS ok_records
FROM download_log GROUP BY 1, 2
"""

REFERENCE_SQL.update({
    "audit_verdict": AUDIT_VERDICT_SQL,
    "history_depth": HISTORY_DEPTH_SQL,
    "static_screen": STATIC_SCREEN_SQL,
    "dynamic_screens": DYNAMIC_SCREENS_SQL,
    "coverage_gate": COVERAGE_GATE_SQL,
    "pit_total_return": PIT_TOTAL_RETURN_SQL,
    "vendor_return_check": VENDOR_RETURN_CHECK_SQL,
    "delisting_returns": DELISTING_RETURNS_SQL,
    "factor_alignment": FACTOR_ALIGNMENT_SQL,
    "global_beta": GLOBAL_BETA_SQL,
    "load_status_stream": LOAD_STATUS_STREAM_SQL,
    "bars_stream_ingest": PRICE_HISTORY_INGEST_SQL,
    "bulk_quotes_stream": PRICE_BULK_UPDATE_SQL,
})

# Lenient number: a JSON number or numeric string; anything else NULL.
_NUM = "(CASE WHEN isnan(TRY_CAST(trim({x}) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim({x}) AS DOUBLE) END)"
# Strict YYYY-MM-DD date.
_DATE = ("(CASE WHEN regexp_matches(trim({x}), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
         "THEN CAST(try_strptime(trim({x}), '%Y-%m-%d') AS DATE) END)")


def _num(x: str) -> str:
    return _NUM.format(x=x)


def _date(x: str) -> str:
    return _DATE.format(x=x)


PAYLOAD_CTE = """
pj AS (
  SELECT asset_id, landed_at, CAST(payload AS JSON) AS j FROM fundamentals
  WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
),
pj_latest AS (SELECT * FROM pj QUALIFY landed_at = max(landed_at) OVER (PARTITION BY asset_id))
"""

EARNINGS_LOAD_SQL = _with(PAYLOAD_CTE) + f"""
, e AS (
  SELECT p.asset_id, p.landed_at, h.key, h.value AS v FROM pj p, json_each(p.j, '$.Earnings.History') h
  WHERE json_type(p.j, '$.Earnings.History') = 'OBJECT' AND h.type = 'OBJECT'
),
r AS (
  SELECT asset_id, landed_at,
    {_date("CASE WHEN json_extract_string(v, '$.reportDate') IS NOT NULL AND json_extract_string(v, '$.reportDate') <> '' THEN json_extract_string(v, '$.reportDate') ELSE key END")} AS report_date,
    {_num("json_extract_string(v, '$.epsActual')")} AS eps_actual,
    {_num("json_extract_string(v, '$.epsEstimate')")} AS eps_estimate,
    {_num("json_extract_string(v, '$.epsDifference')")} AS eps_difference,
    {_num("json_extract_string(v, '$.surprisePercent')")} AS surprise_pct
  FROM e
)
SELECT asset_id, report_date, eps_actual, eps_estimate, eps_difference, surprise_pct FROM r WHERE report_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id, report_date ORDER BY landed_at, eps_actual NULLS FIRST,
  eps_estimate NULLS FIRST, eps_difference NULLS FIRST, surprise_pct NULLS FIRST) = 1
"""

SHARES_OUTSTANDING_LOAD_SQL = _with(PAYLOAD_CTE) + f"""
, e AS (
  SELECT p.asset_id, p.landed_at, s.prio, m.key, m.value AS v
  FROM pj p, (VALUES (0, '$.outstandingShares.quarterly'), (1, '$.outstandingShares.annual')) s(prio, path),
       json_each(p.j, s.path) m
  WHERE json_type(p.j, s.path) = 'OBJECT' AND m.type = 'OBJECT'
),
r AS (
  SELECT asset_id, landed_at, prio,
    {_date("CASE WHEN json_extract_string(v, '$.dateFormatted') IS NOT NULL AND json_extract_string(v, '$.dateFormatted') <> '' THEN json_extract_string(v, '$.dateFormatted') ELSE key END")} AS date,
    {_num("json_extract_string(v, '$.sharesMln')")} AS shares_mln,
    TRY_CAST(trunc({_num("json_extract_string(v, '$.shares')")}) AS BIGINT) AS shares_raw
  FROM e
)
SELECT asset_id, date, shares_mln, shares_raw FROM r WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id, date ORDER BY landed_at, prio, shares_mln NULLS FIRST, shares_raw NULLS FIRST) = 1
"""

FINANCIALS_LOAD_SQL = _with(PAYLOAD_CTE) + f"""
, secs AS (
  SELECT st, pt, '$.Financials.' || st || '.' || pt AS path
  FROM (VALUES ('Balance_Sheet'), ('Income_Statement'), ('Cash_Flow')) a(st), (VALUES ('quarterly'), ('yearly')) b(pt)
),
ent AS (
  SELECT p.asset_id, p.landed_at, s.st AS statement_type, s.pt AS period_type, e.key AS report_key, e.value AS entry
  FROM pj p, secs s, json_each(p.j, s.path) e
  WHERE json_type(p.j, s.path) = 'OBJECT' AND e.type = 'OBJECT'
),
items AS (
  SELECT n.asset_id, n.landed_at, n.statement_type, n.period_type, {_date("n.report_key")} AS report_date,
    {_date("json_extract_string(n.entry, '$.filing_date')")} AS filing_date,
    json_extract_string(n.entry, '$.currency_symbol') AS currency_symbol,
    i.key AS line_item, {_num("json_extract_string(i.value, '$')")} AS value
  FROM ent n, json_each(n.entry) i
  WHERE i.key NOT IN ('date', 'filing_date', 'currency_symbol')
)
SELECT asset_id, report_date, period_type, statement_type, line_item, filing_date, currency_symbol, value FROM items
WHERE report_date IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id, report_date, period_type, statement_type, line_item
  ORDER BY landed_at, filing_date NULLS FIRST, currency_symbol NULLS FIRST, value) = 1
"""

INSIDER_LOAD_SQL = _with(PAYLOAD_CTE) + f"""
, t AS (
  SELECT p.asset_id, e.value AS v FROM pj_latest p, json_each(p.j, '$.InsiderTransactions') e
  WHERE json_type(p.j, '$.InsiderTransactions') IN ('OBJECT', 'ARRAY') AND e.type = 'OBJECT'
)
SELECT asset_id,
  coalesce({_date("json_extract_string(v, '$.date')")}, {_date("json_extract_string(v, '$.transactionDate')")}) AS date,
  json_extract_string(v, '$.ownerName') AS owner_name, json_extract_string(v, '$.transactionType') AS transaction_type,
  TRY_CAST(trunc({_num("json_extract_string(v, '$.transactionShares')")}) AS BIGINT) AS shares,
  {_num("json_extract_string(v, '$.transactionValue')")} AS value,
  json_extract_string(v, '$.ownerTitle') AS owner_title, json_extract_string(v, '$.securityName') AS security_name
FROM t
WHERE coalesce({_date("json_extract_string(v, '$.date')")}, {_date("json_extract_string(v, '$.transactionDate')")}) IS NOT NULL
"""

ETF_HOLDINGS_LOAD_SQL = _with(PAYLOAD_CTE) + f"""
, h AS (
  SELECT p.asset_id, e.value AS v FROM pj_latest p, json_each(p.j, '$.ETF_Data.Holdings') e
  WHERE json_type(p.j, '$.ETF_Data.Holdings') = 'OBJECT' AND e.type = 'OBJECT'
)
SELECT asset_id, json_extract_string(v, '$.Code') AS holding_code, json_extract_string(v, '$.Name') AS holding_name,
  json_extract_string(v, '$.ISIN') AS holding_isin, {_num("json_extract_string(v, '$.\"Assets_%\"')")} AS weight_pct,
  json_extract_string(v, '$.Sector') AS sector, json_extract_string(v, '$.Country') AS country,
  json_extract_string(v, '$.Asset_Class') AS asset_class
FROM h
"""

MACRO_INGEST_SQL = f"""
WITH p AS (
  SELECT country_iso2, indicator, landed_at, CAST(payload AS JSON) AS j FROM macro_series
  WHERE country_iso2 IN (SELECT country_iso2 FROM venues WHERE country_iso2 IS NOT NULL AND country_iso2 <> 'XX')
    AND json_valid(payload) AND json_type(payload) = 'ARRAY'
),
e AS (
  SELECT p.country_iso2, p.indicator, p.landed_at, CAST(x.key AS BIGINT) AS pos, x.value AS v
  FROM p, json_each(p.j) x WHERE x.type = 'OBJECT'
),
r AS (
  SELECT country_iso2, indicator, landed_at, pos,
    {_date("coalesce(json_extract_string(v, '$.Date'), json_extract_string(v, '$.date'))")} AS date,
    coalesce(json_extract_string(v, '$.Period'), json_extract_string(v, '$.period')) AS period,
    {_num("coalesce(json_extract_string(v, '$.Value'), json_extract_string(v, '$.value'))")} AS value
  FROM e
)
SELECT country_iso2, indicator, date, period, value FROM r WHERE date IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY country_iso2, indicator, date ORDER BY landed_at, pos) = 1
"""

VINTAGE_MANIFEST_SQL = """
WITH u AS (
  SELECT 'fundamentals' AS source, asset_id AS request, landed_at, payload FROM fundamentals
  UNION ALL
  SELECT 'macro_series', country_iso2 || ':' || indicator, landed_at, payload FROM macro_series
)
SELECT source, request, landed_at, CAST(landed_at AS DATE) AS vintage, sha256(payload) AS sha256,
  CAST(octet_length(encode(payload)) AS BIGINT) AS n_bytes,
  CAST(CASE WHEN NOT json_valid(payload) THEN NULL WHEN json_type(payload) = 'OBJECT' THEN len(json_keys(payload))
            WHEN json_type(payload) = 'ARRAY' THEN json_array_length(payload) END AS BIGINT) AS n_elements
FROM u
"""

REFERENCE_SQL.update({
    "earnings_load": EARNINGS_LOAD_SQL,
    "shares_outstanding_load": SHARES_OUTSTANDING_LOAD_SQL,
    "financials_load": FINANCIALS_LOAD_SQL,
    "insider_load": INSIDER_LOAD_SQL,
    "etf_holdings_load": ETF_HOLDINGS_LOAD_SQL,
    "macro_ingest": MACRO_INGEST_SQL,
    "vintage_manifest": VINTAGE_MANIFEST_SQL,
})


def _count_of(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count"


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join([
    _count_of("universe", _with(UNIVERSE_CTE) + "SELECT * FROM dim_asset"),
    _count_of("price_history_ingest", PRICE_HISTORY_INGEST_SQL),
    _count_of("split_ingest", SPLIT_INGEST_SQL),
    _count_of("dividend_ingest", DIVIDEND_INGEST_SQL),
    _count_of("financials_load", FINANCIALS_LOAD_SQL),
    _count_of("earnings_load", EARNINGS_LOAD_SQL),
    _count_of("shares_outstanding_load", SHARES_OUTSTANDING_LOAD_SQL),
    _count_of("insider_load", INSIDER_LOAD_SQL),
    _count_of("etf_holdings_load", ETF_HOLDINGS_LOAD_SQL),
    _count_of("fx_ingest", FX_INGEST_SQL),
    _count_of("macro_ingest", MACRO_INGEST_SQL),
    _count_of("factor_ingest", FACTOR_INGEST_SQL),
    _count_of("clean_prices", CLEAN_PRICES_SQL),
    _count_of("clean_fx", CLEAN_FX_SQL),
    _count_of("trading_calendar", TRADING_CALENDAR_SQL),
    _count_of("panel_build", PANEL_BUILD_SQL),
    _count_of("quality_scores", QUALITY_SCORES_SQL),
    "SELECT 'download_log' AS table_name, (SELECT count(*) FROM download_log) AS row_count",
])

DOWNLOAD_SMART_SQL = "\nUNION ALL\n".join([
    _count_of("universe", _with(UNIVERSE_CTE) + "SELECT * FROM dim_asset"),
    _count_of("price_history_ingest", PRICE_HISTORY_INGEST_SQL),
    _count_of("split_ingest", SPLIT_INGEST_SQL),
    _count_of("dividend_ingest", DIVIDEND_INGEST_SQL),
    _count_of("fx_ingest", FX_INGEST_SQL),
    _count_of("factor_ingest", FACTOR_INGEST_SQL),
    _count_of("macro_ingest", MACRO_INGEST_SQL),
])

INTEGRITY_GATE_SQL = _with(*_PANEL_CHAIN) + f"""
, sp AS ({SPLIT_INGEST_SQL}), dv AS ({DIVIDEND_INGEST_SQL}),
c AS (
  SELECT 'raw_price_duplicate_keys' AS "check", (SELECT count(*) FROM raw_prices) - (SELECT count(*) FROM (SELECT DISTINCT asset_id, date FROM raw_prices)) AS n
  UNION ALL SELECT 'raw_price_orphans', (SELECT count(*) FROM raw_prices WHERE asset_id NOT IN (SELECT asset_id FROM dim_asset))
  UNION ALL SELECT 'raw_price_null_core', (SELECT count(*) FROM raw_prices WHERE date IS NULL OR close IS NULL OR adjusted_close IS NULL)
  UNION ALL SELECT 'split_orphans', (SELECT count(*) FROM sp WHERE asset_id NOT IN (SELECT asset_id FROM dim_asset))
  UNION ALL SELECT 'dividend_orphans', (SELECT count(*) FROM dv WHERE asset_id NOT IN (SELECT asset_id FROM dim_asset))
  UNION ALL SELECT 'panel_duplicate_keys', (SELECT count(*) FROM panel_build) - (SELECT count(*) FROM (SELECT DISTINCT asset_id, month FROM panel_build))
  UNION ALL SELECT 'panel_orphans', (SELECT count(*) FROM panel_build WHERE asset_id NOT IN (SELECT asset_id FROM dim_asset))
  UNION ALL SELECT 'fx_duplicate_keys', (SELECT count(*) FROM fx_raw) - (SELECT count(*) FROM (SELECT DISTINCT date, base_currency, quote_currency FROM fx_raw))
)
SELECT "check", CAST(n AS BIGINT) AS n_violations, n = 0 AS passed FROM c
"""

CORPORATE_ACTION_HISTORY_SQL = _with(UNIVERSE_CTE) + f"""
, s AS (SELECT asset_id, count(*) AS n_splits, min(date) AS first_split_date, max(date) AS last_split_date,
               list(split_ratio ORDER BY date) AS split_ratios
        FROM ({SPLIT_INGEST_SQL}) WHERE asset_id IN (SELECT asset_id FROM dim_asset) GROUP BY 1),
d AS (SELECT asset_id, count(*) AS n_dividends, avg(value) AS mean_dividend
      FROM ({DIVIDEND_INGEST_SQL}) WHERE date >= DATE '2020-01-01' AND asset_id IN (SELECT asset_id FROM dim_asset) GROUP BY 1)
SELECT asset_id, a.name, n_splits, first_split_date, last_split_date, split_ratios, n_dividends, mean_dividend
FROM s FULL OUTER JOIN d USING (asset_id) JOIN dim_asset a USING (asset_id)
"""

_SHARES_CTE = f"""
shares AS (SELECT asset_id, date, coalesce(CAST(shares_raw AS DOUBLE), shares_mln * 1e6) AS shares
           FROM ({SHARES_OUTSTANDING_LOAD_SQL})),
me AS (
  SELECT asset_id, CAST(date_trunc('month', date) AS DATE) AS month, max(date) AS d, arg_max(close, date) AS close_end,
    count(*) AS n_days, count(*) FILTER (WHERE volume = 0) AS n_zero_volume, sum(volume) AS vsum,
    avg(abs(daily_return) / (close * volume)) FILTER (WHERE daily_return IS NOT NULL AND close * volume > 0) AS amihud
  FROM clean_prices GROUP BY ALL
),
me_sh AS (SELECT me.*, s.shares FROM me ASOF LEFT JOIN shares s ON me.asset_id = s.asset_id AND me.d >= s.date)
"""

LAGGED_MARKET_CAP_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE, CLEAN_PRICES_CTE, PAYLOAD_CTE, _SHARES_CTE) + """
SELECT a.asset_id, a.month, a.close_end, a.shares, a.close_end * a.shares AS mktcap_end,
       b.close_end * b.shares AS mktcap_beg
FROM me_sh a LEFT JOIN me_sh b ON b.asset_id = a.asset_id AND CAST(b.month + INTERVAL 1 MONTH AS DATE) = a.month
"""

LIQUIDITY_FLAGS_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE, CLEAN_PRICES_CTE, PAYLOAD_CTE, _SHARES_CTE) + """
SELECT asset_id, month, n_days, n_zero_volume, amihud,
       CASE WHEN shares IS NULL OR shares = 0 THEN NULL ELSE vsum / shares END AS turnover_ratio
FROM me_sh
"""

MONTHLY_COMPOUNDED_SQL = _with(UNIVERSE_CTE, RAW_PRICES_CTE, FX_CTE, PIT_CTE) + """
, m AS (
  SELECT asset_id, CAST(date_trunc('month', date) AS DATE) AS month, max(date) AS end_date,
         CASE WHEN count(total_return) > 0 THEN product(1 + total_return) - 1 END AS return_local
  FROM pit_total_return GROUP BY ALL
),
m2 AS (
  SELECT m.*, lag(end_date) OVER (PARTITION BY m.asset_id ORDER BY month) AS prev_end, d.currency,
         CASE d.currency WHEN 'GBX' THEN 'GBP' WHEN 'ILA' THEN 'ILS' ELSE d.currency END AS fc
  FROM m LEFT JOIN dim_asset d USING (asset_id)
),
usd AS (SELECT base_currency AS fc, date, rate FROM clean_fx WHERE quote_currency = 'USD'),
e AS (SELECT m2.*, u.rate AS fx_end FROM m2 ASOF LEFT JOIN usd u ON u.fc = m2.fc AND m2.end_date >= u.date),
p AS (SELECT e.*, u.rate AS fx_prev FROM e ASOF LEFT JOIN usd u ON u.fc = e.fc AND e.prev_end >= u.date)
SELECT asset_id, month, end_date, return_local,
  CASE WHEN currency = 'USD' THEN return_local ELSE (1 + return_local) * fx_end / fx_prev - 1 END AS return_usd
FROM p
"""

RETURN_HISTOGRAM_SQL = _with(*_PANEL_CHAIN) + """
, r AS (SELECT return_local AS x FROM panel_build WHERE return_local IS NOT NULL AND return_local BETWEEN -1.0 AND 2.0),
s AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, avg(x) AS mu, stddev_pop(x) AS sd FROM r),
b AS (SELECT CASE WHEN s.hi > s.lo THEN least(CAST(floor((x - s.lo) / ((s.hi - s.lo) / 200)) AS BIGINT) + 1, 200) ELSE 1 END AS bin
      FROM r, s),
g AS (SELECT bin, count(*) AS c FROM b GROUP BY 1),
grid AS (SELECT CAST(unnest(range(1, CASE WHEN hi > lo THEN 201 ELSE 2 END)) AS INTEGER) AS bin, n, lo, hi, mu, sd FROM s WHERE n > 0),
h AS (SELECT grid.*, (hi - lo) / 200 AS w, coalesce(g.c, 0) AS n_in_bin FROM grid LEFT JOIN g USING (bin))
SELECT bin, CASE WHEN hi > lo THEN lo + (bin - 1) * w ELSE lo END AS lower, CASE WHEN hi > lo THEN lo + bin * w ELSE hi END AS upper,
  n_in_bin, CASE WHEN hi > lo THEN n_in_bin / (n * w) END AS density,
  CASE WHEN sd > 0 THEN exp(-0.5 * (((CASE WHEN hi > lo THEN lo + (bin - 0.5) * w ELSE lo END) - mu) / sd) ^ 2) / (sd * sqrt(2 * pi())) END AS normal_density
FROM h
"""

INDEX_MEMBERSHIP_AS_OF_SQL = _with(PAYLOAD_CTE) + """
, snaps AS (
  SELECT asset_id, landed_at, CAST(landed_at AS DATE) AS snap_date, j,
         row_number() OVER (PARTITION BY asset_id ORDER BY landed_at) AS s_idx
  FROM pj WHERE json_type(j, '$.ETF_Data.Holdings') = 'OBJECT'
),
mem AS (SELECT DISTINCT s.asset_id, s.s_idx, s.snap_date, e.key AS member FROM snaps s, json_each(s.j, '$.ETF_Data.Holdings') e),
runs AS (SELECT *, s_idx - row_number() OVER (PARTITION BY asset_id, member ORDER BY s_idx) AS grp FROM mem),
r AS (SELECT asset_id, member, min(snap_date) AS start_date, max(s_idx) AS last_idx FROM runs GROUP BY asset_id, member, grp)
SELECT r.asset_id, r.member, r.start_date, n.snap_date AS end_date
FROM r LEFT JOIN snaps n ON n.asset_id = r.asset_id AND n.s_idx = r.last_idx + 1
"""

FUNDAMENTALS_AS_OF_SQL = _with(*_PANEL_CHAIN) + f"""
, f AS (
  SELECT *, greatest(rd, coalesce(filing_date, rd)) AS available_date FROM (
    SELECT *, CAST(report_date + CASE WHEN period_type = 'quarterly' THEN INTERVAL 3 MONTH ELSE INTERVAL 6 MONTH END AS DATE) AS rd
    FROM ({FINANCIALS_LOAD_SQL}))
)
SELECT p.asset_id, p.month, f.period_type, f.statement_type, f.line_item, f.report_date, f.available_date, f.value
FROM panel_build p JOIN f ON f.asset_id = p.asset_id AND f.available_date < p.month
QUALIFY row_number() OVER (PARTITION BY p.asset_id, p.month, f.period_type, f.statement_type, f.line_item
                           ORDER BY f.report_date DESC) = 1
"""

_REFRESH_CLEAN = CLEAN_PRICES_CTE.replace("FROM raw_prices", "FROM raw_all")
DAILY_REFRESH_SQL = _with(
    UNIVERSE_CTE, RAW_PRICES_CTE, _BULK_CTE, "raw_all AS (SELECT * FROM raw_prices UNION ALL SELECT * FROM bulk_added)",
    _REFRESH_CLEAN, FX_CTE, MONTHLY_CTE, FACTOR_CTE, MARKET_CTE, BETA_CTE, PANEL_CTE,
) + "SELECT * FROM panel_build"

REFERENCE_SQL.update({
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "download_smart": DOWNLOAD_SMART_SQL,
    "integrity_gate": INTEGRITY_GATE_SQL,
    "corporate_action_history": CORPORATE_ACTION_HISTORY_SQL,
    "lagged_market_cap": LAGGED_MARKET_CAP_SQL,
    "liquidity_flags": LIQUIDITY_FLAGS_SQL,
    "monthly_compounded": MONTHLY_COMPOUNDED_SQL,
    "return_histogram": RETURN_HISTOGRAM_SQL,
    "index_membership_as_of": INDEX_MEMBERSHIP_AS_OF_SQL,
    "fundamentals_as_of": FUNDAMENTALS_AS_OF_SQL,
    "daily_refresh": DAILY_REFRESH_SQL,
})

FX_TRIANGULATION_SQL = """
WITH kept AS (
  SELECT series, code, currency, date, value FROM vendor_series
  WHERE series IN ('fixing', 'redenomination') AND value > 0 AND NOT isnan(value)
  QUALIFY row_number() OVER (PARTITION BY series, code, currency, date ORDER BY landed_at, value) = 1
),
fixed AS (
  SELECT code AS b, currency AS q, date, value
    * coalesce((SELECT product(r.value) FROM kept r WHERE r.series = 'redenomination' AND r.code = k.code AND r.date > k.date), 1)
    / coalesce((SELECT product(r.value) FROM kept r WHERE r.series = 'redenomination' AND r.code = k.currency AND r.date > k.date), 1) AS rate
  FROM kept k WHERE series = 'fixing'
),
leg AS (
  SELECT b, q, date, rate FROM fixed
  UNION ALL
  SELECT q, b, date, 1 / rate FROM fixed f WHERE NOT EXISTS (SELECT 1 FROM fixed d WHERE d.b = f.q AND d.q = f.b AND d.date = f.date)
),
tri AS (
  SELECT f.b, f.q, f.date, f.rate / (x.rate * y.rate) - 1 AS residual
  FROM fixed f JOIN leg x ON x.b = f.b AND x.date = f.date JOIN leg y ON y.b = x.q AND y.q = f.q AND y.date = f.date
  WHERE x.q NOT IN (f.b, f.q)
),
med AS (SELECT b, q, date, count(*) AS n, median(residual) AS residual FROM tri GROUP BY ALL)
SELECT f.b AS base_currency, f.q AS quote_currency, f.date, f.rate AS rate_today, coalesce(n, 0) AS n_triangles, residual,
       CASE WHEN n >= 3 THEN abs(residual) > 0.001 END AS flagged
FROM fixed f LEFT JOIN med USING (b, q, date)
"""

REFERENCE_SQL["fx_triangulation"] = FX_TRIANGULATION_SQL
