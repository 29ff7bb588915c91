"""tessera: research-ready equity panels built as Spark jobs.

Raw landed market data (symbol lists, daily bars, corporate actions, FX quotes,
factor files, fundamentals payloads and the download log) goes in; cleaned
prices, monthly multi-currency returns, rolling betas, quality scores, audits and
point-in-time research tables come out.  Every job is a lazy DataFrame plan:
nothing is collected to the driver and nothing loops over instruments.
"""

__version__ = "0.1.0"
