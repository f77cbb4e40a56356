"""ledgerline: bank ledger analytics on Apache Spark.

Loads and cleanses CSV extracts, keeps dated warehouse tables, computes daily
account turnover and running balances with currency conversion, builds the
monthly Form 101 trial balance, reconciles loan tables and keeps a run log.
Every operator is a DataFrame -> DataFrame function; jobs in ``plans`` write
the results as Parquet tables.
"""

__version__ = "0.1.0"
