"""chainlens: blockchain analytics as Spark DataFrame jobs.

Exported Bitcoin and Ethereum data become typed tables; Bitcoin transfers
are valued in USD; addresses are grouped into wallets by co-spending; wallet
balances, ledgers and flow graphs, address labels, risk scores, a DeFi
protocol catalogue and crawl seed lists are derived from them.

Every operator is a function from DataFrames to DataFrames, so jobs compose
with ``DataFrame.transform`` and leave physical planning to Catalyst.
"""

__all__ = ["session"]
