"""The jobs' transforms and queries, by domain: retail invoices, trades, quotes and text."""
