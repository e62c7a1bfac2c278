"""DataFrame operators of the billing engine: ledger rows in, bill tables out."""
