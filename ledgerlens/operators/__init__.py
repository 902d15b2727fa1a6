"""DataFrame operators of the ledger analytics, one module per stage."""
