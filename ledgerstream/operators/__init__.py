"""DataFrame operators of the ledger jobs; each works on tables and, where Spark allows, streams."""
