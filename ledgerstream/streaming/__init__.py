"""Structured Streaming forms of the ledger jobs and the sinks they write to."""
