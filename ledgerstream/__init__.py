"""Ledger analytics on Spark.

Decodes, validates and analyses the three message topics of a retail-banking
ledger (customer profiles, account balance statements and ledger postings),
landed as envelope tables or read live from a topic.  Every job is a plain
DataFrame -> DataFrame function so that the same code runs on tables and,
where Spark allows it, on streams.
"""

__all__ = ["schemas", "session"]
