"""Ready-made ledger jobs.  Each takes a session and the folder holding the
landed topic tables (``user_records``, ``account_records``,
``transaction_records``) and returns the result as a DataFrame."""
