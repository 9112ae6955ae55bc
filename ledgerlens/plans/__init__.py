"""End-to-end jobs.

Each job takes a session and the folder that holds the input tables (one
Parquet dataset per table: ``txn_history``, ``txn_messages``,
``staged_lines``, ``export_lines``) and returns its result as a DataFrame.
"""
