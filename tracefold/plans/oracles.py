"""DuckDB statements of the queries that plain SQL over the same tables can
state. Each table is registered as a view under its own name."""

from __future__ import annotations

from tracefold.operators.commits import COMMIT_REGRESSIONS_SQL, CONSUMER_LAG_SQL, RESUME_AFTER_COMMIT_SQL
from tracefold.operators.records import RECORD_LINES_SQL
from tracefold.operators.reports import DUPLICATE_RECORDS_SQL, PARTITION_LOAD_SQL

ORACLE_SQL = {
    "record_lines": RECORD_LINES_SQL,
    "duplicate_records": DUPLICATE_RECORDS_SQL,
    "partition_load": PARTITION_LOAD_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "resume_after_commit": RESUME_AFTER_COMMIT_SQL,
    "commit_regressions": COMMIT_REGRESSIONS_SQL,
}
