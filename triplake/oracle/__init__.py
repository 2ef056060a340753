"""Expected-result SQL for DuckDB, one file per query, stating what each query returns.

Each ``<name>.sql`` reads the staged input tables as views named after them
(``trip_records``, ``zone_lookup``, ``queue_messages``, ``bronze_lines``,
``publish_log``). Tests run them with DuckDB and compare with the Spark
jobs of the same name.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
