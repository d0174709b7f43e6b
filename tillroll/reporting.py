"""Logging the small summary tables a job reports (profiles, audits, metrics).

Only bounded tables are logged: one row per column, rule, metric, class,
feature or k. They are collected to the driver and written to the
``tillroll`` logger, one line per row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("tillroll")


def report(title: str, table: DataFrame) -> list:
    rows = table.collect()
    log.info("%s (%d rows)", title, len(rows))
    for r in rows:
        log.info("  %s", ", ".join(f"{k}={v}" for k, v in r.asDict().items()))
    return rows
