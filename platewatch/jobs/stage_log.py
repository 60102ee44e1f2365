"""Stage completion log, used to determine the remaining work after a restart."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any

from platewatch.operators.monitoring import STAGE_EVENTS
from platewatch.sources import files
from platewatch.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EventsByDate = dict[str, dict[str, Any]]


@contextmanager
def logged_stage(warehouse: Warehouse, stage: str) -> Iterator[EventsByDate]:
    """Time a stage and yield a dict for stats by run date. On success, write a completion event for each date."""
    start_time = time.monotonic()
    stage_stats: EventsByDate = {}
    yield stage_stats
    common_fields = {
        "event": STAGE_EVENTS[stage],
        "origin": stage,
        "duration": f"{time.monotonic() - start_time:.3f}",
        "sent_at": datetime.now(timezone.utc).isoformat(),
    }
    for run_date, date_stats in stage_stats.items():
        path = f"{warehouse.root}/stage_log/{stage}/{run_date}/{files.generate_unique_name()}.json"
        files.write_text(
            warehouse.spark,
            path,
            json.dumps({"run_date": run_date, **common_fields, **date_stats}) + "\n",
        )
    log.info(
        "%s finished %d run dates in %s s",
        stage,
        len(stage_stats),
        common_fields["duration"],
    )


def get_latest_completions(
    warehouse: Warehouse, stage: str, run_dates: Iterable[str] | None = None
) -> EventsByDate:
    """Return a stage's latest completion event for each given date (all if None), omitting dates without one."""
    spark = warehouse.spark
    folder = f"{warehouse.root}/stage_log/{stage}"
    latest = {}
    for run_date in files.list_names(spark, folder) if run_dates is None else run_dates:
        if file_names := files.list_names(spark, f"{folder}/{run_date}"):
            latest[run_date] = json.loads(
                files.read_text(spark, f"{folder}/{run_date}/{file_names[-1]}")
            )
    return latest
