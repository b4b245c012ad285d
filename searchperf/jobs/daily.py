"""The end-to-end daily job: prune, plan, fetch, load and report."""

from datetime import datetime

from pyspark.sql import DataFrame

from searchperf.jobs.ingest import Source, fetch_pages
from searchperf.jobs.load import run_planned
from searchperf.operators.pruning import PruningRule, keep_latest
from searchperf.sources.remote import FetchPolicy
from searchperf.sources.warehouse import Warehouse


def fetch_and_load(
    warehouse: Warehouse,
    source: Source,
    run_time: datetime,
    policy: FetchPolicy = FetchPolicy(),
    pruning_rule: PruningRule = keep_latest,
) -> DataFrame:
    """Fetch and load only the run's pending site-days. Returns the outcome of each date in each site's window.

    API calls are logged before the load begins, so they still count against the quota if an interrupted run restarts.
    Rerunning a completed run makes no API calls.
    """
    return run_planned(
        warehouse,
        lambda days: fetch_pages(warehouse, days, source, policy),
        run_time,
        pruning_rule,
    )
