"""The named queries: every job and report as a function of a session and a dataset folder.

A query that writes does so in fresh scratch space, so it can be tried on any dataset without
changing it. Where SQL can state a query's result, a DuckDB statement of the same name lies beside
its module, and the tests compare the two.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from clickledger.models import effects, forecast, odds, recommendations, segments
from clickledger.plans.audits import fact_table, master_data, raw_log, topics
from clickledger.plans.capture import archive, extracts, keyed_log, senders, watermarks
from clickledger.plans.dashboard import panel_sql, publishing, views
from clickledger.plans.loading import batch, late_events, migration, upkeep
from clickledger.plans.planning import budget, traffic
from clickledger.plans.reports import (
    ad_timelines,
    advertisers,
    estimates,
    jobs,
    publishers,
)
from clickledger.streaming import (
    ad_activity,
    changes,
    facts,
    monitors,
    routing,
    silence,
)

MODULES = (
    *(batch, late_events, migration, upkeep),
    *(senders, extracts, watermarks, keyed_log, archive),
    *(facts, routing, changes, monitors, ad_activity, silence),
    *(views, publishing, panel_sql),
    *(raw_log, master_data, topics, fact_table),
    *(advertisers, jobs, publishers, ad_timelines, estimates),
    *(traffic, budget),
    *(effects, odds, segments, forecast, recommendations),
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and "data_dir" in inspect.signature(function).parameters
}

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def render_sql(name: str) -> str:
    """The text of `<name>.sql`, with each `{{other}}` replaced by the text of `<other>.sql`."""
    text = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\{\{(\w+)\}\}", lambda match: render_sql(match[1]), text)


def sql_definitions() -> dict[str, str]:
    """The DuckDB statement of every query that has one, over tables named as in a dataset."""
    return {name: render_sql(name) for name in QUERIES if name in _SQL_FILES}
