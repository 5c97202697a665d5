"""Spark jobs for tracking changes to published watchlists, intended for research.

Feeds are flattened into snapshots, snapshots are merged into a history table, and the history is
aggregated into a country panel that serves time series queries. :func:`refresh` runs the whole
pipeline for one month.
"""

from listpanel.errors import (
    DeliveryRefused,
    ListPanelError,
    MissingState,
    StateConflict,
    UnknownSeries,
)
from listpanel.functions.calendar import Calendar
from listpanel.functions.countries import CountryRules
from listpanel.jobs.backfill import backfill
from listpanel.jobs.expiry import expire
from listpanel.jobs.intake import intake, intake_log
from listpanel.jobs.publication import Publication
from listpanel.jobs.refresh import refresh
from listpanel.jobs.retraction import retract_run
from listpanel.jobs.state import (
    adopt_history,
    import_history,
    saved_history,
    saved_panel,
)
from listpanel.operators.feeds import Feeds
from listpanel.operators.history import merge_snapshot
from listpanel.operators.panel import build_panel
from listpanel.operators.series import checked_series, country_choices, lookup_series
from listpanel.operators.snapshot import build_snapshots
from listpanel.session import build_session
from listpanel.sources.deliveries import Delivery
from listpanel.sources.store import Store
from listpanel.sources.tables import DataFolder

__all__ = [
    "Calendar",
    "CountryRules",
    "DataFolder",
    "Delivery",
    "DeliveryRefused",
    "Feeds",
    "ListPanelError",
    "MissingState",
    "Publication",
    "StateConflict",
    "Store",
    "UnknownSeries",
    "adopt_history",
    "backfill",
    "build_panel",
    "build_session",
    "build_snapshots",
    "checked_series",
    "country_choices",
    "expire",
    "import_history",
    "intake",
    "intake_log",
    "lookup_series",
    "merge_snapshot",
    "refresh",
    "retract_run",
    "saved_history",
    "saved_panel",
]
