"""Structured Streaming jobs over the update feed.

* :class:`BronzeLanding` lands each message once in bronze by snapshot date;
* :class:`LateRouting` sends late or undated messages to quarantine instead;
* :class:`SilverUpsert` keeps the latest typed version of each loan snapshot;
* :class:`LabelRefresh` keeps the default labels up to date;
* :class:`RollRates` keeps the month-to-month roll rates current;
* :class:`OverdueSnapshots` raises an alert when a running loan's next snapshot
  doesn't arrive in time;
* :class:`DpdAlerts` raises one alert per loan on its first 30+ dpd message;
* :class:`DistinctCounts` keeps exact running distinct counts per hour of
  arrival or per snapshot date.
"""
from loanmart.streaming.overdue import OverdueSnapshots, running_loans
from loanmart.streaming.state import DistinctCounts, DpdAlerts, LabelRefresh, SilverUpsert, hourly_keyed, snapshot_keyed

__all__ = [
    "DistinctCounts",
    "DpdAlerts",
    "LabelRefresh",
    "OverdueSnapshots",
    "SilverUpsert",
    "hourly_keyed",
    "running_loans",
    "snapshot_keyed",
]
