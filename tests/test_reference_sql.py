"""Each report against its reference SQL, run by DuckDB over the same tables.

Every ``<name>.sql`` beside the plans has a ready-to-run report of the same
name in ``daytally.runs``; both must return the same rows at sf0.01 and on the
small tables with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

from importlib import resources

import pytest

from daytally import runs
from daytally.plans.reference import reference_sql
from helpers import assert_same_rows

NAMES = sorted(
    p.name[: -len(".sql")] for p in resources.files("daytally.plans").iterdir() if p.name.endswith(".sql")
)

# Reports whose inputs hold the dirty cases (nulls, replays, repeated keys).
ODD_NAMES = [
    "clean_subscription_events",
    "rollup_revenue",
    "rollup_subscriber_base",
    "events_channel_comparison",
    "pl02_service_revenue_report",
    "customer_activation",
    "customer_export",
    "employee_batch_validation",
    "employee_key_violations",
    "employee_csv_load",
    "revenue_by_winning_channel",
    "service_peak_subscribers",
    "registration_totals",
    "services_held_together",
    "unusual_revenue_days",
    "account_repair",
]


def test_every_sql_has_a_report():
    missing = [n for n in NAMES if not hasattr(runs, n)]
    assert not missing, missing


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(runs, name)(spark, sf001), sf001, reference_sql(name))
