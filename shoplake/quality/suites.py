"""Validation suites for the silver table and scoring requests."""

from collections.abc import Collection

from shoplake.quality.rules import (
    Between,
    Columns,
    InSet,
    NotNull,
    RowCount,
    Suite,
    Unique,
    ValueRule,
)
from shoplake.schemas import FEATURES, SILVER_COLUMNS

# Bounds, allowed values and minimum pass rates for silver. Records ingested from a plain topic
# have no event time, so the ts_ms rules apply only when that column has non-null values.
SILVER_SUITE = Suite(
    "customers_silver_suite",
    (
        RowCount(low=1),
        Columns(SILVER_COLUMNS),
        NotNull("customer_id"),
        Unique("customer_id"),
        Between("age", 0, 120, mostly=0.99),
        InSet("gender", ("Male", "Female"), mostly=0.95),
        Between("annual_income_usd", 0, mostly=0.99),
        Between("total_orders", 0, mostly=0.99),
        Between("avg_order_value", 0, mostly=0.99),
        InSet("churn", (0, 1), mostly=0.99),
        InSet("op", ("c", "u", "d", "r"), mostly=0.95),
        NotNull("ts_ms", mostly=0.95, optional=True),
        Between("ts_ms", 0, mostly=0.95, optional=True),
    ),
)


def value_rules_for(columns: Collection[str]) -> list[ValueRule]:
    """Return the silver value rules for `columns`, to validate upstream data or model inputs."""
    return [rule for rule in SILVER_SUITE.value_rules if rule.column in columns]


# The model scores any record, but predictions are unreliable for values that fail silver's rules.
REQUEST_SUITE = Suite("scoring_requests_suite", tuple(value_rules_for(FEATURES)))
