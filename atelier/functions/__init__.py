"""Column expressions shared by the jobs: dates, money, statuses and keys.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from atelier.functions.dates import (
    age_in_years,
    completion_days,
    months_between_periods,
    report_period,
)
from atelier.functions.keys import joined_key_text, null_parts, stable_hash
from atelier.functions.money import (
    commission,
    mean_money,
)
from atelier.functions.status import (
    KNOWN_STATUSES,
    count_not_done,
    count_status,
)

__all__ = [
    "KNOWN_STATUSES",
    "age_in_years",
    "commission",
    "completion_days",
    "count_not_done",
    "count_status",
    "joined_key_text",
    "mean_money",
    "months_between_periods",
    "null_parts",
    "report_period",
    "stable_hash",
]
