"""Run parameters of the four publishing jobs, with their usual values.

Every job takes its run date and publish time as arguments; nothing reads the clock
while a plan runs, so one run carries one ``data_as_of`` everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# Labels of the disclosure schedule codes; other codes pass through unchanged.
SCHEDULE_LABELS = {
    "ScheduleA1": "Investments (Stocks, etc.)",
    "ScheduleA2": "Investments in Business Entities / Trusts",
    "ScheduleB": "Real Property",
    "ScheduleC": "Income & Loans",
    "ScheduleD": "Gifts",
    "ScheduleE": "Travel Payments",
}

# Employment types and job class codes the job feed is filtered to.
EMPLOYMENT_TYPES = ["Permanent Exempt", "Temporary Exempt"]
JOB_CLASSES = [
    "1042", "1043", "1044", "1052", "1053", "1054", "1063", "1064", "1070", "1071",
    "1073", "1080", "9976", "9978", "0931", "0932", "0933", "0941", "0942", "0943",
    "0951", "0952", "0953", "0954", "0955",
]

# School statuses that count as open.
OPEN_SCHOOL_STATUSES = ["Active", "Pending"]


@dataclass(frozen=True)
class RunParams:
    run_date: date = date(2026, 8, 15)
    as_of: str = "2026-08-15 12:00:00"
    business_lookback_months: int = 12
    inspection_lookback_months: int = 12
    first_inspection_window_days: int = 30
    food_licence_keyword: str = "RESTAURANT"
    food_industry_prefix: str = "722"
    employment_types: list[str] = field(default_factory=lambda: list(EMPLOYMENT_TYPES))
    job_classes: list[str] = field(default_factory=lambda: list(JOB_CLASSES))
    job_url_base: str = "https://jobs.example.org/job"


DEFAULT = RunParams()
