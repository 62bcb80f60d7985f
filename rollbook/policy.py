"""University policy limits and the default as-of time for reports."""

from datetime import date, datetime

# Allowed course capacity range (inclusive).
MIN_CAPACITY = 5
MAX_CAPACITY = 100

# Grade point range (inclusive). The minimum is a failing grade.
MIN_GRADE_POINT = 0
MAX_GRADE_POINT = 4

# Credit thresholds for the Intermediate and Advanced course levels.
INTERMEDIATE_CREDITS = 3
ADVANCED_CREDITS = 4

# Maximum waitlist entries per course, and their sort order (ascending, nulls last).
WAITLIST_LIMIT = 15
WAITLIST_ORDER = ("priority", "request_date", "waitlist_id")

# Library calls never read the system clock, so reruns are deterministic. Only the CLI reads it.
REPORT_TIME = datetime(2026, 6, 26, 12, 0)

# Students last active before this date are archived.
ARCHIVE_BEFORE = date(2025, 6, 26)

# Minimum number of students sharing the same quasi-identifiers in a research export (k-anonymity).
MIN_RESEARCH_GROUP_SIZE = 5

# Models are trained on semesters that start before this date and evaluated on the rest.
TRAINING_CUTOFF = date(2026, 1, 1)
