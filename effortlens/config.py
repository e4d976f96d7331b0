"""Constants that define the tracker's conventions.

These values must match the tracker's own rules for results to agree with it.
"""

# Local time zone of the team; month and year buckets are taken in this zone.
LOCAL_TZ = "Europe/Helsinki"

# Seconds per work-duration unit: 1mo = 4w, 1w = 5d, 1d = 8h. The order matters:
# a token's ending is tried in this order, so the two-letter 'mo' comes first.
UNIT_SECONDS = [
    ("mo", 576000),
    ("w", 144000),
    ("d", 28800),
    ("h", 3600),
    ("m", 60),
    ("s", 1),
]

# Length of a work day in seconds when durations are shown in days.
WORKDAY_SECONDS = 28800

# Size classes of projects in seconds; 'x-NA' and unknown sizes count as 0.
SIZE_SECONDS = {
    "0-G": 3600,
    "1-S": 57600,
    "2-M": 288000,
    "3-L": 1152000,
    "x-NA": 0,
}

# Body of the tracker note that cancels all earlier time on an issue.
RESET_BODY = "removed time spent"

# Body of the tracker note written when an issue is closed.
CLOSED_BODY = "closed"

# Start of the tracker note that sets a time estimate; the duration follows.
ESTIMATE_PREFIX = "changed time estimate to "

# First words of notes that do not count towards a project's representative year.
NON_SUBSTANTIVE_WORDS = ["assigned", "changed", "subtracted"]

# Label namespaces read with '::' and keys read with ':'.
DIMENSION_NAMESPACES = {"Unit": "unit", "Size": "size", "Funding": "funding", "Status": "status"}
TASK_KEYS = {"Task": "task", "Imp": "imp"}

# Timesheet conventions: hours in a working day, and funding types that are neither
# listed as billed nor subtracted from the base hours.
TIMESHEET_DAY_HOURS = 7.25
UNBILLED_FUNDING = ["Unit", "unknown"]

# Funding used in timesheets for issues without a Funding label, and in the
# activity log for issues without one.
TIMESHEET_NO_FUNDING = "unknown"
ACTIVITY_NO_FUNDING = "Unknown"

# The six KPIs, in report order.
KPI_NAMES = ["timesaved", "projects", "publications", "software", "datasets", "outputs"]
METADATA_NAMES = ["contact", "supervisor", "summary"]

# Built-in line-start commands: (position, name, kind, tag, is_pattern, family).
# Rows 7-11 are legacy tags that are still honoured. Used when no definition table
# is given.
BUILTIN_COMMANDS = [
    (1, "timesaved", "time", "/timesaved", False, "kpi"),
    (2, "projects", "int", "/projects", False, "kpi"),
    (3, "publications", "int", "/publications", False, "kpi"),
    (4, "software", "int", "/software", False, "kpi"),
    (5, "datasets", "int", "/datasets", False, "kpi"),
    (6, "outputs", "int", "/outputs", False, "kpi"),
    (7, "publications", "int", "publications", False, "kpi"),
    (8, "timesaved", "time", "time saved", False, "kpi"),
    (9, "projects", "int", "ongoing projects", False, "kpi"),
    (10, "outputs", "int", "open outputs", False, "kpi"),
    (11, "outputs", "int", "/openoutputs", False, "kpi"),
    (12, "contact", "list", "/contacts?", True, "metadata"),
    (13, "supervisor", "list", "/supervisors?", True, "metadata"),
    (14, "summary", "str", "/summary", False, "metadata"),
]
