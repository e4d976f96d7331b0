"""Time entries in note bodies: 'added 1h 30m of time spent at 2024-03-05'."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from effortlens.config import CLOSED_BODY, ESTIMATE_PREFIX, LOCAL_TZ, RESET_BODY
from effortlens.functions.durations import parse_duration
from effortlens.functions.text import first_word
from effortlens.functions.timestamps import iso_date, local_midnight_utc

# The whole body: direction, duration groups (digits then one or two lower-case
# letters, each optionally followed by a space), ' of time spent', an optional
# stated date, then at most one final newline ((?d): only '\n' ends a line).
# Possessive quantifiers keep the matcher iterative on bodies with many groups.
# A time entry's duration whose every group has a known unit; for texts already
# matched by TIME_ENTRY this holds exactly when the duration reads without error.
KNOWN_UNITS = r"^(?:\d++(?:mo|w|d|h|m|s)(?![a-z]) ?)++$"

TIME_ENTRY = (r"(?d)^(added|subtracted) (\d++[a-z]{1,2}+(?: ?\d++[a-z]{1,2}+)*+ ?)"
              r" of time spent(?: at (\d{4}-\d{2}-\d{2}))?$")


def with_entry_texts(notes: DataFrame) -> DataFrame:
    """Add the short texts that time entries consist of, and what other bodies are.

    Time entries: is_entry, direction, duration and date_text, null where the body is no time
    entry. Others: is_reset, is_closed, first_word, and estimate_text of a newly set estimate.
    Row-local, and columns nobody asks for cost nothing. Applied before the latest version
    of a note is chosen, it keeps whole bodies out of the shuffle.
    """
    body = F.col("body")
    cheap = body.startswith("added ") | body.startswith("subtracted ")
    is_entry = F.coalesce(cheap & body.rlike(TIME_ENTRY), F.lit(False))
    # An entry's parts lie between fixed words, so no further match is needed to cut them out.
    before = F.substring_index(body, " of time spent", 1)
    estimate = F.substring(body, len(ESTIMATE_PREFIX) + 1, 1 << 30)
    return notes.withColumns({
        "is_entry": is_entry,
        "direction": F.when(is_entry, F.substring_index(body, " ", 1)),
        "duration": F.when(is_entry, F.substring(before, F.instr(before, " ") + 1, 1 << 30)),
        "date_text": F.when(is_entry & F.contains(body, F.lit(" at ")), F.substring(F.substring_index(body, " at ", -1), 1, 10)),
        "is_reset": F.coalesce(body == RESET_BODY, F.lit(False)),
        "is_closed": F.coalesce(body == CLOSED_BODY, F.lit(False)),
        "first_word": first_word(body),
        "estimate_text": F.when(F.col("system") & body.startswith(ESTIMATE_PREFIX), estimate),
    })


def annotate_entries(notes: DataFrame) -> DataFrame:
    """Add what the jobs read from note bodies; notes that have it already stay as they are.

    On top of `with_entry_texts`: spent_date, seconds, error, valid (no duration error and no
    bad date) and estimate_s. Durations are read here, from the current notes that are left.
    """
    if "valid" in notes.columns:
        return notes
    texts = notes if "is_entry" in notes.columns else with_entry_texts(notes)
    # Checked with one regex, so that filters on `valid` need no sum; only a text of more
    # than 15 characters can exceed the range of seconds.
    parsed = parse_duration(F.col("duration"), F.col("direction"))
    readable = F.col("duration").rlike(KNOWN_UNITS) & ((F.length("duration") <= 15) | parsed["error"].isNull())
    spent_date = iso_date(F.col("date_text"))
    return texts.withColumn("_d", parsed).withColumns({
        "spent_date": spent_date,
        "seconds": F.col("_d.seconds"),
        "error": F.col("_d.error"),
        "valid": F.col("is_entry") & F.coalesce(readable, F.lit(False)) & (F.col("date_text").isNull() | spent_date.isNotNull()),
        "estimate_s": parse_duration(F.col("estimate_text"))["seconds"],
    }).drop("_d")


ENTRY_COLUMNS = ["note_id", "iid", "author", "created_at", "direction", "duration",
                 "date_text", "spent_date"]


def extract_time_entries(notes: DataFrame) -> DataFrame:
    """Notes whose whole body is a time entry, split into direction, duration and date."""
    return annotate_entries(notes).filter("is_entry").select(*ENTRY_COLUMNS)


def normalize_durations(entries: DataFrame, col: str = "duration",
                        direction: str | None = "direction") -> DataFrame:
    """Add signed `seconds` and an `error` code for a table's duration texts."""
    parsed = parse_duration(F.col(col), F.col(direction) if direction else None)
    return entries.withColumn("_d", parsed) \
        .withColumn("seconds", F.col("_d.seconds")) \
        .withColumn("error", F.col("_d.error")).drop("_d")


def duration_table(notes: DataFrame) -> DataFrame:
    """One row per time entry: duration text, direction, signed seconds, error code."""
    return annotate_entries(notes).filter("is_entry") \
        .select("note_id", "duration", "direction", "seconds", "error")


def valid_time_entries(notes: DataFrame) -> DataFrame:
    """Time entries with a readable duration and, if stated, a real date."""
    return annotate_entries(notes).filter("valid") \
        .select(*ENTRY_COLUMNS, "seconds")


def effective_times(notes: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """The instant each note counts at.

    A valid time entry with a stated date counts at local midnight of that date
    (expressed in UTC); every other note at its creation time.
    """
    a = annotate_entries(notes)
    moved = F.when(F.col("valid") & F.col("spent_date").isNotNull(),
                   local_midnight_utc(F.col("spent_date"), tz))
    return a.select("note_id", "iid", "created_at",
                    F.coalesce(moved, F.col("created_at")).alias("effective_time"))
