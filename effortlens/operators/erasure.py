"""Removing the personal data of former staff from raw exports, free text included."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effortlens.functions.timestamps import utc_instant

GHOST = ("ghost", "Ghost User")
_WORD = r"[\p{L}\p{Nd}_-]"


def left_long_ago(raw_notes: DataFrame, days: int = 730) -> Column:
    """Whether a staff row's last day is more than `days` before the latest note's UTC date."""
    latest = raw_notes.agg(F.max(utc_instant(F.col("created_at"))).cast("date")).first()[0]
    return F.coalesce(F.date_diff(F.lit(latest).cast("date"), "end_date") > days, F.lit(False))


def _mentions(terms: set[str]) -> str:
    """A pattern for any of `terms` as whole words, the longest first.

    Terms are grouped by first letter, so that most places in a text fail at once.
    """
    quoted = lambda term: r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"
    initial = lambda term: term[0].lower()
    groups = ("|".join(quoted(t) for t in sorted(same, key=len, reverse=True)) for _, same in groupby(sorted(terms, key=initial), initial))
    either = "|".join(f"(?={quoted(group[2])})(?:{group})" for group in groups)
    return f"(?iu)(?<!{_WORD})(?:{either})(?!{_WORD})"


class Eraser:
    """Replaces people in raw exports by one ghost user.

    `people` are former staff (username, name, email). Their names are read to build a pattern,
    so their number is that of an organisation's leavers, whatever the size of the exports.
    """

    def __init__(self, people: DataFrame):
        found = people.select("username", "name", "email").collect()
        self.usernames = sorted({row.username for row in found if row.username})
        terms = {term for row in found for term in row if term}
        self.pattern = _mentions(terms) if terms else None

    def text(self, name: str) -> Column:
        """The text column with every mention replaced, whatever its letters' case."""
        return (F.regexp_replace(name, self.pattern, GHOST[0]) if self.pattern else F.col(name)).alias(name)

    def person(self, person: Column) -> Column:
        """The (username, name) struct, or the ghost user if it is one of the people."""
        ghost = F.struct(F.lit(GHOST[0]).alias("username"), F.lit(GHOST[1]).alias("name"))
        return F.when(person["username"].isin(self.usernames), ghost).otherwise(person) if self.usernames else person

    def notes(self, raw_notes: DataFrame) -> DataFrame:
        return raw_notes.withColumns({"author": self.person(F.col("author")), "body": self.text("body")})

    def issues(self, raw_issues: DataFrame) -> DataFrame:
        return raw_issues.withColumns({
            "author": self.person(F.col("author")), "assignees": F.transform("assignees", self.person),
            "title": self.text("title"), "description": self.text("description")})
