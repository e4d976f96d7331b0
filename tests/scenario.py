"""A four-issue tracker made up for the tests, with worked results.

Zone Europe/Helsinki is UTC+2 on all these dates.
"""

from effortlens.sources.exports import RAW_ISSUES, RAW_NOTES, type_issues, type_notes


def _issue(iid, created, labels, estimate, spent, description, state="opened"):
    return (iid, f"Project {iid}", state, created, created, None, None,
            (estimate, spent), ("owner", "Owner"), [("ada", "Ada")], labels, description)


ISSUES = [
    _issue(1, "2020-12-31T22:30:00Z",
           ["Unit::SCI:CS", "Funding::Project", "Size::1-S", "Task:SwDev", "Task:Workflow"],
           0, 12600, "/contacts a@example.org, b@example.org\n/summary: Faster pipeline"),
    _issue(2, "2021-01-10T09:00:00Z", ["Unit::ENG", "Funding::Unit", "Size::2-M", "Customer:X"],
           7200, 28800, ""),
    _issue(3, "2021-02-01T11:00:00+02:00", ["a_Discuss"], 0, 3600, None),
    _issue(4, "2021-02-02T09:00:00.000Z", ["Unit::ENG", "Unit::ARTS", "Funding::Unit", "Funding::ITS"],
           0, 0, "/timesaved 2h"),
]


def _note(note_id, iid, created, author, body):
    return (note_id, iid, created, created, (author.lower(), author), True, body)


NOTES = [
    _note(101, 1, "2021-02-01T08:00:00Z", "Ada", "added 5h of time spent at 2021-02-01"),
    _note(102, 1, "2021-02-02T08:00:00Z", "Ada", "removed time spent"),
    _note(103, 1, "2021-02-03T08:00:00Z", "Ada", "added 4h of time spent at 2021-02-01"),
    _note(104, 1, "2021-02-04T08:00:00Z", "Ada", "subtracted 30m of time spent at 2021-02-04"),
    _note(105, 1, "2021-02-10T08:00:00Z", "Bo", "/timesaved 1d\n/timesaved 1w\n/publications: 2"),
    _note(106, 1, "2021-03-01T12:00:00Z", "Bo", "closed"),
    _note(201, 2, "2021-01-31T22:30:00Z", "Ada", "added 6h of time spent"),
    _note(202, 2, "2021-03-05T10:00:00Z", "Bo", "added 2h of time spent at 2021-03-05"),
    _note(203, 2, "2021-03-06T10:00:00Z", "Bo", "time saved: 2d"),
    _note(301, 3, "2021-02-05T10:00:00Z", "Ada", "added 1h of time spent at 2021-02-05"),
    _note(302, 3, "2021-02-06T10:00:00Z", "Bo", "publications are planned"),
]


def scenario(spark):
    issues = type_issues(spark.createDataFrame(ISSUES, RAW_ISSUES))
    notes = type_notes(spark.createDataFrame(NOTES, RAW_NOTES))
    return issues, notes
