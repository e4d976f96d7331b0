"""Line-start commands in descriptions and note bodies ('/timesaved 2h', '/contacts a, b').

A definition (position, name, kind, tag, is_pattern) matches a line that starts with
its tag, case-sensitively; a pattern tag is a regular expression matched at the
start ('/contacts?'). The value is the rest of the line, one ':' right after the tag
dropped. Kinds: time (a work duration), int (optional sign and ASCII digits), str
(the stripped value) and list (split at ',' plus following spaces, items stripped,
empty items kept). Every matching definition gives a row; values that fail to read
give no row and are reported by `rejected_records`.

Definitions are a small configuration table; they are read once (size-checked) and
turned into column expressions, so matching is a row-local projection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from effortlens.config import KPI_NAMES, LOCAL_TZ
from effortlens.functions.durations import parse_duration
from effortlens.functions.text import strip, strip_leading
from effortlens.functions.timestamps import to_local
from effortlens.operators.busy import with_issue

LIST_SPLIT = r", *"
INTEGER = r"^[+-]?[0-9]+$"


@dataclass(frozen=True)
class CommandDef:
    position: int
    name: str
    kind: str
    tag: str
    is_pattern: bool
    family: str

    @property
    def regex(self) -> str:
        """Regular expression for the tag at the start of a line."""
        return self.tag if self.is_pattern else re.escape(self.tag)


def load_defs(defs: DataFrame, families: list[str] | None = None) -> list[CommandDef]:
    """Read a command-definition table (a small configuration table) to the driver."""
    if families is not None:
        defs = defs.filter(F.col("family").isin(families))
    rows = defs.select("position", "name", "kind", "tag", "is_pattern", "family") \
        .orderBy("position").collect()
    return [CommandDef(int(r.position), r.name, r.kind, r.tag, bool(r.is_pattern), r.family)
            for r in rows]


def command_texts(issues: DataFrame, notes: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Descriptions of issues and bodies of their notes as one text table.

    Columns: iid, note_id (null for a description), text, created_at (UTC, null for a
    description), time_local (note creation as local wall-clock time).
    """
    desc = issues.select("iid", F.lit(None).cast("long").alias("note_id"),
                         F.col("description").alias("text"),
                         F.lit(None).cast("timestamp_ntz").alias("created_at"))
    on_issue = with_issue(notes, issues.select("iid"), "left_semi")
    bodies = on_issue.select("iid", "note_id", F.col("body").alias("text"), "created_at")
    return desc.unionByName(bodies).withColumn("time_local", to_local(F.col("created_at"), tz))


def _starts(line: Column, d: CommandDef, ignore_case: bool = False) -> Column:
    if d.is_pattern:
        return line.rlike(("(?i)" if ignore_case else "") + "^(?:" + d.tag + ")")
    if ignore_case:
        return F.lower(line).startswith(d.tag.lower())
    return line.startswith(d.tag)


def _rest(line: Column, d: CommandDef, ignore_case: bool = False) -> Column:
    if d.is_pattern:
        return F.regexp_replace(line, ("(?i)" if ignore_case else "") + r"\A(?:" + d.tag + ")", "")
    return F.substring(line, len(d.tag) + 1, 1 << 30)


def _any_tag(defs: list[CommandDef]) -> str:
    return "^(?:" + "|".join(d.regex for d in defs) + ")"


def with_command_bodies(notes: DataFrame, defs: list[CommandDef]) -> DataFrame:
    """Notes without the bodies that hold no command. Row-local: applied before the latest
    version of a note is chosen, it keeps most texts out of the shuffle."""
    return notes.withColumn("body", F.when(F.col("body").rlike("(?m)" + _any_tag(defs)), F.col("body")))


def command_lines(texts: DataFrame, defs: list[CommandDef], ignore_case: bool = False) -> DataFrame:
    """One row per matching line and definition, before values are typed.

    Texts are filtered first on a single multi-line regex so only texts holding a
    command are split into lines. Tags are case-sensitive unless `ignore_case`.
    """
    if not defs:
        raise ValueError("no command definitions")
    flags = "(?mi)" if ignore_case else "(?m)"
    any_tag = flags + _any_tag(defs)
    lines = texts.filter(F.col("text").rlike(any_tag)) \
        .select("*", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("_pos", "line")) \
        .withColumn("line_no", (F.col("_pos") + 1).cast("int")).drop("_pos", "text")
    line = F.col("line")
    lines = lines.filter(line.rlike(("(?i)" if ignore_case else "") + _any_tag(defs)))
    hits = F.array(*[
        F.when(_starts(line, d, ignore_case), F.struct(
            F.lit(d.position).alias("position"), F.lit(d.name).alias("name"),
            F.lit(d.kind).alias("kind"), F.regexp_replace(_rest(line, d, ignore_case), "^:", "").alias("raw")))
        for d in defs])
    return lines.select("*", F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("_h")) \
        .select("*", "_h.*").drop("_h")


def typed_commands(lines: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Type each command value; `ok` is false where the value fails to read.

    List values give one row per item (item_no from 1); other kinds have null item_no.
    """
    kind, raw = F.col("kind"), F.col("raw")
    stripped = strip(raw)
    dur = parse_duration(stripped, ignore_case=ignore_case)
    int_value = (F.when(kind == "time", dur["seconds"])
                 .when((kind == "int") & stripped.rlike(INTEGER), stripped.try_cast("bigint")))
    ok_scalar = (F.when(kind == "time", dur["error"].isNull() & dur["seconds"].isNotNull())
                 .when(kind == "int", int_value.isNotNull())
                 .when(kind == "str", F.lit(True))
                 .otherwise(F.lit(False)))
    out = lines.withColumn("int_value", int_value) \
        .withColumn("_ok", ok_scalar) \
        .withColumn("_str", F.when(kind == "str", stripped)) \
        .select("*", F.posexplode_outer(F.when(kind == "list", F.split(raw, LIST_SPLIT, -1)))
                .alias("_ipos", "_item"))
    is_list = F.col("kind") == "list"
    return out.select(
        *[c for c in lines.columns if c != "raw"],
        "raw",
        F.when(is_list, F.lit(None).cast("bigint")).otherwise(F.col("int_value")).alias("int_value"),
        F.when(is_list, strip(F.col("_item"))).otherwise(F.col("_str")).alias("str_value"),
        F.when(is_list, (F.col("_ipos") + 1).cast("int")).alias("item_no"),
        F.when(is_list, F.lit(True)).otherwise(F.col("_ok")).alias("ok"),
    )


def parse_commands(texts: DataFrame, defs: list[CommandDef], ignore_case: bool = False) -> DataFrame:
    return typed_commands(command_lines(texts, defs, ignore_case), ignore_case)


COMMAND_COLUMNS = ["iid", "note_id", "line_no", "position", "name", "int_value", "str_value", "item_no"]


def extract_commands(issues: DataFrame, notes: DataFrame, defs: DataFrame,
                     families: list[str] | None = None, ignore_case: bool = False) -> DataFrame:
    """One typed row per line-start command in descriptions and note bodies."""
    parsed = parse_commands(command_texts(issues, notes), load_defs(defs, families), ignore_case)
    return parsed.filter("ok").select(*COMMAND_COLUMNS)


def kpi_facts(issues: DataFrame, notes: DataFrame, defs: DataFrame, tz: str = LOCAL_TZ, dated: bool = False) -> DataFrame:
    """KPI rows (time saved in seconds, output counts) from descriptions and notes; if `dated`,
    with the note's created_at (UTC)."""
    parsed = parse_commands(command_texts(issues, notes, tz), load_defs(defs, ["kpi"]))
    return parsed.filter("ok").select(
        "iid", "note_id", "line_no", F.col("name").alias("kpi_name"),
        F.col("int_value").alias("kpi_value"), F.col("time_local").alias("time_kpi"), *["created_at"] * dated)


def kpi_facts_from_texts(texts: DataFrame, defs: list[CommandDef]) -> DataFrame:
    parsed = parse_commands(texts, [d for d in defs if d.family == "kpi"])
    return parsed.filter("ok").select(
        "iid", "note_id", "line_no", F.col("name").alias("kpi_name"),
        F.col("int_value").alias("kpi_value"), F.col("time_local").alias("time_kpi"))


def metadata_facts(issues: DataFrame, notes: DataFrame, defs: DataFrame, tz: str = LOCAL_TZ, dated: bool = False) -> DataFrame:
    """Contact, supervisor and summary rows, one per list item; `dated` as in `kpi_facts`."""
    parsed = parse_commands(command_texts(issues, notes, tz), load_defs(defs, ["metadata"]))
    return parsed.filter("ok").select(
        "iid", "note_id", "line_no",
        F.coalesce(F.col("item_no"), F.lit(1)).cast("int").alias("item_no"),
        F.col("name").alias("metadata_name"), F.col("str_value").alias("metadata_value"),
        F.col("time_local").alias("time_metadata"), *["created_at"] * dated)


def note_kpis(kpis: DataFrame) -> DataFrame:
    """One row per note with KPI facts; per KPI the value on the note's last line.

    Notes are unique, so the aggregation has no hot key.
    """
    notes_only = kpis.filter(F.col("note_id").isNotNull())
    aggs = [F.max_by(F.when(F.col("kpi_name") == k, F.col("kpi_value")),
                     F.when(F.col("kpi_name") == k, F.col("line_no"))).alias(k) for k in KPI_NAMES]
    return notes_only.groupBy("note_id", "iid").agg(*aggs) \
        .select("note_id", "iid", *[F.col(k).cast("bigint").alias(k) for k in KPI_NAMES])


def near_miss_commands(issues: DataFrame, notes: DataFrame, defs: DataFrame) -> DataFrame:
    """Lines ignored only because of case or leading white space, with the tag they miss."""
    builtin = load_defs(defs, ["kpi", "metadata"])
    texts = command_texts(issues, notes)
    exact_any = "^(?:" + "|".join(d.regex for d in builtin) + ")"
    loose_any = r"(?miU)^\s*(?:" + "|".join(d.regex for d in builtin) + ")"
    lines = texts.filter(F.col("text").rlike(loose_any)) \
        .select("iid", "note_id", F.posexplode(F.split(F.col("text"), "\n", -1)).alias("_pos", "line")) \
        .withColumn("line_no", (F.col("_pos") + 1).cast("int"))
    folded = F.lower(strip_leading(F.col("line")))
    tag = None
    for d in builtin:
        cond = (folded.rlike("^(?:" + d.tag.lower() + ")") if d.is_pattern
                else folded.startswith(d.tag.lower()))
        tag = F.when(cond, F.lit(d.tag)) if tag is None else tag.when(cond, F.lit(d.tag))
    return lines.filter(~F.col("line").rlike(exact_any)) \
        .withColumn("tag", tag).filter(F.col("tag").isNotNull()) \
        .select("iid", "note_id", "line_no", "line", "tag")


COMMAND_SCHEMA = T.StructType([
    T.StructField("iid", T.LongType()), T.StructField("note_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()), T.StructField("int_value", T.LongType()),
    T.StructField("str_value", T.StringType()), T.StructField("item_no", T.IntegerType()),
])
