"""Work durations such as '1w 2d 3h' as signed whole seconds.

A duration is read as tokens, left to right: a run of digits, '.' and '-', any
spaces, then one or two letters. Text between tokens is ignored. The unit is the
token's lower-case ending, tried in the order of `UNIT_SECONDS`; the text before it
must be a decimal number. Tokens are summed in double precision, negated for
subtracted time and truncated toward zero once. Days are 8 hours, weeks 5 days and
months 4 weeks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from effortlens.config import UNIT_SECONDS
from effortlens.functions.text import let

TOKEN = r"([0-9.-]+ *[a-zA-Z]{1,2})"
# The same tokens with the number and the letters as separate groups.
_TOKEN_PARTS = r"([0-9.-]+) *([a-zA-Z]{1,2})"
# Whole numbers with known units, largest unit first and none twice; their sum is exact.
WHOLE = "^(?=[0-9])" + "".join(f"(?:[0-9]{{1,9}}{unit} ?)?" for unit, _ in UNIT_SECONDS) + r"\z"
DECIMAL = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

ERROR_NO_TOKEN = "no_token"
ERROR_BAD_UNIT = "bad_unit"
ERROR_BAD_NUMBER = "bad_number"


def _seconds_of(unit: Column) -> Column:
    pairs = []
    for name, seconds in UNIT_SECONDS:
        pairs += [F.lit(name), F.lit(float(seconds))]
    return F.try_element_at(F.create_map(*pairs), unit)


def _whole_seconds(text: Column) -> Column:
    """Seconds of a text that matches WHOLE."""
    letters = F.replace(text, F.lit("mo"), F.lit("o"))
    total = F.lit(0).cast("bigint")
    for unit, seconds in UNIT_SECONDS:
        number = F.regexp_extract(F.substring_index(letters, unit[-1], 1), "([0-9]+)$", 1).try_cast("bigint")
        total += F.when(F.contains(letters, F.lit(unit[-1])), number * seconds).otherwise(F.lit(0))
    return total


def parse_duration(text: Column, direction: Column | None = None, ignore_case: bool = False) -> Column:
    """struct<seconds bigint, error string> for a duration text.

    `direction` 'subtracted' negates the result. Null text gives null fields.
    Units are lower case; `ignore_case` also accepts 'W', 'H', 'Mo' and so on.

    A token's unit is its ending: 'mo' for two letters 'mo', else its last letter.
    With two letters and a one-letter unit, the first letter belongs to the number,
    which then does not read. The text is scanned twice (numbers, letters) and one
    left-to-right fold sums the tokens and keeps the first error. Texts like '1w 2d 3h',
    which can't have an error, take a shorter way to the same sum.
    """
    numbers = F.regexp_extract_all(text, F.lit(_TOKEN_PARTS), 1)
    letters = F.regexp_extract_all(text, F.lit(_TOKEN_PARTS), 2)
    if ignore_case:
        letters = F.transform(letters, F.lower)

    def step(acc, tok):
        num, let = tok["n"], tok["l"]
        last = F.substring(let, -1, 1)
        unit = F.when(let == "mo", F.lit("mo")).when(last.isin("w", "d", "h", "m", "s"), last)
        error = (F.when(unit.isNull(), F.lit(ERROR_BAD_UNIT))
                 .when((F.length(let) == 2) & (let != "mo"), F.lit(ERROR_BAD_NUMBER))
                 .when(~num.rlike(DECIMAL), F.lit(ERROR_BAD_NUMBER)))
        value = F.coalesce(num.try_cast("double") * _seconds_of(unit), F.lit(0.0))
        return F.struct(
            (acc["total"] + value).alias("total"),
            F.coalesce(acc["error"], error).alias("error"),
            (acc["n"] + 1).alias("n"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(None).cast("string").alias("error"),
                     F.lit(0).alias("n"))

    sign = F.lit(1) if direction is None else F.when(direction == "subtracted", F.lit(-1)).otherwise(F.lit(1))

    def result(folded):
        seconds = (folded["total"] * sign).try_cast("bigint")
        error = F.when(folded["n"] == 0, F.lit(ERROR_NO_TOKEN)).otherwise(folded["error"])
        return F.struct(
            F.when(error.isNull(), seconds).alias("seconds"),
            F.coalesce(error, F.when(seconds.isNull(), F.lit(ERROR_BAD_NUMBER))).alias("error"))

    tokens = F.aggregate(F.arrays_zip(numbers.alias("n"), letters.alias("l")), start, step)
    nothing = F.struct(F.lit(None).cast("bigint").alias("seconds"), F.lit(None).cast("string").alias("error"))
    whole = F.struct((_whole_seconds(text) * sign).alias("seconds"), F.lit(None).cast("string").alias("error"))
    return F.when(text.isNull(), nothing).when(text.rlike(WHOLE), whole).otherwise(let(tokens, result))


def duration_label(seconds: Column, rounding: int | None = None) -> Column:
    """Label a number of seconds in work units, e.g. 579662 -> '1mo1h1m2s'.

    Parts go from months down to seconds, zero parts are skipped and there is no
    separator. Zero or negative totals give ''. With `rounding`, the total is first
    rounded half-to-even to a multiple of `rounding` seconds. Null gives null.
    """
    total = seconds.cast("long")
    if rounding:
        total = (F.bround(seconds.cast("double") / rounding, 0) * rounding).cast("long")
    parts = []
    rest = total
    for name, size in UNIT_SECONDS:
        count = F.floor(rest / size).cast("long")
        parts.append(F.when(count > 0, F.concat(count.cast("string"), F.lit(name))))
        rest = rest % size
    label = F.concat_ws("", *parts)
    return F.when(seconds.isNull() | F.isnan(seconds.cast("double")), F.lit(None).cast("string")) \
        .when(total <= 0, F.lit("")).otherwise(label)
