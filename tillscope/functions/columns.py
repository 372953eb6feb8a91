"""Column expressions shared by the jobs. All are built-in Spark functions, so they stay in codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall clock 'HH:MM:SS,f': hours 00-23, minutes and seconds 00-59, f = 1 to 3 digits of milliseconds.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9]),([0-9]{1,3})$"
DAY_MS = 86_400_000
HALF_DAY_MS = 43_200_000

# Result folders and log paths name a load test '<users>_<fanout>'.
SCENARIO_PATTERN = r"^([0-9]+)_([0-9]+)$"
LOADTEST_PATH_PATTERN = r"^loadtests/([0-9]+)_([0-9]+)/run_([0-9]+)/"

# White space that "trim" removes around model replies: spaces, tabs and line breaks.
EDGE_WS = r"^[ \t\r\n]+|[ \t\r\n]+$"
LINE_BREAK = r"\r\n|\r|\n"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_ms(text) -> Column:
    """Milliseconds of day of a valid clock text, else NULL."""
    t = col(text)

    def part(i):
        return F.regexp_extract(t, CLOCK_PATTERN, i).try_cast("long")

    value = ((part(1) * 60 + part(2)) * 60 + part(3)) * 1000 + part(4)
    return F.when(t.rlike(CLOCK_PATTERN), value)


def hhmmss(seconds) -> Column:
    """'HH:MM:SS' of whole seconds; hours keep counting past 23."""
    s = F.floor(col(seconds)).cast("long")
    return F.format_string("%02d:%02d:%02d", F.floor(s / 3600).cast("long"),
                           F.floor(s % 3600 / 60).cast("long"), (s % 60).cast("long"))


def lenient_double(text) -> Column:
    """A percent written as text: one decimal comma is read as a point; anything unparsable is NULL."""
    t = F.replace(col(text), F.lit(","), F.lit("."))
    d = t.try_cast("double")
    # 'NaN' and 'Infinity' parse as doubles but are not numbers a monitor writes.
    return F.when(F.isnan(d) | (F.abs(d) == float("inf")), None).otherwise(d)


def nan_to_null(c) -> Column:
    c = col(c)
    return F.when(F.isnan(c), None).otherwise(c)


def scenario_users(scenario) -> Column:
    return F.regexp_extract(col(scenario), SCENARIO_PATTERN, 1).try_cast("int")


def scenario_nodes(scenario) -> Column:
    return F.regexp_extract(col(scenario), SCENARIO_PATTERN, 2).try_cast("int")


def class_code(code) -> Column:
    """Product class with case and padding removed; NULL stays NULL."""
    return F.upper(F.trim(col(code)))


def trim_ws(text) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.regexp_replace(col(text), EDGE_WS, "")


def safe_div(num, den) -> Column:
    return F.try_divide(col(num), col(den))
