"""Reading the dates that other tools and hand edits left in stored records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatsift.functions.text import strip
from threatsift.functions.times import parse_stored_time, stored_time_text

_ISO_DATE_PATTERN = (
    r"\A(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d:\d\d)(?::(\d\d)(?:\.\d+)?)?"
    r"(?:Z|([+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)))?)?\z"
)
_SLASH_DATE_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4})(?: (\d\d:\d\d)(?::(\d\d))?)?\z"


def with_parsed_dates(records: DataFrame, month_first: bool = True) -> DataFrame:
    """Add ``date_form``, ``is_ambiguous``, the instant ``ts``, and that as ``repaired_text``.

    The form of ``date_text`` is standard, day, iso, slashes or unreadable. Missing parts of the
    time are 0, and a missing zone is UTC. A slashed date is read in the preferred order unless only
    the other one is real; it is ambiguous if both are real and differ.
    """
    text = strip("date_text")
    zone = F.regexp_extract(text, _ISO_DATE_PATTERN, 6)
    offset = F.nvl(
        zone.try_cast("interval hour to minute"), F.expr("INTERVAL '0' MINUTE")
    )
    orders = [(3, 1, 2), (3, 2, 1)] if month_first else [(3, 2, 1), (3, 1, 2)]
    readings = F.struct(
        (_read(text, _ISO_DATE_PATTERN, (1, 2, 3)) - offset).alias("dashed"),
        _read(text, _SLASH_DATE_PATTERN, orders[0]).alias("preferred"),
        _read(text, _SLASH_DATE_PATTERN, orders[1]).alias("other"),
    )
    # An offset can lead out of the years that the standard form can write.
    ts = parse_stored_time(stored_time_text(F.coalesce("dashed", "preferred", "other")))
    form = (
        F.when(F.isnull("ts"), "unreadable")
        .when(F.isnull("dashed"), "slashes")
        .when(parse_stored_time(text).isNotNull(), "standard")
        .when(F.length(text) == 10, "day")
        .otherwise("iso")
    )
    # Behind a generator each pattern runs once, however often its reading is used.
    timed = records.select("*", F.inline(F.array(readings))).withColumn("ts", ts)
    return timed.select(
        *records.columns,
        form.alias("date_form"),
        F.expr("nvl(preferred != other, false) AS is_ambiguous"),
        "ts",
        stored_time_text("ts").alias("repaired_text"),
    )


def _read(text: Column, pattern: str, date_groups: tuple[int, int, int]) -> Column:
    """The real time that a text states, if any. Groups 4 and 5 are its minute and second."""

    def part(group: int, default: str = "") -> Column:
        return F.nvl(
            F.nullif(F.regexp_extract(text, pattern, group), F.lit("")), F.lit(default)
        )

    parts = *map(part, date_groups), part(4, "00:00"), part(5, "00")
    return F.when(
        text.rlike(pattern),
        parse_stored_time(F.format_string("%s-%s-%s %s:%s", *parts)),
    )
