"""Typing of raw text columns as native Column expressions.

Raw inputs carry dates, times and amounts as text in several spellings. These
helpers read the accepted spellings and give NULL for everything else, so a
caller can both type a column and count what could not be read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DMY_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
CLOCK_TIME = r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2}$"
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Legacy parliamentary group codes found on roll-call marks and bills,
# mapped to the code the group uses now.
LEGACY_GROUP_CODES = {"AVP": "AP-PIS", "APAIS": "AP-PIS", "CD": "CD-JPP"}


def parse_date(c: Column, dmy: bool = True) -> Column:
    """Read 'YYYY-MM-DD' (and, unless ``dmy`` is False, 'DD/MM/YYYY') as a
    date. Anything else, including impossible calendar dates, is NULL."""
    iso = F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))
    if not dmy:
        return iso
    return F.coalesce(iso, F.when(c.rlike(DMY_DATE), F.try_to_date(c, "dd/MM/yyyy")))


def unreadable(raw: Column, typed: Column) -> Column:
    """True where a text is present but could not be typed."""
    return raw.isNotNull() & typed.isNull()


def normalise_time(c: Column) -> Column:
    """Pad 'H:MM:SS' to 'HH:MM:SS'; any other spelling gives NULL."""
    return F.when(c.rlike(CLOCK_TIME), F.lpad(c, 8, "0"))


def seconds_of_day(hhmmss: Column) -> Column:
    """Seconds since midnight of a normalised 'HH:MM:SS' text."""
    parts = F.split(hhmmss, ":")
    return (
        parts.getItem(0).cast("long") * 3600
        + parts.getItem(1).cast("long") * 60
        + parts.getItem(2).cast("long")
    )


def month_label(d: Column) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(d, "yyyy-MM")


def amount_text(c: Column) -> Column:
    """Registry amount prepared for reading: text starting with 'No'
    ('No registra', 'No tiene') is zero, commas are thousands separators."""
    return F.when(c.startswith("No"), F.lit("0")).otherwise(F.replace(c, F.lit(","), F.lit("")))


def parse_amount(c: Column, scale: str = "decimal(12,2)") -> Column:
    """Read a registry amount as a decimal rounded half up; NULL stays NULL and
    unreadable text ('n/a', 'S/ 1,200.00') gives NULL. Commas always separate
    thousands, so '1.234,50' reads as 1.23."""
    txt = amount_text(c)
    return F.when(txt.rlike(PLAIN_DECIMAL), txt.try_cast(scale))


def amount_unreadable(c: Column, scale: str = "decimal(12,2)") -> Column:
    """True for a non-NULL amount text that ``parse_amount`` cannot read."""
    return c.isNotNull() & parse_amount(c, scale).isNull()


def fill_placeholder(c: Column, junk: Column, value: str = "No registra") -> Column:
    """Replace NULL and values matching ``junk`` by a placeholder text."""
    return F.when(c.isNull() | junk, F.lit(value)).otherwise(c)


def remap_values(c: Column, pairs: Sequence[tuple[str, str]] | Mapping[str, str]) -> Column:
    """Replace known-wrong values. Rules apply in order, so a later rule sees
    the output of earlier ones; they are composed into one map lookup so the
    column is read once. Values without a rule are kept."""
    items = list(pairs.items()) if isinstance(pairs, Mapping) else list(pairs)
    composed: dict[str, str] = {}
    for old, new in items:
        for k, v in list(composed.items()):
            if v == old:
                composed[k] = new
        composed.setdefault(old, new)
    if not composed:
        return c
    lookup = F.create_map(*[F.lit(x) for kv in composed.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, c), c)


def fix_group_code(c: Column, fixes: Mapping[str, str] = LEGACY_GROUP_CODES) -> Column:
    """Map legacy parliamentary group codes to current ones (exact match)."""
    return remap_values(c, fixes)


def share(part: Column, total: Column) -> Column:
    """part / total * 100 as a double; 0.0 when the total is 0 or NULL."""
    return F.when(total != 0, part.cast("double") / total.cast("double") * 100.0).otherwise(
        F.lit(0.0)
    )


def epoch_seconds(d: Column, hhmmss: Column) -> Column:
    """Seconds since 1970-01-01 UTC of a date plus a normalised time."""
    return F.unix_date(d).cast("long") * 86400 + seconds_of_day(hhmmss)
