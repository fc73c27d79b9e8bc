"""Text normalisation as native Column expressions.

Everything here compiles to built-in Spark SQL functions (translate,
regexp_replace, lower, ...), so it stays inside whole-stage codegen and is
constant-folded when applied to literals. No Python runs per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that have no Unicode decomposition but fold to ASCII by convention:
# German sharp s, the Latin ligatures, stroked and barred letters, eth and thorn.
_MULTI_CHAR_FOLDS = {
    "ß": "ss", "ẞ": "SS", "Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe",
    "Þ": "TH", "þ": "th",
}
_SINGLE_CHAR_FOLDS = {
    "Ø": "O", "ø": "o", "Đ": "D", "đ": "d", "Ð": "D", "ð": "d",
    "Ł": "L", "ł": "l", "Ħ": "H", "ħ": "h", "ı": "i",
}


def _accent_table() -> tuple[str, str]:
    """Build the accent-folding table by rule.

    Every letter of the Latin-1 Supplement and Latin Extended-A/B blocks whose
    canonical decomposition starts with an ASCII letter maps to that letter
    (á -> a, Ñ -> N, ü -> u ...), plus the single-letter folds above.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x0250):
        ch = chr(cp)
        base = unicodedata.normalize("NFD", ch)[0]
        if base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base)
    for ch, base in _SINGLE_CHAR_FOLDS.items():
        if ch not in src:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, UNACCENTED = _accent_table()


def strip_accents(c: Column) -> Column:
    """Fold accented Latin letters to their ASCII base letter."""
    for ch, rep in _MULTI_CHAR_FOLDS.items():
        c = F.replace(c, F.lit(ch), F.lit(rep))
    return F.translate(c, ACCENTED, UNACCENTED)


def slugify(c: Column) -> Column:
    """URL slug of a text.

    In order: strip accents, lower-case, delete ' and ", replace each run of
    characters other than a-z, 0-9, _ and - by one '-', drop all trailing
    hyphens and a single leading hyphen. NULL stays NULL. Runs of hyphens that
    were already in the text are kept ('a - b' gives 'a---b'), so the function
    is not idempotent.
    """
    folded = F.lower(strip_accents(c))
    unquoted = F.translate(folded, "'\"", "")
    dashed = F.regexp_replace(unquoted, r"[^a-z0-9_-]+", "-")
    no_tail = F.regexp_replace(dashed, r"-+$", "")
    return F.regexp_replace(no_tail, r"^-", "")


def person_slug(*parts: Column) -> Column:
    """Slug of name parts joined by spaces; NULL parts are skipped."""
    return slugify(F.concat_ws(" ", *parts))


def label_given_names(label: Column) -> Column:
    """Given names of a 'Surnames, Given' label: text between the first and
    second comma, NULL when the label has no comma."""
    return F.when(F.instr(label, ",") > 0, F.split_part(label, F.lit(","), F.lit(2)))


def label_surnames(label: Column) -> Column:
    """Surnames of a 'Surnames, Given' label: text before the first comma."""
    return F.substring_index(label, ",", 1)


def label_slug(label: Column) -> Column:
    """Member slug of a raw 'Surnames, Given' label.

    slug(given + ' ' + surnames); text after a second comma is dropped and a
    missing part is skipped, so a NULL label gives ''. Case and extra spaces
    do not change the result, which makes it the join key between roll-call
    labels, bill author labels and candidacy names.
    """
    return person_slug(label_given_names(label), label_surnames(label))


def blank_to_null(c: Column) -> Column:
    """Trim spaces, then turn '' into NULL."""
    return F.nullif(F.trim(c), F.lit(""))


def trim_suffix_chars(c: Column, chars: str) -> Column:
    """Strip every trailing character that belongs to the set ``chars``,
    e.g. the set '-0123456' turns 'a-2021-2022' into 'a' but leaves 'a-2027'."""
    escaped = "".join("\\" + ch if ch in "\\^-]" else ch for ch in chars)
    return F.regexp_replace(c, f"[{escaped}]+$", "")


def all_digits(c: Column) -> Column:
    """True when the text is one or more ASCII digits, NULL for NULL."""
    return c.rlike(r"^[0-9]+$")


def digits_to_int(c: Column) -> Column:
    """Integer value of an all-digit text (leading zeros do not matter);
    NULL for anything else, including values too large for an int."""
    return F.when(all_digits(c), c.try_cast("int"))
