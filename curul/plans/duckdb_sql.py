"""DuckDB spellings of the library's column rules, for the reference SQL that
tests compare each query against. Each helper returns a SQL expression text
for a given input expression."""

from __future__ import annotations


def slug(x: str) -> str:
    """slug(x): strip accents, lower-case, delete quotes, dash runs, trim."""
    s = f"lower(strip_accents({x}))"
    s = f"regexp_replace({s}, '[''\"]', '', 'g')"
    s = f"regexp_replace({s}, '[^a-z0-9_-]+', '-', 'g')"
    s = f"regexp_replace({s}, '-+$', '')"
    return f"regexp_replace({s}, '^-', '')"


def label_slug(x: str) -> str:
    """Member slug of a 'Surnames, Given' label."""
    given = f"CASE WHEN strpos({x}, ',') > 0 THEN split_part({x}, ',', 2) END"
    return slug(f"concat_ws(' ', {given}, split_part({x}, ',', 1))")


def person_slug(*parts: str) -> str:
    return slug(f"concat_ws(' ', {', '.join(parts)})")


def iso_date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN try_strptime({x}, '%Y-%m-%d')::DATE END)"
    )


def any_date(x: str) -> str:
    dmy = (
        f"(CASE WHEN regexp_full_match({x}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN try_strptime({x}, '%d/%m/%Y')::DATE END)"
    )
    return f"coalesce({iso_date(x)}, {dmy})"


def clock(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}') THEN lpad({x}, 8, '0') END)"


def fixed_group(x: str) -> str:
    return f"(CASE {x} WHEN 'AVP' THEN 'AP-PIS' WHEN 'APAIS' THEN 'AP-PIS' WHEN 'CD' THEN 'CD-JPP' ELSE {x} END)"


def digits_int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]+') THEN try_cast({x} AS INTEGER) END)"


def month(x: str) -> str:
    return f"strftime({x}, '%Y-%m')"


# One clean header per roll call, as the session queries choose it.
_HEADER_ORDER = ", ".join(
    f"{c} NULLS LAST"
    for c in ["subject", "president", "tags", "yes", "no", "abstention", "quorum", "kind", "legislature", "annual_period", "parliamentary_period"]
)
_HEADER_COLUMNS = ", ".join(
    f"first({c} ORDER BY {_HEADER_ORDER}) AS {c}"
    for c in ["kind", "president", "quorum", "yes", "no", "abstention", "subject", "tags", "legislature"]
)
HEADERS_CTE = f"""
rc AS (
  SELECT DISTINCT *, {any_date('date')} AS nd, {clock('time')} AS nt FROM roll_call
), rcv AS (SELECT * FROM rc WHERE nd IS NOT NULL AND nt IS NOT NULL),
headers AS (SELECT nd AS date, nt AS time, {_HEADER_COLUMNS} FROM rcv GROUP BY nd, nt)"""
