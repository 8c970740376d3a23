"""Repair rules of the cleaning ("repair") profile: fix what can be fixed, keep the row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import col, is_blank, matches, trimmed

# State spellings folded to one name, compared upper-cased: alias -> name.
STATE_ALIASES = {"UP": "Uttar Pradesh"}

PLAIN_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"


def repair_ssn(c: str | Column) -> Column:
    """Trimmed SSN; exactly nine digits become ddd-dd-dddd, anything else passes through."""
    t = trimmed(c)
    return F.regexp_replace(t, r"\A([0-9]{3})([0-9]{2})([0-9]{4})\z", "$1-$2-$3")


def _needs_at(lowered: Column, domain: str) -> Column:
    return lowered.endswith(domain) & ~lowered.endswith("@" + domain)


def repair_email(c: str | Column, domain: str = "example.com") -> Column:
    """Blank -> NULL; lower-cased; a value ending in the domain without '@domain' gets
    '@' put before every occurrence of the domain."""
    low = F.lower(trimmed(c))
    fixed = F.replace(low, F.lit(domain), F.lit("@" + domain))
    return (
        F.when(is_blank(c), F.lit(None).cast("string"))
        .when(_needs_at(low, domain), fixed)
        .otherwise(low)
    )


def email_repairable_or_valid(c: str | Column, domain: str = "example.com") -> Column:
    """Never NULL: repairable by ``repair_email`` or has an '@' with a '.' later on."""
    low = F.lower(trimmed(c))
    return (
        F.when(is_blank(c), F.lit(False))
        .when(_needs_at(low, domain), F.lit(True))
        .otherwise(F.coalesce(low.rlike(r"@.*\."), F.lit(False)))
    )


def map_aliases(c: str | Column, aliases: dict[str, str] | None = None) -> Column:
    """Trimmed value; a case-insensitive alias is replaced by its full name."""
    aliases = STATE_ALIASES if aliases is None else aliases
    t = trimmed(c)
    out = None
    for k, v in aliases.items():
        cond = F.upper(t) == F.lit(k.upper())
        out = F.when(cond, F.lit(v)) if out is None else out.when(cond, F.lit(v))
    return t if out is None else out.otherwise(t)


def repair_postal_code(c: str | Column, width: int = 6) -> Column:
    """Blank -> NULL; hyphens dropped, capital 'O' read as zero, left-padded with zeros
    (or cut) to ``width`` characters."""
    t = trimmed(c)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(
        F.lpad(F.translate(t, "O-", "0"), width, "0")
    )


def is_postal_code_valid(repaired: str | Column, width: int = 6) -> Column:
    """Never NULL: the repaired code is exactly ``width`` digits."""
    return F.coalesce(matches(repaired, "[0-9]{%d}" % width), F.lit(False))


def parse_date_lenient(c: str | Column) -> Column:
    """Trim, '/' -> '-', then year-month-day; anything else NULL."""
    s = F.replace(trimmed(c), F.lit("/"), F.lit("-"))
    return F.when(matches(s, "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"), F.try_to_date(s, "yyyy-M-d"))


def parse_date_strict(c: str | Column) -> Column:
    """Exactly yyyy-MM-dd as given (no trimming or slash repair); else NULL."""
    s = col(c)
    return F.when(matches(s, "[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_date(s, "yyyy-MM-dd"))


def parse_timestamp(c: str | Column, trim: bool = True) -> Column:
    """Zone-less yyyy-MM-dd HH:mm:ss, 'T' separator and a fraction allowed; else NULL."""
    s = trimmed(c) if trim else col(c)
    shape = "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\\.[0-9]+)?"
    return F.when(matches(s, shape), s.try_cast("timestamp_ntz"))


def parse_amount(c: str | Column, absolute: bool = False) -> Column:
    """Trim, drop thousands commas, parse a plain signed decimal as double; else NULL."""
    s = F.replace(trimmed(c), F.lit(","), F.lit(""))
    v = F.when(matches(s, PLAIN_DECIMAL), s.try_cast("double"))
    return F.abs(v) if absolute else v


def parse_decimal(c: str | Column, precision: int, scale: int) -> Column:
    """A plain decimal as given (no trim, no commas), rounded half-up to ``scale``;
    NULL when malformed or too wide."""
    s = col(c)
    return F.when(matches(s, PLAIN_DECIMAL), s.try_cast(f"decimal({precision},{scale})"))


def premium_flag(c: str | Column) -> Column:
    """Never NULL: false only when blank or parsing to a negative number."""
    return ~is_blank(c) & ~F.coalesce(parse_amount(c) < 0, F.lit(False))


def to_money(c: str | Column, precision: int = 12, scale: int = 2) -> Column:
    """A double rounded half-up to cents; NULL when it does not fit."""
    return col(c).try_cast(f"decimal({precision},{scale})")


# ---- data-quality flags of the repair profile (never NULL) ---------------------------------

def is_zip_valid(c: str | Column, width: int = 6) -> Column:
    """The repaired postal code is ``width`` digits; blank is false."""
    return is_postal_code_valid(repair_postal_code(c, width), width)


def is_premium_valid(c: str | Column) -> Column:
    return premium_flag(c)


def is_email_valid(c: str | Column, domain: str = "example.com") -> Column:
    return email_repairable_or_valid(c, domain)


def is_ssn_valid(c: str | Column) -> Column:
    """Trimmed value is ddd-dd-dddd or nine bare digits."""
    return F.coalesce(matches(trimmed(c), "[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{9}"), F.lit(False))


def is_phone_valid(c: str | Column) -> Column:
    """Not blank; no format check."""
    return ~is_blank(c)


def has_policy_link(c: str | Column) -> Column:
    """A policy number is present (no lookup)."""
    return ~is_blank(c)


def is_paid_negative(paid: str | Column) -> Column:
    """The signed paid amount parses below zero."""
    return F.coalesce(parse_amount(paid) < 0, F.lit(False))


def is_overpaid(paid: str | Column, incurred: str | Column) -> Column:
    """Both amounts parse and the signed paid amount exceeds the incurred one."""
    return F.coalesce(parse_amount(paid) > parse_amount(incurred), F.lit(False))


def parse_yes_no(c: str | Column) -> Column:
    """Y / YES true, N / NO false in any case after trimming; anything else NULL."""
    u = F.upper(trimmed(c))
    return F.when(u.isin("Y", "YES"), F.lit(True)).when(u.isin("N", "NO"), F.lit(False))


def trim_columns(df, cols: list[str]):
    """Strip outer spaces of ``cols``; a blank stays ''."""
    return df.withColumns({c: trimmed(c) for c in cols})


def normalize_case(df, upper: list[str] = (), lower: list[str] = (), title: list[str] = ()):
    """Upper-case codes, lower-case channels, title-case words, each after trimming."""
    from tidewater.functions.text import title_words

    cols = {c: F.upper(trimmed(c)) for c in upper}
    cols.update({c: F.lower(trimmed(c)) for c in lower})
    cols.update({c: title_words(trimmed(c)) for c in title})
    return df.withColumns(cols)
