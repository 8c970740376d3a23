"""Validation rules of the "validate" profile and the contact-format validators.

Validators return false for NULL or empty input. Date and amount rules are
three-valued: an unparseable input gives NULL, which is neither valid nor an error code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import col, digits_only, matches, trimmed

EMAIL_SHAPE = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def validate_email(c: str | Column) -> Column:
    """local@domain.tld with an ASCII local part and a 2+ letter TLD; not trimmed."""
    c = col(c)
    return F.coalesce(_present(c) & matches(c, EMAIL_SHAPE), F.lit(False))


def validate_phone(c: str | Column) -> Column:
    """Digits only: 10 of them, or 11 starting with 1."""
    c = col(c)
    d = digits_only(c)
    return F.coalesce(_present(c) & matches(d, "1?[0-9]{10}"), F.lit(False))


def validate_zip(c: str | Column) -> Column:
    """Five digits or ZIP+4 after trimming."""
    c = col(c)
    return F.coalesce(_present(c) & matches(trimmed(c), "[0-9]{5}(?:-[0-9]{4})?"), F.lit(False))


def validate_ssn(c: str | Column) -> Column:
    """Dashed 3-2-4 form after trimming."""
    c = col(c)
    return F.coalesce(_present(c) & matches(trimmed(c), "[0-9]{3}-[0-9]{2}-[0-9]{4}"), F.lit(False))


def mask_ssn(c: str | Column) -> Column:
    """'XXX-XX-' plus the last four trimmed characters; NULL or empty gives NULL."""
    c = col(c)
    t = trimmed(c)
    return F.when(_present(c), F.concat(F.lit("XXX-XX-"), F.substring(t, -4, 4)))


def valid_policy_dates(eff: str | Column, exp: str | Column) -> Column:
    return col(exp) > col(eff)


def valid_premium(c: str | Column) -> Column:
    return col(c) > F.lit(0)


def valid_claim_dates(incident: str | Column, fnol: str | Column) -> Column:
    return col(incident) <= col(fnol).cast("date")


def valid_claim_amounts(paid: str | Column, incurred: str | Column) -> Column:
    paid, incurred = col(paid), col(incurred)
    return (paid <= incurred) & (incurred >= 0) & (paid >= 0)


def is_valid_record(flags: list[Column]) -> Column:
    """Three-valued AND."""
    return reduce(lambda a, b: a & b, flags)


def validation_errors(rules: list[tuple[str, Column]], sep: str = "|") -> Column:
    """Codes of the rules that are false (not NULL), joined in order; '' if none."""
    return F.concat_ws(sep, *[F.when(~ok, F.lit(code)) for code, ok in rules])


def failed(c: Column) -> Column:
    """False or NULL, never NULL itself."""
    return ~F.coalesce(c, F.lit(False))
