"""Masks for personal data, by role. Masks keep NULL as NULL; a value whose shape the
mask does not know is fully masked."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.checks import mask_ssn
from tidewater.functions.text import col, matches

FULL_MASK = "****"

SSN_DASHED = "[0-9]{3}-[0-9]{2}-[0-9]{4}"
EMAIL_PARTS = r"\A([^@])[^@]*@([^@]+)\z"
PHONE_GROUPS = r"\A\+([0-9]+) [0-9]+(?: [0-9]+)*? ([0-9]+)\z"


def _keep_null(c: Column, masked: Column) -> Column:
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(masked)


def ssn_last_four(c: str | Column) -> Column:
    """ddd-dd-dddd -> '***-**-' + last four; other shapes '****'."""
    c = col(c)
    return _keep_null(c, F.when(matches(c, SSN_DASHED), F.concat(F.lit("***-**-"), F.substring(c, -4, 4)))
                      .otherwise(F.lit(FULL_MASK)))


def ssn_hidden(c: str | Column) -> Column:
    """Every digit hidden: '***-**-****'."""
    c = col(c)
    return _keep_null(c, F.lit("***-**-****"))


def email_first_char(c: str | Column) -> Column:
    """local@domain -> first character, '****@', domain; other shapes '****'."""
    c = col(c)
    return _keep_null(c, F.when(c.rlike(EMAIL_PARTS), F.regexp_replace(c, EMAIL_PARTS, "$1****@$2"))
                      .otherwise(F.lit(FULL_MASK)))


def phone_last_group(c: str | Column) -> Column:
    """'+cc g1 g2 ... gn' -> '+cc **** gn'; other shapes '****'."""
    c = col(c)
    return _keep_null(c, F.when(c.rlike(PHONE_GROUPS), F.regexp_replace(c, PHONE_GROUPS, "+$1 **** $2"))
                      .otherwise(F.lit(FULL_MASK)))


def hidden(c: str | Column) -> Column:
    """'****' unless NULL."""
    c = col(c)
    return _keep_null(c, F.lit(FULL_MASK))


def ssn_partial(c: str | Column) -> Column:
    """NULL or '' -> NULL, else 'XXX-XX-' + last four of the trimmed value."""
    return mask_ssn(c)


# Masks of a role over a value; ``own`` says whether the row belongs to the viewer.
CUSTOMER_PHONE_MASK = "**********"


def mask_ssn_by_role(c: str | Column, role: str | None) -> Column:
    """Manager: clear. Agent: last four. Customer: every digit hidden, even their own."""
    c = col(c)
    if role == "MANAGER":
        return c
    if role == "AGENT":
        return ssn_last_four(c)
    if role == "CUSTOMER":
        return ssn_hidden(c)
    return hidden(c)


def mask_email_by_role(c: str | Column, own: Column, role: str | None) -> Column:
    """Manager: clear. Agent: first character and domain. Customer: own clear, others
    as an agent sees them."""
    c = col(c)
    if role == "MANAGER":
        return c
    if role == "AGENT":
        return email_first_char(c)
    if role == "CUSTOMER":
        return F.when(own, c).otherwise(email_first_char(c))
    return hidden(c)


def mask_phone_by_role(c: str | Column, own: Column, role: str | None) -> Column:
    """Manager: clear. Agent: country code and last group. Customer: own clear, others
    fully hidden."""
    c = col(c)
    if role == "MANAGER":
        return c
    if role == "AGENT":
        return phone_last_group(c)
    if role == "CUSTOMER":
        return F.when(own | c.isNull(), c).otherwise(F.lit(CUSTOMER_PHONE_MASK))
    return hidden(c)
