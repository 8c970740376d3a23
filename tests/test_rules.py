"""Column rules on small hand-built rows, odd values included.

All personal values below (SSNs, emails, phones) are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.functions import checks as V
from tidewater.functions import derive as D
from tidewater.functions import masks as M
from tidewater.functions import repair as R


def one(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_repair_ssn(spark):
    assert one(spark, ["123456789", " 123456789 ", "12345678", "123-45-6789", None, ""], R.repair_ssn("v")) == [
        "123-45-6789", "123-45-6789", "12345678", "123-45-6789", None, ""]


def test_repair_email_puts_at_before_every_domain(spark):
    vals = [" A.B@Example.com ", "abexample.com", "a@mail.example.com", "", None, "x@example.net"]
    assert one(spark, vals, R.repair_email("v")) == [
        "a.b@example.com", "ab@example.com", "a@mail.@example.com", None, None, "x@example.net"]
    assert one(spark, vals + ["invalid", "a@b"], R.email_repairable_or_valid("v")) == [
        True, True, True, False, False, True, False, False]


def test_postal_code_repair_pads_cuts_and_reads_letter_o(spark):
    vals = ["110-0O5", "1234", "1234567", "-", "  ", None, "ABC", "56001-1234"]
    fixed = one(spark, vals, R.repair_postal_code("v"))
    assert fixed == ["110005", "001234", "123456", "000000", None, None, "000ABC", "560011"]
    df = spark.createDataFrame([(v,) for v in fixed], "v string")
    assert [r[0] for r in df.select(R.is_postal_code_valid("v")).collect()] == [
        True, True, True, True, False, False, False, True]


def test_state_alias(spark):
    assert one(spark, [" up ", "UP", "Uttar Pradesh", "Kerala ", None], R.map_aliases("v")) == [
        "Uttar Pradesh", "Uttar Pradesh", "Uttar Pradesh", "Kerala", None]


def test_lenient_and_strict_dates(spark):
    vals = ["2024/02/03", " 2024-02-03", "2024-02-30", "02/03/2024", "2024-2-3", "2024", "2024-02-03 junk", None]
    assert one(spark, vals, R.parse_date_lenient("v")) == [
        dt.date(2024, 2, 3), dt.date(2024, 2, 3), None, None, dt.date(2024, 2, 3), None, None, None]
    assert one(spark, vals, R.parse_date_strict("v")) == [None, None, None, None, None, None, None, None]
    assert one(spark, ["2024-02-03"], R.parse_date_strict("v")) == [dt.date(2024, 2, 3)]


def test_timestamps(spark):
    vals = ["2024-01-02 03:04:05", "2024-01-02T03:04:05", "2024-01-02 03:04:05.5", "2024/01/02 03:04:05",
            "unknown", "2024-02-30 00:00:00", None]
    assert one(spark, vals, R.parse_timestamp("v")) == [
        dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(2024, 1, 2, 3, 4, 5, 500000),
        None, None, None, None]


def test_amounts(spark):
    vals = ["1,234.50", " -900 ", "$12", "abc", "12d", "NaN", "", None, ".5"]
    assert one(spark, vals, R.parse_amount("v")) == [1234.5, -900.0, None, None, None, None, None, None, 0.5]
    assert one(spark, vals, R.parse_amount("v", absolute=True))[1] == 900.0
    assert one(spark, vals, R.premium_flag("v")) == [True, False, True, True, True, True, False, False, True]
    assert one(spark, ["12.345", "12.344", "1,000", " 5", "99999999999"], R.parse_decimal("v", 12, 2)) == [
        Decimal("12.35"), Decimal("12.34"), None, None, None]


def test_validators(spark):
    assert one(spark, ["a.b@x.io", " a@x.io", "a@x", "", None, "a@x.c0m"], V.validate_email("v")) == [
        True, False, False, False, False, False]
    assert one(spark, ["(555) 555-1234", "1-555-555-1234", "+91 98540 39559", "12345", None],
               V.validate_phone("v")) == [True, True, False, False, False]
    assert one(spark, [" 12345 ", "12345-6789", "1234", "123456", None], V.validate_zip("v")) == [
        True, True, False, False, False]
    assert one(spark, [" 123-45-6789", "123456789", "", None], V.validate_ssn("v")) == [True, False, False, False]
    assert one(spark, [" 123-45-6789 ", "", None, "12"], V.mask_ssn("v")) == ["XXX-XX-6789", None, None, "XXX-XX-12"]


def test_error_codes_skip_unknown_rules(spark):
    df = spark.createDataFrame([(True, False), (None, False), (True, True), (None, None)], "a boolean, b boolean")
    codes = [r[0] for r in df.select(V.validation_errors([("A", F.col("a")), ("B", F.col("b"))])).collect()]
    assert codes == ["B", "B", "", ""]
    rec = [r[0] for r in df.select(V.is_valid_record([F.col("a"), F.col("b")])).collect()]
    assert rec == [False, False, True, None]


def test_derived_measures(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 1), dt.datetime(2024, 1, 2, 10, 59), Decimal("100.00"), Decimal("80.00"))],
        "d date, t timestamp_ntz, inc decimal(14,2), paid decimal(14,2)")
    r = df.select(D.claim_response_time_hrs("d", "t"), D.paid_to_incurred_ratio("paid", "inc"),
                  D.severity_bucket("inc"), D.premium_per_month(F.lit(Decimal("100.00")))).collect()[0]
    assert r[0] == Decimal("34.00") and r[1] == Decimal("0.8000") and r[2] == "LOW" and r[3] == Decimal("8.33")
    z = spark.createDataFrame([(Decimal("0.00"),)], "x decimal(14,2)")
    assert z.select(D.paid_to_incurred_ratio("x", "x")).collect()[0][0] is None
    bands = one(spark, [Decimal(v) for v in ("4999.99", "5000", "19999.99", "20000", "50000")],
                D.severity_bucket("v"), "v decimal(14,2)")
    assert bands == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "CRITICAL"]


@pytest.mark.parametrize("fn,vals,want", [
    (M.ssn_last_four, ["123-45-6789", "123456789", None], ["***-**-6789", "****", None]),
    (M.email_first_char, ["jane.doe@example.com", "bad", "a@b@c", None], ["j****@example.com", "****", "****", None]),
    (M.phone_last_group, ["+91 98540 39559", "+1 555 123 4567", "(555) 555-1234", None],
     ["+91 **** 39559", "+1 **** 4567", "****", None]),
    (M.ssn_hidden, ["123-45-6789", None], ["***-**-****", None]),
    (M.hidden, ["x", None], ["****", None]),
])
def test_masks(spark, fn, vals, want):
    assert one(spark, vals, fn("v")) == want


def test_role_masks(spark):
    df = spark.createDataFrame([("123-45-6789", "jane@example.com", "+91 98540 39559", True),
                                ("123-45-6789", "joe@example.com", "+91 98540 39559", False)],
                               "ssn string, email string, phone string, own boolean")
    own = F.col("own")
    cust = df.select(M.mask_ssn_by_role("ssn", "CUSTOMER"), M.mask_email_by_role("email", own, "CUSTOMER"),
                     M.mask_phone_by_role("phone", own, "CUSTOMER")).collect()
    assert tuple(cust[0]) == ("***-**-****", "jane@example.com", "+91 98540 39559")
    assert tuple(cust[1]) == ("***-**-****", "j****@example.com", "**********")
    mgr = df.select(M.mask_ssn_by_role("ssn", "MANAGER"), M.mask_email_by_role("email", own, "MANAGER")).collect()
    assert tuple(mgr[1]) == ("123-45-6789", "joe@example.com")
