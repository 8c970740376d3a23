"""Raw profiles report every named check and agree with the one-pass check counts; reports on
cleaned tables agree with those tables."""

from tidewater.plans import quality

RAW_POLICY_CHECKS = {
    "TOTAL_ROWS", "NULL_POLICY_NUMBER", "NULL_CUSTOMER_ID", "DUPLICATE_POLICY_NUMBER", "SSN_BAD_FORMAT",
    "EMAIL_WHITESPACE", "EMAIL_MISSING_OR_INVALID", "PHONE_MISSING", "CITY_WHITESPACE", "STATE_WHITESPACE",
    "ZIP_MISSING", "ZIP_NON_NUMERIC", "EFFECTIVE_DATE_SLASH", "EFFECTIVE_DATE_DASH", "EXPIRATION_DATE_SLASH",
    "EXPIRATION_DATE_DASH", "PREMIUM_HAS_COMMA", "PREMIUM_MISSING", "PREMIUM_NEGATIVE", "RENEWAL_FLAG_VALUES",
    "POLICY_TYPE_VALUES", "POLICY_STATUS_VALUES", "PAYMENT_FREQ_VALUES", "MARITAL_STATUS_VALUES",
    "AGENCY_REGION_VALUES", "STATE_VALUES", "BAD_ZIP_SAMPLES", "BAD_SSN_SAMPLES", "EXPIRY_BEFORE_EFFECTIVE",
}
RAW_CLAIM_CHECKS = {
    "TOTAL_ROWS", "DUPLICATE_CLAIM_ID", "DUPLICATE_CLAIM_ROWS", "NULL_CLAIM_ID", "NULL_POLICY_NUMBER",
    "NULL_CUSTOMER_ID", "ZIP_MISSING", "ZIP_NON_NUMERIC", "BAD_ZIP_SAMPLES", "INCIDENT_DATE_SLASH",
    "INCIDENT_DATE_DASH", "STATE_VALUES", "STATUS_VALUES", "CLAIM_TYPE_VALUES", "CHANNEL_VALUES",
    "INCURRED_MISSING", "PAID_MISSING", "INCURRED_NEGATIVE", "PAID_NEGATIVE", "PAID_EXCEEDS_INCURRED",
    "ORPHAN_CLAIMS",
}


def names(df):
    return {r[0] for r in df.select("check_name").distinct().collect()}


def counts(df):
    return {r["check_name"]: r["cnt"] for r in df.filter("kind = 'count'").collect()}


def test_raw_policy_profile(spark, sf0001):
    report = quality.profile_raw_policies(spark, sf0001)
    assert RAW_POLICY_CHECKS <= names(report)
    one_pass = {r["check_name"]: r["cnt"] for r in quality.raw_policy_check_counts(spark, sf0001).collect()}
    assert {k: v for k, v in counts(report).items() if k in one_pass} == one_pass


def test_raw_claim_profile(spark, sf0001):
    report = quality.profile_raw_claims(spark, sf0001)
    assert RAW_CLAIM_CHECKS <= names(report)
    one_pass = {r["check_name"]: r["cnt"] for r in quality.raw_claim_check_counts(spark, sf0001).collect()}
    assert {k: v for k, v in counts(report).items() if k in one_pass} == one_pass


def test_cleaning_effect_counts_each_column(spark):
    before = spark.createDataFrame([("tx", "5", 1), (" TX ", "x", 2), (" ", None, 3), (None, "-7", 4)], "state string, paid string, _row_number long")
    after = spark.createDataFrame([("TX", 5, True), ("TX", None, False), (None, None, None), (None, -7, False)], "state string, paid int, is_paid boolean")
    found = {r["column_name"]: tuple(r)[1:] for r in quality.cleaning_effect(before, after).collect()}
    assert found == {
        "state": ("string", 4, 2, 2, 2, 1, None, None, None, None),
        "paid": ("int", 4, 3, 2, 3, 2, None, None, "-7", "5"),
        "is_paid": ("boolean", 4, None, 3, None, 2, 1, 2, None, None),
    }
    assert {r["row_count"] for r in quality.cleaning_effect(before.limit(0), after.limit(0)).collect()} == {0}


def test_gold_integrity_law(spark, sf0001):
    c = {r["check_name"]: r["cnt"] for r in quality.verify_gold_integrity(spark, sf0001).collect()}
    assert c["claims_with_policy"] + c["claims_orphan"] == c["claims_rows"]
    assert quality.claims_with_policy(spark, sf0001).count() == c["claims_with_policy"]
    assert quality.unmatched_claims(spark, sf0001).count() == c["claims_orphan"]
