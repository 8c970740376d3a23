"""Policy versions, claims by age, segments and schema changes against SQL or brute force."""

import json

import pytest

from tests.helpers import  rows_of
from tidewater.plans import governance


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("user", ["AGT_USER_00042", "CUST_CIN0000000001", "nobody"])
def test_addresses_follow_customers(spark, sf0001, user):
    seen = rows_of(governance.addresses_for_user(spark, sf0001, user), ["customer_id"])
    assert seen == rows_of(governance.customers_for_user(spark, sf0001, user), ["customer_id"])


def types_by_walking(records):
    """Field types and counts of parsed JSON objects."""
    found = {}

    def walk(prefix, value):
        for key, v in value.items():
            kind = {str: "string", bool: "boolean", dict: "object", list: "array", int: "number", float: "number"}.get(type(v))
            if kind:
                found.setdefault(prefix + key, {}).setdefault(kind, 0)
                found[prefix + key][kind] += 1
            if kind == "object":
                walk(prefix + key + ".", v)

    for record in records:
        walk("", record)
    return found
