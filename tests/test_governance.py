"""Access rules and masks per role. User names and ids below are made up for the test."""

import pytest
from pyspark.sql import functions as F

from tidewater.plans import governance as G


@pytest.fixture(scope="module")
def mapping(spark):
    return spark.createDataFrame([
        ("boss", "MANAGER", None), ("boss2", "manager", None), ("ann", "AGENT", "A1"), ("nobody", "AGENT", None),
        ("idle", "AGENT", "A9"), ("cat", "CUSTOMER", "C1"), ("aud", "AUDITOR", None)],
        "user_name string, role_type string, mapped_id string")


@pytest.fixture(scope="module")
def book(spark):
    policies = spark.createDataFrame([("P1", "C1", "A1"), ("P2", "C2", "A1"), ("P3", "C3", "A2")],
                                     "policy_number string, customer_id string, agent_id string")
    claims = spark.createDataFrame([("K1", "P1", "C1"), ("K2", "P3", "C1"), ("K3", "P3", "C3"), ("K4", None, "C2")],
                                   "claim_id string, policy_number string, customer_id string")
    customers = spark.createDataFrame([("C1", "123-45-6789", "cat@example.com", "+91 98540 39559"),
                                       ("C2", "bad", "x", "(555) 555-0100"), ("C3", None, None, None)],
                                      "customer_id string, ssn string, email string, phone string")
    agents = spark.createDataFrame([("A1", "North"), ("A2", "East")], "agent_id string, agency_region string")
    return policies, claims, customers, agents


def ids(df, col):
    return sorted(r[0] for r in df.select(col).collect())


@pytest.mark.parametrize("user,want", [("boss", ["P1", "P2", "P3"]), ("boss2", ["P1", "P2", "P3"]),
                                       ("ann", ["P1", "P2"]), ("cat", ["P1"]), ("nobody", []), ("idle", []),
                                       ("aud", []), ("ghost", [])])
def test_visible_policies(mapping, book, user, want):
    p = G.resolve_principal(mapping, user)
    assert ids(G.visible_policies(book[0], p), "policy_number") == want


@pytest.mark.parametrize("user,want", [("boss", ["K1", "K2", "K3", "K4"]), ("ann", ["K1"]), ("cat", ["K1", "K2"]),
                                       ("nobody", [])])
def test_visible_claims(mapping, book, user, want):
    p = G.resolve_principal(mapping, user)
    assert ids(G.visible_claims(book[1], book[0], p), "claim_id") == want


def test_customer_masks_by_role(mapping, book):
    ann = G.resolve_principal(mapping, "ann")
    rows = {r["customer_id"]: r for r in G.mask_contacts(G.visible_customers(book[2], book[0], ann), ann).collect()}
    assert sorted(rows) == ["C1", "C2"]
    assert (rows["C1"]["ssn"], rows["C1"]["email"], rows["C1"]["phone"]) == ("***-**-6789", "c****@example.com",
                                                                          "+91 **** 39559")
    assert (rows["C2"]["ssn"], rows["C2"]["email"], rows["C2"]["phone"]) == ("****", "****", "****")
    cat = G.resolve_principal(mapping, "cat")
    own = G.mask_contacts(G.visible_customers(book[2], book[0], cat), cat).collect()
    assert [(r["ssn"], r["email"]) for r in own] == [("***-**-****", "cat@example.com")]


def test_agents_visible(mapping, book):
    assert ids(G.visible_agents(book[3], G.resolve_principal(mapping, "ann")), "agent_id") == ["A1"]
    assert ids(G.visible_agents(book[3], G.resolve_principal(mapping, "cat")), "agent_id") == []
    assert ids(G.visible_agents(book[3], G.resolve_principal(mapping, "boss")), "agent_id") == ["A1", "A2"]


def test_region_rule_and_masks(spark, book):
    regions = spark.createDataFrame([("ADMIN_ROLE", "ALL"), ("R", "North"), ("R", "Nowhere")],
                                    "role_name string, allowed_region string")
    df = book[2].join(spark.createDataFrame([("C1", "North"), ("C2", "north"), ("C3", None)],
                                            "customer_id string, agency_region string"), "customer_id")
    assert ids(G.secure_view(df, regions, "R"), "customer_id") == ["C1"]
    assert G.secure_view(df, regions, "UNKNOWN").count() == 0
    admin = G.secure_view(df, regions, "ADMIN_ROLE")
    assert sorted(r["ssn"] or "" for r in admin.collect()) == ["", "123-45-6789", "bad"]
    masked = {r["customer_id"]: r for r in G.secure_view(df, regions, "R").collect()}
    assert (masked["C1"]["ssn"], masked["C1"]["email"]) == ("XXX-XX-6789", "****")


def test_region_agent_sees_only_mapped_regions(spark, sf0001):
    rows = G.policies_full_as_region_agent(spark, sf0001)
    assert set(r[0] for r in rows.select("agency_region").distinct().collect()) <= {"North", "East"}
    assert rows.filter(F.col("email").isNotNull() & (F.col("email") != "****")).count() == 0
