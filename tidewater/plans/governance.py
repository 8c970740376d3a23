"""Governed access: row rules by role and ownership, and masks for personal data.

A principal is resolved once from the (small) user mapping; its role and mapped id
become literals in the row filter, so the filter is pushed into the table scan. Region
rules read the role's mapping rows. Masking is applied after the row rule, before any
user query sees the data. Masking is not access control: enforcement of who may read
the underlying files belongs to the deployment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater import tables
from tidewater.functions import masks as M
from tidewater.plans import kpi
from tidewater.plans.curated import CuratedBuild
from tidewater.plans.quality import GOLD_CLAIM_VIEW, GoldBuild

ROLES = ("MANAGER", "AGENT", "CUSTOMER")
ALL_REGIONS = "ALL"
UNMASKED_ROLE = "ADMIN_ROLE"


@dataclass(frozen=True)
class Principal:
    user_name: str | None
    role: str | None
    mapped_id: str | None

    @property
    def sees_nothing(self) -> bool:
        if self.role not in ROLES:
            return True
        return self.role in ("AGENT", "CUSTOMER") and self.mapped_id is None


def resolve_principal(user_access: DataFrame, user_name: str) -> Principal:
    """Look up one user (user names are unique); unknown users get no role."""
    rows = (user_access.filter(F.col("user_name") == F.lit(user_name))
            .select(F.upper("role_type").alias("role"), "mapped_id").limit(2).collect())
    if len(rows) != 1:
        return Principal(user_name, None, None)
    return Principal(user_name, rows[0]["role"], rows[0]["mapped_id"])


def _none(df: DataFrame) -> DataFrame:
    return df.filter(F.lit(False))


def visible_policies(policies: DataFrame, p: Principal) -> DataFrame:
    if p.sees_nothing:
        return _none(policies)
    if p.role == "MANAGER":
        return policies
    key = "agent_id" if p.role == "AGENT" else "customer_id"
    return policies.filter(F.col(key) == F.lit(p.mapped_id))


def visible_claims(claims: DataFrame, policies: DataFrame, p: Principal) -> DataFrame:
    if p.sees_nothing:
        return _none(claims)
    if p.role == "MANAGER":
        return claims
    if p.role == "CUSTOMER":
        return claims.filter(F.col("customer_id") == F.lit(p.mapped_id))
    book = policies.filter(F.col("agent_id") == F.lit(p.mapped_id)).select("policy_number")
    return claims.join(book, "policy_number", "left_semi")


def visible_customers(customers: DataFrame, policies: DataFrame, p: Principal) -> DataFrame:
    if p.sees_nothing:
        return _none(customers)
    if p.role == "MANAGER":
        return customers
    if p.role == "CUSTOMER":
        return customers.filter(F.col("customer_id") == F.lit(p.mapped_id))
    holders = policies.filter(F.col("agent_id") == F.lit(p.mapped_id)).select("customer_id")
    return customers.join(holders, "customer_id", "left_semi")


def visible_agents(agents: DataFrame, p: Principal) -> DataFrame:
    if p.sees_nothing or p.role == "CUSTOMER":
        return _none(agents)
    if p.role == "MANAGER":
        return agents
    return agents.filter(F.col("agent_id") == F.lit(p.mapped_id))


def mask_contacts(df: DataFrame, p: Principal, owner: str = "customer_id") -> DataFrame:
    """Masks of the user-facing views: managers clear, agents partial, customers see
    their own contact details and no national id digits."""
    own = F.col(owner) == F.lit(p.mapped_id) if p.mapped_id is not None else F.lit(False)
    return df.withColumns({"ssn": M.mask_ssn_by_role("ssn", p.role),
                           "email": M.mask_email_by_role("email", own, p.role),
                           "phone": M.mask_phone_by_role("phone", own, p.role)})


# ---- role and region governed views -----------------------------------------------------

def filter_by_region(df: DataFrame, region_access: DataFrame, role: str, column: str = "agency_region") -> DataFrame:
    """Rows whose region is mapped to ``role`` (exact match); 'ALL' keeps every row; a
    role with no mapping sees nothing."""
    mapped = region_access.filter(F.col("role_name") == F.lit(role)).select(F.col("allowed_region").alias(column))
    if not mapped.filter(F.col(column) == F.lit(ALL_REGIONS)).isEmpty():
        return df
    return df.join(mapped, column, "left_semi").select(*df.columns)


def mask_pii(df: DataFrame, role: str) -> DataFrame:
    """Every role but the admin: SSN partly masked, email and phone hidden."""
    if role == UNMASKED_ROLE:
        return df
    return df.withColumns({"ssn": M.ssn_partial("ssn"), "email": M.hidden("email"), "phone": M.hidden("phone")})


def secure_view(df: DataFrame, region_access: DataFrame, role: str, name: str | None = None) -> DataFrame:
    """Row rule, then masks; same schema for every role. Optionally registered as a
    temporary view for SQL users."""
    out = mask_pii(filter_by_region(df, region_access, role), role).select(*df.columns)
    if name:
        out.createOrReplaceTempView(name)
    return out


# ---- jobs over a data folder -------------------------------------------------------------

def _principal(spark: SparkSession, data_dir: str, user_name: str) -> Principal:
    return resolve_principal(tables.user_access(spark, data_dir), user_name)


POLICY_VIEW = ["policy_number", "customer_id", "agent_id", "policy_type", "effective_date", "expiration_date",
               "annual_premium", "policy_status", "renewal_flag", "payment_frequency"]
ADDRESS_VIEW = ["customer_id", "street_address", "city", "state", "zip"]
CUSTOMER_VIEW = ["customer_id", "first_name", "last_name", "ssn", "marital_status", "email", "phone"]


def policies_for_user(spark: SparkSession, data_dir: str, user_name: str = "AGT_USER_00042") -> DataFrame:
    p = _principal(spark, data_dir, user_name)
    return visible_policies(GoldBuild(spark, data_dir).policies(), p).select(*POLICY_VIEW)


def claims_for_user(spark: SparkSession, data_dir: str, user_name: str = "CUST_CIN0000000001") -> DataFrame:
    p = _principal(spark, data_dir, user_name)
    b = GoldBuild(spark, data_dir)
    return visible_claims(b.claims(), b.policies(), p).select(*GOLD_CLAIM_VIEW)


def customers_for_user(spark: SparkSession, data_dir: str, user_name: str = "AGT_USER_00042") -> DataFrame:
    p = _principal(spark, data_dir, user_name)
    b = GoldBuild(spark, data_dir)
    return mask_contacts(visible_customers(b.customers(), b.policies(), p), p).select(*CUSTOMER_VIEW)


def addresses_for_user(spark: SparkSession, data_dir: str, user_name: str = "AGT_USER_00042") -> DataFrame:
    """Addresses follow their customers: who may see a customer sees the address too."""
    p = _principal(spark, data_dir, user_name)
    b = GoldBuild(spark, data_dir)
    return visible_customers(b.addresses(), b.policies(), p).select(*ADDRESS_VIEW)


def agents_for_user(spark: SparkSession, data_dir: str, user_name: str = "AGT_USER_00042") -> DataFrame:
    p = _principal(spark, data_dir, user_name)
    return visible_agents(GoldBuild(spark, data_dir).agents(), p).select("agent_id", "agency_name", "agency_region")


def policies_full_for_role(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    view = CuratedBuild(spark, data_dir).policies_full()
    return secure_view(view, tables.region_access(spark, data_dir), role)


def policies_full_as_analyst(spark: SparkSession, data_dir: str) -> DataFrame:
    return policies_full_for_role(spark, data_dir, "ANALYST_ROLE")


def policies_full_as_region_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    return policies_full_for_role(spark, data_dir, "REGION_AGENT_CENTRAL")


def agent_contact_quality_as_role(spark: SparkSession, data_dir: str, role: str) -> DataFrame:
    """Contact quality per agent through the governed (masked, region-filtered) data;
    it reads stored flags only, so masking cannot change it."""
    governed = secure_view(CuratedBuild(spark, data_dir).validated_policies, tables.region_access(spark, data_dir), role)
    return kpi.agent_contact_quality_table(governed)


def agent_contact_quality_as_analyst(spark: SparkSession, data_dir: str) -> DataFrame:
    return agent_contact_quality_as_role(spark, data_dir, "ANALYST_ROLE")




def governed_policies_full_sql(role: str) -> str:
    """Reference SQL (DuckDB) for the flat policy view as ``role`` sees it, over a
    ``policies_full`` view and the region mapping."""
    masked = "" if role == UNMASKED_ROLE else """
      CASE WHEN ssn IS NULL OR ssn = '' THEN NULL ELSE 'XXX-XX-' || right(trim(ssn), 4) END AS ssn,
      CASE WHEN email IS NULL THEN NULL ELSE '****' END AS email,
      CASE WHEN phone IS NULL THEN NULL ELSE '****' END AS phone,"""
    cols = ("policy_number, customer_id, first_name, last_name, customer_full_name, {pii} marital_status, address, "
            "city, state, zip, policy_type, effective_date, expiration_date, annual_premium, payment_frequency, "
            "renewal_flag, policy_status, policy_term_days, premium_per_month, is_active, agent_id, agency_name, "
            "agency_region")
    pii = masked if masked else "ssn, email, phone,"
    return f"""
SELECT {cols.format(pii=pii)} FROM policies_full
WHERE EXISTS (SELECT 1 FROM region_access r WHERE r.role_name = '{role}'
              AND (r.allowed_region = 'ALL' OR r.allowed_region = policies_full.agency_region))
"""
