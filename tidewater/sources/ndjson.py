"""Claim NDJSON: one text line per row -> one semi-structured record per claim object.

Each line is parsed once, strictly (duplicate keys, single quotes, bare control
characters and cut-off text all fail). A line holding an object yields one record; a
line holding a non-empty array of objects yields one record per element. Every other
line is quarantined with its lineage so it can be inspected and replayed. The work is a
narrow projection over the scan: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.jsontext import field_text, raw_text
from tidewater.tables import CLAIM_FIELDS

# Fields read from the top level of a claim object, and from its address object.
TOP_LEVEL_FIELDS = ["claim_id", "policy_number", "customer_id", "claim_type", "incident_date",
                    "fnol_datetime", "status", "report_channel", "total_incurred", "total_paid"]
ADDRESS_FIELDS = ["state", "city", "zip"]

# Stands behind each line while it is parsed, to show that the parser came to its end.
_END = "end-of-line-6f1d"


def _closed(line: Column) -> Column:
    """The line as first element of an array whose second is the end mark.

    The parser ignores what follows a complete value; here such text either breaks the
    array or keeps the mark from the second place.
    """
    return F.when(~line.contains(_END), F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{_END}"]'))))


def _records(v: Column, line: Column) -> Column:
    """Array of claim objects held by a parsed line, or NULL when it holds none. A
    parsed line is an object or an array by its first character; only array elements
    need their type looked up."""
    first = F.substring(F.regexp_replace(line, r"\A\s+", ""), 1, 1)
    elems = F.try_variant_get(v, "$", "array<variant>")
    all_objects = F.forall(elems, lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    return (F.when(v.isNull(), F.lit(None))
            .when(first == F.lit("{"), F.array(v))
            .when((first == F.lit("[")) & (F.size(elems) > 0) & all_objects, elems))


def with_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``__records`` (array<variant> or NULL) to each line row."""
    closed = lines.withColumn("__closed", _closed(F.col(line_col)))
    whole = F.try_variant_get("__closed", "$[1]", "string") == F.lit(_END)
    parsed = closed.withColumn("__v", F.when(whole, F.try_variant_get("__closed", "$[0]", "variant")))
    return parsed.withColumn("__records", _records(F.col("__v"), F.col(line_col))).drop("__v", "__closed")


def explode_records(parsed: DataFrame) -> DataFrame:
    """One row per record of the lines that ``with_records`` parsed."""
    out = parsed.select(F.posexplode("__records").alias("_element_index", "raw_data"), "_source_file", "_row_number", "_loaded_at")
    return out.select("raw_data", "_source_file", "_row_number", F.col("_element_index").cast("int"), "_loaded_at")


def load_claim_records(lines: DataFrame, line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """Records of the loadable lines: ``raw_data variant`` plus lineage and
    ``_element_index`` (0-based position in the line's array). ``keep_line`` also keeps
    each record's own source text as ``__line`` for ``flatten_claims``: the line for an
    object line, the element's JSON text for an array line (only those are re-read)."""
    lineage = [c for c in lines.columns if c != line_col]
    r = with_records(lines, line_col).filter(F.col("__records").isNotNull())
    if not keep_line:
        return explode_records(r)
    line = F.col(line_col)
    is_array = F.substring(F.regexp_replace(line, r"\A\s+", ""), 1, 1) == F.lit("[")
    texts = F.when(is_array, F.from_json(line, "array<string>")).otherwise(F.array(line))
    texts = F.coalesce(texts, F.array_repeat(line, F.size("__records")))
    zipped = F.arrays_zip(F.col("__records").alias("v"), texts.alias("t"))
    out = r.select(F.posexplode(zipped).alias("_element_index", "__rec"), *lineage)
    return out.select(F.col("__rec.v").alias("raw_data"), "_source_file", "_row_number",
                      F.col("_element_index").cast("int"), "_loaded_at", F.col("__rec.t").alias("__line"))


def quarantine_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that yield no record, unchanged."""
    return with_records(lines, line_col).filter(F.col("__records").isNull()).drop("__records")


def split_claim_lines(lines: DataFrame, line_col: str = "line", keep_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(records, quarantined)`` of a set of lines."""
    return load_claim_records(lines, line_col, keep_line), quarantine_lines(lines, line_col)


def flatten_claims(records: DataFrame, address_key: str = "address") -> DataFrame:
    """The 13 text fields of each record (address fields from ``address_key``).

    Each field is read from the variant once, in its own projection, and then turned
    into plain text; the source text (``__line``, when kept) restores signed zeros and
    the digits of very large and very small numbers."""
    v = F.col("raw_data")
    paths = {f: f"$.{f}" for f in TOP_LEVEL_FIELDS}
    paths.update({f: f"$.{address_key}.{f}" for f in ADDRESS_FIELDS})
    keep = ["raw_data", "_source_file", "_row_number", "_element_index", "_loaded_at"]
    has_line = "__line" in records.columns
    staged = records.select(*keep, *(["__line"] if has_line else []),
                            *[raw_text(v, p).alias(f"__t_{f}") for f, p in paths.items()])
    text = F.col("__line") if has_line else None
    return staged.select(*[field_text(v, paths[f], text, F.col(f"__t_{f}")).alias(f) for f in CLAIM_FIELDS],
                         "_source_file", "_row_number", "_element_index", "_loaded_at")
