"""Reading fields of semi-structured (variant) records as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field_text(v: str | Column, path: str, source_text: Column | None = None,
               as_text: Column | None = None) -> Column:
    """The value at ``path`` as text: strings as is, numbers as plain decimal text
    (no exponent, no trailing fractional zeros), JSON null or a missing path as NULL.

    Parsed decimals already print plainly; only numbers stored as floating point (from
    exponent notation) print with an exponent or a trailing '.0', so the type is looked
    up for those values alone. A parsed zero keeps no sign; when the record's source
    text is given, a zero written with a minus sign under this key reads back as '-0',
    and a floating-point number keeps all digits it was written with.
    ``as_text`` may pass in ``raw_text(v, path)`` computed in an earlier projection, so
    the variant is walked once per field.
    """
    v = F.col(v) if isinstance(v, str) else v
    as_text = raw_text(v, path) if as_text is None else as_text
    floaty = as_text.contains("E") | as_text.endswith(".0")
    elem = F.try_variant_get(v, path, "variant")
    is_float = floaty & F.schema_of_variant(elem).isin("DOUBLE", "FLOAT")
    as_dec = elem.try_cast("decimal(38,18)").cast("string")
    plain = F.regexp_replace(F.regexp_replace(as_dec, r"(\.[0-9]*?)0+\z", "$1"), r"\.\z", "")
    out = F.when(is_float & as_dec.isNotNull(), plain)
    if source_text is not None:
        key = path.rsplit(".", 1)[-1]
        signed_zero = source_text.rlike('"' + key + r'"\s*:\s*-0(?:\.0*)?(?:[eE][+-]?[0-9]+)?\s*[,}\]]')
        written = F.regexp_extract(source_text, '"' + key + r'"\s*:\s*(-?[0-9][-+0-9.eE]*)', 1)
        # The same key may occur elsewhere in the record: the number found must be the parsed one.
        exact = F.transform(F.array(written), lambda t: F.when(t.try_cast("double") == as_text.try_cast("double"), plain_number(t)))[0]
        out = (F.when((as_text == F.lit("0")) & signed_zero, F.lit("-0"))
               .when(is_float, F.coalesce(exact, plain, as_text)))
    return out.otherwise(as_text)


def plain_number(number: Column) -> Column:
    """A JSON number's text without exponent, leading zeros or trailing fractional zeros.

    NULL for exponents that no floating-point number has.
    """
    def part(n: int) -> Column:
        return F.regexp_extract(number, r"\A(-?)([0-9]+)(?:\.([0-9]+))?(?:[eE]([-+]?[0-9]+))?\z", n)

    exponent = F.when(part(4) == "", 0).otherwise(part(4).try_cast("int"))
    point = F.length(part(2)) + exponent
    before = F.greatest(F.lit(1) - point, F.lit(0))
    digits = F.concat(F.repeat(F.lit("0"), before), part(2), part(3), F.repeat(F.lit("0"), F.greatest(exponent, F.lit(0))))
    text = F.concat(F.substring(digits, F.lit(1), point + before), F.lit("."), F.substring(digits, point + before + 1, F.length(digits)))
    return F.when(F.abs(exponent) < 1000, F.concat(part(1), F.regexp_replace(text, r"\A0+(?=[0-9])|\.?0*\z", "")))


def raw_text(v: Column, path: str) -> Column:
    """The value at ``path`` cast to text by the variant itself."""
    return F.try_variant_get(v, path, "string")
