"""Upserts on immutable files: a full outer join of target and source by key.

Matched keys take the source values (NULLs included), new keys are inserted, and
untouched target rows pass through unchanged. The result is a new DataFrame that the
caller writes to a new location; nothing is updated in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, keys: list[str],
           on_insert: dict[str, Column] | None = None,
           on_update: dict[str, Column] | None = None,
           keep_on_update: list[str] | None = None,
           newer: Callable[[Column, Column], Column] | None = None, newer_by: str | None = None) -> DataFrame:
    """Merge ``source`` (unique per key) into ``target``.

    ``on_insert`` / ``on_update`` give column values for inserted / matched rows, written
    over ``source`` columns. ``keep_on_update`` columns keep the target's value on a match.
    With ``newer``, a matched row is replaced only where ``newer(source value, target value)`` of
    the column ``newer_by`` is true. Output columns follow ``target``'s schema.
    """
    on_insert = on_insert or {}
    on_update = on_update or {}
    keep = set(keep_on_update or [])
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in cols], F.lit(True).alias("t__present"))
    src_cols = source.columns
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in src_cols], F.lit(True).alias("s__present"))
    cond = [F.col(f"t__{k}") == F.col(f"s__{k}") for k in keys]
    j = t.join(s, on=cond, how="full_outer")
    in_s = F.col("s__present").isNotNull()
    in_t = F.col("t__present").isNotNull()
    replaces = in_s if newer is None else in_s & newer(F.col(f"s__{newer_by}"), F.col(f"t__{newer_by}"))
    out = []
    for c in cols:
        tv = F.col(f"t__{c}")
        sv = F.col(f"s__{c}") if c in src_cols else F.lit(None)
        if c in keys:
            val = F.coalesce(sv, tv) if c in src_cols else tv
        else:
            ins = on_insert.get(c, sv)
            if c in keep:
                upd = tv
            else:
                upd = on_update.get(c, sv)
            val = F.when(in_t, F.when(replaces, upd).otherwise(tv)).otherwise(ins)
        out.append(val.cast(target.schema[c].dataType).alias(c))
    return j.select(*out)
