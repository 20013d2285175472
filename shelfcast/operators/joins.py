"""Equi-joins that enrich a fact table with attributes.

Keys match null-safely (a NULL key matches a NULL key), duplicate right-hand keys multiply rows, and no cardinality
is enforced, as with a plain relational left join. Colliding non-key names are renamed before the join so the output
never holds two columns with one name.

No broadcast hint is given: attribute tables grow with the number of stores or products, so their size is not
bounded in advance. Adaptive execution measures the smaller side at run time and broadcasts it only when it is below
``spark.sql.autoBroadcastJoinThreshold``; otherwise the join stays a sort-merge join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def enrich(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left",
           right_suffix: str | None = "_y", left_suffix: str | None = None, null_safe: bool = True) -> DataFrame:
    """Join ``right`` onto ``left`` by ``on`` with null-safe key equality.

    The output has the left columns in order, then the right non-key columns. A non-key name on both sides keeps
    its left name and gets ``right_suffix`` on the right; with ``left_suffix`` the left copy is renamed too
    (``_x``/``_y`` style). Key columns appear once, taken from the left (for inner joins both agree).
    """
    on = list(on)
    right_cols = [c for c in right.columns if c not in on]
    clash = set(right_cols) & (set(left.columns) - set(on))
    l_names = {c: (c + left_suffix if (left_suffix and c in clash) else c) for c in left.columns}
    r_names = {c: (c + right_suffix if (c in clash and right_suffix) else c) for c in right_cols}
    lhs = left.select(*[F.col(c).alias(l_names[c]) for c in left.columns])
    rhs = right.select(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(on)],
                       *[F.col(c).alias(r_names[c]) for c in right_cols])
    cond = None
    for i, k in enumerate(on):
        a, b = lhs[l_names[k]], rhs[f"__key_{i}"]
        term = a.eqNullSafe(b) if null_safe else a == b
        cond = term if cond is None else cond & term
    joined = lhs.join(rhs, cond, how)
    return joined.select(*[F.col(l_names[c]) for c in left.columns], *[F.col(r_names[c]) for c in right_cols])


def enrich_rare_nulls(left: DataFrame, right: DataFrame, on: Sequence[str], nullable: Sequence[str],
                      how: str = "left", right_suffix: str | None = "_y",
                      left_suffix: str | None = None) -> DataFrame:
    """:func:`enrich` for keys whose ``nullable`` columns are rarely NULL.

    Rows whose nullable keys are all present join with plain equality. Such a join can reuse a hash partitioning
    both sides already have on the key columns (for example from a deduplicating aggregation on the same key), so
    neither side is shuffled again. A null-safe condition would compare expressions of the keys instead and force a
    new shuffle. The rare rows with a NULL key join among themselves null-safely, which gives the same result as a
    null-safe join of the whole tables. Key columns not listed in ``nullable`` must never be NULL.
    """
    present_l = None
    present_r = None
    for c in nullable:
        pl, pr = F.col(c).isNotNull(), F.col(c).isNotNull()
        present_l = pl if present_l is None else present_l & pl
        present_r = pr if present_r is None else present_r & pr
    main = enrich(left.where(present_l), right.where(present_r), on, how, right_suffix, left_suffix,
                  null_safe=False)
    rest = enrich(left.where(~present_l), right.where(~present_r), on, how, right_suffix, left_suffix)
    return main.unionByName(rest)


def with_last_known(left: DataFrame, right: DataFrame, on: Sequence[str], date: str, found_date: str) -> DataFrame:
    """Add to each left row the row of ``right`` with equal ``on`` and the latest ``date`` on or before its own.

    NULL keys match NULL keys, and ``right`` has at most one row per key and date. All its other columns come from that
    one row, NULLs included, with its date as ``found_date``; without such a row they are NULL. Both tables are stacked
    and read once in date order per key, so the cost does not depend on how far apart the dates are. Column names must
    not clash.
    """
    on = list(on)
    extra = [c for c in right.columns if c not in (*on, date)]
    own = [c for c in left.columns if c not in on]
    found = F.struct(F.col(date).alias(found_date), *extra)
    stacked = (right.select(*on, F.col(date).alias("__date"), F.lit(0).alias("__side"), found.alias("__found"))
               .unionByName(left.select(*on, F.col(date).alias("__date"), F.lit(1).alias("__side"),
                                        F.struct(*own).alias("__left")), allowMissingColumns=True))
    before = Window.partitionBy(*on).orderBy("__date", "__side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = stacked.withColumn("__found", F.last("__found", ignorenulls=True).over(before)).where("__side = 1")
    return matched.select(*[c if c in on else F.col(f"__left.{c}") for c in left.columns], f"__found.{found_date}",
                          *[f"__found.{c}" for c in extra])


def join_coverage(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """What a null-safe equality join on ``on`` would do, as one row of counts, without joining.

    ``left_unmatched`` and ``right_unmatched`` count rows without a partner, ``matched_pairs`` the rows of an inner join,
    and ``max_matches`` the most right rows that one left row has. Each side is counted per key where it is read, so a
    frequent key costs one row per task.
    """
    keys = (left.select(*on, F.lit(1).alias("l"), F.lit(0).alias("r"))
            .unionAll(right.select(*on, F.lit(0).alias("l"), F.lit(1).alias("r")))
            .groupBy(*on).agg(F.sum("l").alias("l"), F.sum("r").alias("r")))
    counts = {
        "left_rows": F.sum("l"), "right_rows": F.sum("r"),
        "left_unmatched": F.sum(F.when(F.col("r") == 0, F.col("l"))),
        "right_unmatched": F.sum(F.when(F.col("l") == 0, F.col("r"))),
        "matched_pairs": F.sum(F.col("l") * F.col("r")),
        "max_matches": F.max(F.when(F.col("l") > 0, F.col("r"))),
    }
    return keys.agg(*[F.coalesce(c, F.lit(0)).cast("long").alias(n) for n, c in counts.items()])
