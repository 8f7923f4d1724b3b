"""Class totals and their percentage shares, overall or per group.

All class sums of a group are computed in one aggregation pass; the wide
row is then turned into one row per class, with shares taken against the
sum of the listed classes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.functions.numeric import safe_percent


def _total(cols: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, cols)


def class_shares(df: DataFrame, classes: Sequence[tuple[str, str]], group_by: Sequence[str] = (),
                 pct_name: str = "pct_of_all",
                 extra_denominators: dict[str, Sequence[str]] | None = None,
                 class_name: str = "injury_class", total_name: str = "total") -> DataFrame:
    """One row per (group, class): the class column's sum and its share.

    ``classes`` are (class name, column) pairs.  A sum with no values is 0.0.
    ``pct_name`` divides by the sum over all ``classes``; each entry of
    ``extra_denominators`` adds a share against the sum of the named classes
    only.  A share is 0.0 when its denominator is 0.
    """
    sums = [F.coalesce(F.sum(F.col(col)).cast("double"), F.lit(0.0)).alias(f"__t{i}")
            for i, (_, col) in enumerate(classes)]
    wide = df.groupBy(*group_by).agg(*sums) if group_by else df.agg(*sums)
    index = {name: i for i, (name, _) in enumerate(classes)}
    denominators = {pct_name: [name for name, _ in classes], **(extra_denominators or {})}
    for i, (pct, members) in enumerate(denominators.items()):
        wide = wide.withColumn(f"__d{i}", _total([F.col(f"__t{index[m]}") for m in members]))
    rows = []
    for name, _ in classes:
        t = F.col(f"__t{index[name]}")
        fields = [F.lit(name).alias(class_name), t.alias(total_name)]
        fields += [safe_percent(t, F.col(f"__d{i}")).alias(pct)
                   for i, pct in enumerate(denominators)]
        rows.append(F.struct(*fields))
    return wide.select(*group_by, F.inline(F.array(*rows)))
