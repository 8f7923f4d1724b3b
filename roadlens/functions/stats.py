"""Distribution functions evaluated on the JVM.

The two-sided p-value of Student's t with ``df`` (possibly fractional)
degrees of freedom is the regularized incomplete beta function
``I_x(df/2, 1/2)`` at ``x = df / (df + t^2)``.  Spark ships Apache Commons
Math, whose ``Beta.regularizedBeta`` is called through ``try_reflect``;
no numerical code is written here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); NULL when any argument is NULL or the library rejects it."""
    call = F.call_function(
        "try_reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"), a.cast("double"), b.cast("double"),
    )
    ok = x.isNotNull() & a.isNotNull() & b.isNotNull()
    return F.when(ok, call.cast("double"))


def student_t_two_sided_p(t: Column, df: Column) -> Column:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    x = df / (df + t * t)
    return F.when(t.isNotNull() & df.isNotNull() & (df > 0),
                  regularized_beta(x, df / F.lit(2.0), F.lit(0.5)))
