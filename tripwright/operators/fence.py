"""A projection boundary that the optimizer does not see through.

Catalyst pushes a filter below the projection that computes its columns and substitutes their
defining expressions. For cheap columns that is ideal; for the staging projection (one JSON
parse feeding ~40 typed fields, two hashes and a ten-rule label) it would evaluate the whole
typing once inside the filter and again in the projection, and the inlined condition outgrows
the JVM method size limit for generated code.

``fence`` re-emits the rows through a one-element ``inline`` generator. Filters on the fenced
columns stay above it, the columns are computed exactly once per row, and everything remains
JVM-side and codegen-compiled. No filter crosses the fence, also none on columns that pass through
unchanged, so rows that are not needed must be filtered out before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, computed once, opaque to filter pushdown and project collapse."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
