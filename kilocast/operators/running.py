"""Prefix sums that scale to large or skewed groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilocast.functions.windows import preceding_frame


def with_prefix_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    group_by: Sequence[str],
    bucket: str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a column for each entry in ``values`` with its sum over the preceding rows of the same group.

    A single window per group would send a skewed group through one task. Instead, the ``bucket`` column, which
    must be non-decreasing in ``order_by``, splits each group: rows are summed within their bucket, and only the
    bucket totals are combined. ``group_by`` and ``bucket`` must not contain nulls, and ``df`` is scanned twice.
    """

    def prefix_sum(
        value: Column, partition: Sequence[str], order: Sequence[Column | str]
    ) -> Column:
        return F.coalesce(
            F.sum(value).over(
                preceding_frame(Window.partitionBy(*partition).orderBy(*order))
            ),
            F.lit(0),
        )

    keys = [*group_by, bucket]
    bucket_totals = df.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    offsets = bucket_totals.withColumns(
        {name: prefix_sum(F.col(name), group_by, [bucket]) for name in values}
    )
    sum_cols = {
        name: F.col(name) + prefix_sum(value, keys, order_by)
        for name, value in values.items()
    }
    return df.join(offsets, keys).withColumns(sum_cols)
