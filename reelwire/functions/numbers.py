"""Rounding and binning."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, digits: int) -> Column:
    """Round the scaled double to match NumPy; Spark's ``bround`` rounds its decimal form."""
    return F.rint(value * 10**digits) / 10**digits


def right_closed_bin(value: Column, lower_edges: Mapping[str, float]) -> Column:
    """Return the bin label with the highest lower edge strictly below ``value``, or null."""
    labels_desc = sorted(lower_edges, key=lower_edges.get, reverse=True)
    return F.coalesce(
        *[F.when(value > lower_edges[label], label) for label in labels_desc]
    )
