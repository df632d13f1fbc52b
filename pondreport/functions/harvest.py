"""The harvest rules that turn a pond's records into a status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pondreport.functions.text import _col, strip

# The three pond statuses, as the report labels them.
FULL_STATUS = "Full H"
PARTIAL_STATUS = "Partial H"
RUNNING_STATUS = "Running"


def effective_harvest_type(first: Column | str = "harvest_type", second: Column | str = "harvest_type_2") -> Column:
    """Lower-cased, stripped second harvest type if it is not blank, else the first one.

    The second entry overrides the first even when the first says full.
    """
    s2 = strip(_col(second))
    s1 = strip(_col(first))
    return F.lower(F.coalesce(F.nullif(s2, F.lit("")), s1, F.lit("")))


def mentions_partial(first: Column | str = "harvest_type", second: Column | str = "harvest_type_2") -> Column:
    """True when either harvest type contains 'partial' in any case."""
    a = F.coalesce(F.lower(_col(first)).contains("partial"), F.lit(False))
    b = F.coalesce(F.lower(_col(second)).contains("partial"), F.lit(False))
    return a | b


def classify_status(effective_type: Column | str, has_partial: Column | str) -> Column:
    """'Full H' if the latest type says full (substring, so 'not full' counts);
    else 'Partial H' if it says partial or the pond was ever partially harvested;
    else 'Running'."""
    eff = _col(effective_type)
    return (
        F.when(eff.contains("full"), F.lit(FULL_STATUS))
        .when(eff.contains("partial") | _col(has_partial), F.lit(PARTIAL_STATUS))
        .otherwise(F.lit(RUNNING_STATUS))
    )
