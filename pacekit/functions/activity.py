"""Column functions for the fields of an activity record and an athlete profile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_field(obj: Column, path: str, target: str) -> Column:
    """A field inside a JSON object held as a variant, e.g. the owner's ``$.id``.

    NULL when the path is absent or its value does not convert to ``target``.
    """
    return F.try_variant_get(obj, path, target)


def coordinate(latlng: Column, index: int) -> Column:
    """Element ``index`` of a [latitude, longitude] variant array as a double.

    Element 0 is the latitude and element 1 the longitude; further elements are
    ignored. NULL when the array is shorter.
    """
    return F.try_variant_get(latlng, f"$[{index}]", "double")


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name, unchanged (no trimming or case change).

    NULL when either part is NULL, so a missing name is never hidden.
    """
    return F.concat(first, F.lit(" "), last)
