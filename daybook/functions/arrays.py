"""Array lookups."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_position, array_remove, get


def first_position(names: Column, *candidates: Column | str) -> Column:
    """Return the 1-based position in `names` of the first matching candidate, or null if none match."""
    positions = array(*(array_position(names, candidate) for candidate in candidates))
    return get(array_remove(positions, 0), 0).cast("int")
