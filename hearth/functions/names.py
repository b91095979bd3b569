"""Region-name handling for the census crosswalk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def principal_name(name: Column) -> Column:
    """Principal city and state of a census area name, as "City, ST".

    Every '/' becomes '-', the name is split on ", ", and the text before
    the first '-' of the first piece (the city) and of the second piece (the
    state) are joined by ", ". A name without ", " gives NULL. Hyphenated
    cities are cut on purpose ("Ab-Cd, ST" gives "Ab, ST"): that is the
    matching rule, and it is why some regions do not match.
    """
    pieces = F.split(F.regexp_replace(name, "/", "-"), ", ")
    city = F.substring_index(F.get(pieces, 0), "-", 1)
    state = F.substring_index(F.get(pieces, 1), "-", 1)
    return F.when(F.size(pieces) >= 2, F.concat(city, F.lit(", "), state))
