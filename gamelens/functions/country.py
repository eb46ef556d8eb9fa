"""Country-code to country-name mapping used when cleaning events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed country mapping applied by the cleaner: two-letter code -> name.
# Codes are matched exactly (case-sensitive, no trimming); any other value,
# including codes outside this list, is kept as sent.
COUNTRY_NAMES = {
    "US": "United States",
    "PT": "Portugal",
    "GB": "United Kingdom",
    "BR": "Brazil",
    "FR": "France",
    "DE": "Germany",
    "IT": "Italy",
    "ES": "Spain",
}


def country_map_literal(mapping: dict[str, str] | None = None) -> Column:
    """The mapping as a ``map<string,string>`` literal, folded at planning."""
    pairs = []
    for code, name in (mapping or COUNTRY_NAMES).items():
        pairs.extend([F.lit(code), F.lit(name)])
    return F.create_map(*pairs)


def map_country(code: Column, mapping: dict[str, str] | None = None) -> Column:
    """Replace a known code by its name and keep anything else unchanged."""
    return F.coalesce(F.try_element_at(country_map_literal(mapping), code), code)
