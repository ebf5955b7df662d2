"""Region codes, region names and the harmonised map regions.

Price quotes carry a collector region code. Two decoders exist because the two
flows treat unknown codes differently: the item flow drops them (strict), the
category flow keeps them as text (lenient). Boundary files name regions
differently again, so both sides are harmonised onto shared map names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Collector region codes 1-13 and the region names they stand for.
REGION_NAMES = {
    1: "catalogue_collections",
    2: "London",
    3: "South East",
    4: "South West",
    5: "East Anglia",
    6: "East Midlands",
    7: "West Midlands",
    8: "Yorkshire and Humber",
    9: "North West",
    10: "North",
    11: "Wales",
    12: "Scotland",
    13: "Northern Ireland",
}

# Boundary names of the twelve regions that price regions are drawn on.
BOUNDARY_NAMES = (
    "London",
    "South East (England)",
    "South West (England)",
    "East Anglia",
    "East Midlands (England)",
    "West Midlands (England)",
    "Yorkshire and the Humber",
    "North West (England)",
    "Wales",
    "Scotland",
    "Northern Ireland",
    "North East (England)",
)

# Northern names merged into one map region "North", on the price side and the boundary side.
NORTHERN_PRICE_NAMES = ("North West", "Yorkshire and Humber")
NORTHERN_BOUNDARY_NAMES = ("North West (England)", "Yorkshire and the Humber", "North East (England)")
NORTH = "North"
ENGLAND_SUFFIX = " (England)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _text_code_map() -> Column:
    pairs = []
    for code, name in REGION_NAMES.items():
        pairs += [F.lit(str(code)), F.lit(name)]
    return F.create_map(*pairs)


def _int_code_map() -> Column:
    pairs = []
    for code, name in REGION_NAMES.items():
        pairs += [F.lit(code), F.lit(name)]
    return F.create_map(*pairs)


def is_known_region_code(c: Column | str) -> Column:
    """True when the raw text is exactly one of 1..13 (no blanks, no leading zero)."""
    return F.coalesce(_col(c).isin(*[str(k) for k in REGION_NAMES]), F.lit(False))


def region_strict(c: Column | str) -> Column:
    """Region name for a code written exactly 1..13; null for anything else."""
    return F.try_element_at(_text_code_map(), _col(c))


def region_lenient(c: Column | str) -> Column:
    """Region name for a code that reads as an integer 1..13 after trimming.

    ``02`` and `` 2`` are London; other text is kept trimmed (``14`` stays ``14``);
    null stays null.
    """
    t = F.trim(_col(c))
    return F.coalesce(F.try_element_at(_int_code_map(), t.try_cast("int")), t)


def harmonise_price_region(c: Column | str) -> Column:
    """Price region on the map: North West and Yorkshire and Humber become North."""
    c = _col(c)
    return F.when(c.isin(*NORTHERN_PRICE_NAMES), F.lit(NORTH)).otherwise(c)


def harmonise_boundary_name(c: Column | str) -> Column:
    """Boundary name after the northern merge (no suffix removed)."""
    c = _col(c)
    return F.when(c.isin(*NORTHERN_BOUNDARY_NAMES), F.lit(NORTH)).otherwise(c)


def strip_england(c: Column | str) -> Column:
    """Remove one trailing `` (England)`` so boundary names meet price names."""
    c = _col(c)
    kept = c.substr(F.lit(1), F.length(c) - F.lit(len(ENGLAND_SUFFIX)))
    return F.when(c.endswith(ENGLAND_SUFFIX), kept).otherwise(c)
