"""Column expressions shared by every flow."""

from pricelens.functions.quotes import (
    MONTH_PATTERN,
    PRICE_PATTERN,
    month_of,
    price_of,
    price_is_valid,
    price_is_missing,
    price_is_invalid,
)
from pricelens.functions.regions import (
    REGION_NAMES,
    BOUNDARY_NAMES,
    region_strict,
    region_lenient,
    is_known_region_code,
    harmonise_price_region,
    harmonise_boundary_name,
    strip_england,
)

__all__ = [
    "MONTH_PATTERN",
    "PRICE_PATTERN",
    "month_of",
    "price_of",
    "price_is_valid",
    "price_is_missing",
    "price_is_invalid",
    "REGION_NAMES",
    "BOUNDARY_NAMES",
    "region_strict",
    "region_lenient",
    "is_known_region_code",
    "harmonise_price_region",
    "harmonise_boundary_name",
    "strip_england",
]
