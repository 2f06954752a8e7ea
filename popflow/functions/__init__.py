"""Scalar column functions: casts, age bands, zone naming, ward-list tests."""

from popflow.functions.columns import (
    age_band,
    band_condition,
    is_banded,
    merged_band,
    round_to_int,
    slug_of,
    utc_date,
    utc_week,
    ward_in_array,
    zone_slug,
    zone_table_name,
)

__all__ = [
    "age_band",
    "band_condition",
    "is_banded",
    "merged_band",
    "round_to_int",
    "slug_of",
    "utc_date",
    "utc_week",
    "ward_in_array",
    "zone_slug",
    "zone_table_name",
]
