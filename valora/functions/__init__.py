"""Column expressions: name keys, safe casts, ages, transforms, rounding, bands."""

from valora.functions.columns import (
    age_at,
    band,
    band_deviation,
    clean_name,
    clip,
    decay_weight,
    games_weight,
    hash_fraction,
    lookup,
    name_key,
    nan_to_null,
    pearson,
    poly_step,
    poly_value,
    prev_season,
    round_even,
    safe_date,
    safe_number,
    season_of_label,
    strip,
    sub_role,
    transform_index,
    truncated_int,
    truncated_long,
)

__all__ = [
    "age_at", "band", "band_deviation", "clean_name", "clip", "decay_weight",
    "games_weight", "hash_fraction", "lookup", "name_key", "nan_to_null", "pearson",
    "poly_step", "poly_value", "prev_season", "round_even", "safe_date",
    "safe_number", "season_of_label", "strip", "sub_role", "transform_index",
    "truncated_int", "truncated_long",
]
