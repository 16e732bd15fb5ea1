"""Parameters of the rating and pricing jobs.

Every job takes a :class:`Preset`; the defaults are the fantasy-football
preset the jobs were designed for.  Values that must match the original
rating method (role maps, games thresholds, score bounds) are stated here
once, as plain data, so every operator reads them from one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Sub-roles in listing order; the first ';' token of role_m is the primary one.
SUB_ROLES = ("Por", "Dc", "B", "Dd", "Ds", "E", "M", "C", "W", "T", "Pc", "A")

# Sub-role -> major role (goalkeeper P, defender D, midfielder C, attacker A).
SUB_ROLE_MAJOR = {
    "Por": "P",
    "Dc": "D", "B": "D", "Dd": "D", "Ds": "D",
    "E": "C", "M": "C", "C": "C", "W": "C", "T": "C",
    "Pc": "A", "A": "A",
}

# Scoring reads a Ds player with the Dd model; training puts Ds rows in both groups.
SUB_ROLE_ALIAS = {"Ds": "Dd"}
EXTRA_GROUPS = {"Ds": ("Dd",)}

MAJOR_ROLES = ("P", "D", "C", "A")

# Minimum games for a season to enter the age curve, per sub-role group.
AGE_GAMES = {
    "Por": 8, "Dc": 25, "B": 22, "Dd": 29, "Ds": 29, "E": 27,
    "M": 26, "C": 28, "W": 24, "T": 19, "Pc": 27, "A": 29,
}

# Expected-score bounds per major role, for the score report.
SCORE_BOUNDS = {"P": (3.0, 6.0), "D": (4.0, 7.5), "C": (4.0, 9.0), "A": (4.5, 10.0)}

# Lowest market index a price point may have, per major role.
FVM_FLOOR = {"P": 1, "D": 10, "C": 1, "A": 1}

# Header tokens of official price lists and of auction exports.
PRICE_LIST_TOKENS = ("Id", "R", "RM", "Nome", "Squadra", "Qt.A", "FVM")
AUCTION_TOKENS = ("Ruolo", "Calciatore", "Squadra", "Costo", "Role", "Player", "Team", "Cost")
# Auction header names per field, Italian then English.
AUCTION_FIELDS = {
    "role": ("Ruolo", "Role"),
    "name": ("Calciatore", "Player"),
    "team": ("Squadra", "Team"),
    "price": ("Costo", "Cost"),
}

# Market-index bands for hold-out errors and for the correction study.
ERROR_BAND_EDGES = (0, 10, 20, 50, 100, 200, 1_000_000)
ERROR_BAND_LABELS = ("1-10", "11-20", "21-50", "51-100", "101-200", "200+")
MEDIAN_BAND_EDGES = (0, 50, 100, 200, 1_000_000)
MEDIAN_BAND_LABELS = ("low", "mid", "high", "top")


@dataclass(frozen=True)
class Preset:
    """All tunable settings of the rating and pricing jobs."""

    current_season: int = 2025
    valid_roles: tuple[str, ...] = MAJOR_ROLES
    # rating
    fvm_min_games: int = 24
    rating_min_games: int = 16
    history_min_games: int = 16
    season_decay: float = 0.3
    age_max: int = 34
    min_line_rows: int = 10
    min_test_rows: int = 5
    min_curve_ages: int = 3
    games_cap: int = 38
    forced_config: str | None = "sqrt_pd_linear_ac"
    default_index_pred: float = 5.0
    age_games: dict = field(default_factory=lambda: dict(AGE_GAMES))
    score_bounds: dict = field(default_factory=lambda: dict(SCORE_BOUNDS))
    # pricing
    auction_seasons: tuple[int, ...] | None = None  # the auctions to load; all if None
    recency_weight: float = 0.7
    min_count: int = 8
    fvm_floor: dict = field(default_factory=lambda: dict(FVM_FLOOR))
    default_format_tag: str = "800_8"
    ridge_alpha: float = 1.0
    std_bin_width: float = 10.0
    std_range: tuple[float, float] = (1.0, 150.0)
    std_min_bin_count: int = 8
    std_min_bins: int = 5
    std_fallback_bin_count: int = 3
    residual_weight: float = 0.1
    price_min: int = 1
    std_min: int = 1
    holdout_fraction: float = 0.2
    holdout_seed: int = 42
    holdout_min_rows: int = 10
    overfit_ratio: float = 1.2
    # legacy price models
    legacy_alpha: float = 1.0
    svr_c: float = 1.0
    svr_epsilon: float = 0.1
    legacy_attacker_min_fvm: int = 20


DEFAULT = Preset()
