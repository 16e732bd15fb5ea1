"""Every job as a function of (spark, root): ``root`` is a folder of raw Parquet tables.

Each function builds a :class:`~valora.plans.pipeline.Pipeline` over the folder
and returns one lazy result DataFrame.  :mod:`valora.plans.runs` writes the
results and reports of the end-to-end stages.
"""

from __future__ import annotations

import warnings
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.config import DEFAULT, Preset
from valora.plans import export as ex
from valora.plans import hand_edits
from valora.plans import legacy as lg
from valora.plans import pricing as pr
from valora.plans import profile as pf
from valora.plans import rating as rt
from valora.plans import reports, squad
from valora.plans.names import name_match_report as missing_names
from valora.plans.pipeline import Pipeline
from valora.session import new_folder
from valora.sources import raw
from valora.streaming.auctions import append_delivery, current_purchases


def _p(spark, root, preset=DEFAULT) -> Pipeline:
    return Pipeline(spark, root, preset)


# ---------------------------------------------------------------- sources

def ingest_price_lists(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Typed per-season player index from the official price-list sheets: one row per (season, id)."""
    return _p(spark, root, preset).price_lists


def ingest_season_stats(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Games, mean vote and mean fantasy score per (id, season) from the statistics sheets, NaN read as null."""
    return _p(spark, root, preset).season_stats


def ingest_auctions(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """All auction exports (stacked workbooks and CSV files) cleaned into the 9-column purchase record."""
    return _p(spark, root, preset).auctions


def detect_headers(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Header row, column names and data-row count of every raw price-list and auction file."""
    p = _p(spark, root, preset)
    return raw.header_report(p.table("price_list_rows"), p.table("auction_rows"))


def load_season_index(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Season-by-name market index used to pair purchases, with the number of players behind each value."""
    return _p(spark, root, preset).season_index


def rejected_auction_rows(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Auction data rows that cleaning drops, each with the first reason that applies (quarantine)."""
    return raw.rejected_auction_rows(_p(spark, root, preset).table("auction_rows"), preset)


def team_rosters(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Fantasy teams rebuilt from stacked workbook exports: purchases, spend and the stated credits left."""
    return raw.team_rosters(_p(spark, root, preset).table("auction_rows"), preset)


def backfill_births(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """One birth date per player: a valid curated date wins over a looked-up one."""
    return _p(spark, root, preset).births


# ---------------------------------------------------------------- players and history

def prepare_players(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Current-season player table: roster, age at the season start and empty hand-entry columns."""
    return _p(spark, root, preset).players


def missing_births(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Current players without any valid birth date (the preparation stage stops on these)."""
    return _p(spark, root, preset).missing_births


def check_roster(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Size, missing ages and id uniqueness of the prepared player table."""
    return rt.check_roster(_p(spark, root, preset).players)


def build_panel(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Long (id, season) history of current players: games, votes, scores and market index."""
    return _p(spark, root, preset).panel


def history_wide(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """The history panel pivoted to one column per measure and season, newest first."""
    return _p(spark, root, preset).history_wide


def season_rank(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Position of each statistics season in the newest-first list; drives the season decay."""
    return _p(spark, root, preset).season_rank


def fvm_season_delta(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Change of each player's market index against the previous listed season."""
    return _p(spark, root, preset).season_delta


def available_seasons(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Seasons with market index values, the newest flagged as the hold-out season."""
    return _p(spark, root, preset).available_seasons


def club_strength_lookup(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Each current player's club encoded as its strength value (1 when unknown)."""
    return _p(spark, root, preset).club_values


def age_histogram(spark: SparkSession, root: str, preset: Preset = DEFAULT, bins: int = 20) -> DataFrame:
    """Equal-width histogram of current player ages (20 bins)."""
    v = _p(spark, root, preset).players.select(F.lit("age").alias("measure"), F.col("age").cast("double").alias("x"))
    return pf.histogram(v, bins).drop("measure")


# ---------------------------------------------------------------- rating

def training_pairs(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Same-season (index, score, games) pairs per sub-role group, for fitting the index lines."""
    return _p(spark, root, preset).training_pairs


def fit_index_lines(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Index-to-score line per candidate config and sub-role group (weighted least squares or Theil-Sen)."""
    return _p(spark, root, preset).index_lines


def validate_holdout(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Hold-out error of every candidate line on the newest index season, per group and pooled."""
    return _p(spark, root, preset).validation


def tune_index_model(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Candidate configs ranked by hold-out error, with the automatic and the selected choice."""
    return _p(spark, root, preset).tuning


def age_points(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Past-age score observations with season-decay weights, per sub-role group."""
    return _p(spark, root, preset).age_points


def age_weighted_means(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Decay-weighted mean score per group and past age: the points the age curves are fitted to."""
    return _p(spark, root, preset).age_means


def fit_age_curves(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Quadratic age curve of mean score per sub-role group."""
    return _p(spark, root, preset).age_curves


def expected_score(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Next-season expected score: the selected index line blended with recent history and the age curve."""
    return _p(spark, root, preset).expected_scores


def expected_score_detail(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """The blend for every candidate config, with both components, using per-group games thresholds."""
    p = _p(spark, root, preset)
    return rt.expected_score_detail(p.players, p.panel, p.index_lines, p.age_curves, p.candidates, preset)


def expected_score_additive(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Alternative score: index prediction plus a fixed share of the age-curve step."""
    p = _p(spark, root, preset)
    return rt.expected_score_additive(p.players, p.panel, p.index_lines, p.age_curves, p.candidates, p.tuning, preset)


def pooled_moments(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Per-role mean and spread of season scores, the scale of the 1-5 rating."""
    return _p(spark, root, preset).moments


def player_rating(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """1-5 rating of each expected score from its role's pooled score distribution."""
    p = _p(spark, root, preset)
    return rt.player_rating(p.expected_scores, p.players, p.moments)


def rate_players(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """The player table with expected score and rating (the rating stage's output)."""
    return _p(spark, root, preset).rated


def check_scores(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Expected scores outside role bounds and the spread of ratings, per role and overall."""
    return rt.check_scores(_p(spark, root, preset).rated, preset)


def score_distribution(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Count, mean, spread and 5%/95% quantiles of expected scores per role."""
    return rt.score_distribution(_p(spark, root, preset).rated)


def fvm_score_correlation(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Pearson correlation of market index and season score per group and season."""
    return rt.fvm_score_correlation(_p(spark, root, preset).training_pairs)


def score_by_past_age(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Unweighted mean score per group and past age, with the group mean (age chart data)."""
    return rt.mean_profile(_p(spark, root, preset).age_points, "past_age")


def score_by_fvm(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Unweighted mean score per group and index value, with the group mean (index chart data)."""
    return rt.mean_profile(_p(spark, root, preset).training_pairs, "fvm")


def lookup_names(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Hand-listed names looked up in the rated roster (smallest id wins)."""
    p = _p(spark, root, preset)
    return rt.lookup_names(p.table("score_targets"), p.rated)


def score_model_curve(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Age curves and the selected index lines evaluated on even grids (rating chart data)."""
    p = _p(spark, root, preset)
    return rt.score_model_curve(p.age_curves, p.index_lines, p.training_pairs, p.candidates, p.tuning)


def fit_diagnostics(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """In-sample quality of linear, quadratic and weighted quadratic index-to-score fits per group."""
    return lg.fit_diagnostics(_p(spark, root, preset).training_pairs, preset)


def compare_delta_feature(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Whether last season's index change adds to the index in explaining scores."""
    p = _p(spark, root, preset)
    return lg.compare_delta_feature(p.panel, p.season_delta, p.roster)


def calibrate_blend(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Grid search of blend weights, scales and age weight against hand-set target scores."""
    return _p(spark, root, preset).calibration()


# ---------------------------------------------------------------- auctions and pricing

def check_auctions(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Fatal-gate checks of the purchase table: roles, prices and names."""
    return pf.check_auctions(_p(spark, root, preset).auctions, preset)


def source_summary(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Per auction file: purchases, distinct clubs and players, price range."""
    return pf.source_summary(_p(spark, root, preset).auctions)


def role_value_counts(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Purchase counts per role, source, format tag and league."""
    return pf.value_counts(_p(spark, root, preset).auctions, ["role", "source", "format_tag", "league"])


def appearance_counts(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """How many players were bought once, twice and so on, per auction season."""
    return pf.appearance_counts(_p(spark, root, preset).auctions)


def distinct_leagues(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Distinct leagues and format tags with the seasons and files they cover."""
    return pf.distinct_leagues(_p(spark, root, preset).auctions)


def approx_source_summary(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Sketched per-league profile (distinct players, median price) for very large auction logs."""
    return pf.approx_source_summary(_p(spark, root, preset).auctions)


def display_names(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """One display spelling per player key: the first purchase in file order."""
    return pf.display_names(_p(spark, root, preset).purchases)


def price_stats_by_name(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Mean, spread and count of paid prices per name, completed with never-bought roster names."""
    p = _p(spark, root, preset)
    return pf.price_stats_by_name(p.auctions, p.roster)


def price_lists_nested(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Each name's paid prices nested in file order (explode gives the purchases back)."""
    return pf.price_lists_nested(_p(spark, root, preset).purchases)


def price_band_deviation(spark: SparkSession, root: str, preset: Preset = DEFAULT,
                         league: str = "open_arena") -> DataFrame:
    """How far each purchase in one league lies outside the name's usual band elsewhere."""
    return pf.price_band_deviation(_p(spark, root, preset).auctions, league)


def market_histograms(spark: SparkSession, root: str, preset: Preset = DEFAULT, bins: int = 30) -> DataFrame:
    """Equal-width histograms of paid prices and of the current market index (30 bins)."""
    p = _p(spark, root, preset)
    prices = p.auctions.select(F.lit("price").alias("measure"), F.col("price").cast("double").alias("x"))
    index = p.roster.select(F.lit("fvm").alias("measure"), F.col("fvm").cast("double").alias("x"))
    return pf.histogram(prices.unionByName(index), bins)


def price_points(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Purchases paired with their season's index and reduced to weighted mean prices per player and auction."""
    return _p(spark, root, preset).price_points


def price_pairing_report(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Share of purchases that find a same-season index value, per auction season and league."""
    p = _p(spark, root, preset)
    return pr.pairing_report(p.auctions, p.season_index)


def mean_prices(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Mean paid price per player key and auction season, with no count threshold."""
    return _p(spark, root, preset).mean_prices


def price_point_ranges(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Count and range of price points per role, before and after the index floor."""
    p = _p(spark, root, preset)
    return pr.price_point_ranges(p.price_points_all, pr.above_floor(p.price_points_all, preset))


def std_bins(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Weighted spread of mean prices in fixed-width index bins per role: the spread model's data."""
    return _p(spark, root, preset).std_bins


def price_mean_model(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Per-role ridge model of mean price on square root and level of the index."""
    return _p(spark, root, preset).mean_model


def price_std_model(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Per-role ridge line of price spread on bin centre, weighted by bin size."""
    return _p(spark, root, preset).std_model


def train_price_models(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Both price models of every role as one coefficient table."""
    return _p(spark, root, preset).price_models


def predict_price(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Integer expected price and spread for every current player."""
    return _p(spark, root, preset).predicted_prices


def standardize_features(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Per-role standardised price-model features of every price point."""
    return pr.standardize_features(_p(spark, root, preset).model_points)


def compare_to_baseline(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """In-sample error of the price model against a weighted straight line, per role."""
    p = _p(spark, root, preset)
    return pr.compare_to_baseline(p.model_points, p.mean_model)


def price_holdout_check(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Seeded 80/20 split of price points, refit, and the overfit test per role."""
    return pr.price_holdout_check(_p(spark, root, preset).model_points, preset)


def error_by_band(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Hold-out price error, counts and means per market-index band."""
    return pr.error_by_band(_p(spark, root, preset).model_points, preset)


def common_players(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Players bought in both the oldest and the newest auction, with both mean prices."""
    return pr.common_players(_p(spark, root, preset).mean_prices)


def season_drift(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """How well a model fitted on the old auction predicts the new one, per role and overall."""
    p = _p(spark, root, preset)
    return pr.season_drift(p.mean_prices, p.price_lists, preset)


def std_fit_error(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Error of the spread model against the binned spreads it was fitted to."""
    p = _p(spark, root, preset)
    return pr.std_fit_error(p.std_bins, p.std_model)


def check_prediction_range(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Range of unrounded predicted prices and clipped spreads over the price points."""
    p = _p(spark, root, preset)
    return pr.check_prediction_range(p.model_points, p.mean_model, p.std_model, preset)


def model_curve(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Price mean and spread band on an even index grid per role (price chart data)."""
    p = _p(spark, root, preset)
    return pr.model_curve(p.model_points, p.mean_model, p.std_model, preset)


# ---------------------------------------------------------------- export

def price_players(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """The 14-column priced player export."""
    return _p(spark, root, preset).export


def check_export(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Contract checks of the export (columns, unique ids, positive price and spread, rating range)."""
    return ex.check_export(_p(spark, root, preset).export)


def match_observed(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Priced players joined to the mean price actually paid in the latest auction."""
    return _p(spark, root, preset).matched


def band_median(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Median expected score of matched players per role and index band."""
    return _p(spark, root, preset).band_medians


def compare_corrections(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Error of four score-based price corrections against observed prices."""
    p = _p(spark, root, preset)
    return ex.compare_corrections(p.matched, p.band_medians, preset.residual_weight)


def top_fvm_players(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """The ten exported players with the highest market index."""
    return ex.top_fvm_players(_p(spark, root, preset).export)


# ---------------------------------------------------------------- legacy price models

def fit_multi_ols(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Archived model: least squares of earlier price predictions on three legacy features per role."""
    return lg.fit_multi_ols(_p(spark, root, preset).legacy_long)


def fit_ridge_legacy(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Archived model: ridge regression of earlier price predictions on five legacy features."""
    return lg.fit_ridge_legacy(_p(spark, root, preset).legacy_long, preset)


def fit_lasso(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Archived model: L1-penalised regression of earlier price predictions per role and target."""
    return _p(spark, root, preset).lasso_models


def fit_linear_svr(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Archived model: linear epsilon-insensitive regression per role and target."""
    return lg.fit_linear_svr(_p(spark, root, preset).legacy_long, preset)


def predict_multi_feature(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Prices from the archived L1 model for every legacy row."""
    p = _p(spark, root, preset)
    rows = lg.legacy_rows(p.export, p.club_values, preset)
    return lg.predict_multi_feature(rows, p.lasso_models, preset)


def cross_validate(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Repeated k-fold error of the archived least-squares and ridge price regressors."""
    return lg.cross_validate(_p(spark, root, preset).legacy_long)


def cross_validate_lasso(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Repeated ten-fold error of the archived L1 price model on players it wasn't fitted to."""
    return lg.cross_validate_lasso(_p(spark, root, preset).legacy_long, preset=preset)


# ---------------------------------------------------------------- reviews and reports

def league_sanity_report(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Leagues whose prices don't follow what others pay, to look at before their purchases train a model."""
    return pr.league_sanity_report(_p(spark, root, preset).auctions)


def name_match_report(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Bought players missing from their season's price list, with the most similar listed names."""
    p = _p(spark, root, preset)
    return missing_names(p.auctions, p.price_lists)


def price_models_by_auction(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Price models trained on the newest auction, the one before it, or both."""
    return pr.models_by_auction(_p(spark, root, preset).model_points, preset)


def price_from_stored_models(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Train and store the price models, then price the season's revised list with the stored ones."""
    p = _p(spark, root, preset)
    path = new_folder(spark, "price-models")
    pr.store_price_models(p.price_models, preset.current_season, path)
    revised = raw.ingest_price_lists(raw.revised_list_rows(p.table("price_list_rows"), preset.current_season))
    return pr.price_revised_list(revised, p.roster, *pr.load_price_models(spark, preset.current_season, path), preset)


def replay_season(spark: SparkSession, root: str, preset: Preset = DEFAULT, season: int | None = None) -> DataFrame:
    """Rate and price the players of a past season (by default the last) from earlier data only, next to what happened."""
    season = preset.current_season - 1 if season is None else season
    now = _p(spark, root, preset)
    then = Pipeline(spark, root, replace(preset, current_season=season), {
        "season_stats_rows": raw.stats_before(now.table("season_stats_rows"), season),
        "auction_rows": raw.auctions_before(now.table("auction_rows"), season)})
    happened = now.season_stats.where(F.col("season") == season).select("id", "pg", "mf")
    paid = now.mean_prices.where(F.col("auction_season") == season).select("role", "name_key", F.col("price").alias("obs_price"))
    predicted = then.export.select("id", "expmf", "myrating", "expprice", "expstd")
    return then.roster.select("id", "role", "name", "name_key", "fvm").join(predicted, "id").join(happened, "id", "left") \
        .join(paid, ["role", "name_key"], "left").select(
            "id", "role", "name", "fvm", "expmf", "myrating", "expprice", "expstd", "pg", "mf", "obs_price")


def tuning_report(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """The tuning stage's report as one nested JSON document."""
    p = _p(spark, root, preset)
    detail = rt.expected_score_detail(p.players, p.panel, p.index_lines, p.age_curves, p.candidates, preset)
    scores = detail.where(F.col("config") == rt.selected_config(p.tuning)).join(p.players.select("id", "role"), "id")
    return reports.tuning_report(spark, p.season_rank, p.available_seasons, p.candidates, p.tuning, p.validation, p.index_lines,
                                 rt.score_distribution(scores))


def stage_reports(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """The reports of the prepare, rate, train and export stages as one table of figures."""
    p = _p(spark, root, preset)
    bounds = [f(c).alias(f"{c}_{f.__name__}") for c in ("expprice", "expstd") for f in (F.min, F.max)]
    parts = [
        reports.figures("prepare", "check_roster", rt.check_roster(p.players)),
        reports.figures("rate", "check_scores", rt.check_scores(p.rated, preset), "role"),
        reports.figures("train", "compare_to_baseline", pr.compare_to_baseline(p.model_points, p.mean_model), "role"),
        reports.figures("train", "season_drift", pr.season_drift(p.mean_prices, p.price_lists, preset), "role"),
        reports.figures("train", "std_fit_error", pr.std_fit_error(p.std_bins, p.std_model), "role"),
        reports.figures("train", "check_prediction_range", pr.check_prediction_range(p.model_points, p.mean_model, p.std_model, preset), "role"),
        reports.figures("train", "price_points", p.model_points.agg(F.count("*").alias("rows"))),
        reports.figures("export", "check_export", ex.check_export(p.export), "check"),
        reports.figures("export", "price_players", p.export.agg(F.count("*").alias("rows"), *bounds)),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---------------------------------------------------------------- incremental auction loads

def auctions_redelivery_upsert(spark: SparkSession, root: str, preset: Preset = DEFAULT, cutoff=None) -> DataFrame:
    """Load the deliveries before ``cutoff`` into a purchase table, then merge the later ones into it.

    Later deliveries replace whole (source_file, row_no) versions; the result
    equals a full ingest for any cutoff.  The default cutoff is the
    approximate median delivery time.  The table is written under the
    session's shared checkpoint folder.
    """
    rows = _p(spark, root, preset).table("auction_rows")
    if cutoff is None:
        cutoff = rows.agg(F.percentile_approx("loaded_at", 0.5).alias("m")).first()["m"]
    cutoff = F.lit(cutoff).cast(rows.schema["loaded_at"].dataType)
    table = new_folder(spark, "auction-upsert")
    append_delivery(rows.where(F.col("loaded_at") < cutoff), table)
    append_delivery(rows.where(F.col("loaded_at") >= cutoff), table)
    return current_purchases(spark, table, preset).select(*raw.PURCHASE_COLUMNS)


def website_training_trial(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Errors of price models for local leagues, trained with and without auctions from websites."""
    p = _p(spark, root, preset)
    return pr.website_training_trial(p.purchases, p.season_index, preset)


def league_holdout(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Price errors on every league in turn, with models that have never seen that league."""
    p = _p(spark, root, preset)
    return pr.league_holdout(p.purchases, p.season_index, preset)


def best_squad(spark: SparkSession, root: str, preset: Preset = DEFAULT, budget: int = 800, places=squad.SQUAD_PLACES) -> DataFrame:
    """The squad with the highest total expected score that the budget buys at the predicted prices."""
    return squad.best_squad(_p(spark, root, preset).export, budget, places)


def suggest_hand_entries(spark: SparkSession, root: str, preset: Preset = DEFAULT) -> DataFrame:
    """Prepared players with suggestions for the two columns that are otherwise typed in by hand."""
    p = _p(spark, root, preset)
    return hand_edits.suggest_hand_entries(p.players, p.panel, p.season_rank, preset)


def price_edited_players(spark: SparkSession, root: str, file: str, preset: Preset = DEFAULT) -> DataFrame:
    """Rate and price the players of a file that was completed by hand, in the columns of the export.

    ``file`` was written by :func:`valora.plans.hand_edits.write_players_for_editing`. Checks of the export that fail
    are given out as a warning.
    """
    p = _p(spark, root, preset)
    p.players = p.keep(hand_edits.read_edited_players(spark, file))
    failed = [f"{r['check']} ({r['failures']})" for r in ex.check_export(p.export).where(~F.col("passed")).collect()]
    if failed:
        warnings.warn(f"priced players of {file} fail: {', '.join(failed)}", stacklevel=2)
    return p.export
