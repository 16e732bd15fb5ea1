"""The rating-and-pricing job graph over one folder of raw tables.

:class:`Pipeline` reads the raw tables lazily and builds every derived table
once per instance (``cached_property``), so a query that needs several stages
shares their sub-plans and Spark can reuse identical exchanges.  Nothing is
computed until a result is written or collected.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.config import DEFAULT, Preset
from valora.plans import export as ex
from valora.plans import legacy as lg
from valora.plans import pricing as pr
from valora.plans import profile as pf
from valora.plans import rating as rt
from valora.session import cut_lineage, read_table, settle_small
from valora.sources import raw

RAW_TABLES = (
    "price_list_rows", "season_stats_rows", "birth_dates", "auction_rows",
    "score_targets", "tuning_candidates", "club_strength",
)


class Pipeline:
    """All derived tables of one raw-table folder under one preset.

    Persisted tables of a run are released automatically once ``KEEP_RUNS``
    newer runs exist in the process, so a long session that runs many jobs
    one after another does not accumulate cached data.  Releasing only drops
    the cache: a result built from a released run is recomputed from its
    written stage tables if it is used again.
    """

    KEEP_RUNS = 2
    _recent: list[Pipeline] = []

    def __init__(self, spark: SparkSession, root: str, preset: Preset = DEFAULT,
                 tables: dict[str, DataFrame] | None = None, materialize: bool = True):
        self.spark = spark
        self.root = root
        self.preset = preset
        self.materialize = materialize
        self._given = dict(tables or {})
        self._persisted: list[DataFrame] = []
        Pipeline._recent.append(self)
        while len(Pipeline._recent) > self.KEEP_RUNS + 1:
            Pipeline._recent.pop(0).release()

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a large stage output that many later steps read (see :func:`valora.session.cut_lineage`).

        Used at the few stage boundaries whose inputs are the raw tables, so a
        lost executor never sends a later job back to the raw parse.
        """
        return cut_lineage(df) if self.materialize else df

    def reuse(self, df: DataFrame) -> DataFrame:
        """Keep a derived table that several branches of one job read.

        Persisted lazily (memory, then disk): filled by the first job that
        needs it; lost blocks are recomputed from the last written stage.
        """
        if not self.materialize:
            return df
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(kept)
        return kept

    def small(self, df: DataFrame) -> DataFrame:
        """Work out a table of models or metrics now (see :func:`valora.session.settle_small`)."""
        return settle_small(df) if self.materialize else df

    def release(self) -> None:
        """Unpersist every table this run kept; call once its results have been written or collected."""
        for df in self._persisted:
            try:
                df.unpersist()
            except Exception:
                # The run's session was stopped: its cache went with it.
                pass
        self._persisted.clear()

    def table(self, name: str) -> DataFrame:
        if name not in self._given:
            self._given[name] = read_table(self.spark, self.root, name)
        return self._given[name]

    # ---------------------------------------------------------------- sources
    @cached_property
    def price_lists(self) -> DataFrame:
        return self.keep(raw.ingest_price_lists(self.table("price_list_rows")))

    @cached_property
    def season_index(self) -> DataFrame:
        return raw.load_season_index(self.price_lists)

    @cached_property
    def season_stats(self) -> DataFrame:
        return raw.ingest_season_stats(self.table("season_stats_rows"))

    @cached_property
    def births(self) -> DataFrame:
        return self.reuse(raw.backfill_births(self.table("birth_dates")))

    @cached_property
    def purchases(self) -> DataFrame:
        """Cleaned purchases of the auctions to load, with row_no (file order)."""
        rows = raw.purchases_with_order(self.table("auction_rows"), self.preset)
        if self.preset.auction_seasons is not None:
            rows = rows.where(F.col("auction_season").isin(*self.preset.auction_seasons))
        return self.keep(rows)

    @cached_property
    def auctions(self) -> DataFrame:
        return self.purchases.select(*raw.PURCHASE_COLUMNS)

    @cached_property
    def candidates(self) -> DataFrame:
        return self.table("tuning_candidates")

    # ---------------------------------------------------------------- players
    @cached_property
    def roster(self) -> DataFrame:
        return rt.roster(self.price_lists, self.preset)

    @cached_property
    def players(self) -> DataFrame:
        return self.reuse(rt.prepare_players(self.roster, self.births, self.preset))

    @cached_property
    def missing_births(self) -> DataFrame:
        return rt.missing_births(self.roster, self.births)

    @cached_property
    def panel(self) -> DataFrame:
        return self.keep(rt.build_panel(self.roster, self.season_stats, self.price_lists, self.preset))

    @cached_property
    def history_wide(self) -> DataFrame:
        return rt.history_wide(self.roster, self.panel, rt.history_seasons(self.preset))

    @cached_property
    def season_rank(self) -> DataFrame:
        return rt.season_rank(raw.stats_seasons(self.table("season_stats_rows")))

    @cached_property
    def season_delta(self) -> DataFrame:
        return rt.season_delta(self.panel, self.season_rank)

    @cached_property
    def available_seasons(self) -> DataFrame:
        return rt.available_seasons(self.panel)

    # ---------------------------------------------------------------- rating
    @cached_property
    def training_pairs(self) -> DataFrame:
        return self.reuse(rt.training_pairs(self.panel, self.roster, self.preset))

    @cached_property
    def held_out_season(self):
        return rt.holdout_season(self.available_seasons)

    @cached_property
    def scoped_lines(self) -> DataFrame:
        """All-season and hold-out training lines, fitted in one pass."""
        return self.small(rt.fit_scoped_lines(self.training_pairs, self.candidates, self.held_out_season, self.preset))

    @cached_property
    def index_lines(self) -> DataFrame:
        spec = self.scoped_lines.where(F.col("scope") == "all").drop("scope")
        return self.small(rt.lines_for_configs(spec, self.candidates, self.preset))

    @cached_property
    def validation(self) -> DataFrame:
        spec = self.scoped_lines.where(F.col("scope") == "train").drop("scope")
        lines = rt.lines_for_configs(spec, self.candidates, self.preset)
        return self.small(rt.score_holdout(self.training_pairs, lines, self.candidates, self.held_out_season, self.preset))

    @cached_property
    def tuning(self) -> DataFrame:
        return self.small(rt.tune_index_model(self.validation, self.candidates, self.preset))

    @cached_property
    def age_points(self) -> DataFrame:
        return self.reuse(rt.age_points(self.panel, self.players, self.season_rank, self.preset))

    @cached_property
    def age_means(self) -> DataFrame:
        return rt.age_weighted_means(self.age_points)

    @cached_property
    def age_curves(self) -> DataFrame:
        return self.small(rt.fit_age_curves(self.age_means, self.preset))

    @cached_property
    def expected_scores(self) -> DataFrame:
        return rt.expected_score(self.players, self.panel, self.index_lines, self.age_curves,
                                 self.candidates, self.tuning, self.preset)

    @cached_property
    def moments(self) -> DataFrame:
        return rt.pooled_moments(self.panel, self.roster, self.preset)

    @cached_property
    def rated(self) -> DataFrame:
        return self.reuse(rt.rate_players(self.players, self.expected_scores, self.moments))

    # ---------------------------------------------------------------- pricing
    @cached_property
    def price_points_all(self) -> DataFrame:
        """Price points before the role floor, without display names (see :attr:`model_points`)."""
        return self.reuse(pr.price_points(self.purchases, self.season_index, self.preset, apply_floor=False).drop("name"))

    @cached_property
    def price_points(self) -> DataFrame:
        return self.reuse(pr.price_points(self.purchases, self.season_index, self.preset))

    @cached_property
    def model_points(self) -> DataFrame:
        """Price points without their display name, for models and figures.

        Finding a name's first purchase sorts all purchases; prices and counts alone are added up without sorting.
        """
        return self.reuse(pr.price_points(self.purchases, self.season_index, self.preset).drop("name"))

    @cached_property
    def mean_prices(self) -> DataFrame:
        return self.reuse(pr.mean_prices(self.auctions))

    @cached_property
    def std_bins(self) -> DataFrame:
        return self.reuse(pr.std_bins(self.model_points, self.preset))

    @cached_property
    def mean_model(self) -> DataFrame:
        return self.small(pr.price_mean_model(self.model_points, self.preset))

    @cached_property
    def std_model(self) -> DataFrame:
        return self.small(pr.price_std_model(self.std_bins, self.preset))

    @cached_property
    def price_models(self) -> DataFrame:
        return pr.train_price_models(self.mean_model, self.std_model)

    @cached_property
    def predicted_prices(self) -> DataFrame:
        return pr.predict_price(self.players, self.mean_model, self.std_model, self.preset)

    # ---------------------------------------------------------------- export
    @cached_property
    def export(self) -> DataFrame:
        return self.keep(ex.price_players(self.rated, self.predicted_prices))

    @cached_property
    def matched(self) -> DataFrame:
        return ex.match_observed(self.export, self.mean_prices)

    @cached_property
    def band_medians(self) -> DataFrame:
        return ex.band_median(self.matched)

    # ---------------------------------------------------------------- legacy
    @cached_property
    def club_values(self) -> DataFrame:
        return pf.club_strength_lookup(self.roster, self.table("club_strength"))

    @cached_property
    def legacy_long(self) -> DataFrame:
        return self.reuse(lg.legacy_long(lg.legacy_rows(self.export, self.club_values, self.preset)))

    @cached_property
    def lasso_models(self) -> DataFrame:
        return self.small(lg.fit_lasso(self.legacy_long, self.preset))

    def calibration(self) -> DataFrame:
        cal_candidates = self.spark.createDataFrame(
            [("calibration", m, "linear", None, t, 0.8, 0.2, 1.0)
             for m, t in (("P", "sqrt"), ("D", "sqrt"), ("C", "linear"), ("A", "linear"))],
            "config string, major string, method string, cap double, transform string, "
            "w_fvm double, age_mod double, scale double",
        )
        seasons = self.available_seasons.select("season")
        pairs = self.training_pairs.join(seasons, "season", "left_semi")
        lines = rt.fit_index_lines(pairs, cal_candidates, self.preset).drop("config")
        lines = lines.withColumn("major", rt.major_of(F.col("grp"))).join(
            F.broadcast(cal_candidates.select("major", "transform")), "major").drop("major", "n")
        comps = lg.calibration_components(self.table("score_targets"), self.players, self.panel, lines,
                                          self.age_curves, self.preset)
        return lg.calibrate_blend(comps, lg.calibration_grid(self.spark))
