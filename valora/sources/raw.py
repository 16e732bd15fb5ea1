"""Readers for raw sheet and CSV rows: header detection, file-name parsing, typing.

Raw inputs arrive as one row per sheet or CSV row, ``(source_file, row_no,
cells)``; auction rows also carry ``loaded_at``, the time their delivery
landed.  Every reader here is a chain of DataFrame operations:

* copies are removed with one aggregation keyed by ``(source_file, row_no)``,
  which spreads even the largest file over many tasks;
* headers are found among the lowest rows of each file and joined back by blocks
  of rows, so no step sends a whole file to one task;
* cells are typed with safe casts, so dirty values become nulls, never errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valora.config import AUCTION_FIELDS, AUCTION_TOKENS, DEFAULT, PRICE_LIST_TOKENS, Preset
from valora.functions.columns import (
    name_key,
    nan_to_null,
    safe_date,
    strip,
    truncated_int,
    truncated_long,
)

PRICE_LIST_FILE = r"price_list_(?:rev_)?(\d{4})_\d{2}\.xlsx$"
STATS_FILE = r"season_stats_(\d{4})_\d{2}\.xlsx$"
ROSE_FILE = r"^Rose_(.+)\.xlsx$"
AUCTION_CSV_FILE = r"^auction_(.+)_(\d{3,4})_(\d{1,2})\.csv$"
SEASON_FOLDER = r"(?:^|/)(\d{2})-\d{2}/[^/]+$"
CREDITS_FOOTER = r"^Crediti Residui:\s*(\d+)$"

# Rows of one auction file that stay together in a task.
BLOCK_ROWS = 4096

PURCHASE_COLUMNS = (
    "role", "name", "team", "price", "source_file", "source", "league",
    "auction_season", "format_tag",
)


def _basename(c="source_file"):
    return F.regexp_extract(F.col(c), r"([^/]+)$", 1)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One row per (source_file, row_no); repeated rows are exact copies."""
    return rows.dropDuplicates(["source_file", "row_no"])


def latest_rows(rows: DataFrame, by: Sequence[str] = ("source_file",)) -> DataFrame:
    """Each (source_file, row_no) once, in its version with the latest loaded_at; ``by`` names what else follows from these two."""
    return rows.groupBy(*by, "row_no").agg(
        F.max_by("cells", "loaded_at").alias("cells"),
        F.max("loaded_at").alias("loaded_at"),
    )


def lowest_rows(rows: DataFrame, max_rows: int) -> DataFrame:
    """The ``max_rows`` lowest row numbers of each file, and their place from 1.

    Row numbers are first reduced to one bit each in blocks of 64, so neither
    long files nor copies are sorted or shuffled.
    """
    block, bit = F.floor(F.col("row_no") / 64), F.pmod(F.col("row_no"), F.lit(64)).cast("int")
    blocks = rows.groupBy("source_file", block.alias("block")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    in_file = Window.partitionBy("source_file")
    blocks = blocks.withColumn("place", F.row_number().over(in_file.orderBy("block"))).where(F.col("place") <= max_rows)
    held = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.bit_get("bits", i) == 1)
    numbers = blocks.select("source_file", "block", F.explode_outer(held).alias("bit"))
    numbers = numbers.select("source_file", (F.col("block") * 64 + F.col("bit")).alias("row_no"))
    return numbers.withColumn("place", F.row_number().over(in_file.orderBy("row_no"))).where(F.col("place") <= max_rows)


def detect_headers(rows: DataFrame, tokens: Sequence[str], max_rows: int = 3) -> DataFrame:
    """Find each file's header row.

    The header is the first of a file's ``max_rows`` lowest row_no rows whose
    stripped cells hold at least three distinct known tokens.  ``rows`` may
    repeat a (source_file, row_no) as exact copies; where they carry a
    ``loaded_at``, its latest version counts.  The lowest rows are found by
    row number alone; only their cells are then read.  Returns ``source_file,
    header_row, columns, place`` (1 for a header in the file's first row); all
    but the file are null when no row qualifies.
    """
    lowest = lowest_rows(rows, max_rows)
    first = rows.where(F.col("row_no") <= lowest.agg(F.max("row_no")).scalar())
    first = latest_rows(first) if "loaded_at" in rows.columns else first
    trimmed = F.transform("cells", lambda c: strip(c))
    hits = F.size(F.array_intersect(trimmed, F.array(*[F.lit(t) for t in tokens])))
    header = F.min(F.when(hits >= 3, F.struct("row_no", trimmed.alias("columns"), "place"))).alias("header")
    return first.join(lowest, ["source_file", "row_no"]).groupBy("source_file").agg(header).select(
        "source_file", F.col("header.row_no").alias("header_row"), "header.columns", "header.place")


def _require_header(headers: DataFrame, what: str) -> DataFrame:
    """Fail the job, when it runs, on a file without a header."""
    return headers.withColumn(
        "header_row",
        F.coalesce(
            F.col("header_row"),
            F.raise_error(F.concat(F.lit(f"no {what} header found in "), F.col("source_file"))).cast("long"),
        ),
    )


def _with_texts(rows: DataFrame) -> DataFrame:
    """Adds ``texts``, the stripped cells.

    Added before a join with the files' headers, each cell is stripped once; in later columns and filters it would be
    stripped again at each use.
    """
    return rows.withColumn("texts", F.transform("cells", lambda c: strip(c)))


def _text(position):
    return F.when(position > 0, F.try_element_at(F.col("texts"), position))


def _without_stars(text):
    return F.replace(text, F.lit("*"), F.lit(""))


# ----------------------------------------------------------------------------------------------
# price lists


def price_list_files(rows: DataFrame) -> DataFrame:
    """The price list used for each season: the first file by name (revised lists lose)."""
    files = rows.select("source_file").distinct()
    season = F.regexp_extract(_basename(), PRICE_LIST_FILE, 1)
    return (
        files.where(season != "")
        .groupBy(season.cast("int").alias("season"))
        .agg(F.array_min(F.collect_list("source_file")).alias("source_file"))  # for F.min, Spark would skip the distinct and sort all rows
    )


def price_list_records(price_list_rows: DataFrame) -> DataFrame:
    """Typed data rows of each season's price list, before de-duplication by id.

    Columns: season, source_file, row_no, id, role, role_m, name, name_key,
    squad, price, fvm.  Roles outside P, D, C, A become null.
    """
    files = price_list_files(price_list_rows)
    # Copies of a (source_file, row_no) stay until the per-(season, id)
    # reduction, which keeps one of them; no shuffle of the raw rows is needed.
    rows = price_list_rows.join(F.broadcast(files.select("source_file")), "source_file", "left_semi")
    headers = _require_header(detect_headers(rows, PRICE_LIST_TOKENS), "price list")
    pos = {t: F.array_position(F.col("columns"), t).cast("int") for t in PRICE_LIST_TOKENS}
    header_info = headers.join(files, "source_file").select(
        "source_file", "season", "header_row",
        *[pos[t].alias(f"i_{i}") for i, t in enumerate(PRICE_LIST_TOKENS)],
    )
    # One file a season: sent to all tasks, it leaves the rows spread as they were read.
    data = _with_texts(rows).join(F.broadcast(header_info), "source_file").where(F.col("row_no") > F.col("header_row"))
    cell = {t: _text(F.col(f"i_{i}")) for i, t in enumerate(PRICE_LIST_TOKENS)}
    role = cell["R"]
    return data.select(
        "season",
        "source_file",
        "row_no",
        truncated_long(cell["Id"]).alias("id"),
        F.when(role.isin(*DEFAULT.valid_roles), role).alias("role"),
        cell["RM"].alias("role_m"),
        _without_stars(cell["Nome"]).alias("name"),
        name_key(_without_stars(cell["Nome"])).alias("name_key"),
        cell["Squadra"].alias("squad"),
        truncated_int(cell["Qt.A"]).alias("price"),
        truncated_int(cell["FVM"]).alias("fvm"),
    )


def ingest_price_lists(price_list_rows: DataFrame) -> DataFrame:
    """One typed row per (season, id): the season's player index.

    Rows with a null name or a non-numeric id drop; a repeated id keeps its
    lowest row_no.
    """
    recs = price_list_records(price_list_rows).where(F.col("id").isNotNull() & F.col("name").isNotNull())
    fields = ["role", "role_m", "name", "name_key", "squad", "price", "fvm"]
    first = F.min(F.struct(F.col("row_no"), *[F.col(f) for f in fields])).alias("r")
    # Few rows repeat an id: spread by it first, they are sorted once instead of before and after the shuffle.
    return recs.repartition("season", "id").groupBy("season", "id").agg(first).select(
        F.col("season").cast("int").alias("season"),
        F.col("id").cast("long").alias("id"),
        *[F.col(f"r.{f}").alias(f) for f in fields],
    )


def price_list_drop_report(price_list_rows: DataFrame) -> DataFrame:
    """Data rows the price-list reader drops, counted per season and reason."""
    recs = price_list_records(price_list_rows)
    reason = (
        F.when(F.col("id").isNull(), "bad_id")
        .when(F.col("name").isNull(), "null_name")
    )
    # A season reads one file, so row_no identifies a sheet row; copies count once.
    dropped = recs.where(reason.isNotNull()).groupBy("season", reason.alias("reason")).agg(
        F.count_distinct("row_no").alias("count"))
    kept = recs.where(reason.isNull())
    dup = (
        kept.groupBy("season", "id").agg(F.count_distinct("row_no").alias("count")).where(F.col("count") > 1)
        .groupBy("season").agg(F.sum(F.col("count") - 1).alias("count"))
        .select("season", F.lit("repeated_id").alias("reason"), "count")
    )
    return dropped.unionByName(dup)


def revised_list_rows(price_list_rows: DataFrame, season: int) -> DataFrame:
    """The sheet rows of a season's revised price list."""
    return price_list_rows.where(_basename().rlike(rf"^price_list_rev_{season}_\d{{2}}\.xlsx$"))


def stats_before(season_stats_rows: DataFrame, season: int) -> DataFrame:
    """The statistics rows of the seasons before one."""
    return season_stats_rows.where(F.regexp_extract(_basename(), STATS_FILE, 1).try_cast("int") < season)


def auctions_before(auction_rows: DataFrame, season: int) -> DataFrame:
    """The rows of the auctions before a season's own; their folder is named for the season after the auction."""
    folder = F.regexp_extract("source_file", SEASON_FOLDER, 1).try_cast("int")
    return auction_rows.where(F.lit(2000) + folder - 1 < season)


def load_season_index(price_lists: DataFrame) -> DataFrame:
    """Season-by-name market index: one row per (season, role, name_key, fvm).

    Players sharing a name key stay separate rows when their index differs;
    ``players`` counts the ids behind a row.
    """
    return (
        price_lists.where(F.col("role").isNotNull() & F.col("fvm").isNotNull())
        .groupBy("season", "role", "name_key", "fvm")
        .agg(F.count_distinct("id").alias("players"))
    )


# ----------------------------------------------------------------------------------------------
# season statistics and birth dates


def ingest_season_stats(season_stats_rows: DataFrame) -> DataFrame:
    """Long per-(id, season) statistics: games, mean vote and mean fantasy score."""
    season = F.regexp_extract(_basename(), STATS_FILE, 1)
    # Copies of a (source_file, row_no) are identical, so the per-(id, season)
    # reduction below keeps one of them without a separate de-duplication.
    rows = season_stats_rows.where(season != "").withColumn("season", season.cast("int"))
    first = F.min(F.struct("row_no", "pv", "mv", "fm")).alias("r")
    return rows.groupBy("id", "season").agg(first).select(
        F.col("id").cast("long").alias("id"),
        F.col("season").cast("int").alias("season"),
        F.col("r.pv").cast("int").alias("pg"),
        nan_to_null(F.col("r.mv")).cast("double").alias("mv"),
        nan_to_null(F.col("r.fm")).cast("double").alias("mf"),
    )


def stats_seasons(season_stats_rows: DataFrame) -> DataFrame:
    """Distinct seasons of the statistics sheets, from file names alone (reads one column)."""
    season = F.regexp_extract(_basename(), STATS_FILE, 1)
    return season_stats_rows.select(season.alias("s")).where(F.col("s") != "").distinct() \
        .select(F.col("s").cast("int").alias("season"))


def backfill_births(birth_dates: DataFrame) -> DataFrame:
    """One birth date per id: a curated (null source) date wins over a looked-up one.

    Among disagreeing rows of the same source the earliest date wins.
    """
    dob = safe_date(F.col("dob"))
    curated = F.col("source").isNull()
    agg = birth_dates.groupBy("id").agg(
        F.min(F.when(curated & dob.isNotNull(), F.struct(dob.alias("dob"), F.col("name")))).alias("c"),
        F.min(F.when(~curated & dob.isNotNull(), F.struct(dob.alias("dob"), F.col("name")))).alias("l"),
        F.min(F.when(curated, F.col("name"))).alias("c_name"),
        F.min("name").alias("any_name"),
    )
    return agg.select(
        F.col("id").cast("long").alias("id"),
        F.coalesce("c.name", "l.name", "c_name", "any_name").alias("name"),
        F.coalesce("c.dob", "l.dob").alias("dob"),
        F.when(F.col("c").isNotNull(), F.lit("curated"))
        .when(F.col("l").isNotNull(), F.lit("lookup"))
        .alias("source"),
    )


# ----------------------------------------------------------------------------------------------
# auctions


def auction_files(rows: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Lineage of each auction file from its folder and name.

    Folder ``YY-YY`` of season t holds the auction of season t - 1.  A file
    whose name fits neither export pattern fails the job when it runs.
    """
    files = rows.select("source_file").distinct()
    base = _basename()
    rose = F.regexp_extract(base, ROSE_FILE, 1)
    csv_league = F.regexp_extract(base, AUCTION_CSV_FILE, 1)
    credits = F.regexp_extract(base, AUCTION_CSV_FILE, 2)
    players = F.regexp_extract(base, AUCTION_CSV_FILE, 3)
    folder = F.regexp_extract(F.col("source_file"), SEASON_FOLDER, 1)
    bad = F.raise_error(F.concat(F.lit("bad auction file name: "), F.col("source_file")))
    return files.select(
        "source_file",
        F.when(rose != "", F.lit("rose")).when(csv_league != "", F.lit("website"))
        .otherwise(bad.cast("string")).alias("source"),
        F.when(rose != "", rose).otherwise(csv_league).alias("league"),
        F.when(folder != "", (F.lit(2000) + folder.cast("int") - 1).cast("int"))
        .otherwise(
            F.raise_error(F.concat(F.lit("no season folder for "), F.col("source_file"))).cast("int")
        ).alias("auction_season"),
        F.when(rose != "", F.lit(preset.default_format_tag))
        .otherwise(F.concat_ws("_", credits, players)).alias("format_tag"),
    )


def auction_layout(rows: DataFrame, await_headers: bool = False) -> DataFrame:
    """Per auction file: header row and the position of each purchase field.

    Of a repeated (source_file, row_no) the latest version counts.  A missing header or a
    header without one of the four fields fails the job when it runs.  With
    ``await_headers``, files without a header are left out: theirs is still
    to arrive.
    """
    headers = detect_headers(rows, AUCTION_TOKENS)
    headers = headers.where(F.col("header_row").isNotNull()) if await_headers else _require_header(headers, "auction")
    cols = []
    for fld, names in AUCTION_FIELDS.items():
        p = F.greatest(*[F.array_position(F.col("columns"), n) for n in names]).cast("int")
        cols.append(
            F.when(p > 0, p).otherwise(
                F.raise_error(F.concat(F.lit(f"auction header without {fld} column in "), F.col("source_file"))).cast("int")
            ).alias(f"i_{fld}")
        )
    return headers.select("source_file", "header_row", "columns", *cols)


def auction_data_rows(auction_rows: DataFrame, preset: Preset = DEFAULT, await_headers: bool = False) -> DataFrame:
    """Latest-version rows after each file's header, with raw and cleaned fields.

    Columns: source_file, row_no, cells, loaded_at, lineage columns, and
    role, name, team, price after cleaning, plus ``reason`` (null for a kept
    purchase, else null_name, bad_role or bad_price, the first that applies).

    Rows are shuffled once, by blocks of a file: the latest versions are taken
    and the file's layout is joined where the rows then are.  A block's hash
    leads the sort order: file names begin alike and are slow to compare.
    """
    by_block = ["source_file_block", "source_file"]
    rows = auction_rows.withColumn("source_file_block", F.xxhash64("source_file", F.floor(F.col("row_no") / BLOCK_ROWS)))
    files = auction_files(auction_rows, preset).join(rows.select(*by_block).distinct(), "source_file")
    latest = latest_rows(rows.repartition(*by_block), by_block)
    return clean_auction_rows(latest, files, auction_layout(auction_rows, await_headers), preset, by_block)


def clean_auction_rows(rows: DataFrame, files: DataFrame, layout: DataFrame, preset: Preset = DEFAULT,
                       by: Sequence[str] = ("source_file",)) -> DataFrame:
    """Typed rows after each file's header; ``files`` has one row for each value of ``by`` in ``rows``."""
    info = layout.join(files, "source_file")
    data = _with_texts(rows).join(info, list(by)).where(F.col("row_no") > F.col("header_row"))
    role = _text(F.col("i_role"))
    name = _without_stars(_text(F.col("i_name")))
    price = truncated_int(_text(F.col("i_price")))
    reason = (
        F.when(name.isNull() | (name == ""), F.lit("null_name"))
        .when(role.isNull() | ~role.isin(*preset.valid_roles), F.lit("bad_role"))
        .when(price.isNull(), F.lit("bad_price"))
    )
    return data.select(
        "source_file", "row_no", "cells", "loaded_at",
        F.when(role.isin(*preset.valid_roles), role).alias("role"),
        name.alias("name"),
        _text(F.col("i_team")).alias("team"),
        price.alias("price"),
        "source", "league", "auction_season", "format_tag",
        reason.alias("reason"),
    )


def purchases_with_order(auction_rows: DataFrame, preset: Preset = DEFAULT, await_headers: bool = False) -> DataFrame:
    """Cleaned purchases keeping ``row_no`` for file-order tie-breaks (``await_headers``: see :func:`auction_layout`)."""
    return (
        auction_data_rows(auction_rows, preset, await_headers)
        .where(F.col("reason").isNull())
        .select(*PURCHASE_COLUMNS, "row_no")
    )


def ingest_auctions(auction_rows: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """The 9-column purchase record of all auction exports."""
    return purchases_with_order(auction_rows, preset).select(*PURCHASE_COLUMNS)


def rejected_auction_rows(auction_rows: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Data rows that cleaning drops, with the first reason that applies."""
    return (
        auction_data_rows(auction_rows, preset)
        .where(F.col("reason").isNotNull())
        .select("source_file", "row_no", "cells", "reason")
    )


def header_report(price_list_rows: DataFrame, auction_rows: DataFrame) -> DataFrame:
    """Header row, column names and data-row count of every raw file."""
    found = None
    for rows, tokens in ((distinct_rows(price_list_rows.select("source_file", "row_no", "cells")), PRICE_LIST_TOKENS), (latest_rows(auction_rows), AUCTION_TOKENS)):
        sizes = rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))
        headers = detect_headers(rows, tokens).join(sizes, "source_file")
        found = headers if found is None else found.unionByName(headers)
    return found.select("source_file", F.col("header_row").cast("long").alias("header_row"), "columns",
                        (F.col("n_rows") - F.col("place")).cast("long").alias("data_rows"))


def team_rosters(auction_rows: DataFrame, preset: Preset = DEFAULT, block_rows: int = 4096) -> DataFrame:
    """Rebuild each team of stacked workbook exports: purchases, spend, credits left.

    A team-name row has no other cell filled.  Its purchases follow until the
    next team row; a ``Crediti Residui: N`` footer before that row states the
    credits left.  Finding each row's team is a running "last team row so far"
    per file, and finding its footer a running "next team or footer".  Both run in two levels so no task holds a whole
    workbook: rows are cut into blocks of ``block_rows`` row numbers, each
    block is scanned on its own, and what a block lacks comes from a scan over
    the blocks' last team rows and first marks (one row per block).
    """
    rows = latest_rows(auction_rows)
    files = auction_files(rows, preset).where(F.col("source") == "rose")
    rose_rows = rows.join(files.select("source_file"), "source_file", "left_semi")
    data = clean_auction_rows(rose_rows, files, auction_layout(rose_rows), preset)
    first = F.try_element_at(F.col("cells"), F.lit(1))
    first_s = strip(first)
    footer = F.regexp_extract(first_s, CREDITS_FOOTER, 1)
    is_footer = first_s.rlike(CREDITS_FOOTER)
    alone = F.size(F.array_compact("cells")) == 1
    is_team = first_s.isNotNull() & (first_s != "") & ~first_s.isin(*preset.valid_roles) & ~is_footer & alone
    marked = data.select(
        "source_file", "row_no", "price",
        F.floor(F.col("row_no") / F.lit(block_rows)).alias("block"),
        F.when(is_team, F.col("row_no")).alias("team_row"),
        F.when(is_team, first).alias("team_name"),
        F.when(is_team | is_footer, F.struct("row_no", F.when(is_footer, footer.cast("long")).alias("credits"))).alias("mark"),
        (F.col("reason").isNull()).alias("is_purchase"),
    )
    in_block = Window.partitionBy("source_file", "block").orderBy("row_no")
    blocks = Window.partitionBy("source_file").orderBy("block")
    ends = marked.groupBy("source_file", "block").agg(
        F.max("team_row").alias("last_team"),
        F.min("mark").alias("first_mark"),
    )
    carry = ends.select(
        "source_file", "block",
        F.last("last_team", ignorenulls=True).over(blocks.rowsBetween(Window.unboundedPreceding, -1)).alias("team_before"),
        F.first("first_mark", ignorenulls=True).over(blocks.rowsBetween(1, Window.unboundedFollowing)).alias("mark_after"),
    )
    owned = marked.select(
        "*",
        F.last("team_row", ignorenulls=True).over(in_block.rowsBetween(Window.unboundedPreceding, 0)).alias("own_team"),
        F.first("mark", ignorenulls=True).over(in_block.rowsBetween(1, Window.unboundedFollowing)).alias("own_mark"),
    ).join(carry, ["source_file", "block"], "left").withColumn("owner", F.coalesce("own_team", "team_before"))
    teams = owned.where(F.col("team_row").isNotNull()).select(
        "source_file", "team_row", "team_name", F.coalesce("own_mark", "mark_after")["credits"].alias("credits_left"))
    spend = (
        owned.where(F.col("is_purchase") & F.col("owner").isNotNull())
        .groupBy("source_file", F.col("owner").alias("team_row"))
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("price").alias("spent"))
    )
    return (
        teams.join(spend, ["source_file", "team_row"], "left")
        .select(
            "source_file",
            F.col("team_name").alias("team"),
            F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
            F.coalesce("spent", F.lit(0)).cast("long").alias("spent"),
            F.col("credits_left").cast("long").alias("credits_left"),
        )
    )
