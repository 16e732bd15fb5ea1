"""The player file that a user completes by hand between preparation and rating: suggestions, writing, reading back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valora.config import DEFAULT, Preset
from valora.functions.columns import clip, decay_weight, round_even, sub_role

PLAYER_FIELDS = {
    "id": "long", "role": "string", "role_m": "string", "name": "string", "squad": "string", "price": "int", "fvm": "int",
    "age": "int", "mate": "string", "regularness": "double",
}
_BYTE_ORDER_MARK = "\ufeff"
_CSV = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def suggest_hand_entries(players: DataFrame, panel: DataFrame, ranks: DataFrame, preset: Preset = DEFAULT) -> DataFrame:
    """Prepared players with a suggested substitute (``mate``) and regularity from 1 to 5.

    Regularity is the share of a season's games that the player took part in, recent seasons weighing more; null
    without a season on record. The substitute is the player of the same squad and sub-role with the nearest market
    index; of two as near, the one with the higher index, then the smaller id.
    """
    weight = decay_weight(F.col("k"), preset.season_decay)
    games = clip(F.col("pg").cast("double"), 0.0, float(preset.games_cap)) / preset.games_cap
    played = panel.where(F.col("pg").isNotNull()).join(F.broadcast(ranks), "season").groupBy("id").agg(
        (F.sum(games * weight) / F.sum(weight)).alias("share"))
    regular = played.select("id", round_even(1 + 4 * F.col("share")).alias("regularness"))
    return players.drop("mate", "regularness").join(regular, "id", "left").join(nearest_mates(players), "id", "left").select(*PLAYER_FIELDS)


def nearest_mates(players: DataFrame) -> DataFrame:
    """(id, mate) for players with a squad, sub-role and index.

    Players are first reduced to the two smallest ids of each index value of a squad and sub-role, so only distinct
    values are put in order, never all players of a group.
    """
    place = ["squad", "sub"]
    rows = players.select("id", "squad", sub_role(F.col("role_m")).alias("sub"), "fvm", F.struct("id", "name").alias("who")).where(
        (F.col("squad") != "") & (F.col("sub") != "") & F.col("fvm").isNotNull())
    first = rows.groupBy(*place, "fvm").agg(F.min("who").alias("first"))
    second = rows.join(first, [*place, "fvm"]).where(F.col("id") > F.col("first.id")).groupBy(*place, "fvm").agg(F.min("who").alias("second"))
    along = Window.partitionBy(*place).orderBy("fvm")
    value = F.struct("fvm", "first")
    values = first.select("*", F.lag(value).over(along).alias("below"), F.lead(value).over(along).alias("above")).join(second, [*place, "fvm"], "left")
    up, down = F.col("above.fvm") - F.col("fvm"), F.col("fvm") - F.col("below.fvm")
    other = F.when(down.isNull() | (up <= down), F.col("above.first")).otherwise(F.col("below.first"))
    same = F.when(F.col("id") == F.col("first.id"), F.col("second")).otherwise(F.col("first"))
    return rows.join(values, [*place, "fvm"]).select("id", F.coalesce(same, other)["name"].alias("mate"))


def write_players_for_editing(players: DataFrame, path: str) -> None:
    """Write the player table as one headed CSV file below ``path``, with a byte-order mark for spreadsheet programs."""
    named = players.select(*PLAYER_FIELDS).withColumnRenamed("id", f"{_BYTE_ORDER_MARK}id")
    named.coalesce(1).write.options(**_CSV).csv(path)


def read_edited_players(spark: SparkSession, path: str) -> DataFrame:
    """Read the completed player file; columns are found by name, and an empty field is null.

    A missing column or a repeated id is an error, and so is a cell that should be a number and is none.
    """
    rows = spark.read.options(**_CSV, multiLine=True).csv(path)
    rows = rows.toDF(*[c.lstrip(_BYTE_ORDER_MARK).strip() for c in rows.columns])
    missing = [c for c in PLAYER_FIELDS if c not in rows.columns]
    if missing:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    players = rows.select(*[_cell(name, kind).alias(name) for name, kind in PLAYER_FIELDS.items()])
    repeated = [r["id"] for r in players.groupBy("id").count().where((F.col("count") > 1) | F.col("id").isNull()).limit(5).collect()]
    if repeated:
        raise ValueError(f"{path} has rows with a repeated or missing id, among them {repeated}")
    return players


def _cell(name: str, kind: str) -> Column:
    text = F.nullif(F.col(f"`{name}`"), F.lit(""))
    if kind == "string":
        return text
    number = text.try_cast("decimal(38,10)").try_cast(kind)  # spreadsheet programs may write 25 as 25.0
    bad = F.raise_error(F.concat(F.lit(f"no number in column {name}: "), text)).cast(kind)
    return F.when(F.trim(text) == "", None).when(text.isNotNull() & number.isNull(), bad).otherwise(number)
