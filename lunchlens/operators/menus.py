"""Selecting menu versions worth analysing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lunchlens.functions.text import NO_MENU_MARKERS, is_usable_menu
from lunchlens.operators.changes import latest_by_key


def usable_menus(menus: DataFrame, markers: list[str] = NO_MENU_MARKERS) -> DataFrame:
    """Versions holding a real menu: text present, not empty, no placeholder marker."""
    return menus.where(is_usable_menu(F.col("menu_raw"), markers))


def drop_incomplete(menus: DataFrame) -> DataFrame:
    """Rows with no NULL in any column."""
    return menus.na.drop(how="any")


def complete_menus(menus: DataFrame, markers: list[str] = NO_MENU_MARKERS) -> DataFrame:
    """Usable menu versions with no NULL in any column."""
    return drop_incomplete(usable_menus(menus, markers))


def latest_menus(complete: DataFrame) -> DataFrame:
    """Per menu id, the newest version; ties go to the greatest text, date, restaurant."""
    return latest_by_key(complete, ["id"], ["timestamp"], ["menu_raw", "date", "restaurant_name"])


def latest_menu_per_day(complete: DataFrame) -> DataFrame:
    """Per restaurant and date, the newest complete menu; ties to the greatest (id, text)."""
    winner = F.max(F.struct("timestamp", "id", "menu_raw")).alias("_m")
    picked = complete.groupBy("restaurant_name", "date").agg(winner)
    return picked.select(
        "restaurant_name",
        "date",
        F.col("_m.id").alias("menu_id"),
        F.col("_m.menu_raw").alias("menu_raw"),
        F.col("_m.timestamp").alias("menu_timestamp"),
    )
