"""Generated nutrition plans, checked day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.operators.replies import is_object, number_in, recover_json

DAYS = (1, 2, 3)
MAIN_MEALS = ("breakfast", "lunch", "dinner")
# What a meal item calls each summed column.
NUTRIENTS = {"calories": "calories", "protein_g": "protein", "carbs_g": "carbs", "fat_g": "fat"}


def entries_of(value: Column) -> Column:
    """``name, value`` of every entry of a JSON object, names trimmed and in lower case; none for any other value."""
    entries = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    named = F.transform(entries, lambda e: F.named_struct(
        F.lit("name"), F.lower(F.regexp_replace(e["key"], r"^\s+|\s+$", "")), F.lit("value"), e["value"]))
    return F.when(is_object(value), named)


def nutrition_plan_days(replies: DataFrame, users: DataFrame) -> DataFrame:
    """Three rows per nutrition plan whose reply parses: items, missing meals, nutrients and the gap to the user's target.

    Days and meals are known by their names in any case and spacing; names that then
    coincide are taken together. Items are the objects in a day's lists. A number that is
    missing or has no digits counts as 0.
    """
    plans = replies.where(~F.col("type").eqNullSafe("workout")).select(
        "plan_id", "user_id", recover_json(F.col("response")).alias("plan")).where("plan is not null")
    days = plans.select("plan_id", "user_id", F.explode(F.array(*map(F.lit, DAYS))).alias("day"), entries_of(F.col("plan")).alias("days"))
    wanted = F.filter("days", lambda d: d["name"] == F.concat(F.lit("day"), F.col("day").cast("string")))
    meals = days.select("plan_id", "user_id", "day", F.flatten(F.transform(
        wanted, lambda d: F.coalesce(entries_of(d["value"]), F.array().cast("array<struct<name:string,value:variant>>")))).alias("meals"))

    def items_in(meal: Column) -> Column:
        listed = F.coalesce(F.try_variant_get(meal["value"], "$", "array<variant>"), F.array().cast("array<variant>"))
        return F.transform(F.filter(listed, is_object), lambda item: F.named_struct(F.lit("meal"), meal["name"], *[
            part for name, key in NUTRIENTS.items()
            for part in (F.lit(name), F.coalesce(number_in(F.try_variant_get(item, f"$.{key}", "variant")), F.lit(0.0)))]))

    kind = "array<struct<meal:string," + ",".join(f"{name}:double" for name in NUTRIENTS) + ">>"
    found = meals.select("plan_id", "user_id", "day", F.coalesce(F.flatten(F.transform("meals", items_in)), F.array().cast(kind)).alias("items"))

    def summed(name: str) -> Column:
        return F.aggregate("items", F.lit(0.0), lambda total, item: total + item[name])

    missing = F.filter(F.array(*map(F.lit, MAIN_MEALS)), lambda meal: ~F.exists("items", lambda item: item["meal"] == meal))
    targets = users.select("user_id", "calorie_target")
    return found.withColumns({name: summed(name) for name in NUTRIENTS} | {"missing_meals": missing}).join(targets, "user_id", "left").select(
        "plan_id", "user_id", "day", F.size("items").cast("long").alias("items"), "missing_meals", *NUTRIENTS,
        (F.col("calories") - F.col("calorie_target")).alias("calorie_gap"))
