"""Per-row formulas for wearable records, as native Column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.col(x)
    return F.lit(x)


def as_date(x) -> Column:
    if isinstance(x, (dt.date, dt.datetime)) or isinstance(x, str) and x[:1].isdigit():
        return F.to_date(F.lit(str(x)[:10]))
    return F.to_date(_c(x))


def age_on(dob, as_of) -> Column:
    """Completed years: year difference, less one before the birthday.

    Someone born 2000-02-29 is 22 on 2023-02-28 and 23 on 2023-03-01.
    """
    d, a = as_date(dob), as_date(as_of)
    before = (F.month(a) < F.month(d)) | ((F.month(a) == F.month(d)) & (F.dayofmonth(a) < F.dayofmonth(d)))
    return (F.year(a) - F.year(d) - F.when(before, 1).otherwise(0)).cast("int")


def max_hr(dob, as_of) -> Column:
    """Age-predicted maximum heart rate ``220 - floor(days / 365)``."""
    days = F.datediff(as_date(as_of), as_date(dob))
    return (F.lit(220) - F.floor(days / 365)).cast("int")


def bmi(weight_kg, height_cm) -> Column:
    """Body-mass index to one decimal."""
    return F.round(_c(weight_kg) / F.pow(_c(height_cm) / 100, 2), 1)


def weight_from_bmi(bmi_value, height_cm) -> Column:
    """Inverse of :func:`bmi`: ``bmi * (height / 100)^2`` to one decimal."""
    return F.round(_c(bmi_value) * F.pow(_c(height_cm) / 100, 2), 1)


# Metabolic equivalents per activity used for calorie estimates.
MET = {"walking": 3.5, "running": 8.0, "cycling": 6.0, "strength": 5.0, "yoga": 2.5}


def clean_activity(activity) -> Column:
    """Activity name trimmed and lower-cased (null stays null)."""
    return F.lower(F.trim(_c(activity)))


def met_calories(activity, duration_s, weight_kg=70.0) -> Column:
    """``floor(MET * kg * hours * 1.05)``; null for an unknown activity or duration."""
    met = F.create_map(*[x for k, v in MET.items() for x in (F.lit(k), F.lit(v))])
    m = F.try_element_at(met, clean_activity(activity))
    return F.floor(m * _c(weight_kg) * (_c(duration_s) / 3600.0) * 1.05).cast("bigint")


def speed_kmh(activity, distance_m, duration_s) -> Column:
    """Speed in km/h for running and cycling; null otherwise or for a zero duration."""
    moving = clean_activity(activity).isin("running", "cycling")
    dur = _c(duration_s)
    return F.when(moving & (dur != 0), (_c(distance_m) / 1000.0) / (dur / 3600.0))


def step_distance_m(steps) -> Column:
    return F.round(_c(steps) * 0.78, 2)


def step_calories(steps) -> Column:
    return F.round(_c(steps) * 0.04, 3)


def fat_from_macros(calories, protein_g, carbs_g) -> Column:
    """Fat grams implied by the other macros: ``max(0, trunc((kcal - 4p - 4c) / 9))``."""
    rest = ((_c(calories) - 4 * _c(protein_g) - 4 * _c(carbs_g)) / 9.0).cast("bigint")
    # greatest() skips nulls, so guard explicitly: any missing input gives null.
    return F.when(rest.isNotNull(), F.greatest(F.lit(0), rest)).cast("int")


def clamp(x, lo=None, hi=None) -> Column:
    """Bound a value; null stays null."""
    v = _c(x)
    out = v
    if lo is not None:
        out = F.when(out < _c(lo), _c(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > _c(hi), _c(hi)).otherwise(out)
    return F.when(v.isNull(), F.lit(None)).otherwise(out)


def seconds_between(start, end) -> Column:
    """Exact seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / 1_000_000.0


# Clock time of each meal slot, and of the end of a day.
MEAL_SLOTS = {"breakfast": "08:00", "lunch": "13:00", "snack": "16:30", "dinner": "19:30"}
DAY_END = "23:59"


def slot_time(day, slot) -> Column:
    """Timestamp of a meal slot on a date (``day_end`` gives 23:59); unknown slot gives null."""
    slots = dict(MEAL_SLOTS, day_end=DAY_END)
    clock = F.try_element_at(F.create_map(*[x for k, v in slots.items() for x in (F.lit(k), F.lit(v))]),
                             F.lower(F.trim(_c(slot))))
    return F.try_to_timestamp(F.concat(as_date(day).cast("string"), F.lit(" "), clock), F.lit("yyyy-MM-dd HH:mm"))


def step_metrics(events):
    """Per-event step figures: distance (0.78 m a step, 2 dp), calories (0.04 kcal a
    step, 3 dp), cadence in steps a minute, and the sedentary flag (activity ``rest``)."""
    act = clean_activity("activity_type")
    return events.withColumns({
        "step_distance_m": step_distance_m("step_increment"),
        "step_calories": step_calories("step_increment"),
        "cadence_spm": F.when(F.col("duration_s") > 0, F.col("step_increment") * 60.0 / F.col("duration_s")),
        "sedentary": F.when(act.isNotNull(), act == "rest"),
    })
