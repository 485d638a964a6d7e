"""Plan-request prompts built from coaching contexts, one per user.

Values print the way the plan service formats them: a null as ``None``,
integers plainly, and the weight in shortest round-trip form with at least one
decimal (``70.0``, ``72.5``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelake.operators.context import USER_CONTEXT_SQL

# Instruction appended to every workout prompt (asks for seven days of JSON).
WORKOUT_INSTRUCTION = (
    "Plan seven days of training for this person, rest days included. Answer with a JSON array of seven objects and "
    "nothing else. Keys of each object: day (1 for Monday to 7 for Sunday), type (text), total_time (whole minutes) and "
    "exercises, an array whose objects have name (text), sets, reps and rest_sec (whole numbers) and duration_min (a number)."
)

# Instruction appended to every nutrition prompt (asks for three days of meals as JSON).
NUTRITION_INSTRUCTION = (
    "Plan three days of meals for this person. Answer with one JSON object and nothing else. Its keys are day1, day2 and "
    "day3; each holds breakfast, lunch and dinner, and snacks if they help. A meal is an array of one or more objects with "
    "name (text), calories, protein, carbs and fat (numbers)."
)

# Notes added to a workout prompt.
REST_NOTE = "add more rest days"
SORENESS_THRESHOLD = 3


def shown(c: Column) -> Column:
    """Text of a value as the prompt shows it; null prints as ``None``."""
    return F.coalesce(c.cast("string"), F.lit("None"))


def workout_prompts(contexts: DataFrame) -> DataFrame:
    """Header, notes (rest days when soreness is high, the favourite activity), then the instruction."""
    fav = F.col("favorite_activity")
    notes = F.concat_ws(
        "\n",
        F.when(F.col("recent_soreness") >= SORENESS_THRESHOLD, F.lit(REST_NOTE)),
        F.when(fav.isNotNull() & (fav != ""), F.concat(F.lit("include "), fav)),
    )
    prompt = F.concat(
        F.lit("User: age="), shown(F.col("age")),
        F.lit(", weight="), shown(F.col("weight_kg")),
        F.lit(", goal="), shown(F.col("goal")),
        F.lit(", time/day="), shown(F.col("time_available")),
        F.lit("min, calories="), shown(F.col("calorie_target")),
        F.lit("\n"), notes, F.lit("\n"), F.lit(WORKOUT_INSTRUCTION),
    )
    return contexts.select("user_id", prompt.alias("prompt"))


def nutrition_prompts(contexts: DataFrame) -> DataFrame:
    """Header then the three-day meal instruction."""
    prompt = F.concat(
        F.lit("User: age="), shown(F.col("age")),
        F.lit(", weight="), shown(F.col("weight_kg")),
        F.lit(", goal="), shown(F.col("goal")),
        F.lit(", calories="), shown(F.col("calorie_target")),
        F.lit("\n"), F.lit(NUTRITION_INSTRUCTION),
    )
    return contexts.select("user_id", prompt.alias("prompt"))


def _sql_text(expr: str) -> str:
    return f"coalesce(CAST({expr} AS VARCHAR), 'None')"


def _quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


# DuckDB statements; DuckDB prints doubles in shortest round-trip form as well.
WORKOUT_PROMPTS_SQL = "WITH ctx AS (" + USER_CONTEXT_SQL + f""")
SELECT user_id,
  'User: age=' || {_sql_text('age')} || ', weight=' || {_sql_text('weight_kg')} || ', goal=' || {_sql_text('goal')}
  || ', time/day=' || {_sql_text('time_available')} || 'min, calories=' || {_sql_text('calorie_target')} || chr(10)
  || concat_ws(chr(10), CASE WHEN recent_soreness >= 3 THEN 'add more rest days' END,
               CASE WHEN favorite_activity <> '' THEN 'include ' || favorite_activity END)
  || chr(10) || {_quote(WORKOUT_INSTRUCTION)} AS prompt
FROM ctx"""

NUTRITION_PROMPTS_SQL = "WITH ctx AS (" + USER_CONTEXT_SQL + f""")
SELECT user_id,
  'User: age=' || {_sql_text('age')} || ', weight=' || {_sql_text('weight_kg')} || ', goal=' || {_sql_text('goal')}
  || ', calories=' || {_sql_text('calorie_target')} || chr(10) || {_quote(NUTRITION_INSTRUCTION)} AS prompt
FROM ctx"""
