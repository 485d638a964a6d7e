"""File exports and the export dialect.

Dimension and slow-stream tables export as CSV folders with a header row,
nested values (structs, lists) as JSON text; the high-rate fitness table
exports as Parquet partitioned by the UTC event date. Reading an export back
with the declared schema gives the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.functions.time import utc_day

CSV_TABLES = ["users", "devices", "sleep_sessions", "nutrition_logs", "feedback_events"]
CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true", "encoding": "UTF-8",
               "nullValue": "\\N", "emptyValue": "\"\"", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
               "dateFormat": "yyyy-MM-dd", "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false"}


def _nested(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StructType, T.ArrayType, T.MapType))


def flatten_nested(df: DataFrame) -> DataFrame:
    """Nested columns as JSON text, so the table fits a CSV file."""
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name) if _nested(f.dataType) else F.col(f.name)
                       for f in df.schema.fields])


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a CSV folder with a header; text is quoted as needed. Pass
    ``mode="overwrite"`` to replace an earlier export at ``path``."""
    flatten_nested(df).write.mode(mode).options(**CSV_OPTIONS).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with its declared schema, parsing the JSON columns."""
    text_schema = T.StructType([T.StructField(f.name, T.StringType() if _nested(f.dataType) else f.dataType)
                                for f in schema.fields])
    read_options = {k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}
    df = spark.read.options(**read_options).schema(text_schema).csv(path)
    return df.select(*[F.from_json(F.col(f.name), f.dataType).alias(f.name) if _nested(f.dataType)
                       else F.col(f.name) for f in schema.fields])


def export_parquet(df: DataFrame, path: str, ts_col: str = "event_ts", date_col: str = "event_date",
                   mode: str = "errorifexists") -> None:
    """Write Parquet partitioned by the UTC date of ``ts_col``; ``mode="overwrite"``
    replaces an earlier export. Rows are brought together by date first, large dates
    in several tasks, so that a date has few files however many tasks read the table."""
    df.withColumn(date_col, utc_day(ts_col)).hint("rebalance", date_col).write.mode(mode).partitionBy(date_col).parquet(path)


def read_parquet_export(spark: SparkSession, path: str, schema: T.StructType,
                        date_col: str = "event_date") -> DataFrame:
    return spark.read.parquet(path).drop(date_col).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def export_tables(tables: dict[str, DataFrame], out_dir: str, mode: str = "errorifexists") -> DataFrame:
    """Export every table and report the rows written per table (repeats included).

    ``mode="overwrite"`` replaces the previous exports in ``out_dir``.
    """
    spark = next(iter(tables.values())).sparkSession
    counts = []
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        if name in CSV_TABLES:
            export_csv(df, path, mode)
            back = read_csv_export(spark, path, df.schema)
        else:
            export_parquet(df, path, mode=mode)
            back = read_parquet_export(spark, path, df.schema)
        counts.append(back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Export-dialect names of canonical columns, per table.
EXPORT_RENAMES = {
    "sleep_sessions": {"quality": "sleep_quality_score"},
    "nutrition_logs": {"calories": "calories_kcal"},
    "feedback_events": {"mood": "mood_level", "energy": "energy_level", "perceived_exertion": "rpe_score"},
    "fitness_events": {},
}


def conform_export(df: DataFrame, table: str) -> DataFrame:
    """Map an export-dialect table back to canonical names and units."""
    renames = {v: k for k, v in EXPORT_RENAMES[table].items() if v in df.columns}
    out = df.withColumnsRenamed(renames)
    if "activity_duration_min" in out.columns:
        out = out.withColumn("duration_s", F.round(F.col("activity_duration_min") * 60).cast("int")) \
            .drop("activity_duration_min")
    return out


# DuckDB statement over views named like the tables: rows written per exported table.
EXPORT_TABLES_SQL = """
SELECT 'users' AS table_name, count(*) AS rows FROM users
UNION ALL SELECT 'devices', count(*) FROM devices
UNION ALL SELECT 'sleep_sessions', count(*) FROM sleep_sessions
UNION ALL SELECT 'nutrition_logs', count(*) FROM nutrition_logs
UNION ALL SELECT 'feedback_events', count(*) FROM feedback_events
UNION ALL SELECT 'fitness_events', count(*) FROM fitness_events"""
