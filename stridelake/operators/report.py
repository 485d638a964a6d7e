"""Self-contained HTML weekly reports, one page per user, rendered with Spark
string functions; files are written by the executors.

Every user-supplied value is HTML-escaped and file names are made safe.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.operators.advice import kpi_cards, severity
from stridelake.operators.weekly import METRICS

# Advice texts shown in the report, by rule code (values fill the placeholders).
MESSAGES = {
    "low_workouts": "You trained {} times in the latest week; three sessions or more keep your form.",
    "low_sleep": "Your sleep scored {}. A calm, screen-free hour before bed can raise it.",
    "low_steps": "A session brought {} steps on average. Short walks during the day add up.",
    "all_good": "All your weekly goals are met. Keep this rhythm.",
    "no_data": "There are no records for you yet. Your first tracked week will appear here.",
}

_STYLE = ("body{font-family:sans-serif;margin:2em;color:#222}table{border-collapse:collapse}"
          "td,th{border:1px solid #ccc;padding:4px 8px;text-align:right}.cards span{display:inline-block;"
          "margin:0 1em 1em 0;padding:.6em 1em;background:#f2f4f7}.warning{border-left:4px solid #c0392b}"
          ".positive{color:#1e7d32}")


def html_escape(c: Column) -> Column:
    out = c
    for raw, esc in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def safe_file_name(user_id: Column) -> Column:
    """A name of its own for every id: characters unsafe in file names are percent-encoded."""
    name = F.url_encode(user_id)
    for left, encoded in (("*", "%2A"), (".", "%2E"), ("+", "%20")):
        name = F.replace(name, F.lit(left), F.lit(encoded))
    return F.concat(name, F.lit("_weekly.html"))


def _num(c: Column, is_float: bool) -> Column:
    if not is_float:
        return c.cast("string")
    return F.when(c == 0, F.lit("0")).otherwise(F.format_string("%.2f", c))


def advice_text(code: Column, value: Column) -> Column:
    q = F.format_string("%.2f", value)
    n = value.cast("bigint").cast("string")
    return (F.when(code == "low_workouts", F.replace(F.lit(MESSAGES["low_workouts"]), F.lit("{}"), n))
            .when(code == "low_sleep", F.replace(F.lit(MESSAGES["low_sleep"]), F.lit("{}"), q))
            .when(code == "low_steps", F.replace(F.lit(MESSAGES["low_steps"]), F.lit("{}"), n))
            .when(code == "all_good", F.lit(MESSAGES["all_good"]))
            .otherwise(F.lit(MESSAGES["no_data"])))


def render_reports(weekly: DataFrame, recs: DataFrame, as_of=None) -> DataFrame:
    """``user_id, file_name, severity, html`` for every user with advice rows."""
    as_of = as_of or dt.datetime(2026, 4, 27)
    floats = {m: isinstance(weekly.schema[m].dataType, T.DoubleType) for m in METRICS}
    cell = F.concat(F.lit("<tr><th>"), F.col("week_start").cast("string"), F.lit("</th>"),
                    *[F.concat(F.lit("<td>"), _num(F.col(m), floats[m]), F.lit("</td>")) for m in METRICS],
                    F.lit("</tr>"))
    rows = weekly.select("user_id", F.struct("week_start", cell.alias("tr")).alias("r")) \
        .groupBy("user_id").agg(F.array_sort(F.collect_list("r")).alias("rows"))
    header = F.concat(F.lit("<tr><th>Week starting</th>"),
                      *[F.lit(f"<th>{m}</th>") for m in METRICS], F.lit("</tr>"))
    table = F.concat(F.lit("<table>"), header, F.array_join(F.transform("rows", lambda r: r["tr"]), ""),
                     F.lit("</table>"))
    cards = kpi_cards(weekly).select(
        "user_id", F.concat(F.lit('<div class="cards">'),
                            F.concat(F.lit("<span>Sessions trained: "), F.col("workouts"), F.lit("</span>")),
                            F.concat(F.lit("<span>Steps walked: "), F.col("steps"), F.lit("</span>")),
                            F.concat(F.lit("<span>Mean pulse: "), F.col("avg_hr"), F.lit("</span>")),
                            F.concat(F.lit("<span>Minutes a session: "), F.col("minutes"), F.lit("</span>")),
                            F.lit("</div>")).alias("cards"))
    items = recs.select("user_id", F.struct(
        "rule_order", F.concat(F.lit("<li"), F.when(F.col("rule_code") == "all_good", F.lit(' class="positive"'))
                               .otherwise(F.lit("")), F.lit(">"),
                               html_escape(advice_text(F.col("rule_code"), F.col("value"))),
                               F.lit("</li>")).alias("li")).alias("i")) \
        .groupBy("user_id").agg(F.array_sort(F.collect_list("i")).alias("items"))
    sev = severity(recs).select("user_id", "severity")
    page = (items.join(sev, "user_id").join(rows, "user_id", "left").join(cards, "user_id", "left"))
    uid = html_escape(F.col("user_id"))
    html = F.concat(
        F.lit("<!DOCTYPE html><html><head><meta charset=\"utf-8\"><title>Weekly report "), uid,
        F.lit("</title><style>"), F.lit(_STYLE), F.lit("</style></head><body><h1>Training weeks of "),
        uid, F.lit(", as of "), F.lit(str(as_of)[:16]), F.lit(" UTC</h1><h2>Week by week</h2>"),
        F.coalesce(F.concat(F.col("cards"), table), F.lit('<p class="no-data">Nothing was recorded for this user so far.</p>')),
        F.lit('<h2>Advice</h2><ul class="'), F.col("severity"), F.lit('">'),
        F.array_join(F.transform("items", lambda i: i["li"]), ""), F.lit("</ul></body></html>"))
    return page.select("user_id", safe_file_name(F.col("user_id")).alias("file_name"), "severity",
                       html.alias("html"))


def write_report_files(reports: DataFrame, output_dir: str) -> DataFrame:
    """Write each report as ``<output_dir>/<file_name>`` (UTF-8, overwriting) from the
    executors, through a pyarrow file system (local, HDFS, S3, GCS); returns what was written."""
    def write(batches):
        import pandas as pd
        from pyarrow import fs as pafs
        target = output_dir
        if target.startswith("file:"):
            target = "/" + target[len("file:"):].lstrip("/")
        filesystem, base = pafs.FileSystem.from_uri(target) if "://" in target else \
            (pafs.LocalFileSystem(), target)
        filesystem.create_dir(base, recursive=True)
        for pdf in batches:
            sizes = []
            for name, html in zip(pdf["file_name"], pdf["html"]):
                data = html.encode("utf-8")
                with filesystem.open_output_stream(f"{base.rstrip('/')}/{name}") as out:
                    out.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({"user_id": pdf["user_id"], "file_name": pdf["file_name"],
                                "bytes": pd.Series(sizes, dtype="int64")})
    return reports.select("user_id", "file_name", "html").mapInPandas(
        write, "user_id string, file_name string, bytes long")
