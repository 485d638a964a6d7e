"""Plan generation: prompts to a language model, then repair, validation and audit.

Model calls are the only step that leaves the JVM: ``mapInPandas`` builds one
client per partition and calls it per prompt (a network call per row cannot
be vectorized). Calls are side effects, so raw replies are written to storage
before anything reads them twice; a recomputed partition never calls again.
"""

from __future__ import annotations

import json
import urllib.request
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake.operators.context import flag_known
from stridelake.operators.prompts import nutrition_prompts, workout_prompts
from stridelake.operators.replies import parse_replies, plan_type_of

ClientFactory = Callable[[], Callable[[str], str]]


def http_client_factory(url: str, model: str, timeout_s: float = 120.0) -> ClientFactory:
    """Client for a generate-style HTTP endpoint: posts ``{model, prompt, stream: false}``
    and returns the reply's ``response`` text ('' when absent); HTTP errors raise."""
    def factory():
        def call(prompt: str) -> str:
            body = json.dumps({"model": model, "prompt": prompt, "stream": False}).encode("utf-8")
            req = urllib.request.Request(url, data=body, headers={"Content-Type": "application/json"})
            with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                return json.loads(resp.read().decode("utf-8")).get("response", "")
        return call
    return factory


def complete(prompts: DataFrame, client_factory: ClientFactory, prompt_col: str = "prompt") -> DataFrame:
    """Add ``response`` (raw reply text) and ``error`` (the failure, if the call failed)."""
    schema = T.StructType(list(prompts.schema.fields) + [T.StructField("response", T.StringType()),
                                                         T.StructField("error", T.StringType())])

    def run(batches):
        client = client_factory()
        for pdf in batches:
            responses, errors = [], []
            for prompt in pdf[prompt_col]:
                try:
                    reply = client(prompt)
                    responses.append("" if reply is None else str(reply))
                    errors.append(None)
                except Exception as exc:
                    responses.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(response=responses, error=errors)

    return prompts.mapInPandas(run, schema)


def request_prompts(requests: DataFrame, contexts: DataFrame) -> DataFrame:
    """Prompt for every request of a known user, by plan type (anything but
    ``workout`` is nutrition)."""
    typed = requests.withColumn("plan_type", plan_type_of(F.col("type")))
    w = workout_prompts(contexts).withColumnRenamed("prompt", "workout_prompt")
    n = nutrition_prompts(contexts).withColumnRenamed("prompt", "nutrition_prompt")
    j = typed.join(w, "user_id").join(n, "user_id")
    return j.withColumn("prompt", F.when(F.col("plan_type") == "workout", F.col("workout_prompt"))
                        .otherwise(F.col("nutrition_prompt"))).drop("workout_prompt", "nutrition_prompt")


AUDIT_COLUMNS = ["plan_id", "user_id", "plan_type", "time", "prompt", "response", "valid", "error"]


def generate_plans(requests: DataFrame, users: DataFrame, contexts: DataFrame, reply_store: str,
                   client_factory: ClientFactory | None = None) -> DataFrame:
    """Audit row for every request: prompt, raw reply, validity and an error code.

    Raw replies are written to ``reply_store`` (a new location) before anything
    reads them, so a recomputed partition never calls the model again.

    Unknown users get ``not_found``; failed model calls ``model_error``; replies
    go through recovery, normalization and validation (``no_response``,
    ``parse_error``, ``not_a_list``, ``invalid_item``). With no client, the
    requests' recorded ``response`` column is replayed instead of calling a model.
    """
    flagged = flag_known(requests, users)
    known = flagged.where("known").drop("known")
    prompted = request_prompts(known, contexts)
    if client_factory is not None:
        answered = complete(prompted.drop("response") if "response" in prompted.columns else prompted,
                            client_factory)
    else:
        answered = prompted.withColumn("error", F.lit(None).cast("string"))
    answered.select("plan_id", "user_id", "type", "plan_type", "time", "prompt", "response", "error") \
        .write.mode("errorifexists").parquet(reply_store)
    stored = answered.sparkSession.read.parquet(reply_store)
    parsed = parse_replies(stored.withColumnRenamed("error", "call_error"))
    ok = parsed.select("plan_id", "user_id", "plan_type", "time", "prompt", "response",
                       F.when(F.col("call_error").isNotNull(), F.lit(False)).otherwise(F.col("valid")).alias("valid"),
                       F.when(F.col("call_error").isNotNull(), F.lit("model_error")).otherwise(F.col("error"))
                       .alias("error"))
    missing = flagged.where(~F.col("known")).select(
        "plan_id", "user_id", plan_type_of(F.col("type")).alias("plan_type"), "time",
        F.lit(None).cast("string").alias("prompt"), F.lit(None).cast("string").alias("response"),
        F.lit(False).alias("valid"), F.lit("not_found").alias("error"))
    return ok.unionByName(missing).select(*AUDIT_COLUMNS)


def log_plans(audit: DataFrame, path: str) -> None:
    """Append audit rows to the plan log."""
    audit.write.mode("append").parquet(path)
