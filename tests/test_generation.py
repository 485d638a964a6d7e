import json

from stridelake.operators import generation


def test_complete_keeps_reply_or_failure(spark):
    # Prompts and replies made up for the test.
    def factory():
        def call(prompt):
            if prompt == "boom":
                raise RuntimeError("model unavailable")
            return None if prompt == "silent" else prompt.upper()
        return call
    df = spark.createDataFrame([("a", "hi"), ("b", "boom"), ("c", "silent")], "id string, prompt string")
    got = {r.id: (r.response, r.error) for r in generation.complete(df, factory).collect()}
    assert got["a"] == ("HI", None) and got["c"] == ("", None)
    assert got["b"][0] is None and "model unavailable" in got["b"][1]
