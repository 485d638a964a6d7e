"""Find secrets in texts: candidates by pattern, false positives out by a random forest.

A candidate is a long run of key characters with a digit in it, or any value that is
assigned to a name such as "password" or "api_key". The forest looks at
its length, its character transitions, how much of it dictionary words cover, whether
it stands in a path, and the words next to it. It learns from labelled findings.
All of it is DataFrame functions and Spark ML: no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stridelake.llm.tables import read, stored, texts_of

CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,200}[0-9])[A-Za-z0-9+/_-]{16,}={0,2}"
NEAR = 40  # characters looked at on either side
#: Words that names of credentials are made of.
KEY_WORDS = "passw(?:or)?d|pwd|passphrase|secret|token|api.?key|access.?key|private.?key|credential|auth|bearer"
#: A value assigned to such a name: up to the closing quote, or else up to white space without the punctuation before it.
ASSIGNED = (rf"""(?i:{KEY_WORDS})[\\"'`\])]{{0,3}}[ \t]*+(?:=>|:=|={{1,3}}|:)[ \t]*+(?:(\\?["'`])(?!\1))?+"""
            r"""([^\r\n]+?(?<!\\)(?=\1)|[^\s"'`]\S*?(?=["'`,;.)\]}>\\]*(?:\s|\z)))""")
#: What stands for a value that is not given: constants, variables, calls, stars.
PLACEHOLDER = r"^(?i:null|none|nil|true|false|undefined|required|optional|string|[x*.•_-]+)$|^\$([{(]|[A-Z_]+$)|^<|^\{\{|^%\(|^[A-Za-z_.]+[(\[]"
#: Short values that also occur as ordinary words and numbers.
PLAIN = r"^([A-Za-z]?[a-z]*|[A-Z]+|[0-9]+)$"
#: Words found in identifiers, file names and placeholders.
DICTIONARY = ("access account address admin application archive backup build cache client commit config content control data "
              "default demo description development document download example file folder format generated group history "
              "image index information internal invoice item language library license list local management message "
              "model module name network number object option order package page parameter photo picture placeholder "
              "process product project public reference release report request resource response result sample "
              "screenshot section server service session setting source static status string style support system "
              "table template test text thumbnail type update upload user value version video view").split()
#: Formats that issuers of credentials publish: cloud access keys, code hosts, chat and payment services.
ISSUED = r"^(AKIA|ASIA)[A-Z0-9]{16}$|^gh[pousr]_[A-Za-z0-9]{36}|^glpat-|^xox[abprs]-|^[sr]k_live_|^AIza[A-Za-z0-9_-]{35}$"
FEATURES = ["length", "class_changes", "digits", "upper", "repeats", "vowel_pairs", "dictionary", "in_path", "key_word_before",
            "key_word_after", "assigned", "quoted", "issued_form", "placeholder"]


def places(text: Column, pattern: str, group: int = 0) -> Column:
    """``value, start`` of every match of ``pattern``, in order; a ``group`` that ends the match is the value.

    Starts are running lengths of the matches and of the text between them.
    """
    found, values = (F.regexp_extract_all(text, F.lit(pattern), F.lit(of)) for of in (0, group))
    before = F.zip_with(F.slice(F.split(text, pattern), 1, F.size(found)), found, lambda gap, match: F.length(gap) + F.length(match))
    steps = F.zip_with(values, before, lambda value, end: F.struct(value.alias("value"), (end - F.length(value)).alias("gap")))
    first = F.struct(F.lit(1).alias("at"), F.array().cast("array<struct<value:string,start:int>>").alias("out"))
    return F.aggregate(steps, first, lambda done, step: F.struct(
        (done["at"] + step["gap"] + F.length(step["value"])).alias("at"),
        F.array_append(done["out"], F.struct(step["value"].alias("value"), (done["at"] + step["gap"]).alias("start"))).alias("out"),
    ), lambda done: done["out"])


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, value, start, before, after``: each candidate of a text at each of its places."""
    found = F.array_distinct(F.concat(places(F.col("text"), CANDIDATE), places(F.col("text"), ASSIGNED, 2)))
    near = F.expr("transform(found, c -> named_struct('value', c.value, 'start', c.start, "
                  f"'before', substring(text, greatest(1, c.start - {NEAR}), least({NEAR}, c.start - 1)), "
                  f"'after', substring(text, c.start + length(c.value), {NEAR})))")
    return (texts_of(docs, id_col, text_col).withColumn("found", found).where(F.size("found") > 0)
            .select("doc_id", F.explode(near).alias("c")).select("doc_id", "c.*"))


def with_features(findings: DataFrame) -> DataFrame:
    """Add the columns ``FEATURES``."""
    value, low, n = F.col("value"), F.lower("value"), F.length("value")
    share = lambda pattern, of=value: F.regexp_count(of, F.lit(pattern)) / n
    flag = lambda condition: F.coalesce(condition.cast("double"), F.lit(0.0))
    words = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    return findings.withColumns({
        "length": n.cast("double"),
        "class_changes": share(r"(?<=[a-z])[^a-z]|(?<=[A-Z])[^A-Z]|(?<=[0-9])[^0-9]"),
        "digits": share("[0-9]"), "upper": share("[A-Z]"), "repeats": share(r"(.)(?=\1)"),
        "vowel_pairs": share("[aeiou][bcdfghjklmnpqrstvwxyz]", low),
        "dictionary": 1 - F.length(F.regexp_replace(low, words, "")) / n,
        "in_path": flag(F.col("before").rlike(r"[/.\\@]$") | F.col("after").rlike(r"^[/.\\@]\w") | value.rlike("/.*/")),
        "key_word_before": flag(F.lower("before").rlike(rf"({KEY_WORDS})\W*(is|was)?\W*$")),
        "key_word_after": flag(F.lower("after").rlike(rf"^\W*\w*\W*({KEY_WORDS})")),
        "assigned": flag(F.col("before").rlike(r"[:=]>?\s*\\?[\"'`]?$")), "quoted": flag(F.col("before").rlike("[\"'`]$")),
        "issued_form": flag(value.rlike(ISSUED)), "placeholder": flag(value.rlike(PLACEHOLDER)),
    })


def label_by_rules(findings: DataFrame) -> DataFrame:
    """Label the findings that a rule settles: ``label`` 1 for a secret, 0 for none; the others go.

    Secrets have an issuer's form, or are assigned to a name that says so. None are placeholders,
    plain numbers, parts of paths and addresses, and names made of dictionary words.
    """
    named = (F.col("key_word_before") == 1) & (F.col("assigned") == 1) & (F.col("dictionary") < 0.4)
    other = F.col("value").rlike("^[0-9+/_-]+$") | (F.col("in_path") == 1) | (F.col("dictionary") >= 0.5) | (F.col("vowel_pairs") > 0.3)
    return findings.withColumn("label", F.when(F.col("issued_form") == 1, 1.0).when(F.col("placeholder") == 1, 0.0).when(named, 1.0).when(other, 0.0)).where("label is not null")


def train(labelled: DataFrame, rows_per_class: int = 5000, trees: int = 40) -> PipelineModel | None:
    """Fit the forest on at most ``rows_per_class`` findings of each label, drawn by hash.

    ``labelled`` has the columns of ``with_features`` and ``label``. None if a class is missing.
    """
    draw = F.xxhash64("doc_id", "value", "start")
    columns = [*FEATURES, "label"]
    drawn = [labelled.where(F.col("label") == kind).orderBy(draw, "start").limit(rows_per_class).select(columns) for kind in (0.0, 1.0)]
    rows = stored(drawn[0].unionAll(drawn[1]).coalesce(1), "secret-labels")
    if rows.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=6, seed=7,
                                    featureSubsetStrategy="onethird")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def secret_chance(findings: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``probability``; without a model, only issuers' forms and named values count."""
    if model is None:
        sure = (F.col("issued_form") == 1) | ((F.col("key_word_before") == 1) & (F.col("dictionary") < 0.4) & (F.col("placeholder") == 0))
        return findings.withColumn("probability", sure.cast("double"))
    chance: Column = vector_to_array("probability")[1]
    return model.transform(findings).withColumn("probability", chance).drop("features", "rawPrediction", "prediction")


def judged(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``find_secrets`` with the text around each finding and its features."""
    found = stored(with_features(candidates(docs, id_col, text_col)), "secret-findings")
    model = train(with_features(labelled) if labelled is not None else label_by_rules(found))
    return secret_chance(found, model)


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, value, start, probability`` of every candidate in every whole text, one row for each place.

    ``labelled`` holds findings that people have judged (``doc_id, value, start, before, after,
    label``); without it, rules label the findings of ``docs`` that they settle. Null and
    empty texts have no findings. Rows that repeat a document repeat its findings.
    """
    return judged(docs, labelled, id_col, text_col).select("doc_id", "value", F.col("start").cast("long").alias("start"), "probability")


def mask_pattern(value: Column, before: Column) -> Column:
    """Regular expression for the places where a secret is masked.

    Long values are masked inside other text too, shorter ones where they stand alone, and those that
    could be an ordinary word or number only behind the name that they are assigned to.
    """
    literal = lambda text: F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    name = F.regexp_extract(before, r"\w+\W+$", 0)
    return (F.when(F.length(value) >= 16, literal(value))
            .when(value.rlike(PLAIN), F.concat(F.lit("(?<="), literal(name), F.lit(")"), literal(value), F.lit(r"(?!\w)")))
            .otherwise(F.concat(F.lit(r"(?<!\w)"), literal(value), F.lit(r"(?!\w)"))))


def redact(docs: DataFrame, least: float = 0.5, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; all other columns as they are.

    A value that is a secret at one of its places is masked wherever ``mask_pattern`` finds it.
    """
    pattern = F.struct(F.length("value").alias("length"), mask_pattern(F.col("value"), F.col("before")).alias("pattern"))
    secrets = (judged(docs).where(F.col("probability") >= least).groupBy("doc_id")
               .agg(F.sort_array(F.collect_set(pattern), asc=False).alias("found"))
               .select(F.col("doc_id").alias("_of"), F.array_join("found.pattern", "|").alias("_secrets")))
    hidden = F.regexp_replace("text", F.col("_secrets"), F.lit(mask.replace("\\", r"\\").replace("$", r"\$")))
    return (docs.join(secrets, F.col("doc_id").eqNullSafe(F.col("_of")), "left")
            .select(*[F.when(F.col("_secrets").isNotNull(), hidden).otherwise(F.col("text")).alias("text") if name == "text"
                      else docs[name] for name in docs.columns]))


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """All candidates in the documents, at each place, with the chance of being a secret; values as digests."""
    return find_secrets(read(spark, root, "documents")).select(
        "doc_id", "start", F.length("value").cast("long").alias("length"), F.sha2("value", 256).alias("value_sha256"),
        "probability", (F.col("probability") >= 0.5).alias("is_secret"))
