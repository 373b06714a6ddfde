"""Text models: a trainable incident classifier, pluggable model backends and alerts.

Three kinds of text work run here:

* ``train_category_model`` / ``classify_with_model`` - a classifier trained on
  analyst-reviewed labels with Spark ML (tokens, hashed term counts and the
  keyword-rule category as features, multinomial logistic regression).
  Training and scoring are distributed JVM work.
* ``model_classify`` / ``model_extract`` / ``model_enrich`` - any
  user-supplied batch model (a callable over a pandas Series of texts) run
  on executors with ``mapInPandas``, once per distinct text, with failures
  recorded per row instead of failing the job.
* ``alert_prompts`` / ``risk_alerts`` - prompts for the riskiest corridors
  and one-sentence alerts, from a fixed template by default or a
  user-supplied generator.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.functions.extract import EXTRACTED_FIELDS, extract_fields
from roadcast.functions.numbers import plain_number_text
from roadcast.functions.rules import CATEGORIES, DEFAULT_CATEGORY, keyword_category, known_category
from roadcast.operators.reports import ranked_top, risk_order
from roadcast.session import ship_package
from roadcast.sources.files import exists

TextModel = Callable[[pd.Series], pd.Series]


# --------------------------------------------------------------------------
# Labels and the trained classifier
# --------------------------------------------------------------------------


def latest_reviews(labels: DataFrame) -> DataFrame:
    """Each labelled incident's latest review: greatest reviewed_at, then smallest category.

    Two partial aggregations instead of a window: the latest time per id,
    then the smallest category among that id's reviews at that time.  An id
    with very many reviews is combined map-side, and the join between the
    two can be split by adaptive skew handling.
    """
    newest = labels.groupBy("incident_id").agg(F.max("reviewed_at").alias("_at"))
    at_newest = labels.join(newest, "incident_id").where(F.col("reviewed_at") == F.col("_at"))
    return at_newest.groupBy("incident_id").agg(F.min("category").alias("category"))


def training_pairs(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """(description, category) for every raw row of a reviewed incident with a description."""
    latest = latest_reviews(labels)
    return raw.where(F.col("description").isNotNull()).select("incident_id", "description").join(latest, "incident_id").select(
        "description", "category"
    )


def _feature_stages(text_col: str, num_features: int):
    # Word and word-pair tokens, plus the keyword rule's answer as one extra token,
    # so the model starts from the rules and learns where they mislead.
    rule = keyword_category(text_col)
    add_rule = SQLTransformer(
        statement=(
            "SELECT *, concat('__rule_', "
            + "CASE " + " ".join(f"WHEN _rule_cat = '{c}' THEN '{c}'" for c in CATEGORIES) + " ELSE 'Other' END"
            + ") AS _rule_token FROM __THIS__"
        )
    )
    tok = RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True, minTokenLength=1)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    merge = SQLTransformer(statement="SELECT *, concat(_words, _pairs, array(_rule_token)) AS _tokens FROM __THIS__")
    tf = HashingTF(inputCol="_tokens", outputCol="features", numFeatures=num_features)
    return rule, [add_rule, tok, pairs, merge, tf]


def train_category_model(
    pairs: DataFrame,
    text_col: str = "description",
    label_col: str = "category",
    num_features: int = 1 << 16,
    max_iter: int = 25,
    reg_param: float = 1e-4,
) -> PipelineModel:
    """Fit the incident classifier on (text, label) pairs."""
    rule, stages = _feature_stages(text_col, num_features)
    data = pairs.where(F.col(text_col).isNotNull()).withColumn("_rule_cat", rule).withColumn(
        label_col, known_category(label_col)
    )
    indexer = StringIndexer(inputCol=label_col, outputCol="_label", stringOrderType="alphabetAsc", handleInvalid="skip")
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="_label",
        predictionCol="_pred",
        family="multinomial",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=0.0,
    )
    # Label indexing and every optimizer pass read the same pairs: keep them
    # (memory, spilling to disk) for the fit instead of re-joining each time.
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return Pipeline(stages=[indexer, *stages, lr]).fit(data)
    finally:
        data.unpersist()


def fit_or_load_category_model(pairs: DataFrame, model_path: str, **fit_options) -> PipelineModel:
    """Load the classifier saved at ``model_path``, or fit it on ``pairs`` and save it there.

    Lets a scheduled job train once and score many times.  An existing model
    is never overwritten; remove or version the path to retrain.
    """
    if exists(pairs.sparkSession, model_path):
        return PipelineModel.load(model_path)
    model = train_category_model(pairs, **fit_options)
    model.save(model_path)
    return model


def classify_with_model(df: DataFrame, model: PipelineModel, text_col: str = "description") -> DataFrame:
    """Add ``incident_category`` predicted by a trained classifier.

    Runs per row inside the JVM, so equal texts always get equal labels;
    anything outside the six categories becomes ``Other``.
    """
    labels = F.array(*[F.lit(x) for x in model.stages[0].labels])
    rule = keyword_category(text_col)
    out = PipelineModel(stages=model.stages[1:]).transform(df.withColumn("_rule_cat", rule))
    predicted = F.try_element_at(labels, F.col("_pred").cast("int") + 1)
    extra = {"_rule_cat", "_rule_token", "_words", "_pairs", "_tokens", "features", "rawPrediction", "probability", "_pred"}
    keep = [c for c in out.columns if c not in extra]
    return out.select(*keep, known_category(predicted).alias("incident_category"))


# --------------------------------------------------------------------------
# User-supplied batch models
# --------------------------------------------------------------------------


def _apply_batches(
    texts: DataFrame,
    text_col: str,
    model: TextModel,
    out_type: str,
    per_row: bool = False,
    parallelism: int | None = None,
) -> DataFrame:
    """Run ``model`` over Arrow batches of texts and record failures per row.

    By default each batch is one model call; if that call fails, the batch's
    texts are retried one at a time, so one bad text cannot sink its
    neighbours.  With ``per_row`` every text is its own call, so each row is
    sent at most once and a failure touches only that row.  ``parallelism``
    spreads the texts over that many partitions, which bounds how many model
    calls run at once (one per running task).
    """
    if parallelism:
        texts = texts.repartition(parallelism)
    ship_package()
    schema = f"{text_col} string, _answer {out_type}, _error string"

    def call(values: pd.Series):
        got = pd.Series(list(model(values.reset_index(drop=True))), dtype=object)
        if len(got) != len(values):
            raise ValueError(f"model returned {len(got)} answers for {len(values)} texts")
        return got.to_numpy()

    def one_by_one(values: pd.Series, answers: list, errors: list, positions) -> None:
        for pos in positions:
            try:
                answers[pos] = call(values.iloc[[pos]])[0]
            except Exception as exc:  # only this text's row records the failure
                errors[pos] = f"{type(exc).__name__}: {exc}"

    def run(batches):
        for pdf in batches:
            values = pdf[text_col]
            answers: list = [None] * len(pdf)
            errors: list = [None] * len(pdf)
            present = [i for i, v in enumerate(values) if v is not None]
            if present and per_row:
                one_by_one(values, answers, errors, present)
            elif present:
                try:
                    for pos, ans in zip(present, call(values.iloc[present])):
                        answers[pos] = ans
                except Exception:
                    one_by_one(values, answers, errors, present)
            yield pd.DataFrame({text_col: values, "_answer": answers, "_error": errors})

    return texts.mapInPandas(run, schema)


def model_classify(
    df: DataFrame,
    model: TextModel,
    text_col: str = "description",
    labels=CATEGORIES,
    default: str = DEFAULT_CATEGORY,
    parallelism: int | None = None,
) -> DataFrame:
    """Add ``incident_category`` and ``model_error`` from a user-supplied classifier.

    The model sees each distinct text once (results are joined back on the
    text); answers outside ``labels`` become ``default``; a failed call
    leaves the category NULL and fills ``model_error``.
    """
    distinct = df.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    answered = _apply_batches(distinct, text_col, model, "string", parallelism=parallelism).select(
        text_col,
        F.when(F.col("_error").isNull(), known_category("_answer", labels, default)).alias("incident_category"),
        F.col("_error").alias("model_error"),
    )
    return df.join(answered, text_col, "left")


def model_extract(
    df: DataFrame,
    model: TextModel,
    text_col: str = "description",
    parallelism: int | None = None,
    fields: Sequence[str] = EXTRACTED_FIELDS,
) -> DataFrame:
    """Add ``extracted_fields`` and ``extract_error`` from a user-supplied extractor.

    The model returns, per text, a mapping with any of ``fields``; values
    become text.  A failed call leaves the fields NULL and fills the error.
    """
    record_type = f"struct<{','.join(f'`{f}`:string' for f in fields)}>"

    def as_record(texts: pd.Series) -> pd.Series:
        out = []
        for rec in model(texts):
            rec = rec or {}
            out.append({f: (None if rec.get(f) is None else str(rec.get(f))) for f in fields})
        return pd.Series(out, dtype=object)

    distinct = df.select(text_col).where(F.col(text_col).isNotNull()).distinct()
    answered = _apply_batches(distinct, text_col, as_record, record_type, parallelism=parallelism).select(
        text_col, F.col("_answer").alias("extracted_fields"), F.col("_error").alias("extract_error")
    )
    return df.join(answered, text_col, "left")


def model_enrich(
    classifier: TextModel, extractor: TextModel | None = None, fields: Sequence[str] = EXTRACTED_FIELDS
) -> Callable[[DataFrame], DataFrame]:
    """An ``enrich`` function for ``enrich_incidents`` backed by user models."""
    def enrich(described: DataFrame) -> DataFrame:
        base = described.withColumnRenamed("weather", "weather_raw")
        out = model_classify(base, classifier)
        if extractor is None:
            return out.withColumn("extracted_fields", extract_fields("description"))
        return model_extract(out, extractor, fields=fields)

    return enrich


# --------------------------------------------------------------------------
# Prompts and alerts
# --------------------------------------------------------------------------

DEFAULT_REGION = "local"


def prompt_column(region: str = DEFAULT_REGION):
    """The text-model prompt built from a scored corridor row's columns.

    NULL when precipitation, wind or weather code is NULL; temperature is
    not used; a NULL incident count is written as 0.
    """
    return F.concat(
        F.lit(f"You are a {region} traffic operations analyst. In one sentence, explain the risk for "),
        F.col("corridor"),
        F.lit(" given risk score "),
        F.col("risk_score").cast("string"),
        F.lit("/100, "),
        plain_number_text("precip_mm"),
        F.lit("mm precip, "),
        plain_number_text("wind_kmh"),
        F.lit("km/h wind, weather code "),
        F.col("weather_code").cast("string"),
        F.lit(", and "),
        F.coalesce(F.col("incident_count"), F.lit(0).cast("long")).cast("string"),
        F.lit(" historical incidents on this corridor."),
    )


def alert_prompts(risk: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """The text-model prompt for each scored corridor."""
    return risk.select("corridor", "road", "risk_score", prompt_column(region).alias("prompt"))


def template_alert(risk_with_prompt: DataFrame) -> DataFrame:
    """Offline alert: a fixed sentence from the same values as the prompt."""

    def one_dp(c):
        return F.coalesce(F.format_number(F.col(c).cast("double"), 1), F.lit("unknown"))

    sentence = F.concat(
        F.col("corridor"),
        F.lit(" scores "),
        F.col("risk_score").cast("string"),
        F.lit("/100, with "),
        one_dp("precip_mm"),
        F.lit(" mm of precipitation, "),
        one_dp("wind_kmh"),
        F.lit(" km/h wind, weather code "),
        F.coalesce(F.col("weather_code").cast("string"), F.lit("unknown")),
        F.lit(" and "),
        F.coalesce(F.col("incident_count"), F.lit(0).cast("long")).cast("string"),
        F.lit(" past incidents."),
    )
    return risk_with_prompt.withColumn("ai_alert", F.when(F.col("prompt").isNotNull(), sentence))


def risk_alerts(risk: DataFrame, generator: TextModel | None = None, k: int = 8, region: str = DEFAULT_REGION) -> DataFrame:
    """One-sentence alerts for the ``k`` riskiest corridors.

    The top k (highest score, then corridor) is taken first, and the prompt
    and alert are computed on those k rows only.  With a ``generator`` each
    prompt is sent once per evaluation, one call per row so a failure touches
    only its row; callers that read the result more than once should store it
    (``roadcast.plans.jobs.run_traffic_risk`` does).  A NULL prompt gives a
    NULL alert.
    """
    top = ranked_top(risk, risk_order(), k).withColumn("prompt", prompt_column(region))
    if generator is None:
        out = template_alert(top)
    else:
        answered = _apply_batches(top.select("prompt"), "prompt", generator, "string", per_row=True).select(
            "prompt", F.when(F.col("_error").isNull(), F.col("_answer").cast("string")).alias("ai_alert")
        )
        out = top.join(answered.where(F.col("prompt").isNotNull()).dropDuplicates(["prompt"]), "prompt", "left")
    return out.select("corridor", "road", "risk_score", "ai_alert")
