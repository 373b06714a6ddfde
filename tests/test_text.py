"""Text operators: extraction agreement, classifier law, user models that misbehave."""

import pandas as pd
from pyspark.sql import functions as F

from roadcast.functions.keys import road_key
from roadcast.functions.rules import CATEGORIES
from roadcast.operators.text_models import latest_reviews, model_classify, model_extract, risk_alerts
from roadcast.plans import datasets, inputs
from tests.conftest import tables


def test_extracted_road_and_direction_agree_with_operator_columns(spark):
    e = inputs.enriched_incidents(spark, tables("sf0.01")).select(
        "road_inc", F.col("direction").alias("dir_col"), "description", "extracted_fields.*"
    )
    named = e.where((F.col("road_inc") != "") & F.lower("description").contains(F.lower("road_inc")))
    road_ok = named.agg(F.avg((road_key("road") == road_key("road_inc")).cast("double"))).first()[0]
    assert road_ok >= 0.95
    bound = e.where(F.col("dir_col").isin("North", "South", "East", "West") & F.col("description").rlike("(?i)(north|south|east|west)bound"))
    dir_ok = bound.agg(F.avg((F.col("direction") == F.col("dir_col")).cast("double"))).first()[0]
    assert dir_ok >= 0.9


def test_trained_classifier_beats_rules_on_labelled_rows(spark):
    d = tables("sf0.01")
    pred = datasets.text_classify(spark, d)
    assert {r[0] for r in pred.select("incident_category").distinct().collect()} <= set(CATEGORIES)
    per_text = pred.groupBy("description").agg(F.countDistinct("incident_category").alias("k"))
    assert per_text.where(F.col("k") > 1).count() == 0
    labelled = inputs.enriched_incidents(spark, d).select("incident_id", "description", "incident_category").join(
        latest_reviews(inputs.labels(spark, d)), "incident_id"
    )
    p = pred.select("incident_id", "description", F.col("incident_category").alias("pred")).distinct()
    j = labelled.join(p, ["incident_id", "description"])
    model_acc, rule_acc = j.agg(
        F.avg((F.col("pred") == F.col("category")).cast("double")),
        F.avg((F.col("incident_category") == F.col("category")).cast("double")),
    ).first()
    assert model_acc >= rule_acc


def fake_classifier(texts: pd.Series) -> pd.Series:
    """Made-up model: a label for 'crash', an invalid label for 'zzz', and a failure for 'boom'."""
    if texts.str.contains("boom").any():
        raise RuntimeError("model unavailable")
    return texts.map(lambda t: "Collision" if "crash" in t else ("Banana" if "zzz" in t else "Debris"))


def test_user_classifier_labels_invalid_and_failures(spark):
    df = spark.createDataFrame([("crash here",), ("zzz",), ("boom",), ("rocks",), (None,), ("crash here",)], "description string")
    out = model_classify(df.repartition(1), fake_classifier)
    got = sorted((r["description"] or "", r["incident_category"], r["model_error"] is not None) for r in out.collect())
    assert ("crash here", "Collision", False) in got
    assert ("zzz", "Other", False) in got
    assert ("rocks", "Debris", False) in got
    assert ("boom", None, True) in got
    assert ("", None, False) in got
    assert len(got) == 6


def test_user_extractor_fills_record(spark):
    def extractor(texts):
        return [{"road": "I-84", "direction": "North", "severity": None, "involves_emergency_vehicles": True} for _ in texts]

    df = spark.createDataFrame([("on I-84",)], "description string")
    r = model_extract(df, extractor).first()
    assert r["extracted_fields"]["road"] == "I-84"
    assert r["extracted_fields"]["involves_emergency_vehicles"] == "True"
    assert r["extract_error"] is None


def test_alerts_limit_before_generation_and_record_failures(spark):
    calls = spark.sparkContext.accumulator(0)

    def generator(prompts: pd.Series) -> pd.Series:
        calls.add(len(prompts))
        if prompts.str.contains("C3").any():
            raise TimeoutError("slow")
        return prompts.map(lambda p: "Alert: " + p[:20])

    rows = [(f"C{i}", "R", "2024-10-01T00:00:00", 1.0, 1.0, 1.0, 1, 100 * i, 10.0, i) for i in range(12)]
    rows.append(("CNULL", "R", "2024-10-01T00:00:00", 1.0, None, 1.0, 1, 10_000, 10.0, 99))
    risk = spark.createDataFrame(
        rows,
        "corridor string, road string, ts string, temp_c double, precip_mm double, wind_kmh double, weather_code int, "
        "incident_count long, avg_duration_min double, risk_score int",
    ).repartition(4)
    out = {r["corridor"]: r["ai_alert"] for r in risk_alerts(risk, generator, k=8).collect()}
    assert len(out) == 8 and "CNULL" in out and out["CNULL"] is None
    assert calls.value <= 8
    template = {r["corridor"]: r["ai_alert"] for r in risk_alerts(risk, None, k=8).collect()}
    assert template["CNULL"] is None and template["C11"].startswith("C11 scores 11/100")


def test_classifier_is_saved_once_and_reloaded(spark, scratch):
    from roadcast.operators.text_models import fit_or_load_category_model, training_pairs

    d = tables("sf0.001")
    pairs = training_pairs(inputs.raw_incidents(spark, d), inputs.labels(spark, d))
    path = f"{scratch}/category_model"
    first = fit_or_load_category_model(pairs, path, max_iter=5)
    again = fit_or_load_category_model(pairs.limit(0), path)
    texts = inputs.enriched_incidents(spark, d).select("description")
    from roadcast.operators.text_models import classify_with_model

    a = sorted(r[0] for r in classify_with_model(texts, first).select("incident_category").collect())
    b = sorted(r[0] for r in classify_with_model(texts, again).select("incident_category").collect())
    assert a == b
