"""Forecast of how long an incident will last, from what is known when it is reported.

Durations spread over minutes to days, so the model fits their logarithm: a linear
regression on the words of the description and on road, direction, weather note,
keyword category, weekday and hour, all hashed into one sparse vector.  What it
predicts is close to the median, which a few very long incidents do not move.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Incidents last between a minute and 30 days; forecasts stay in between.
SHORTEST_MIN, LONGEST_MIN = 1.0, 30 * 24 * 60.0
#: With fewer past incidents than this, all get the past ones' median duration, or this one without any.
LEAST_HISTORY, USUAL_MIN = 50, 30.0
FEATURES = 1 << 14
KNOWN_AT_REPORT = ("road_inc", "direction", "weather_raw", "incident_category", "hour")


def _terms() -> Column:
    """What is known of a row as marked words; a missing value is a word of its own."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("description", F.lit(""))), F.lit(r"\p{L}+"), 0))
    marked = [F.concat(F.lit(f"{name}="), F.coalesce(F.upper(F.col(name).cast("string")), F.lit("?"))) for name in KNOWN_AT_REPORT]
    weekday = F.concat(F.lit("weekday="), F.dayofweek("start_time").cast("string"))
    return F.concat(words, F.array(*marked, weekday))


def _features(incidents: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="_terms", outputCol="_features").transform(incidents.withColumn("_terms", _terms())).drop("_terms")


def train_duration_model(incidents: DataFrame) -> LinearRegressionModel | float:
    """Model of the logarithm of positive durations; with little history their median instead."""
    past = incidents.where("duration_min > 0")
    n, median = past.agg(F.count("*"), F.percentile_approx("duration_min", 0.5)).first()
    if n < LEAST_HISTORY:
        return float(median or USUAL_MIN)
    limited = F.least("duration_min", F.lit(LONGEST_MIN))
    return LinearRegression(featuresCol="_features", labelCol="_log", predictionCol="_predicted", regParam=0.02, elasticNetParam=0.0, standardization=False, solver="l-bfgs", maxIter=60).fit(
        _features(past).select("_features", F.log(limited).alias("_log"))
    )


def forecast_durations(incidents: DataFrame, cutoff: datetime) -> DataFrame:
    """Enriched incidents from ``cutoff`` on with predicted_min, learned from those before it.

    The end of a predicted incident has no part in its prediction, and incidents
    alike in all but their end get equal ones.  Repeats stay; incidents without a
    start time are neither learned from nor predicted.
    """
    model = train_duration_model(incidents.where(F.col("start_time") < F.lit(cutoff)))
    later = incidents.where(F.col("start_time") >= F.lit(cutoff))
    if isinstance(model, float):
        predicted = later.withColumn("predicted_min", F.lit(model))
    else:
        minutes = F.least(F.greatest(F.exp("_predicted"), F.lit(SHORTEST_MIN)), F.lit(LONGEST_MIN))
        predicted = model.transform(_features(later)).withColumn("predicted_min", minutes)
    return predicted.select("incident_id", "start_time", "duration_min", "predicted_min")
