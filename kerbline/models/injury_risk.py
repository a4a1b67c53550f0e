"""Predict the probability that a crash causes a casualty, given its circumstances."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.config import FIRST_YEAR
from kerbline.functions.columns import row_count
from kerbline.functions.dates import hour_of_day, year_start
from kerbline.functions.text import category
from kerbline.operators.crashes import deduplicate_reports, filter_since_year
from kerbline.operators.days import with_day_type, with_day_weather
from kerbline.schemas import FACTORS, VEHICLE_TYPES
from kerbline.sources.scratch import materialize, new_scratch_path

# All features are categorical. To avoid target leakage, none is an id or derives from a casualty count.
_FEATURE_COLUMNS = (
    "hour",
    "is_day_off",
    "weather_condition",
    "borough",
    *FACTORS,
    *VEHICLE_TYPES,
)

# Feature hashing keeps the model size fixed regardless of category cardinality.
_NUM_HASH_FEATURES = 2**15

# The precision of the normal prior on each coefficient. Regularization weakens as the data grows.
_PRIOR_PRECISION = 4.0

# The fit converges in about a hundred iterations. Reaching this limit raises an error.
_ITERATION_LIMIT = 10_000


def _build_labelled_examples(
    crashes: DataFrame, holidays: DataFrame, weather: DataFrame
) -> DataFrame:
    derived_columns = {
        "hour": hour_of_day("crash_time"),
        "is_day_off": F.col("is_weekend") | F.col("is_holiday"),
        "has_casualty": F.col("casualties") > 0,
    }
    enriched = with_day_weather(with_day_type(crashes, holidays), weather).withColumns(
        derived_columns
    )
    normalized = enriched.withColumns(
        {name: category(name) for name in _FEATURE_COLUMNS}
    )
    return deduplicate_reports(normalized, "date", "has_casualty", *_FEATURE_COLUMNS)


def _with_features(examples: DataFrame) -> DataFrame:
    vehicle_count = F.size(F.array_compact(F.array(*VEHICLE_TYPES))).cast("string")
    input_columns = [*_FEATURE_COLUMNS, "vehicles"]
    hasher = FeatureHasher(
        inputCols=input_columns, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hasher.transform(examples.withColumn("vehicles", vehicle_count))


def _fit(weighted_examples: DataFrame, total_crashes: int) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        weightCol="crashes",
        regParam=_PRIOR_PRECISION / total_crashes,
        standardization=False,
        maxIter=_ITERATION_LIMIT,
        tol=1e-5,
    )
    model = estimator.fit(
        _with_features(weighted_examples).withColumn(
            "label", F.col("has_casualty").cast("double")
        )
    )
    if model.summary.totalIterations >= _ITERATION_LIMIT:
        raise RuntimeError(
            f"The injury model did not converge in {_ITERATION_LIMIT} iterations"
        )
    # A freshly fitted model references the SparkSession, which cannot be serialized to the executors once it
    # has observed metrics. Saving and reloading the model drops that reference.
    path = new_scratch_path(weighted_examples.sparkSession, "injury_risk")
    model.save(path)
    return LogisticRegressionModel.load(path)


def score_injury_risk(
    crashes: DataFrame,
    holidays: DataFrame,
    weather: DataFrame,
    from_year: int,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Return ``has_casualty`` and the predicted ``risk`` for each crash from ``from_year`` onwards.

    The model is a logistic regression trained on earlier years. Crashes with identical features and label are
    aggregated into one weighted row. That saves little on one city's data, but more as combinations repeat.

    A missing or unseen value adds nothing to a crash's score. If the training data is empty or has only one
    class, every crash gets the same risk.
    """
    examples = _build_labelled_examples(
        filter_since_year(crashes, first_year), holidays, weather
    )
    is_training = F.col("date") < year_start(from_year)
    training = examples.filter(is_training)
    holdout = examples.filter(~is_training)
    weighted_examples = materialize(
        training.groupBy("has_casualty", *_FEATURE_COLUMNS).agg(row_count("crashes"))
    )

    class_counts = dict(
        weighted_examples.groupBy("has_casualty").sum("crashes").collect()
    )
    total_crashes = sum(class_counts.values())
    if len(class_counts) < 2:
        risk = F.lit((class_counts.get(True, 0) + 1) / (total_crashes + 2))
    else:
        holdout = _fit(weighted_examples, total_crashes).transform(
            _with_features(holdout)
        )
        risk = vector_to_array(F.col("probability"))[1]
    return holdout.select("collision_id", "has_casualty", risk.alias("risk"))
