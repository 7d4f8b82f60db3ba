"""A global MLlib random forest that forecasts a daily measure three days ahead.

Ten days from a single station is too little training data, so the model is trained on all stations
to predict the deviation from each station's running mean. The mean is added back after prediction,
so the trees do not have to learn baseline differences between stations.
"""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add

from gaugehouse.forecast.features import build_features
from gaugehouse.functions.exact import to_hundredths
from gaugehouse.runtime import checkpoint, materialize
from gaugehouse.schemas import MEASURE_COLUMNS, STATION_KEY, STATION_DAY_KEY

# Sentinel for measures that a station has no sensor for; trees can isolate it with a split.
MISSING_VALUE = -9999
ROWS_PER_TASK = 250_000
MIN_PARTITIONS = 4


@dataclass(frozen=True)
class RandomForestConfig:
    trees: int = 20
    max_depth: int = 4
    seed: int = 1


@dataclass(frozen=True)
class TrainingSet:
    """A window's materialized feature rows, target range and labelled ``examples``, if any."""

    rows: DataFrame
    examples: DataFrame | None
    target: str
    as_of: date
    least: float
    greatest: float

    @classmethod
    def prepare(
        cls, daily_df: DataFrame, as_of: date, target: str = "temperature_c"
    ) -> "TrainingSet":
        observation = Observation()
        observed_df = build_features(daily_df, as_of, target).observe(
            observation,
            count("label"),
            F.min(F.least(target, "label")),
            F.max(F.greatest(target, "label")),
        )
        features_df = materialize(observed_df)
        label_count, target_min, target_max = observation.get.values()
        examples_df = (
            _prepare_training_data(features_df, target, label_count)
            if label_count
            else None
        )
        return cls(
            features_df,
            examples_df,
            target,
            as_of,
            target_min or 0.0,
            target_max or 0.0,
        )


def fit_forest(
    training_set: TrainingSet, config: RandomForestConfig = RandomForestConfig()
) -> PipelineModel:
    """Fit a pipeline that maps feature rows to a ``forecast`` clipped to the window's range.

    The pipeline is self-contained, so it can be saved and loaded for inference as is.
    If the window has no labelled rows, the pipeline predicts each station's mean.
    """
    if training_set.examples is None:
        regressor = _select("0D AS change")
    else:
        regressor = RandomForestRegressor(
            predictionCol="change",
            numTrees=config.trees,
            maxDepth=config.max_depth,
            minInstancesPerNode=5,
            # Many stations lack most sensors, so a random feature subset is often entirely missing.
            featureSubsetStrategy="all",
            seed=config.seed,
        ).fit(training_set.examples)
    lower = f"{training_set.least!r}D"
    upper = f"{training_set.greatest!r}D"
    postprocessor = _select(
        f"least(greatest(running_mean + change / 100, {lower}), {upper}) AS forecast"
    )
    return PipelineModel(
        [*_build_feature_stages(training_set.target), regressor, postprocessor]
    )


def predict(
    model: PipelineModel, features_df: DataFrame, target: str = "temperature_c"
) -> DataFrame:
    """Generate a forecast for each feature row, as produced by ``build_features``.

    Returns ``as_of``, the forecast's station-day key, the ``latest`` target value and ``forecast``.
    """
    return model.transform(features_df).select(
        col("input_date").alias("as_of"),
        date_add("input_date", "horizon").alias("input_date"),
        *STATION_KEY,
        col(target).alias("latest"),
        "forecast",
    )


def fit_and_predict(
    training_set: TrainingSet, config: RandomForestConfig = RandomForestConfig()
) -> DataFrame:
    """Fit a model on the training window and forecast the next three days."""
    inference_df = training_set.rows.filter(col("input_date") == training_set.as_of)
    return predict(fit_forest(training_set, config), inference_df, training_set.target)


def get_feature_importances(model: PipelineModel) -> dict[str, float]:
    """Return normalized importances by feature name; all 0 if the model is untrained."""
    _, assembler, regressor, _ = model.stages
    feature_names = [name.removeprefix("x_") for name in assembler.getInputCols()]
    if not isinstance(regressor, RandomForestRegressionModel):
        return dict.fromkeys(feature_names, 0.0)
    return dict(zip(feature_names, regressor.featureImportances.toArray().tolist()))


def _prepare_training_data(
    features_df: DataFrame, target: str, label_count: int
) -> DataFrame:
    """Convert labelled rows to the ``features`` and ``label`` columns that MLlib expects.

    Bagging depends on row position, so partitioning and sort order depend only on the window's
    data. Integer labels make sums order-independent. Together these make training reproducible.
    Checkpointing lets a fit survive executor loss, which Spark cannot guarantee when sampling
    shuffled rows.
    """
    sorted_df = (
        features_df.filter(col("label").isNotNull())
        .repartition(
            max(math.ceil(label_count / ROWS_PER_TASK), MIN_PARTITIONS), *STATION_KEY
        )
        .sortWithinPartitions(*STATION_DAY_KEY, "horizon")
    )
    centered_label = to_hundredths(col("label") - col("running_mean")).alias("label")
    assembled_df = PipelineModel(_build_feature_stages(target)).transform(sorted_df)
    return checkpoint(assembled_df.select("features", centered_label))


def _build_feature_stages(target: str) -> list[Transformer]:
    """Build the pipeline stages that assemble feature rows into the ``features`` vector."""
    feature_exprs = {
        "horizon": "horizon",
        **{name: f"coalesce({name}, {MISSING_VALUE})" for name in MEASURE_COLUMNS},
        "change_since_previous_day": f"coalesce({target} - previous, 0)",
        "above_trailing_mean": f"{target} - trailing_mean",
        "above_running_mean": f"{target} - running_mean",
    }
    return [
        _select(
            ", ".join(f"{expr} AS x_{name}" for name, expr in feature_exprs.items())
        ),
        VectorAssembler(
            inputCols=[f"x_{name}" for name in feature_exprs], outputCol="features"
        ),
    ]


def _select(columns: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")
