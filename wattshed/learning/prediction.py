"""Predict range, drivetrain and cargo volume from the other specifications.

Physical quantities combine multiplicatively (range is energy over consumption, volume a product of lengths), so
the models are linear in log space. Every fifth ``row_id`` is held out of training but still scored,
so each model can be evaluated on unseen data.
"""

from collections.abc import Iterable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    struct,
    when,
    zeroifnull,
)

from wattshed.functions.specs import is_plausible, is_valid
from wattshed.schema import (
    BATTERY_COL,
    MEASURE_BOUNDS,
    CARGO_COL,
    CORE_MEASURES,
    DRIVETRAINS,
    RANGE_COL,
    SIZE_COLUMNS_MM,
    SPEED_COL,
)

HOLD_OUT_EVERY = 5

# Rows with a residual above this multiple of the first fit's RMSE, such as ranges in miles, are dropped for the refit.
OUTLIER_ERROR_MULTIPLIER = 3

# Pattern and bounds for cargo values given as a plain number of litres.
_PLAIN_LITRES_PATTERN = r"\A[0-9]{1,4}\z"
_LITRE_BOUNDS = (0, 9999)


def _with_features(
    df: DataFrame, target: Column, features: Sequence[Column]
) -> tuple[DataFrame, list[str]]:
    """Add feature, target and holdout columns, and return the DataFrame with the feature column names.

    Log dimensions are appended to the given features. Missing dimensions are imputed with the training mean.
    """
    held_out = col("row_id") % HOLD_OUT_EVERY == 0
    log_sizes = [log(name) for name in SIZE_COLUMNS_MM]
    training_means = (
        df.filter(~held_out)
        .agg(*[zeroifnull(avg(log_size)) for log_size in log_sizes])
        .first()
    )
    feature_exprs = [
        *features,
        *[
            zeroifnull(log_size - mean)
            for log_size, mean in zip(log_sizes, training_means)
        ],
    ]
    feature_cols = {
        f"x{index}": expr.cast("double") for index, expr in enumerate(feature_exprs)
    }
    df = df.withColumns({"held_out": held_out, "known": target, **feature_cols})
    return df.withColumn("features", array_to_vector(array(*feature_cols))), list(
        feature_cols
    )


def _build_linear_expr(
    feature_names: Sequence[str], weights: Iterable[float], intercept: float
) -> Column:
    """Build a column expression for a fitted linear model, which is several times faster than scoring vectors."""
    return sum(
        col(name) * float(weight) for name, weight in zip(feature_names, weights)
    ) + float(intercept)


def _filter_training_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("known").isNotNull() & ~col("held_out"))


def _select_predictions(
    df: DataFrame, prediction: Column, target_name: str
) -> DataFrame:
    actual = col("known").alias(f"known_{target_name}")
    return df.select(
        "row_id", "held_out", actual, prediction.alias(f"predicted_{target_name}")
    )


def _regress(
    df: DataFrame,
    feature_names: Sequence[str],
    bounds: tuple[int, int],
    target_name: str,
) -> DataFrame:
    train_df = _filter_training_rows(df).withColumn("label", log1p("known"))
    min_target, max_target = train_df.agg(F.min("known"), F.max("known")).first()
    if min_target == max_target:
        return _select_predictions(df, lit(min_target).cast("double"), target_name)

    def fit(examples: DataFrame) -> Column:
        # A small ridge penalty keeps the normal equations solvable when features are constant or collinear.
        model = LinearRegression(
            solver="normal", regParam=1e-8, standardization=False
        ).fit(examples)
        return _build_linear_expr(
            feature_names, model.coefficients.toArray(), model.intercept
        )

    squared_error = F.pow(col("label") - fit(train_df), 2)
    outlier_threshold = (
        OUTLIER_ERROR_MULTIPLIER**2 * train_df.agg(avg(squared_error)).first()[0]
    )
    prediction = expm1(fit(train_df.filter(squared_error <= outlier_threshold)))
    return _select_predictions(
        df, least(greatest(prediction, lit(bounds[0])), lit(bounds[1])), target_name
    )


def predicted_ranges(raw: DataFrame) -> DataFrame:
    """Predict range from battery, speed, dimensions and drivetrain for rows with a plausible speed and battery."""
    features = [
        log(BATTERY_COL),
        log(SPEED_COL),
        *[col("drivetrain").eqNullSafe(value) for value in DRIVETRAINS],
    ]
    valid_df = raw.filter(is_valid(SPEED_COL) & is_valid(BATTERY_COL))
    return _regress(
        *_with_features(valid_df, when(is_valid(RANGE_COL), col(RANGE_COL)), features),
        MEASURE_BOUNDS[RANGE_COL],
        RANGE_COL,
    )


def predicted_cargo(raw: DataFrame) -> DataFrame:
    """Predict cargo litres from exterior dimensions for every row, training on the plain numeric cargo values."""
    target = when(
        col(CARGO_COL).rlike(_PLAIN_LITRES_PATTERN), col(CARGO_COL).try_cast("double")
    )
    return _regress(*_with_features(raw, target, []), _LITRE_BOUNDS, "litres")


def predicted_drivetrains(raw: DataFrame) -> DataFrame:
    """Predict the drivetrain of every plausible row using multinomial logistic regression on its measures."""
    target = when(is_valid("drivetrain"), col("drivetrain"))
    df, feature_names = _with_features(
        raw.filter(is_plausible()), target, [log(name) for name in CORE_MEASURES]
    )
    train_df = _filter_training_rows(df)
    classes = sorted(row.known for row in train_df.select("known").distinct().collect())
    if len(classes) < 2:
        return _select_predictions(
            df, lit(classes[0] if classes else None).cast("string"), "drivetrain"
        )

    labelled_df = train_df.withColumn(
        "label", array_position(lit(classes), col("known")) - 1
    )
    model = LogisticRegression(
        family="multinomial", regParam=1e-6, maxIter=30, tol=1e-4
    ).fit(labelled_df)
    scores = [
        struct(
            _build_linear_expr(feature_names, weights, intercept).alias("score"),
            lit(name).alias("name"),
        )
        for name, weights, intercept in zip(
            classes, model.coefficientMatrix.toArray(), model.interceptVector.toArray()
        )
    ]
    return _select_predictions(df, greatest(*scores)["name"], "drivetrain")
