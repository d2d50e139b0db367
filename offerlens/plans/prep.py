"""Feature preparation fitted on the training split.

Numeric inputs are imputed (exact median, a constant, or the mean) and
standardised with the population deviation; four categorical inputs are
one-hot encoded with categories seen in training (missing is its own
category, unseen values encode as all zeros).  Fitting is a pair of
aggregations; only the resulting constants (17 features and the category
lists) reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.functions import stats
from offerlens.plans import split

T = "time_since_test_start"
KEY = ["account_id", "offer_id", T]

MEDIAN_FILLED = ["age", "credit_card_limit"]
ZERO_FILLED = ["num_past_viewed", "past_offer_conversion", "total_past_amount", "total_past_reward"]
MINUS_ONE_FILLED = ["time_since_last_offer"]
MEAN_FILLED = [
    "discount_value",
    "duration",
    "email",
    "min_value",
    "mobile",
    "qtd_canais",
    "registered_on_cos",
    "registered_on_seno",
    "social",
    "web",
]
NUMERIC = MEDIAN_FILLED + ZERO_FILLED + MINUS_ONE_FILLED + MEAN_FILLED
CATEGORICAL = ["gender", "offer_type", "year_registered", "month_registered"]
MISSING_CATEGORY = "missing"


@dataclass(frozen=True)
class Scaling:
    feature: str
    fill_rule: str
    fill: float | None
    mean: float | None
    std: float | None


def _num(c: str) -> Column:
    return F.col(c).cast("double")


def fit_scaling(train: DataFrame) -> list[Scaling]:
    """Imputation and standardisation constants of the numeric inputs."""
    long = train.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), _num(c).alias("x")) for c in MEDIAN_FILLED])
        ).alias("__r")
    ).select("__r.*")
    medians = {
        r["feature"]: r["value"]
        for r in stats.exact_percentiles(long, ["feature"], "x", [0.5]).collect()
    }
    means = train.agg(*[F.avg(_num(c)).alias(c) for c in MEAN_FILLED]).first()
    fills: dict[str, tuple[str, float | None]] = {}
    for c in MEDIAN_FILLED:
        fills[c] = ("median", medians.get(c))
    for c in ZERO_FILLED:
        fills[c] = ("constant", 0.0)
    for c in MINUS_ONE_FILLED:
        fills[c] = ("constant", -1.0)
    for c in MEAN_FILLED:
        fills[c] = ("mean", means[c])

    def filled(c: str) -> Column:
        fill = fills[c][1]
        return F.coalesce(_num(c), F.lit(fill).cast("double")) if fill is not None else _num(c)

    moments = train.agg(
        *[F.avg(filled(c)).alias(f"m_{c}") for c in NUMERIC],
        *[F.stddev_pop(filled(c)).alias(f"s_{c}") for c in NUMERIC],
    ).first()
    return [
        Scaling(c, fills[c][0], fills[c][1], moments[f"m_{c}"], moments[f"s_{c}"]) for c in NUMERIC
    ]


def scaled_column(s: Scaling) -> Column:
    x = F.coalesce(_num(s.feature), F.lit(s.fill).cast("double"))
    if s.std is None or s.std == 0.0 or s.mean is None:
        return F.lit(0.0)
    return (x - F.lit(s.mean)) / F.lit(s.std)


def scaled_sql(s: Scaling) -> str:
    """The same transformation as a SQL expression (for a persisted pipeline)."""
    if s.std is None or s.std == 0.0 or s.mean is None:
        return "CAST(0.0 AS DOUBLE)"
    fill = "CAST(NULL AS DOUBLE)" if s.fill is None else f"CAST({s.fill!r} AS DOUBLE)"
    return (
        f"(coalesce(CAST(`{s.feature}` AS DOUBLE), {fill}) - CAST({s.mean!r} AS DOUBLE))"
        f" / CAST({s.std!r} AS DOUBLE)"
    )


def category_text(c: str) -> Column:
    return F.coalesce(F.col(c).cast("string"), F.lit(MISSING_CATEGORY))


def category_sql(c: str) -> str:
    return f"coalesce(CAST(`{c}` AS STRING), '{MISSING_CATEGORY}')"


def fit_categories(train: DataFrame) -> dict[str, list[str]]:
    """Distinct training values (as text, null as 'missing') per category."""
    long = train.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("feature"), category_text(c).alias("category")) for c in CATEGORICAL])
        ).alias("__r")
    ).select("__r.*").distinct()
    cats: dict[str, list[str]] = {c: [] for c in CATEGORICAL}
    for r in long.collect():
        cats[r["feature"]].append(r["category"])
    return {c: sorted(v) for c, v in cats.items()}


def scaling_table(spark: SparkSession, scaling: list[Scaling]) -> DataFrame:
    return spark.createDataFrame(
        [(s.feature, s.fill_rule, s.fill, s.mean, s.std) for s in scaling],
        "feature string, fill_rule string, fill double, mean double, std double",
    )


def scaled_features(rows: DataFrame, scaling: list[Scaling]) -> DataFrame:
    return rows.select(*KEY, "split", *[scaled_column(s).alias(s.feature) for s in scaling])


def onehot(rows: DataFrame, categories: dict[str, list[str]]) -> DataFrame:
    cells = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(v).alias("category"),
            F.when(category_text(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)).alias("value"),
        )
        for c in CATEGORICAL
        for v in categories[c]
    ]
    return rows.select(*KEY, F.explode(F.array(*cells)).alias("__c")).select(*KEY, "__c.*")


# ---------------------------------------------------------------- jobs


def _train(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train")


def numeric_scaling_constants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill, mean and population deviation of the 17 numeric inputs (train)."""
    rows, _ = split.load_split(spark, source_dir)
    return scaling_table(spark, fit_scaling(_train(rows)))


def scaled_numeric_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row of both splits imputed and standardised with train constants."""
    rows, _ = split.load_split(spark, source_dir)
    return scaled_features(rows, fit_scaling(_train(rows)))


def onehot_encoding_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-hot cells of the four categorical inputs, categories from train."""
    rows, _ = split.load_split(spark, source_dir)
    return onehot(rows, fit_categories(_train(rows)))
