"""Car catalogue jobs: cleaning, summary statistics, price models and clustering by size."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    lower,
    when,
)

from metricloom.functions.text import first_token
from metricloom.operators.contingency import chi2_independence
from metricloom.operators.correlation import correlations
from metricloom.operators.distributions import box_stats
from metricloom.operators.encoding import (
    Levels,
    all_dummies,
    clean_label,
    find_levels,
    numeric_terms,
    ordinal_code,
)
from metricloom.operators.factor_regression import FactorModel
from metricloom.operators.hierarchy import average_linkage
from metricloom.operators.kmeans import KMeans, fit_kmeans, in_order, with_kmeans
from metricloom.operators.pca import principal_components
from metricloom.operators.profiling import (
    filter_complete_rows,
    describe_categorical,
    describe_numeric,
    is_complete,
)
from metricloom.operators.regression import (
    LinearFit,
    coefficient_table,
    comparison_table,
    solve_models,
)
from metricloom.operators.silhouette import TOLERANCE, with_silhouette
from metricloom.session import resolve_output_folder
from metricloom.sources.sinks import overwrite_table
from metricloom.sources.tables import Data, literal_table, read_table

log = logging.getLogger(__name__)

CATEGORIES = (
    "fueltype",
    "aspiration",
    "carbody",
    "drivewheel",
    "enginetype",
    "cylindernumber",
)
SIZE_FEATURES = ("wheelbase", "carlength", "carwidth")
MEASURES = (*SIZE_FEATURES, "curbweight", "enginesize", "boreratio", "horsepower")

# (misspelling, correction) pairs for the makes in the catalogue.
MAKE_FIXES = (
    ("norvan", "norvane"),
    ("kestriks", "kestrix"),
    ("vd", "valdorin"),
    ("valdorn", "valdorin"),
)

CUT_DISTANCE = 9.5


def car_make_cleanup(
    spark: SparkSession, data: Data, *, fixes: Sequence[Sequence[str]] = MAKE_FIXES
) -> DataFrame:
    """Extract each car's make from the first word of its name and apply (misspelling, correction) pairs."""
    makes_df = read_table(spark, data, "cars").select(
        "car_id",
        first_token("car_name").alias("raw_make"),
        clean_label("car_name", fixes).alias("make"),
    )
    return makes_df.withColumn("corrected", ~col("make").eqNullSafe(lower("raw_make")))


def car_category_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Return the distinct count and mode of each categorical column, using complete rows only."""
    return describe_categorical(
        filter_complete_rows(read_table(spark, data, "cars")), CATEGORIES
    )


def car_measure_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Return the count, mean, dispersion, min, max and quartiles of each numeric feature and of price."""
    values_df = read_table(spark, data, "cars").unpivot(
        [], [*MEASURES, "price"], "column_name", "value"
    )
    return describe_numeric(values_df, "value", ["column_name"])


def car_category_association(
    spark: SparkSession,
    data: Data,
    *,
    row: str = "carbody",
    column: str = "drivewheel",
    by: str = "fueltype",
) -> DataFrame:
    """Run a chi-squared independence test per level of ``by`` and report the most overrepresented combination."""
    cars_df = read_table(spark, data, "cars").filter(col(by).isNotNull())
    results_df = chi2_independence(cars_df, row, column, [by])
    return results_df.select(
        by, "chi2", "df", "p_value", "significant", "min_cell", "largest.*"
    )


def car_price_box_stats(
    spark: SparkSession, data: Data, *, by: str = "carbody"
) -> DataFrame:
    """Compute box plot statistics of price per category: quartiles, whiskers and outliers."""
    return box_stats(
        read_table(spark, data, "cars").filter(col(by).isNotNull()), "price", [by]
    )


def car_correlations(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the correlation matrix of the numeric features and price, using pairwise-complete rows."""
    return correlations(read_table(spark, data, "cars"), [*MEASURES, "price"])


def car_dummy_encoding(
    spark: SparkSession, data: Data, *, output: str | None = None
) -> DataFrame:
    """Encode the categorical columns as ordinal codes and dummies, and write the dummy names to ``dummy_names``."""
    cars_df = read_table(spark, data, "cars")
    levels = find_levels(cars_df, CATEGORIES)
    dummies = all_dummies(CATEGORIES, levels)
    names_df = literal_table(
        spark, enumerate(dummies.names), "position int, name string"
    )
    overwrite_table(
        names_df.coalesce(1),
        resolve_output_folder(spark, output, "cars"),
        "dummy_names",
    )
    return cars_df.select(
        "car_id",
        array(*(ordinal_code(column, levels[column]) for column in CATEGORIES)).alias(
            "codes"
        ),
        dummies.values.cast("array<int>").alias("dummies"),
    )


def _prepare_pricing_data(spark: SparkSession, data: Data) -> DataFrame:
    """Read all cars, adding the cleaned ``make`` and an ``in_fit`` flag for complete rows."""
    cars_df = read_table(spark, data, "cars")
    in_fit = coalesce(is_complete(cars_df), lit(False))
    return cars_df.withColumns(
        {"make": clean_label("car_name", MAKE_FIXES), "in_fit": in_fit}
    )


def _fit_full_price_model(cars_df: DataFrame) -> tuple[FactorModel, Levels]:
    """Regress price on numeric features, categories and make. Make is free text, so its cardinality is unbounded."""
    train_df = cars_df.filter("in_fit")
    levels = find_levels(train_df, CATEGORIES)
    terms = numeric_terms({name: name for name in MEASURES}) + all_dummies(
        CATEGORIES, levels
    )
    return FactorModel.of(train_df, "price", terms, "make"), levels


def _fit_price_models(spark: SparkSession, data: Data) -> dict[str, LinearFit]:
    """Fit three nested models on complete rows: horsepower only, all features except make, and all features."""
    full_model, _ = _fit_full_price_model(_prepare_pricing_data(spark, data))
    reduced_fits = solve_models(
        full_model.scatter,
        full_model.terms,
        {"horsepower": ["horsepower"], "no_make": full_model.terms.names},
    )
    return reduced_fits | {"full": full_model.fit()}


def car_price_regression(spark: SparkSession, data: Data) -> DataFrame:
    """Return the coefficients of three nested linear models of price."""
    return coefficient_table(spark, _fit_price_models(spark, data))


def car_price_model_comparison(spark: SparkSession, data: Data) -> DataFrame:
    """Compare the three nested price models by adjusted R-squared."""
    return comparison_table(spark, _fit_price_models(spark, data))


def car_price_estimates(
    spark: SparkSession, data: Data, *, confidence: float = 0.95
) -> DataFrame:
    """Predict a price and prediction interval for every car with the full model, including cars with no listed price.

    A car gets no estimate if a predictor is missing or its price is not estimable from the training rows (``in_fit``).
    """
    cars_df = _prepare_pricing_data(spark, data)
    model, levels = _fit_full_price_model(cars_df)
    has_known_levels = (
        least(*(ordinal_code(column, levels[column]) for column in CATEGORIES)) >= 0
    )
    predictions_df = model.with_estimates(cars_df, confidence, has_known_levels)
    return predictions_df.selectExpr(
        "car_id", "in_fit", "estimate", "low AS price_low", "high AS price_high"
    )


def car_pca_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Project each car's numeric features onto the first two principal components; null if any feature is missing."""
    cars_df = read_table(spark, data, "cars")
    features = array(*MEASURES)
    components = principal_components(
        filter_complete_rows(cars_df, MEASURES), features, len(MEASURES), count=2
    )
    scores = when(is_complete(cars_df, MEASURES), components.scores(features, 2))
    return cars_df.select("car_id", scores[0].alias("pc1"), scores[1].alias("pc2"))


def _read_cars_with_size(spark: SparkSession, data: Data) -> DataFrame:
    return filter_complete_rows(read_table(spark, data, "cars"), SIZE_FEATURES)


def car_kmeans(
    spark: SparkSession,
    data: Data,
    *,
    k: int = 3,
    init: str = "k-means++",
    starts: int = 10,
    max_iterations: int = 300,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Cluster cars by size with k-means, keeping the best of several 'k-means++' or 'random' initializations."""
    settings = KMeans(init, starts, max_iterations, tolerance, seed=seed)
    clustered_df = with_kmeans(
        _read_cars_with_size(spark, data), SIZE_FEATURES, k, settings
    )
    return clustered_df.select("car_id", "cluster", "centre", "squared_distance")


def car_kmeans_elbow(
    spark: SparkSession,
    data: Data,
    *,
    largest_k: int = 10,
    starts: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Return the centroids and within-cluster sum of squares for each k, for choosing k by the elbow method."""
    settings = KMeans(starts=starts, seed=seed)
    fits = fit_kmeans(
        _read_cars_with_size(spark, data),
        SIZE_FEATURES,
        range(1, largest_k + 1),
        settings,
    )
    rows = ((k, in_order(fit.centres).tolist(), fit.sse) for k, fit in fits.items())
    return literal_table(spark, rows, "k int, centres array<array<double>>, sse double")


def car_silhouette(
    spark: SparkSession,
    data: Data,
    *,
    label: str = "carbody",
    labels: DataFrame | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Compute per-car and mean silhouette scores to measure how well a grouping separates cars by size.

    ``label`` is a column of the cars table or of ``labels``, a table with one row per car_id such as k-means clusters.
    Each score is within ``tolerance`` of the exact value.
    """
    cars_df = _read_cars_with_size(spark, data)
    if labels is not None:
        cars_df = cars_df.drop(label).join(labels.select("car_id", label), "car_id")
    return with_silhouette(
        cars_df.select("car_id", label, *SIZE_FEATURES), SIZE_FEATURES, label, tolerance
    ).drop(*SIZE_FEATURES)


def car_kmeans_silhouette(
    spark: SparkSession, data: Data, *, k: int = 3, seed: int = 0
) -> DataFrame:
    """Return each k-means cluster's car count, mean and minimum silhouette score, and number of negative scores."""
    clustered_df = with_kmeans(
        _read_cars_with_size(spark, data), SIZE_FEATURES, k, KMeans(seed=seed)
    )
    scored_df = with_silhouette(
        clustered_df.select("cluster", *SIZE_FEATURES), SIZE_FEATURES, "cluster"
    )
    return scored_df.groupBy("cluster").agg(
        count("*").alias("cars"),
        avg("silhouette").alias("mean_silhouette"),
        F.min("silhouette").alias("least_silhouette"),
        count_if(col("silhouette") < 0).alias("misfits"),
    )


def car_hierarchical_clusters(
    spark: SparkSession,
    data: Data,
    *,
    distance: float | None = None,
    clusters: int | None = None,
    exact: bool = True,
) -> DataFrame:
    """Cluster cars by size with average linkage, cut at ``distance`` (9.5 by default unless ``clusters`` is given).

    With ``exact=False``, near-tied merges between large clusters are decided on estimates. Whether the result is
    guaranteed to be exact is logged and stored as ``exact`` in the cluster column's metadata.
    """
    if distance is None and clusters is None:
        distance = CUT_DISTANCE
    cars_df = _read_cars_with_size(spark, data)
    result = average_linkage(
        cars_df,
        "car_id",
        SIZE_FEATURES,
        distance=distance,
        clusters=clusters,
        exact=exact,
    )
    log.info(
        "The hierarchical clusters are %s.",
        "exact" if result.exact else "approximate between large clusters",
    )
    return result.labels.withMetadata("cluster", {"exact": result.exact})
