"""Parse scraped rental listings into a typed table and analyse prices, hosts and experiences."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    log,
    struct,
    year,
)

from metricloom.functions.clock import DateLike, as_date
from metricloom.functions.text import parse_date, parse_list, parse_money, parse_number
from metricloom.operators.contingency import (
    chi2_independence_from_cells,
    pearson_residuals,
)
from metricloom.operators.distributions import histogram
from metricloom.operators.joins import join_group_summary
from metricloom.operators.ordering import quantiles_from_counts, top_k
from metricloom.operators.reshape import pivot_to_matrix
from metricloom.session import materialize, resolve_output_folder
from metricloom.sources.sinks import overwrite_table
from metricloom.sources.tables import Data, read_table

_PLACE = "neighbourhood_cleansed"
_EXPERIENCE = "experiences_offered"


def _offers_experience() -> Column:
    return col(_EXPERIENCE) != "none"


def listings_clean_load(
    spark: SparkSession, data: Data, *, output: str | None = None
) -> DataFrame:
    """Deduplicate listings, parse prices, ratings, dates and lists, and write the result to ``clean_listings``.

    Values that fail to parse become null; the listing is always kept.
    """
    listings = read_table(spark, data, "listings").distinct()
    parsed_listings = listings.select(
        "id",
        "host_id",
        "room_type",
        parse_money("price").alias("price"),
        parse_number("review_scores_rating").alias("rating"),
        parse_list("host_verifications").alias("verifications"),
        _EXPERIENCE,
        _PLACE,
        parse_date("first_review").alias("first_review"),
    )
    return overwrite_table(
        parsed_listings,
        resolve_output_folder(spark, output, "listings"),
        "clean_listings",
    )


def listing_room_type_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each room type's upper-quartile price, and the mean rating and price of its rated listings."""
    rating = parse_number("review_scores_rating")
    group_cols = ["room_type"]
    totals_by_price = materialize(
        read_table(spark, data, "listings")
        .filter("room_type IS NOT NULL")
        .groupBy("room_type", parse_money("price").alias("price"))
        .agg(
            count("*").alias("count"),
            count(rating).alias("rated"),
            F.sum(rating).alias("ratings"),
        )
    )
    totals = totals_by_price.groupBy("room_type").agg(
        F.sum("count").alias("listings"),
        F.sum("rated").alias("rated"),
        expr("try_divide(sum(ratings), sum(rated))").alias("mean_rating"),
        expr(
            "try_divide(sum(price * rated), sum(rated) FILTER (WHERE price IS NOT NULL))"
        ).alias("mean_price"),
    )
    upper_quartile = quantiles_from_counts(
        totals_by_price.filter("price IS NOT NULL"),
        "price",
        {"price_q75": 0.75},
        group_cols,
    )
    return join_group_summary(totals, upper_quartile, group_cols).select(
        *group_cols, "listings", "price_q75", "rated", "mean_rating", "mean_price"
    )


def host_verification_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count occurrences of each verification method among hosts who offer experiences."""
    return (
        read_table(spark, data, "listings")
        .filter(_offers_experience() & col("host_verifications").isNotNull())
        .groupBy("host_verifications")
        .agg(count_distinct("host_id").alias("hosts"))
        .select(
            explode(parse_list("host_verifications")).alias("verification"), "hosts"
        )
        .groupBy("verification")
        .agg(F.sum("hosts").alias("occurrences"))
    )


def experience_top_pairs(
    spark: SparkSession, data: Data, *, pairs: int = 100, output: str | None = None
) -> DataFrame:
    """Return the most frequent (neighbourhood, experience) pairs and write heat map data to ``experience_matrix``."""
    experience_listings = read_table(spark, data, "listings").filter(
        _offers_experience()
    )
    counts = experience_listings.groupBy(_PLACE, _EXPERIENCE).agg(
        count("*").alias("listings")
    )
    top_pairs = materialize(top_k(counts, "listings", [_PLACE, _EXPERIENCE], pairs))
    matrix = pivot_to_matrix(top_pairs, [_PLACE], _EXPERIENCE, "listings")
    overwrite_table(
        matrix, resolve_output_folder(spark, output, "listings"), "experience_matrix"
    )
    return top_pairs


def listing_price_by_year(
    spark: SparkSession, data: Data, *, after: DateLike = "2010-01-01"
) -> DataFrame:
    """Compute the mean listing price by room type and year of first review."""
    return (
        read_table(spark, data, "listings")
        .select(
            "room_type",
            parse_money("price").alias("price"),
            parse_date("first_review").alias("first_review"),
        )
        .filter(col("room_type").isNotNull() & (col("first_review") > as_date(after)))
        .groupBy("room_type", year("first_review").alias("review_year"))
        .agg(count("*").alias("listings"), avg("price").alias("avg_price"))
    )


def listing_log_price_histogram(
    spark: SparkSession, data: Data, *, bins: int = 50
) -> DataFrame:
    """Build a log-price histogram per room type for listings that offer experiences, using shared bins."""
    experience_listings = read_table(spark, data, "listings").filter(
        _offers_experience() & col("room_type").isNotNull()
    )
    log_prices = experience_listings.select(
        "room_type", log(parse_money("price")).alias("log_price")
    )
    return histogram(log_prices, "log_price", bins, ["room_type"]).withColumnRenamed(
        "count", "listings"
    )


def experience_residuals(spark: SparkSession, data: Data) -> DataFrame:
    """Run a chi-square test of independence on neighbourhood and experience, with each cell's Pearson residual."""
    cells = materialize(
        pearson_residuals(read_table(spark, data, "listings"), _PLACE, _EXPERIENCE)
    )
    return (
        join_group_summary(
            cells, chi2_independence_from_cells(cells, _PLACE, _EXPERIENCE)
        )
        .withColumn("is_largest", struct(_PLACE, _EXPERIENCE) == col("largest"))
        .select(
            _PLACE,
            _EXPERIENCE,
            "observed",
            "expected",
            "residual",
            "band",
            "is_largest",
            "chi2",
            "df",
            "p_value",
        )
    )
