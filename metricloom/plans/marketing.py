"""Ad performance and coupon redemption metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log

from metricloom.functions.numeric import or_zero
from metricloom.operators.distributions import histogram, with_bin
from metricloom.operators.monetization import (
    ad_ratios,
    pairwise_percentages,
    summarize_redemption,
    count_uses_by_delay,
)
from metricloom.operators.ordering import top_k
from metricloom.operators.profiling import describe_numeric
from metricloom.operators.reshape import explode_variants
from metricloom.operators.series import unpivot_metrics
from metricloom.session import materialize, resolve_output_folder
from metricloom.sources.sinks import overwrite_table
from metricloom.sources.tables import Data, read_table

_COUPON_TYPE_KEY = ["card_nm"]


def ad_metrics(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the click-through rate (CTR), cost per click (CPC) and conversion percentage of each ad."""
    ratios = ad_ratios()
    return (
        read_table(spark, data, "ads")
        .withColumns(ratios)
        .select("ad_id", "xyz_campaign_id", *ratios)
    )


def ad_ctr_leaders(spark: SparkSession, data: Data, *, places: int = 10) -> DataFrame:
    """Return the top ads by CTR, with their impression counts."""
    ads = read_table(spark, data, "ads").withColumn("ctr", ad_ratios()["ctr"])
    return top_k(
        ads.select("ad_id", "xyz_campaign_id", "impressions", "ctr"),
        "ctr",
        ["ad_id"],
        places,
    )


def ad_ctr_histogram(spark: SparkSession, data: Data, *, bins: int = 20) -> DataFrame:
    """Build a CTR histogram for each advertiser campaign, using shared bins."""
    return histogram(
        ad_metrics(spark, data), "ctr", bins, ["xyz_campaign_id"]
    ).withColumnRenamed("count", "ads")


def campaign_log_impressions(
    spark: SparkSession, data: Data, *, bins: int = 50, output: str | None = None
) -> DataFrame:
    """Return each platform campaign's total impressions and log-scale bin, and write ``campaigns_per_bin``."""
    campaigns = materialize(
        read_table(spark, data, "ads")
        .groupBy("fb_campaign_id")
        .agg(or_zero(F.sum("impressions")).alias("impressions"))
        .withColumn("log_impressions", log("impressions"))
    )
    bin_counts = histogram(campaigns, "log_impressions", bins).withColumnRenamed(
        "count", "campaigns"
    )
    overwrite_table(
        bin_counts, resolve_output_folder(spark, output, "ads"), "campaigns_per_bin"
    )
    return with_bin(campaigns, "log_impressions", bins).select(
        *campaigns.columns, "bin"
    )


def ad_ratio_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Compute summary statistics for CTR and CPC overall, per campaign and per audience gender."""
    ads = read_table(spark, data, "ads").withColumns(ad_ratios())
    null_campaign = lit(None).cast("long")
    null_gender = lit(None).cast("string")
    slices = {
        "all": {"xyz_campaign_id": null_campaign, "gender": null_gender},
        "campaign": {"xyz_campaign_id": "xyz_campaign_id", "gender": null_gender},
        "gender": {"xyz_campaign_id": null_campaign, "gender": "gender"},
    }
    metric_values = explode_variants(
        unpivot_metrics(ads, ["xyz_campaign_id", "gender"], ["ctr", "cpc"]),
        "slice",
        slices,
    )
    valid_values = metric_values.filter("slice != 'gender' OR gender IS NOT NULL")
    summary = describe_numeric(
        valid_values, "value", ["metric", "slice", "xyz_campaign_id", "gender"]
    )
    return summary.withColumn("iqr", col("q75") - col("q25"))


def _read_coupons_with_type(spark: SparkSession, data: Data) -> DataFrame:
    return read_table(spark, data, "coupons").filter("card_nm IS NOT NULL")


def coupon_redemption(
    spark: SparkSession, data: Data, *, output: str | None = None
) -> DataFrame:
    """Compute the redemption rate and time to redemption for each coupon type.

    Writes the redemption counts by delay to ``coupon_uses``.
    """
    coupons = _read_coupons_with_type(spark, data)
    uses_by_delay = overwrite_table(
        count_uses_by_delay(coupons, _COUPON_TYPE_KEY),
        resolve_output_folder(spark, output, "coupons"),
        "coupon_uses",
    )
    return summarize_redemption(coupons, uses_by_delay, _COUPON_TYPE_KEY)


def coupon_type_comparison(spark: SparkSession, data: Data) -> DataFrame:
    """Compare coupon types pairwise on redemption rate and median days to redemption.

    Each value is a percentage of the baseline type's value, so 100 means equal.
    """
    coupons = _read_coupons_with_type(spark, data)
    ratios = {"rate_ratio_pct": "rate_pct", "days_ratio_pct": "median_days"}
    return pairwise_percentages(
        summarize_redemption(
            coupons, count_uses_by_delay(coupons, _COUPON_TYPE_KEY), _COUPON_TYPE_KEY
        ),
        "card_nm",
        "base_nm",
        ratios,
    )
