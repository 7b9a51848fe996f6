"""Cluster analysis and PCA for high-dimensional embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from metricloom.functions.vectors import elements, is_complete_vector
from metricloom.operators.kmeans import KMeans, cluster_stats, with_kmeans
from metricloom.operators.pca import principal_components
from metricloom.sources.tables import Data, read_table


def _read_embeddings(spark: SparkSession, data: Data, width: int) -> DataFrame:
    return read_table(spark, data, "embeddings").filter(
        is_complete_vector("embedding", width)
    )


def embedding_cluster_stats(
    spark: SparkSession, data: Data, *, width: int = 64
) -> DataFrame:
    """Compute the vector count, centroid and within-cluster sum of squares for each label."""
    return cluster_stats(
        _read_embeddings(spark, data, width).filter("label IS NOT NULL"),
        "embedding",
        ["label"],
    )


def embedding_pca_variance_share(
    spark: SparkSession, data: Data, *, share: float = 0.9, width: int = 64
) -> DataFrame:
    """Project each vector onto the fewest principal components that explain ``share`` of the variance."""
    vectors = _read_embeddings(spark, data, width)
    components = principal_components(vectors, "embedding", width, share=share)
    n_components = components.needed_for(share)
    return vectors.filter(lit(n_components > 0)).select(
        "vec_id",
        lit(n_components).alias("components"),
        lit(components.share(n_components)).alias("explained"),
        components.scores("embedding", n_components).alias("scores"),
    )


def embedding_kmeans(
    spark: SparkSession, data: Data, *, k: int = 10, width: int = 64, seed: int = 0
) -> DataFrame:
    """Run k-means, ignoring labels, and return each vector's cluster and squared distance to its centroid."""
    config = KMeans(tolerance=0.0, seed=seed)
    clustered = with_kmeans(
        _read_embeddings(spark, data, width), elements("embedding", width), k, config
    )
    return clustered.select("vec_id", "label", "cluster", "squared_distance")
