"""Market segmentation by clustering postings with similar job and skill terms."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.text import to_term_set
from jobmart.operators.encoders import Encoder
from jobmart.operators.search.dense import has_nonzero_embedding
from jobmart.runtime import materialize

_DISTANCE_SQL = "sqrt(aggregate(zip_with(vector, mean, (a, b) -> a - b), 0D, (total, d) -> total + d * d))"


def posting_segments(
    postings: DataFrame, encoder: Encoder, num_segments: int = 12, seed: int = 7
) -> DataFrame:
    """Return each encodable posting's k-means ``segment`` and its ``distance`` from the segment centroid.

    Identical term sets are deduplicated before clustering and weighted by their posting count.
    """
    posting_terms = materialize(
        postings.select("id", to_term_set("job_name").alias("terms"))
    )
    weights = posting_terms.groupBy("terms").agg(
        F.count("*").cast("double").alias("weight")
    )
    encoded = materialize(
        encoder(weights.select("terms")).join(weights, "terms")
    ).where(has_nonzero_embedding())
    points = (
        Normalizer(inputCol="unscaled", outputCol="features")
        .transform(encoded.withColumn("unscaled", array_to_vector("embedding")))
        .select(
            "terms", "weight", "features", vector_to_array("features").alias("vector")
        )
    )
    clustered = _assign_clusters(points, num_segments, seed)

    # Recompute the centroids: the model's cluster centres are the means of the second-to-last assignment.
    centroid_expr = vector_to_array(Summarizer.mean(F.col("features"), F.col("weight")))
    centroids = clustered.groupBy("segment").agg(centroid_expr.alias("mean"))
    distances = clustered.join(F.broadcast(centroids), "segment").withColumn(
        "distance", F.expr(_DISTANCE_SQL)
    )
    return posting_terms.join(distances, "terms").select("id", "segment", "distance")


def _assign_clusters(points: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add each point's ``segment``. MLlib requires at least two clusters and a distinct point for each."""
    num_segments = (
        points.select(F.xxhash64("vector")).distinct().limit(num_segments).count()
    )
    if num_segments < 2:
        return points.withColumn("segment", F.lit(0))
    k_means = KMeans(
        k=num_segments,
        weightCol="weight",
        predictionCol="segment",
        maxIter=30,
        tol=1e-2,
        seed=seed,
    )
    return k_means.fit(points).transform(points)
