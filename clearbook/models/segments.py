"""Customer segmentation by k-means on payment frequency and average amount.

A *profile* is a row with `row_count` and `avg_amount`; its feature vector holds their logarithms,
standardized to mean 0 and variance 1. MLlib initializes k-means from a sample that depends on the
partitioning, so the same customers could get different segments on another cluster. This module
initializes from a fixed-size histogram and runs Lloyd's algorithm over all customers as plain
aggregations.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    count_if,
    floor,
    greatest,
    least,
    lit,
    log,
    stddev_pop,
    struct,
)

from clearbook.sources.parquet import write_parquet

FEATURES = ("row_count", "avg_amount")

# The histogram covers +/-8 standard deviations in steps of 1/8: at most 129 x 129 cells.
GRID_REACH, CELLS_PER_UNIT = 8, 8
SEED_ATTEMPTS = 16
MAX_ITERATIONS = 50
# The fit has converged once another iteration would reassign at most this fraction of customers.
CONVERGENCE_TOLERANCE = 0.01
# Floating-point sums depend on summation order, so model values are rounded for reproducibility.
ROUNDING_DIGITS = 9

Point = tuple[float, ...]


def _squared_distances(point: Sequence[Column], centroids: Sequence[Point]) -> Column:
    def squared_distance_to(centroid: Point) -> Column:
        return sum((x - c) * (x - c) for x, c in zip(point, centroid))

    return array(*map(squared_distance_to, centroids))


@dataclass(frozen=True)
class SegmentModel:
    """Feature scaling parameters and one centroid per segment, in standardized units."""

    means: Point
    scales: Point
    centres: tuple[Point, ...]

    def point(self) -> list[Column]:
        """Return the standardized log features of a profile."""
        scaling = zip(FEATURES, self.means, self.scales)
        return [(log(name) - mean) / scale for name, mean, scale in scaling]

    def segment(self) -> Column:
        """Return the index of the centroid nearest to a profile. Also works for new customers."""
        distances = _squared_distances(self.point(), self.centres)
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one Parquet row."""
        write_parquet(spark.createDataFrame(pa.Table.from_pylist([vars(self)])), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SegmentModel":
        """Load a model written by `save`."""
        row = spark.read.parquet(path).first()
        return cls(tuple(row.means), tuple(row.scales), tuple(map(tuple, row.centres)))


def _centroid(point: Sequence[Column]) -> Column:
    return array(*(F.round(avg(x), ROUNDING_DIGITS) for x in point))


def _init_centroids(
    profiles: DataFrame, model: SegmentModel, k: int
) -> tuple[Point, ...]:
    """Return the best centroids from several k-means++ runs on the weighted histogram cells."""
    bound = lit(float(GRID_REACH))
    cell = [
        floor(greatest(-bound, least(x, bound)) * CELLS_PER_UNIT) for x in model.point()
    ]
    histogram = (
        profiles.groupBy(*cell).agg(_centroid(model.point()), count("*")).collect()
    )
    cells = np.array(sorted([*row[-2], row[-1]] for row in histogram))
    points, weights = cells[:, :-1], cells[:, -1]
    rng = np.random.default_rng(0)

    def squared_distances_to(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, odds = points[:0], weights
        while len(centroids) < k and odds.sum() > 0:
            centroids = np.vstack([centroids, rng.choice(points, p=odds / odds.sum())])
            odds = weights * squared_distances_to(centroids).min(axis=1)
        for _ in range(MAX_ITERATIONS):
            labels, prev_centroids = (
                squared_distances_to(centroids).argmin(axis=1),
                centroids,
            )
            cluster_weights = (
                weights * (labels == label) for label in np.unique(labels)
            )
            centroids = np.array(
                [np.average(points, axis=0, weights=w) for w in cluster_weights]
            )
            if np.array_equal(centroids, prev_centroids):
                break
        return centroids

    runs = (run_kmeans() for _ in range(SEED_ATTEMPTS))
    best = min(
        runs,
        key=lambda centroids: weights @ squared_distances_to(centroids).min(axis=1),
    )
    return tuple(map(tuple, best.round(ROUNDING_DIGITS).tolist()))


def _refine_centroids(profiles: DataFrame, model: SegmentModel, k: int) -> SegmentModel:
    """Run Lloyd's algorithm on all profiles, seeding missing clusters at the farthest profile."""
    prev_model = None
    for _ in range(MAX_ITERATIONS):
        reassigned = (
            lit(True) if prev_model is None else prev_model.segment() != model.segment()
        )
        sq_distance = array_min(_squared_distances(model.point(), model.centres))
        segments = sorted(
            profiles.groupBy(model.segment().alias("segment"))
            .agg(
                _centroid(model.point()).alias("centre"),
                count("*").alias("size"),
                count_if(reassigned).alias("moved"),
                F.max(sq_distance).alias("widest_gap"),
            )
            .collect()
        )
        centroids = tuple(tuple(row.centre) for row in segments)
        reassigned_fraction = sum(row.moved for row in segments) / sum(
            row.size for row in segments
        )
        if (
            len(centroids) < k
            and max(row.widest_gap for row in segments) > 10**-ROUNDING_DIGITS
        ):
            farthest = profiles.agg(F.max(struct(sq_distance, *model.point()))).first()[
                0
            ]
            prev_model = None
            centroids = (
                *centroids,
                tuple(round(x, ROUNDING_DIGITS) for x in farthest[1:]),
            )
        elif reassigned_fraction <= CONVERGENCE_TOLERANCE:
            # `model.centres` are the means of the segments assigned by `prev_model`.
            by_amount = sorted(
                zip(model.centres, prev_model.centres), key=lambda pair: pair[0][::-1]
            )
            return replace(
                prev_model, centres=tuple(centroid for _, centroid in by_amount)
            )
        else:
            prev_model = model if len(centroids) == len(model.centres) else None
        model = replace(model, centres=centroids)
    return replace(
        model, centres=tuple(sorted(model.centres, key=lambda centroid: centroid[::-1]))
    )


def fit_segments(profiles: DataFrame, k: int = 4) -> SegmentModel:
    """Fit `k` segments, numbered by ascending amount. Scans `profiles` several times.

    Returns fewer segments only if there are fewer than `k` distinct feature vectors.
    """
    log_features = [log(name) for name in FEATURES]
    stddevs = array(*(F.round(stddev_pop(x), ROUNDING_DIGITS) for x in log_features))
    row_count, means, scales = profiles.agg(
        count("*"), _centroid(log_features), stddevs
    ).first()
    origin = (0.0,) * len(FEATURES)
    scales = tuple(scale or 1.0 for scale in scales)
    if not row_count:
        return SegmentModel(origin, scales, (origin,))
    model = SegmentModel(tuple(means), scales, ())
    return _refine_centroids(
        profiles, replace(model, centres=_init_centroids(profiles, model, k)), k
    )
