"""Queries that estimate triangles and clustering by sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wedgework.operators import estimates, local_estimates, sampling, triangle_sampling
from wedgework.plans.reports import basket_clustering_profile, estimate_named_edges
from wedgework.queries.inputs import load_network
from wedgework.sources.tables import read_table


def copurchase_clustering_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clustering per degree bin, with error bounds, for the co-purchase network of parts."""
    return basket_clustering_profile(
        read_table(spark, data_dir, "lineitem"), "l_orderkey", "l_partkey"
    )


def named_edge_estimate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the estimated profile and totals of the ``named_edges`` network."""
    return estimate_named_edges(read_table(spark, data_dir, "named_edges"))


def sample_wedge_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each degree bin's wedge samples among its vertices."""
    return sampling.sample_wedge_centers(load_network(spark, data_dir))


def sample_wedges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample about 10000 distinct wedges uniformly from each degree bin."""
    return sampling.sample_wedges(load_network(spark, data_dir))


def estimate_profile_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clustering and distinct triangle count per degree bin."""
    return estimates.approx_triangles_by_bin(load_network(spark, data_dir))


def approx_clustering_by_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated clustering and sample size of each degree bin."""
    return estimates.approx_clustering_by_bin(load_network(spark, data_dir))


def estimate_graph_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's exact wedge count and its estimated global clustering and triangle count."""
    return estimates.approx_totals(load_network(spark, data_dir)).drop("n_samples")


def approx_global_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the network's global clustering coefficient."""
    return estimates.approx_global_clustering(load_network(spark, data_dir))


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of triangles in the network."""
    return estimates.approx_triangle_count(load_network(spark, data_dir))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network's estimated profile with error bounds, followed by its totals, all from one sample."""
    return estimates.profile_report(load_network(spark, data_dir))


def estimate_average_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean local clustering, which is not dominated by hubs, from 10000 sampled wedges."""
    return local_estimates.estimate_average_clustering(load_network(spark, data_dir))


def estimate_local_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vertex's local clustering and triangle count from at most 100 of its wedges."""
    return local_estimates.estimate_local_clustering(load_network(spark, data_dir))


def sample_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform sample of 5000 triangles, each with its minimum and maximum vertex degree."""
    return triangle_sampling.sample_triangles(load_network(spark, data_dir))


def adaptive_triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of triangles to within 5% at 99% confidence."""
    return triangle_sampling.adaptive_triangle_estimate(load_network(spark, data_dir))
