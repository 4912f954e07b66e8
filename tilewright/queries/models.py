"""Queries backed by models trained on the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from tilewright.models.completion import predict_completion
from tilewright.models.effectors import score_effectors
from tilewright.models.imputation import predict_area, suggest_doi
from tilewright.models.linkage import link_unparsed_files
from tilewright.models.protocols import cluster_protocols
from tilewright.plans.curation import get_denylist_patterns
from tilewright.queries.defaults import LEARN_BEFORE
from tilewright.sources.tables import read_table, read_tables


def predict_missing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the area of each image outside the training set; images without a valid area match no branch."""
    return predict_area(read_table(spark, data_dir, "images"), LEARN_BEFORE)


def suggest_missing_doi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the DOI of each image outside the training set; images without a DOI are excluded from every run."""
    return suggest_doi(read_table(spark, data_dir, "images"), LEARN_BEFORE)


def predict_tile_set_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent 63x slide produces a record, using only its first tile."""
    return predict_completion(read_table(spark, data_dir, "images"), LEARN_BEFORE)


def flag_stochastic_effectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score effectors by imaging similarity to denylisted ones; unlisted high scorers are denylist candidates."""
    images, denylist = read_tables(spark, data_dir, "images", "denylist")
    return score_effectors(images, get_denylist_patterns(denylist))


def cluster_imaging_protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each variant of objective, mounting and age to its canonical spelling and protocol cluster."""
    return cluster_protocols(read_table(spark, data_dir, "images"))


def link_unparsed_legacy_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each listed file with an unparseable name to its most likely source image, with a confidence score."""
    return link_unparsed_files(*read_tables(spark, data_dir, "image_files", "images"))
