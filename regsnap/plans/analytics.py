"""Register-wide analytics over the entity states of every release (independent of clients)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regsnap.operators import entities as E
from regsnap.operators.exit_model import exit_risk_scores as _exit_scores
from regsnap.plans.common import entity_states, job, release_list, snapshots


@job
def region_category_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.region_category_census(E.entity_states(snapshots(spark, data_dir)))


@job
def approx_distinct_inns(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.approx_distinct_inns(E.entity_states(snapshots(spark, data_dir)))


@job
def register_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.release_diff(*entity_states(spark, data_dir))


@job
def category_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.transition_matrix(*entity_states(spark, data_dir))


@job
def presence_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.presence_spells(*entity_states(spark, data_dir))


@job
def inclusion_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    states, releases = entity_states(spark, data_dir)
    return E.cohort_retention(states, releases, release_list(releases))


@job
def new_entrants_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.new_entrants(*entity_states(spark, data_dir))


@job
def rolling_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.rolling_change_rate(*entity_states(spark, data_dir))


@job
def region_entry_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.region_entry_ranking(*entity_states(spark, data_dir))


@job
def register_duplicate_inns(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.duplicate_inns(snapshots(spark, data_dir))


@job
def exit_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exit_scores(*entity_states(spark, data_dir))
