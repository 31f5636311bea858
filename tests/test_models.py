"""Tests that evaluate the models on held-out data against simple baselines."""

from datetime import date
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from labcohort import Lab, pilot
from labcohort.cross_check import build_query
from labcohort.models.duplicates import (
    PAIR_KEYS,
    generate_candidate_pairs,
    duplicate_person_scoring,
    get_valid_aliases,
    build_person_profiles,
    get_reviewed_pairs,
    score_pairs,
)
from labcohort.models.micro_likelihood import micro_order_likelihood, score_specimens
from labcohort.models.profiles import cbc_profile_clusters
from labcohort.models.waiting_time import score_charges, turnaround_prediction
from labcohort.sources.tables import OverlaySource
from labcohort.storage.scratch import stage
from tests.support import tables as t
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    values,
)


@pytest.fixture(scope="module")
def large_sample(sample):
    return str(Path(sample).with_name("sf0.1"))


def table(source_dir, query_name):
    return (
        connect_duckdb(source_dir)
        .sql(build_query(query_name))
        .to_arrow_table()
        .to_pandas()
    )


def compute_auc(labels, scores):
    """Return the ROC AUC: the probability that a positive row scores above a negative one."""
    labels = labels.astype(bool)
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_micro_likelihood_auc_beats_wbc_baseline(spark, sample, tmp_path):
    model_path = str(tmp_path / "model")
    scored_df = micro_order_likelihood(
        spark, sample, test_from_utc=pilot.LAST_WEEK_UTC, output=model_path
    )
    assert_matches_sql(
        scored_df.drop("probability"), sample, build_query("micro_order_labels")
    )
    panels = table(sample, "cbc_panel_wide").rename(columns={"patient_id": "person_id"})
    scored_pdf = scored_df.toPandas().merge(panels, how="left")
    train, test = (scored_pdf[scored_pdf.split == split] for split in ("train", "test"))
    assert compute_auc(test.label, test.probability) > compute_auc(
        test.label, test.wbc.astype(float).fillna(-np.inf)
    )
    assert train.probability.mean() == pytest.approx(train.label.mean(), abs=0.01)
    rescored_df = score_specimens(Lab(spark, sample), model_path)
    assert_same_rows(rescored_df.collect(), scored_df.drop("split", "label").collect())


def test_micro_labels_match_reference_sql_on_edge_cases(spark, messy):
    scored_df = pilot.micro_order_likelihood(spark, messy).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_matches_sql(
        scored_df.drop("probability"), messy, build_query("micro_order_labels")
    )


def test_turnaround_mae_beats_median_by_procedure_and_hour(spark, sample, tmp_path):
    model_path = str(tmp_path / "model")
    scored_df = turnaround_prediction(
        spark, sample, test_from_utc=pilot.LAST_WEEK_UTC, output=model_path
    )
    assert_matches_sql(
        scored_df.drop("predicted_seconds"), sample, build_query("known_waits")
    )
    scored_pdf = scored_df.toPandas().merge(table(sample, "distinct_charges"))
    scored_pdf["hour"] = scored_pdf.received_local.dt.hour
    train, test = (scored_pdf[scored_pdf.split == split] for split in ("train", "test"))
    medians = (
        train.groupby(["catalog_cd", "hour"]).actual_seconds.median().rename("usual")
    )
    baseline = test.join(medians, ["catalog_cd", "hour"]).usual.fillna(
        train.actual_seconds.median()
    )
    mean_abs_errors = [
        (prediction - test.actual_seconds).abs().mean()
        for prediction in (test.predicted_seconds, baseline)
    ]
    assert mean_abs_errors[0] < mean_abs_errors[1]
    rescored_df = score_charges(Lab(spark, sample), model_path)
    assert set(scored_df.select(rescored_df.columns).collect()) < set(
        rescored_df.collect()
    )


def test_turnaround_labels_match_reference_sql_on_edge_cases(spark, messy):
    scored_df = pilot.turnaround_prediction(spark, messy)
    scored_df = scored_df.where("predicted_seconds BETWEEN 0 AND 14 * 3600")
    assert_matches_sql(
        scored_df.drop("predicted_seconds"), messy, build_query("known_waits")
    )


def test_models_return_defaults_without_training_data(spark, small):
    small.cbc(small.person(), "2024-03-12 08:00")
    source_dir = small.write()
    assert values(pilot.micro_order_likelihood(spark, source_dir), "probability") == [
        0.5
    ]
    assert values(
        pilot.turnaround_prediction(spark, source_dir), "predicted_seconds"
    ) == [0]
    assert pilot.receipt_volume_forecast(spark, source_dir).isEmpty()


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(
    spark, request, tables
):
    source_dir = request.getfixturevalue(tables)
    forecast_df = pilot.receipt_volume_forecast(spark, source_dir)
    reference_pdf = table(source_dir, "forecast_week")
    merged_pdf = forecast_df.toPandas().merge(
        reference_pdf, how="outer", validate="one_to_one"
    )
    assert len(merged_pdf.dropna()) == len(merged_pdf) == len(reference_pdf)
    assert ((merged_pdf.forecast - merged_pdf.actual) ** 2).mean() < (
        (merged_pdf.week_before - merged_pdf.actual) ** 2
    ).mean()

    history_df = (
        Lab(spark, source_dir)
        .table("charge_event")
        .where("in_lab_dt_tm < '2024-03-11 04:00:00'")
    )
    history_forecast_df = pilot.receipt_volume_forecast(
        spark, OverlaySource(source_dir, {"charge_event": history_df})
    )
    assert_same_rows(
        history_forecast_df.drop("actual").collect(),
        forecast_df.drop("actual").collect(),
    )


def test_profile_clusters_converge_and_beat_quartile_baseline(spark, sample):
    profiles_pdf = (
        cbc_profile_clusters(spark, sample).toPandas().sort_values(["x", "y"])
    )
    cell_counts = table(sample, "cbc_panel_wide")[["wbc", "anc"]].astype(float)
    points = profiles_pdf[["x", "y"]].to_numpy()
    assert np.allclose(
        points,
        np.log1p(
            cell_counts[(cell_counts >= 0).all(axis=1)].sort_values(["wbc", "anc"])
        ),
    )

    clusters = profiles_pdf.groupby("cluster_no")[
        ["center_x", "center_y", "x", "y"]
    ].mean()
    centers = clusters[["center_x", "center_y"]].to_numpy()
    assert list(clusters.sort_values("center_x").index) == [0, 1, 2, 3]
    assert (
        np.linalg.norm(centers - clusters[["x", "y"]].to_numpy(), axis=1).max() <= 0.02
    )
    squared_distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == profiles_pdf.cluster_no).all()
    baseline_sse = sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum()
        for quartile in np.array_split(points, 4)
    )
    assert squared_distances.min(axis=1).sum() <= baseline_sse


@pytest.mark.parametrize("counts", [[], [5, 5, 9], [5] * 40 + [1, 9, 20, 21]])
def test_profile_clusters_handle_few_distinct_points(spark, small, counts):
    for person_id, count in enumerate(counts):
        for assay in (t.WBC, t.ANC):
            small.cbc(person_id, "08:00", str(count), assay, accession_nbr="1")
    cluster_labels = values(cbc_profile_clusters(spark, small.write()), "cluster_no")
    assert len(cluster_labels) == len(counts)
    assert set(cluster_labels) == set(range(min(4, len(set(counts)))))


def test_duplicate_scoring_detects_linked_person_records(
    spark, large_sample, small, tmp_path
):
    model_path = str(tmp_path / "model")
    pairs = duplicate_person_scoring(spark, large_sample, output=model_path).toPandas()
    test = pairs[pairs.split == "test"]
    assert compute_auc(test.label, test.probability) > max(
        0.95, compute_auc(test.label, test.name_edits == 0)
    )

    persons = table(large_sample, "patient_identity_clusters")
    cluster_by_person = persons.set_index("person_id").cluster_id
    same_cluster = pairs.person_id_a.map(cluster_by_person) == pairs.person_id_b.map(
        cluster_by_person
    )
    linked_pairs = pairs[pairs.candidate & same_cluster]
    assert set(pd.concat([linked_pairs[key] for key in PAIR_KEYS])) == set(
        persons[persons.cluster_size > 1].person_id
    )
    assert len(pairs) < 2 * len(persons)

    # Synthetic names: an original, a spelling variant of it, and a relative.
    names = ("MÜLLERIN, JOSÉPHINE", "Mullerin, Josephine ", "MULLERIN, KARL")
    original_id, variant_id, relative_id = (
        small.person(name, mrn=None) for name in names
    )
    input_pairs_df = spark.createDataFrame(
        [(original_id, variant_id), (original_id, relative_id)], list(PAIR_KEYS)
    )
    (*_, variant_score), (*_, relative_score) = collect_sorted_rows(
        score_pairs(Lab(spark, small.write()), input_pairs_df, model_path)
    )
    assert variant_score > 10 * relative_score


def test_candidate_pairs_have_high_recall_without_mrn_aliases(spark, large_sample):
    lab = Lab(spark, large_sample)
    non_mrn_aliases_df = get_valid_aliases(lab).where("upper(alias_type) <> 'MRN'")
    candidate_pairs = set(
        generate_candidate_pairs(
            stage(build_person_profiles(lab)), non_mrn_aliases_df
        ).collect()
    )
    confirmed_pairs = (
        get_reviewed_pairs(lab).where("label").select(*PAIR_KEYS).collect()
    )
    assert np.mean([pair in candidate_pairs for pair in confirmed_pairs]) > 0.85


def test_blocking_pairs_rare_names_and_requires_extra_key_for_common_names(
    spark, small, at_any_size
):
    # All names and birth dates are synthetic.
    rare_name_ids = [
        small.person(name, mrn=None)
        for name in ("ROE, AL", "ROE, AL", "Roe, Al", "ROE, ALI")
    ]
    common_name_ids = [small.person("UNKNOWN, PATIENT", mrn=None) for _ in range(9)]
    birth_dates = [date(1980, 2, 3)] * 5 + [
        date(1980, 3, 2),
        date(1900, 1, 1),
        date(1900, 1, 1),
    ]
    for person_id, birth_date in zip(common_name_ids, birth_dates):
        small.add("person_birth", person_id=person_id, birth_date=birth_date)
    lab = Lab(spark, small.write())
    pairs_df = generate_candidate_pairs(
        stage(build_person_profiles(lab)), get_valid_aliases(lab), common_from=4
    )
    assert collect_sorted_rows(pairs_df) == [
        *combinations(rare_name_ids, 2),
        *combinations(common_name_ids[:6], 2),
    ]
