import hashlib
import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests.builders import (
    make_bronze_report,
    drugs,
    make_dataframe,
    reactions,
    write_parquet,
)
from tests.support import collect_records, collect_sorted_rows
from vigilake.errors import ReconciliationError, EmptyInputError, RejectedRowsError
from vigilake.ml import split
from vigilake.ml.feature_audits import profile_columns, compute_input_drift
from vigilake.ml.features import (
    FEATURE_COLUMNS,
    INPUTS,
    build_features,
    features_from_bronze,
    require_no_leakage,
)
from vigilake.ml.preprocessing import Preprocessing, compute_fill_values
from vigilake.reports.silver import build_silver
from vigilake.schemas import REPORT_BRONZE_SCHEMA
from vigilake.sources.tables import read_table

REPORTS = [
    make_bronze_report(
        "1",
        patientonsetage="30",
        drugs_json=drugs("A", "A", "B"),
        reactions_json=reactions("x", "y"),
    ),
    make_bronze_report(
        "2", patientonsetage="41", serious="2", reportercountry="", reactions_json=""
    ),
    make_bronze_report("3", serious="", reportercountry="NEW", transmissiondate="soon"),
]


def features_of(spark, reports):
    return features_from_bronze(make_dataframe(spark, reports, REPORT_BRONZE_SCHEMA))


def test_features_from_silver_match_features_from_bronze(spark, tmp_path):
    silver_path = str(tmp_path / "silver")
    output_path = str(tmp_path / "features")
    build_silver(
        spark,
        write_parquet(tmp_path / "bronze.parquet", REPORTS, REPORT_BRONZE_SCHEMA),
        silver_path,
    )
    with pytest.raises(RejectedRowsError, match="1 reports"):
        build_features(spark, silver_path, output_path, strict=True)
    assert not (tmp_path / "features").exists()

    summary = build_features(spark, silver_path, output_path)
    assert summary == {
        "reports": 3,
        "serious": 1,
        "not_serious": 1,
        "features": 2,
        "rejects": 1,
    }
    assert collect_sorted_rows(
        read_table(spark, output_path, "features")
    ) == collect_sorted_rows(features_of(spark, REPORTS[:2]))


def test_features_exclude_target_leakage_fields(spark):
    leakage_fields = {
        "seriousnessdeath": "1",
        "fulfillexpeditecriteria": "1",
        "patientdeathdate": "20240101",
    }
    baseline_row, modified_row = collect_sorted_rows(
        features_of(
            spark,
            [
                make_bronze_report("1"),
                make_bronze_report("1", companynumb="X", **leakage_fields),
            ],
        )
    )
    assert baseline_row == modified_row
    require_no_leakage(FEATURE_COLUMNS)
    with pytest.raises(ReconciliationError, match="seriousnessdeath"):
        require_no_leakage([*INPUTS, "seriousnessdeath"])


@pytest.mark.parametrize("coarse", [False, True])
@pytest.mark.parametrize("class_sizes", [(0, 0), (1, 0), (5, 6), (1234, 777)])
def test_stratified_split_matches_per_class_hash_order(
    spark, monkeypatch, class_sizes, coarse
):
    if coarse:
        monkeypatch.setattr(
            split, "_bucket", lambda split_hash: F.left(split_hash, F.lit(1))
        )
    expected = []
    for label, size in enumerate(class_sizes):
        ids = [f"{label}-é{i}" for i in range(size)]
        ids.sort(
            key=lambda report_id: hashlib.sha256(f"42|{report_id}".encode()).hexdigest()
        )
        test_size = math.ceil(size / 5)
        expected += [
            (report_id, label, "test" if rank < test_size else "train")
            for rank, report_id in enumerate(ids)
        ]
    df = spark.createDataFrame(
        [row[:2] for row in expected], "safetyreportid string, target_serious int"
    )
    holdout = split.split_holdout(df.repartition(3))
    assert sorted(collect_sorted_rows(holdout.rows)) == sorted(expected)
    assert (
        holdout.sizes["train_serious"]
        == holdout.train.filter("target_serious = 1").count()
    )


def test_preprocessing_uses_only_training_categories_and_fill_values(spark):
    preprocessing = Preprocessing.fit(features_of(spark, REPORTS[:2]))
    feature_names = [
        row.feature for row in preprocessing.feature_list().orderBy("code").collect()
    ]
    vectors_df = preprocessing.with_vectors(
        features_of(spark, REPORTS), len(feature_names)
    )
    features_by_id = {
        report_id: dict(zip(feature_names, vector, strict=True))
        for report_id, vector in collect_sorted_rows(
            vectors_df.select("safetyreportid", vector_to_array("features"))
        )
    }
    country_features = [
        "categorical__reportercountry_",
        "categorical__reportercountry_ZA",
    ]
    assert [
        [features_by_id[report_id][name] for name in country_features]
        for report_id in "123"
    ] == [[0, 1], [1, 0], [0, 0]]
    assert (
        features_by_id["3"]["numeric__patientonsetage"],
        features_by_id["3"]["numeric__patientsex"],
    ) == (35.5, 0)


def test_audits_and_fill_values_handle_empty_input(spark):
    empty_df = features_of(spark, [])
    assert set(
        collect_sorted_rows(profile_columns(empty_df), "total_rows", "missing_pct")
    ) == {(0, 0)}
    assert set(
        collect_sorted_rows(compute_fill_values(empty_df), "fill_number", "fill_text")
    ) == {(0, None), (None, "")}
    assert collect_sorted_rows(
        compute_input_drift(features_of(spark, REPORTS), empty_df), "distance"
    ) == [(None,)] * len(INPUTS)
    with pytest.raises(EmptyInputError):
        Preprocessing.fit(empty_df)


def test_identical_distributions_have_zero_drift(spark):
    drift = collect_records(
        compute_input_drift(
            features_of(spark, REPORTS), features_of(spark, REPORTS * 3)
        )
    )
    assert {row["distance"] for row in drift if row["old_values"]} == {0}
