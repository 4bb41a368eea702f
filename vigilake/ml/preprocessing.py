"""Missing value imputation and one-hot encoding, fitted on the training set only."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.errors import EmptyInputError
from vigilake.functions.measures import zero_if_null, total
from vigilake.functions.parsing import or_empty
from vigilake.ml.features import CATEGORICAL_INPUTS, INPUTS, NUMERIC_INPUTS
from vigilake.ml.split import Holdout
from vigilake.operators.ordered import with_row_number
from vigilake.operators.profiling import measure, null_count
from vigilake.operators.quantiles import exact_quantiles
from vigilake.operators.shaping import union_all
from vigilake.schemas import REPORT_ID, typed_schema
from vigilake.sources.workspace import create_literal_df, materialize, run_concurrently

FEATURE_LIST_SCHEMA = typed_schema(code="long", feature="string", place="integer")


def unpivot_numeric_inputs(features_df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the numeric inputs into `column_name` and `value` columns."""
    numeric_df = features_df.withColumns(
        {name: F.col(name).cast("double") for name in NUMERIC_INPUTS}
    )
    return numeric_df.unpivot(
        list(id_columns), list(NUMERIC_INPUTS), "column_name", "value"
    )


def unpivot_categorical_inputs(features_df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the categorical inputs into `column_name` and `value` columns."""
    return features_df.unpivot(
        list(id_columns), list(CATEGORICAL_INPUTS), "column_name", "value"
    )


def _one_hot_feature_name(column_name: Column, value: Column) -> Column:
    return F.concat(F.lit("categorical__"), column_name, F.lit("_"), value)


def _compute_medians(train_df: DataFrame) -> DataFrame:
    return exact_quantiles(
        unpivot_numeric_inputs(train_df), ["column_name"], "value", 0.5
    )


def _count_categories(train_df: DataFrame) -> DataFrame:
    return (
        unpivot_categorical_inputs(train_df)
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )


def _most_frequent_value() -> Column:
    return F.min_by("value", F.struct(-F.col("count"), "value")).alias("commonest")


def compute_fill_values(train_df: DataFrame) -> DataFrame:
    """Compute each input's imputation value: the exact median if numeric, or the mode if categorical."""
    stats_df = union_all(
        [
            _compute_medians(train_df),
            _count_categories(train_df)
            .groupBy("column_name")
            .agg(_most_frequent_value()),
            measure(
                train_df,
                ({"column_name": name, "nulls": null_count(name)} for name in INPUTS),
            ),
        ]
    )
    is_numeric = F.col("column_name").isin(*NUMERIC_INPUTS)
    return stats_df.groupBy("column_name").agg(
        F.when(is_numeric, zero_if_null(F.max("quantile"))).alias("fill_number"),
        F.when(~is_numeric, F.max(or_empty("commonest"))).alias("fill_text"),
        total("nulls").alias("train_nulls"),
    )


def _collect_numeric_fill_values(train_df: DataFrame) -> dict[str, float]:
    return dict.fromkeys(NUMERIC_INPUTS, 0.0) | dict(
        _compute_medians(train_df).collect()
    )


def _impute(
    features_df: DataFrame, fill_values: Mapping[str, float | str]
) -> DataFrame:
    """Fill nulls. Unlike `fillna`, this does not truncate a fractional median in an integer column."""
    return features_df.withColumns(
        {name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()}
    )


def build_long_matrix(holdout: Holdout) -> DataFrame:
    """Build the preprocessed feature matrix with one row per report and feature, omitting one-hot zeros."""
    id_columns = (REPORT_ID, "split_name")
    numeric_df = unpivot_numeric_inputs(
        _impute(holdout.rows, _collect_numeric_fill_values(holdout.train)), *id_columns
    )
    numeric_df = numeric_df.withColumn(
        "feature", F.concat(F.lit("numeric__"), "column_name")
    )
    vocabulary_df = materialize(_count_categories(holdout.train))
    categorical_df = unpivot_categorical_inputs(holdout.rows, *id_columns).join(
        vocabulary_df, ["column_name", "value"], "left_semi"
    )
    one_hot_df = categorical_df.withColumns(
        {
            "feature": _one_hot_feature_name(F.col("column_name"), F.col("value")),
            "value": F.lit(1.0),
        }
    )
    return numeric_df.unionByName(one_hot_df).select(
        REPORT_ID, "feature", "split_name", F.col("value").alias("feature_value")
    )


@dataclass(frozen=True)
class Preprocessing:
    """Fitted preprocessing state: an imputation value per input and the category `vocabulary`.

    Categories are free text with unbounded cardinality, so the vocabulary is a DataFrame. It maps each `column_name`
    and `value` to a feature index (`code`). Indices follow the numeric features, in descending `fitted_rows` order.
    """

    fills: dict[str, float | str]
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls, train_df: DataFrame, in_fit_sample: Column | bool = True
    ) -> Preprocessing:
        """Fit fill values and categories on all training rows. `in_fit_sample` marks the rows the estimator uses."""
        categorical_df = unpivot_categorical_inputs(
            train_df.withColumn("fitted", F.lit(in_fit_sample)), "fitted"
        ).dropna()
        counts_df = categorical_df.groupBy("column_name", "value").agg(
            F.count("*").alias("count"), F.count_if("fitted").alias("fitted_rows")
        )
        medians, counts_df = run_concurrently(
            train_df.sparkSession,
            lambda: _collect_numeric_fill_values(train_df),
            lambda: materialize(counts_df),
        )
        modes = dict(
            counts_df.groupBy("column_name").agg(_most_frequent_value()).collect()
        )
        if not modes:
            raise EmptyInputError("There are no training rows")
        indexed_df = with_row_number(
            counts_df, [F.desc("fitted_rows"), "column_name", "value"], "code"
        )
        vocabulary_df = indexed_df.withColumn(
            "code", F.col("code") + len(NUMERIC_INPUTS) - 1
        )
        return cls(
            medians | dict.fromkeys(CATEGORICAL_INPUTS, "") | modes,
            materialize(vocabulary_df),
        )

    def feature_list(self) -> DataFrame:
        """Return each feature's index (`code`), name and source position in `inputs` (`place`)."""
        numeric_features = (
            (position, f"numeric__{name}", position)
            for position, name in enumerate(NUMERIC_INPUTS)
        )
        name = _one_hot_feature_name(F.col("column_name"), F.col("value"))
        position = (
            F.array_position(F.lit(list(INPUTS)), F.col("column_name")).cast("int") - 1
        )
        numeric_df = create_literal_df(
            self.vocabulary.sparkSession, numeric_features, FEATURE_LIST_SCHEMA
        )
        return numeric_df.union(self.vocabulary.select("code", name, position))

    def with_inputs(self, features_df: DataFrame) -> DataFrame:
        """Add an `inputs` array: the nine imputed numeric values, then each category's code (-1 if unseen)."""
        df = _impute(features_df, self.fills)
        code_columns = [f"{name}_code" for name in CATEGORICAL_INPUTS]
        for name, code_column in zip(CATEGORICAL_INPUTS, code_columns):
            lookup_df = (
                self.vocabulary.filter(F.col("column_name") == name)
                .select("value", "code")
                .toDF(name, code_column)
            )
            df = df.join(lookup_df, name, "left")
        return (
            df.fillna(-1, code_columns)
            .withColumn("inputs", F.array(*NUMERIC_INPUTS, *code_columns))
            .drop(*code_columns)
        )

    def with_vectors(self, features_df: DataFrame, num_features: int) -> DataFrame:
        """Add `inputs` and a sparse `features` vector, one-hot encoding the category codes below `num_features`."""
        num_numeric = len(NUMERIC_INPUTS)
        codes = (
            F.slice("inputs", num_numeric + 1, len(CATEGORICAL_INPUTS))
            .cast("array<long>")
            .cast("array<string>")
        )
        encoder = CountVectorizerModel.from_vocabulary(
            list(map(str, range(num_numeric, num_features))), "codes", "categories"
        )
        encoded_df = encoder.transform(
            self.with_inputs(features_df).withColumn("codes", codes)
        )
        assembler = VectorAssembler(
            inputCols=[*NUMERIC_INPUTS, "categories"], outputCol="features"
        )
        return assembler.transform(encoded_df).drop("codes", "categories")
