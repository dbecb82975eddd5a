"""Random forests and single regression trees over named feature columns."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import posexplode

from riskloom.functions.literals import quoted
from riskloom.functions.numbers import double_array, is_finite
from riskloom.models.training import (
    FEATURES_COL,
    cached_for_training,
    with_feature_vector,
)
from riskloom.operators.frames import aggregate, with_columns
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.storage.files import read_json, write_json

FOREST_SEED = 42
TREE_SEED = 56
MIN_LEAF_ROWS = 10
NOISE_THRESHOLD = 1e-9
MAX_FLOAT32 = 3.4e38

_PREDICTION_COL = "_prediction"


@dataclass(frozen=True)
class ForestSetting:
    """Forest hyperparameters: number of trees, candidate features per split and maximum depth."""

    trees: int
    split_features: int
    depth: int


def tree_features_expr(columns: Sequence[str]) -> str:
    """Build the SQL expression for the feature array, replacing missing and non-finite values with 0.

    Distributed sums differ in their last bits between runs. Rounding to float32 and zeroing tiny
    values removes that noise, so trees never split between values that should be equal.
    Values outside the float32 range are clamped to it.
    """
    clamped = f"greatest(least(_x, {MAX_FLOAT32}), {-MAX_FLOAT32})"
    rounded = f"IF(abs(_x) > {NOISE_THRESHOLD} AND {is_finite('_x')}, double(float({clamped})), 0D)"
    return f"transform({double_array(columns)}, _x -> {rounded})"


def build_tree_examples(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build training examples consisting of the applicant ID, label and feature vector."""
    return with_feature_vector(df, tree_features_expr(columns)).select(
        APPLICANT_ID, LABEL, FEATURES_COL
    )


class _LazyForestModel(RandomForestRegressionModel):
    """MLlib forest model that creates the Python wrappers for its trees only on access.

    PySpark evaluates the cached ``trees`` property whenever it lists the model's params, at about 50 JVM
    calls per tree, and a full training run fits 70,000 trees. Plain properties are not evaluated.
    """

    @property
    def trees(self) -> list:
        return super().trees


class _LazyForestRegressor(RandomForestRegressor):
    def _create_model(self, java_model) -> RandomForestRegressionModel:
        return _LazyForestModel(java_model)


def _build_regressor(params: ForestSetting, **options) -> RandomForestRegressor:
    return _LazyForestRegressor(
        featuresCol=FEATURES_COL,
        labelCol=LABEL,
        predictionCol=_PREDICTION_COL,
        numTrees=params.trees,
        featureSubsetStrategy=str(params.split_features),
        maxDepth=params.depth,
        minInstancesPerNode=MIN_LEAF_ROWS,
        **options,
    )


@dataclass(frozen=True)
class Forest:
    """Random forest regressor over ``columns``. Without training data, it has no model and predicts null."""

    columns: Sequence[str]
    model: RandomForestRegressionModel | None

    @classmethod
    def grow(
        cls,
        examples_df: DataFrame,
        columns: Sequence[str],
        params: ForestSetting,
        seed: int = FOREST_SEED,
    ) -> "Forest":
        """Fit a random forest on the output of :func:`build_tree_examples`, which must not be empty."""
        return cls(columns, _build_regressor(params, seed=seed).fit(examples_df))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions to a DataFrame that contains the forest's feature columns."""
        return self.predict_examples(
            with_feature_vector(df, tree_features_expr(self.columns)), output_col
        ).drop(FEATURES_COL)

    def predict_packed(
        self, df: DataFrame, array_col: str, output_col: str
    ) -> DataFrame:
        """Replace a :func:`tree_features_expr` array column with the prediction, or null if the array is null."""
        examples_df = with_feature_vector(
            df, f"coalesce({array_col}, array_repeat(0D, {len(self.columns)}))"
        )
        predictions_df = self.predict_examples(examples_df, output_col)
        return with_columns(
            predictions_df,
            **{output_col: f"IF({array_col} IS NULL, NULL, {quoted(output_col)})"},
        ).drop(array_col, FEATURES_COL)

    def predict_examples(self, examples_df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions to a DataFrame that already contains the feature vector."""
        if self.model is None:
            return with_columns(examples_df, **{output_col: "CAST(NULL AS DOUBLE)"})
        return self.model.transform(examples_df).withColumnRenamed(
            _PREDICTION_COL, output_col
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the reduction in squared error, or all zeros if there are no splits."""
        if self.model is None:
            return dict.fromkeys(self.columns, 0.0)
        return dict(zip(self.columns, self.model.featureImportances.toArray().tolist()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the forest to a new directory."""
        if self.model is not None:
            self.model.write().session(spark).save(f"{path}/model")
        write_json(
            spark,
            f"{path}/forest.json",
            {"columns": list(self.columns), "fitted": self.model is not None},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a forest written by :meth:`save`."""
        metadata = read_json(spark, f"{path}/forest.json")
        reader = RandomForestRegressionModel.read().session(spark)
        return cls(
            metadata["columns"],
            reader.load(f"{path}/model") if metadata["fitted"] else None,
        )


def fit_tree(df: DataFrame, columns: Sequence[str], depth: int) -> Forest:
    """Fit a single tree on all rows and features, so that each leaf predicts the mean label of its rows."""
    regressor = _build_regressor(
        ForestSetting(1, len(columns), depth), bootstrap=False, seed=TREE_SEED
    )
    with cached_for_training(
        build_tree_examples(df, columns), APPLICANT_ID, df.count(), len(columns)
    ) as examples_df:
        return Forest(columns, regressor.fit(examples_df))


def _leaf_paths(
    nodes: dict[int, Row], node_id: int = 0, steps: tuple = ()
) -> Iterator[tuple]:
    """Yield each root-to-leaf path, left to right, as (feature index, prediction delta) pairs."""
    node = nodes[node_id]
    if node.leftChild < 0:
        yield steps
        return
    for child_id in (node.leftChild, node.rightChild):
        step = (node.split.featureIndex, nodes[child_id].prediction - node.prediction)
        yield from _leaf_paths(nodes, child_id, (*steps, step))


def compute_feature_contributions(
    forest: Forest, forest_dir: str, df: DataFrame
) -> DataFrame:
    """Compute the contribution (``effect``) per applicant and ``feature`` for the forest saved in ``forest_dir``.

    The change in prediction at each split on the decision path is attributed to that split's
    feature. An applicant's contributions sum to the prediction minus the forest's mean.
    """
    spark = df.sparkSession
    if forest.model is None:
        return df.limit(0).selectExpr(APPLICANT_ID, "'' AS feature", "0D AS effect")
    nodes_by_tree = defaultdict(dict)
    for tree_id, node in (
        spark.read.parquet(f"{forest_dir}/model/data")
        .select("treeID", "nodeData")
        .collect()
    ):
        nodes_by_tree[tree_id][node.id] = node
    contributions = [
        (
            tree_id,
            float(leaf_index),
            forest.columns[feature_index],
            delta / len(nodes_by_tree),
        )
        for tree_id, nodes in nodes_by_tree.items()
        for leaf_index, path in enumerate(_leaf_paths(nodes))
        for feature_index, delta in path
    ]
    # Safe to broadcast: similar in size to the model, which every executor already holds.
    contributions_df = spark.createDataFrame(
        contributions, "tree int, leaf double, feature string, change double"
    ).hint("broadcast")

    examples_df = with_feature_vector(df, tree_features_expr(forest.columns))
    predictions_df = forest.model.transform(
        examples_df, {forest.model.leafCol: "_leaves"}
    )
    leaves_df = predictions_df.select(
        APPLICANT_ID, posexplode(vector_to_array("_leaves")).alias("tree", "leaf")
    )
    return aggregate(
        leaves_df.join(contributions_df, ["tree", "leaf"]),
        [APPLICANT_ID, "feature"],
        effect="sum(change)",
    )
