"""Attack classifiers as Spark ML pipelines.

Every pipeline starts with its own feature assembly (NULL features become
0.0, then a vector), so a saved model takes a feature table by column name
and can't be fed columns in the wrong order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Feature order of the training jobs and of the scoring jobs.
TRAIN_FEATURES = ["gpm", "ipc", "name_len", "name_lvl", "is_arpa", "is_ns", "score"]
SCORING_FEATURES = ["gpm", "nsp", "ipsp", "name_len", "name_lvl", "is_arpa", "is_ns", "score"]

_INPUT_PREFIX = "_in_"

# Training rows per partition when a fit lays out its input.
TRAIN_ROWS_PER_PARTITION = 50_000


def feature_assembly(cols: list[str]) -> list:
    """Stages that turn feature columns into the ``features`` vector."""
    casts = ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0D) AS {_INPUT_PREFIX}{c}" for c in cols)
    return [
        SQLTransformer(statement=f"SELECT *, {casts} FROM __THIS__"),
        VectorAssembler(inputCols=[f"{_INPUT_PREFIX}{c}" for c in cols], outputCol="features"),
    ]


def forest_pipeline(cols: list[str] | None = None, trees: int = 20, depth: int = 5, bins: int = 32, seed: int = 7) -> Pipeline:
    """Random forest: gini impurity, ``trees`` trees of depth ``depth``."""
    rf = RandomForestClassifier(
        numTrees=trees, impurity="gini", maxDepth=depth, maxBins=bins, featureSubsetStrategy="auto",
        seed=seed, labelCol="label", featuresCol="features",
    )
    return Pipeline(stages=[*feature_assembly(cols or TRAIN_FEATURES), rf])


def tree_pipeline(cols: list[str] | None = None, depth: int = 5, bins: int = 32, seed: int = 7) -> Pipeline:
    """Single decision tree: gini impurity, depth at most ``depth``."""
    dt = DecisionTreeClassifier(
        impurity="gini", maxDepth=depth, maxBins=bins, seed=seed, labelCol="label", featuresCol="features"
    )
    return Pipeline(stages=[*feature_assembly(cols or SCORING_FEATURES), dt])


def perceptron_pipeline(cols: list[str] | None = None, max_iter: int = 3000, block_size: int = 128, seed: int = 1234) -> Pipeline:
    """Perceptron with layers ``[d, 2d + 3, 2]`` for ``d`` features."""
    cols = cols or TRAIN_FEATURES
    d = len(cols)
    mlp = MultilayerPerceptronClassifier(
        layers=[d, 2 * d + 3, 2], blockSize=block_size, maxIter=max_iter, seed=seed,
        labelCol="label", featuresCol="features",
    )
    return Pipeline(stages=[*feature_assembly(cols), mlp])


def training_rows(df: DataFrame, partitions: int, order: list[str]) -> DataFrame:
    """Rows in a fixed layout, so a seeded fit gives the same model on every run.

    Tree sampling draws per partition in row order; hashing rows into a
    fixed number of partitions and sorting each one fixes both.
    """
    return df.repartition(partitions, *order).sortWithinPartitions(*order)


def fit(pipeline: Pipeline, rows: DataFrame, partitions: int | None = None, order: list[str] | None = None) -> PipelineModel:
    """Fit on the labelled rows, held in executor memory (spilling to disk) while
    the optimiser passes over them many times.

    ``partitions`` defaults to one per :data:`TRAIN_ROWS_PER_PARTITION`
    rows: iterative optimisers run one job per pass, and tiny partitions only
    add scheduling time. The choice depends on the row count alone, so the
    same rows and seed give the same model on every cluster.
    """
    from pyspark import StorageLevel

    labelled = rows.where(F.col("label").isNotNull())
    if partitions is None:
        partitions = max(1, -(-labelled.count() // TRAIN_ROWS_PER_PARTITION))
    order = order or ["id", "label", *SCORING_FEATURES, "ipc"]
    rows = training_rows(labelled, partitions, order).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(rows)
    finally:
        rows.unpersist()


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``prediction`` (0.0 or 1.0), ``probability`` and ``rawPrediction``."""
    out = model.transform(df)
    return out.drop(*[c for c in out.columns if c.startswith(_INPUT_PREFIX)])


def save_model(model: PipelineModel, path: str) -> None:
    """Store a fitted pipeline, replacing any earlier one."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def describe_model(spark, model_path: str) -> DataFrame:
    """One row per node of a saved tree or forest: splits and leaves.

    Reads the node table Spark ML stores with a tree model (the last
    pipeline stage), so nothing is collected to the driver.
    """
    from nxguard.sources.store import list_dir

    stages = list_dir(spark, f"{model_path}/stages")
    if not stages:
        raise FileNotFoundError(f"no pipeline stages under {model_path}")
    nodes = spark.read.parquet(f"{model_path}/stages/{stages[-1]}/data")
    tree_id = F.col("treeID") if "treeID" in nodes.columns else F.lit(0)
    node = F.col("nodeData") if "nodeData" in nodes.columns else F.struct(*[F.col(c) for c in nodes.columns])
    flat = nodes.select(tree_id.cast("int").alias("tree"), node.alias("n"))
    return flat.select(
        "tree",
        F.col("n.id").alias("node"),
        (F.col("n.leftChild") < 0).alias("is_leaf"),
        F.when(F.col("n.leftChild") >= 0, F.col("n.split.featureIndex")).alias("feature"),
        F.when(F.col("n.leftChild") >= 0, F.get(F.col("n.split.leftCategoriesOrThreshold"), 0)).alias("threshold"),
        F.when(F.col("n.leftChild") >= 0, F.col("n.leftChild")).alias("left"),
        F.when(F.col("n.leftChild") >= 0, F.col("n.rightChild")).alias("right"),
        F.col("n.prediction").alias("prediction"),
        F.col("n.impurity").alias("impurity"),
        F.col("n.gain").alias("gain"),
    )
