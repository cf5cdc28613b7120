"""Spark ML models of performance rating: split, shared preprocessor, catalog models.

One preprocessor is fitted on the training rows and shared by every model:

* gender and department are indexed in ascending code-point order and one-hot encoded,
  with an extra slot for values never seen in training (always zero while fitting);
* the nine numeric features are standardised (mean 0, sample deviation 1);
* ``features_linear`` holds the scaled numbers and the one-hot slots without the smallest
  category of each text feature and without the unseen slots, so the least-squares design
  has full rank next to the intercept; ``features_full`` keeps every slot;
* ``features_tree`` holds the scaled numbers and the two category indexes, marked nominal,
  so trees split on categories directly (11 features instead of one per category, which
  keeps forest training cheap as departments multiply).

Each saved model is a ``PipelineModel`` of the preprocessor stages plus the model, so a
loaded model scores raw feature columns directly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    LinearRegression,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlens import schema as S
from talentlens.functions import finite
from talentlens.ml import growth
from talentlens.session import materialize, path_exists, spread

LABEL = S.TARGET
PREDICTION = "raw_prediction"
_INTERNAL = [
    "gender_idx", "department_idx", "gender_onehot", "department_onehot", "numeric_raw",
    "numeric_scaled", "features_full", "features_linear", "features_tree",
]


def complete_condition(prefix: str = "") -> Column:
    """Eleven features and the rating non-null and finite."""
    cond = F.lit(True)
    for c in [*S.FEATURES, S.TARGET]:
        col = F.col(prefix + c)
        cond = cond & (finite(col).isNotNull() if c in S.DOUBLE_COLUMNS else col.isNotNull())
    return cond


#: Training rows that share a partition: few in a small table, more once it has PARTITIONS.
ROWS_A_PARTITION, MOST_ROWS_A_PARTITION = 50_000, 2_000_000
PARTITIONS = 12
#: Trees that one fit grows, if they are at most 8 deep; every two further levels halve them. A partition
#: writes sums for every node of every tree, so a fit of all trees takes many times the room of the rows.
TREES_AT_ONCE = 20
#: Rows times trees that one fit may have in any case: a small table's sums are small.
ROWS_BY_TREES = 400_000
#: Equal training rows that stay together.
COPIES_A_RUN = 1_000


def complete_rows(emp: DataFrame) -> DataFrame:
    return emp.where(complete_condition())


def split_column(seed: int = S.SPLIT_SEED, test_fraction: float = S.TEST_FRACTION) -> Column:
    """'test' or 'train' from a hash of the seed and all 13 stored values.

    The assignment depends only on the row's values, so reruns, any partitioning and
    identical rows give the same split; about ``test_fraction`` of rows are held out.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in S.COLUMN_NAMES])
    bucket = F.pmod(h, F.lit(10_000))
    return F.when(bucket < F.lit(int(round(test_fraction * 10_000))), F.lit("test")).otherwise(F.lit("train"))


def split_train_test(emp: DataFrame, seed: int = S.SPLIT_SEED, test_fraction: float = S.TEST_FRACTION) -> DataFrame:
    """Complete rows with their 13 columns and the split they belong to."""
    return complete_rows(emp).select(*S.COLUMN_NAMES, split_column(seed, test_fraction).alias("split"))


def preprocessor_pipeline() -> Pipeline:
    """Unfitted preprocessor; ``fit_preprocessor`` adds the linear slice after fitting."""
    return Pipeline(stages=[
        StringIndexer(
            inputCols=S.CATEGORICAL_FEATURES,
            outputCols=["gender_idx", "department_idx"],
            stringOrderType="alphabetAsc",
            handleInvalid="keep",
        ),
        OneHotEncoder(
            inputCols=["gender_idx", "department_idx"],
            outputCols=["gender_onehot", "department_onehot"],
            dropLast=False,
        ),
        VectorAssembler(inputCols=S.NUMERIC_FEATURES, outputCol="numeric_raw", handleInvalid="keep"),
        StandardScaler(inputCol="numeric_raw", outputCol="numeric_scaled", withMean=True, withStd=True),
        VectorAssembler(
            inputCols=["numeric_scaled", "gender_onehot", "department_onehot"],
            outputCol="features_full",
        ),
        VectorAssembler(
            inputCols=["numeric_scaled", "gender_idx", "department_idx"],
            outputCol="features_tree",
        ),
    ])


def fit_preprocessor(train: DataFrame) -> PipelineModel:
    """Fit the shared preprocessor on training rows only."""
    fitted = preprocessor_pipeline().fit(train)
    indexer = fitted.stages[0]
    n_num = len(S.NUMERIC_FEATURES)
    n_gender, n_dept = (len(labels) for labels in indexer.labelsArray)
    keep = list(range(n_num))
    # Skip slot 0 (smallest category) and the unseen slot at the end of each one-hot block.
    keep += [n_num + 1 + i for i in range(n_gender - 1)]
    base = n_num + n_gender + 1
    keep += [base + 1 + i for i in range(n_dept - 1)]
    slicer = VectorSlicer(inputCol="features_full", outputCol="features_linear", indices=keep)
    return PipelineModel(stages=[*fitted.stages, slicer])


def category_labels(preprocessor: PipelineModel) -> dict[str, list[str]]:
    indexer = preprocessor.stages[0]
    return dict(zip(S.CATEGORICAL_FEATURES, (list(x) for x in indexer.labelsArray)))


def known_categories(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(feature, category) of every category the preprocessor was fitted on.

    Spark can't tell how small this is and would move all rows that are joined with it, so it is
    marked for broadcasting; the model, which every task gets, holds the same categories.
    """
    rows = [(f, c) for f, labels in category_labels(model).items() for c in labels]
    return F.broadcast(spark.createDataFrame(rows, "feature string, category string"))


def scaler_state(preprocessor: PipelineModel) -> list[tuple[str, float, float]]:
    scaler = next(s for s in preprocessor.stages if s.__class__.__name__ == "StandardScalerModel")
    return list(zip(S.NUMERIC_FEATURES, scaler.mean.toArray().tolist(), scaler.std.toArray().tolist()))


@dataclass(frozen=True)
class ModelSpec:
    """One catalog entry: key, label, family and training settings."""

    model_key: str
    label: str
    family: str
    max_depth: int | None = None
    num_trees: int | None = None
    seed: int | None = None
    is_default: bool = False


def catalog_specs(catalog: DataFrame) -> list[ModelSpec]:
    """The models to train, one for each row."""
    rows = catalog.collect()
    return [
        ModelSpec(r["model_key"], r["label"], r["family"], r["max_depth"], r["num_trees"],
                  r["seed"], bool(r["is_default"]))
        for r in rows
    ]


def estimator_for(spec: ModelSpec, max_bins: int = 32, memory_mb: int = 512):
    """The Spark ML estimator a catalog entry describes.

    ``max_bins`` must be at least the largest category count (plus the unseen slot);
    ``memory_mb`` lets each pass over the data grow more tree nodes at once.
    """
    if spec.family == "linear":
        return LinearRegression(
            featuresCol="features_linear", labelCol=LABEL, predictionCol=PREDICTION,
            regParam=0.0, elasticNetParam=0.0, fitIntercept=True, standardization=False,
            solver="normal",
        )
    if spec.family == "tree":
        return DecisionTreeRegressor(
            featuresCol="features_tree", labelCol=LABEL, predictionCol=PREDICTION,
            maxDepth=spec.max_depth or 8, seed=spec.seed if spec.seed is not None else S.SPLIT_SEED,
            maxBins=max_bins, maxMemoryInMB=memory_mb,
        )
    if spec.family == "forest":
        return RandomForestRegressor(
            featuresCol="features_tree", labelCol=LABEL, predictionCol=PREDICTION,
            numTrees=spec.num_trees or 100, maxDepth=spec.max_depth or 8,
            seed=spec.seed if spec.seed is not None else S.SPLIT_SEED,
            featureSubsetStrategy="all", subsamplingRate=1.0, bootstrap=True, maxBins=max_bins,
            maxMemoryInMB=memory_mb,
        )
    raise ValueError(f"unknown model family {spec.family!r} for {spec.model_key}")


def _in_runs(counted: DataFrame) -> DataFrame:
    """Rows with ``copies`` as a row for each ``run`` of at most COPIES_A_RUN of them."""
    return counted.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("copies") - 1) / COPIES_A_RUN))))


def _copies_of_runs(runs: DataFrame) -> DataFrame:
    first = F.col("run") * COPIES_A_RUN
    last = F.least(F.col("copies"), first + COPIES_A_RUN) - 1
    return runs.select(*S.COLUMN_NAMES, "run", F.explode(F.sequence(first, last)).alias("copy"))


def _count_copies(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*S.COLUMN_NAMES).agg(F.count(F.lit(1)).alias("copies"))


def number_copies(rows: DataFrame) -> DataFrame:
    """``rows`` with ``copy``, a number from 0 among equal rows, in partitions and an order that values alone decide.

    Equal rows are counted first and dealt out again in runs of bounded size, so one row that fills
    much of the table is spread over all partitions.
    """
    parts = max(8, -(-rows.count() // ROWS_A_PARTITION))
    dealt = _in_runs(_count_copies(rows)).repartition(parts, *S.COLUMN_NAMES, "run")
    return _copies_of_runs(dealt.sortWithinPartitions(*S.COLUMN_NAMES, "run")).drop("run")


def placed(train: DataFrame) -> DataFrame:
    """``train`` in partitions and an order that its values alone decide.

    Forests draw their samples partition by partition, so a fit then repeats on any cluster. Rows
    move once. Only those with many copies, found by a hash, are counted and dealt out in runs.
    """
    rows = train.select(*S.COLUMN_NAMES)
    total = rows.count()
    parts = max(8, min(PARTITIONS, -(-total // ROWS_A_PARTITION)), -(-total // MOST_ROWS_A_PARTITION))
    hashed = rows.withColumn("hash", F.xxhash64(*S.COLUMN_NAMES))
    often = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > COPIES_A_RUN).select("hash")
    often = materialize(often)  # at most one in COPIES_A_RUN rows
    single = hashed.join(F.broadcast(often), "hash", "left_anti").select(*S.COLUMN_NAMES, F.lit(0).cast("long").alias("run"))
    many = _count_copies(hashed.join(F.broadcast(often), "hash", "left_semi"))
    dealt = single.unionByName(_copies_of_runs(_in_runs(many)).drop("copy")).repartition(parts, *S.COLUMN_NAMES, "run")
    # In a large table, rows that follow each other should also meet in the trees: a fit then finds the
    # sums of their nodes in the processor's cache. Rows of like rating do so most often.
    first = [S.TARGET, "manager_rating"] if parts > 8 else []
    return dealt.sortWithinPartitions(*first, *S.COLUMN_NAMES, "run").drop("run")


def fit_forest(estimator: RandomForestRegressor, rows: DataFrame, at_once: bool = False) -> RandomForestRegressionModel:
    """Fit a forest, unless the table is small some trees at a time.

    Spark keeps a count for each row and tree, and sums for each node and partition, until a fit ends.
    Fits of fewer trees keep less; their trees then make up one forest. Every fit and partition
    draws its samples from a seed of its own. ``at_once`` takes one fit for up to 8 partitions, which is
    faster and needs more disk.
    """
    parts, trees, seed = rows.rdd.getNumPartitions(), estimator.getNumTrees(), estimator.getSeed()
    size = max(TREES_AT_ONCE, ROWS_BY_TREES // max(1, rows.count()))
    size = max(1, size >> max(0, estimator.getMaxDepth() - 7) // 2)
    if size >= trees or at_once and parts <= 8:
        return estimator.fit(rows)
    jvm, grown = rows.sparkSession._jvm, []
    for first in range(0, trees, size):
        some = {estimator.numTrees: min(size, trees - first), estimator.seed: seed + first * parts}
        fitted = estimator.copy(some).fit(rows)
        grown += list(fitted._java_obj.trees())
        features = fitted.numFeatures
        jvm.System.gc()  # Spark deletes the files of a shuffle when nothing refers to it any more
    regression = jvm.org.apache.spark.ml.regression
    array = rows.sparkSession.sparkContext._gateway.new_array(regression.DecisionTreeRegressionModel, trees)
    for i, tree in enumerate(grown):
        array[i] = tree
    forest = estimator._copyValues(RandomForestRegressionModel(regression.RandomForestRegressionModel(estimator.uid, array, features)))
    forest._transfer_params_to_java()
    return forest


def fit_models(
    train: DataFrame, specs: list[ModelSpec], memory_mb: int = 512, at_once: bool = False,
) -> tuple[PipelineModel, dict[str, PipelineModel]]:
    """Fit the preprocessor once, then every catalog model on the same prepared rows.

    ``memory_mb`` is what each task may use for tree nodes; it decides the number of passes, not the
    models. Training rows and the vectors that trees learn from are kept in memory for the fits, as far
    as there is room; what doesn't fit is made again and takes no disk. Both are released afterwards.
    In a table of more than 8 partitions, trees and forests grow from binned rows instead (see ``growth``).
    """
    train = placed(train).select(*S.FEATURES, LABEL).persist(StorageLevel.MEMORY_ONLY)
    vectors = binned = None
    large = train.rdd.getNumPartitions() > 8
    try:
        preprocessor = fit_preprocessor(train)
        slots = [len(v) + 1 for v in category_labels(preprocessor).values()]
        bins = max(32, *slots)
        prepared = preprocessor.transform(train)
        vectors = prepared.select("features_tree", LABEL)
        if large and any(s.family != "linear" for s in specs):
            binned = growth.bin_rows(vectors, "features_tree", LABEL, dict(enumerate(slots, len(S.NUMERIC_FEATURES))), bins)
        else:
            vectors = vectors.persist(StorageLevel.MEMORY_ONLY)
        models = {}
        for spec in specs:
            estimator = estimator_for(spec, bins, memory_mb)
            if binned and spec.family != "linear":
                fitted = growth.grow(estimator, binned)
            elif spec.family == "forest":
                fitted = fit_forest(estimator, vectors, at_once)
            else:
                fitted = estimator.fit(vectors if spec.family == "tree" else prepared.select("features_linear", LABEL))
            models[spec.model_key] = PipelineModel(stages=[*preprocessor.stages, fitted])
    finally:
        if vectors is not None:
            vectors.unpersist()
        train.unpersist()
    return preprocessor, models


def model_scorer(model: PipelineModel):
    """A scorer (see ``talentlens.operators.scoring``) backed by a fitted pipeline."""
    def score(df: DataFrame) -> DataFrame:
        out = model.transform(spread(df))
        return out.drop(*[c for c in _INTERNAL if c in out.columns])
    return score


def save_models(models: dict[str, PipelineModel], root: str) -> None:
    """Write each model with its preprocessor under ``root/<model_key>``, replacing it."""
    for key, model in models.items():
        model.write().overwrite().save(f"{root.rstrip('/')}/{key}")


def load_model(root: str, key: str) -> PipelineModel:
    """Load one saved model; one that is not there raises with its path, and errors stay as they are."""
    path = f"{root.rstrip('/')}/{key}"
    if not path_exists(SparkSession.getActiveSession(), path):
        raise FileNotFoundError(f"no saved model at {path}")
    return PipelineModel.load(path)


def load_models(root: str, keys: list[str]) -> dict[str, PipelineModel]:
    return {k: load_model(root, k) for k in keys}


def preprocessor_of(model: PipelineModel) -> PipelineModel:
    """The preprocessor stages of a saved model."""
    return PipelineModel(stages=list(model.stages[:-1]))


def final_stage(model: PipelineModel):
    return model.stages[-1]
