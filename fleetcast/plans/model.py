"""Chronological split, feature encoding, the multiclass boosted-tree model,
its versioned storage, and scoring.

The model is an MLlib ``PipelineModel``: model levels are indexed in sorted
order (an unseen level encodes as all zeros), the numeric features and the
one-hot levels are assembled into one vector, labels are indexed in sorted
order, a one-vs-rest set of gradient-boosted tree classifiers (seed 42, default
settings, no class weights) predicts, and the index is decoded back to text.
Training distributes over the executors through MLlib's tree histograms; only
the split time, vocabularies and tree statistics reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, OneVsRest, OneVsRestModel
from pyspark.ml.feature import IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fleetcast.operators.stages import TableFunction
from fleetcast.plans.evaluation import Evaluation, evaluated
from fleetcast.plans.metrics import label_pairs, metrics_from_confusion, with_all_pairs
from fleetcast.session import checkpointed
from fleetcast.sources.schemas import KEY, TIME
from fleetcast.sources.versions import Versions

WIDE_LABEL = "comp_to_fail"
LOGS_LABEL = "failure"


# ------------------------------------------------------------------ splitting


def split_time(df: DataFrame, ratio: float) -> Column:
    """The distinct time at 0-based position floor(n * ratio) of the sorted
    distinct times, as a scalar subquery. The distinct feature times grow with
    the time span (one per 3 hours), not with the fleet, so the sorted set is
    small; partial aggregation removes repeats before any shuffle."""
    if not 0 < ratio < 1:
        raise ValueError("ratio must lie strictly between 0 and 1")
    times = df.agg(F.sort_array(F.collect_set(TIME)).alias("t"))
    return times.select(F.element_at("t", (F.floor(F.size("t") * F.lit(ratio)) + 1).cast("int"))).scalar()


def chronological_split(df: DataFrame, ratio: float = 0.3) -> DataFrame:
    """Each row's part: ``train`` before the split time, ``test`` from it on."""
    s = split_time(df, ratio)
    return df.select(KEY, TIME, F.when(F.col(TIME) < s, "train").otherwise("test").alias("part"))


# ------------------------------------------------------------------- encoding


def numeric_feature_columns(df: DataFrame, label: str) -> list[str]:
    """Feature columns in table order: everything but keys, label and model."""
    return [c for c in df.columns if c not in (KEY, TIME, label, "model")]


def feature_stages(df: DataFrame, label: str):
    numeric = numeric_feature_columns(df, label)
    if "model" not in df.columns:
        return [VectorAssembler(inputCols=numeric, outputCol="features", handleInvalid="keep")]
    return [
        StringIndexer(inputCol="model", outputCol="_model_idx", stringOrderType="alphabetAsc", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_model_idx"], outputCols=["_model_vec"], dropLast=True),
        VectorAssembler(inputCols=numeric + ["_model_vec"], outputCol="features", handleInvalid="keep"),
    ]


def _with_double_features(df: DataFrame, label: str) -> DataFrame:
    numeric = numeric_feature_columns(df, label)
    return df.withColumns({c: F.col(c).cast("double") for c in numeric})


def encode_features(df: DataFrame, label: str = WIDE_LABEL, fit_rows: DataFrame | None = None) -> DataFrame:
    """Rows as the model sees them: the numeric columns in table order then one
    0/1 slot per model level (levels of ``fit_rows``, default all rows, sorted);
    an unknown level gives all zeros."""
    data = _with_double_features(df, label)
    fitted = Pipeline(stages=feature_stages(data, label)).fit(
        _with_double_features(fit_rows, label) if fit_rows is not None else data
    )
    return fitted.transform(data).select(KEY, TIME, vector_to_array("features").alias("features"))


# ------------------------------------------------------------------- training


def classifier(seed: int = 42, parallelism: int = 4, **params) -> OneVsRest:
    """Multiclass gradient-boosted trees: one binary GBT per class, the
    per-class fits submitted to the cluster concurrently."""
    gbt = GBTClassifier(seed=seed, **params)
    return OneVsRest(classifier=gbt, labelCol="_label_idx", featuresCol="features",
                     predictionCol="_pred_idx", parallelism=parallelism)


def train_classifier(train: DataFrame, label: str = WIDE_LABEL, seed: int = 42, estimator: Estimator | None = None,
                     **params) -> PipelineModel:
    """Fit encoding, label vocabulary and classifier on the training rows.
    ``estimator`` is any multiclass classifier; without it, boosted trees with
    ``seed`` and ``params`` are fitted."""
    data = _with_double_features(train, label)
    label_indexer = StringIndexer(inputCol=label, outputCol="_label_idx", stringOrderType="alphabetAsc")
    prep = Pipeline(stages=feature_stages(data, label) + [label_indexer]).fit(data)
    encoded = prep.transform(data).select("features", "_label_idx").persist()
    labels = prep.stages[-1].labels
    try:
        chosen = estimator.copy() if estimator else classifier(seed, max(1, len(labels)), **params)
        fitted = chosen.setLabelCol("_label_idx").setFeaturesCol("features").setPredictionCol("_pred_idx").fit(encoded)
    finally:
        encoded.unpersist()
    decode = IndexToString(inputCol="_pred_idx", outputCol="predicted", labels=labels)
    return PipelineModel(stages=prep.stages[:-1] + [fitted, decode])


def label_vocabulary(model: PipelineModel) -> list[str]:
    return list(model.stages[-1].getLabels())


def model_levels(model: PipelineModel) -> list[str]:
    """Machine models that the encoding knows; none if it was trained without them."""
    return list(getattr(model.stages[0], "labels", []))


def with_predictions(model: PipelineModel, df: DataFrame, label: str = WIDE_LABEL) -> DataFrame:
    """``df`` with the label that the model predicts for each row as ``predicted``."""
    return model.transform(_with_double_features(df, label)).select(*df.columns, "predicted")


def predict(model: PipelineModel, df: DataFrame, label: str = WIDE_LABEL) -> DataFrame:
    """Decoded predicted label per row, keys and actual label kept."""
    return with_predictions(model, df, label).select(*[c for c in (KEY, TIME, label) if c in df.columns], "predicted")


def label_scores(model: PipelineModel, df: DataFrame) -> DataFrame:
    """(machineID, datetime, label, score): the probability of every label for each row.

    One-vs-rest classifiers give each label a probability of its own; these are
    divided by their sum."""
    deciding, labels = model.stages[-2], label_vocabulary(model)
    rows = PipelineModel(stages=model.stages[:-2]).transform(_with_double_features(df, WIDE_LABEL)).select(KEY, TIME, "features")
    if isinstance(deciding, OneVsRestModel):
        for i, one in enumerate(deciding.models):
            names = {one.probabilityCol: f"_p{i}", one.rawPredictionCol: f"_r{i}", one.predictionCol: f"_y{i}"}
            rows = one.transform(rows, names).withColumn(f"_s{i}", vector_to_array(f"_p{i}")[1]).drop(*names.values())
        own = [F.col(f"_s{i}") for i in range(len(labels))]
    else:
        rows = deciding.transform(rows).withColumn("_p", vector_to_array(deciding.getProbabilityCol()))
        own = [F.col("_p")[i] for i in range(len(labels))]
    total = sum(own[1:], own[0])
    return rows.select(KEY, TIME, F.inline(F.array(*[
        F.struct(F.lit(name).alias("label"), (x / total).alias("score")) for name, x in zip(labels, own)])))


def _confusion(model: PipelineModel, test: DataFrame, label: str) -> DataFrame:
    """Confusion counts of the test rows, which are scored once: the few pairs of
    labels are fetched before anything is derived from them."""
    pairs = label_pairs(predict(model, test, label), label)
    return with_all_pairs(test.sparkSession.createDataFrame(pairs.collect(), pairs.schema))


def measure(model: PipelineModel, test: DataFrame, label: str = WIDE_LABEL) -> Row:
    """Rows (``n``), accuracy, precision, recall and F1 of a model on the test rows."""
    return metrics_from_confusion(_confusion(model, test, label)).first()


# -------------------------------------------------------------------- storage


def model_path(spark: SparkSession, root: str, version: str) -> str | None:
    """The folder of the latest complete save of a version, if there is one."""
    return Versions(spark, f"{root.rstrip('/')}/{version}").current()


def save_model(spark: SparkSession, model: PipelineModel, root: str, version: str, split: datetime,
               extra: dict[str, DataFrame] | None = None, stages: dict[str, Callable] | None = None) -> str:
    """Store model, label vocabulary, model levels and split time under ``root/version``
    and return the folder. Feature ``stages`` of the caller's own are stored with them.

    The save takes effect when it is complete. Until then, and for whoever loaded it
    earlier, the save before it stays as it is."""
    saves = Versions(spark, f"{root.rstrip('/')}/{version}")
    path = saves.new()
    model.write().save(f"{path}/pipeline")
    meta = spark.createDataFrame(
        [(split, label_vocabulary(model), model_levels(model), bool(stages))],
        "split_time timestamp_ntz, labels array<string>, levels array<string>, own_stages boolean",
    )
    meta.coalesce(1).write.parquet(f"{path}/meta")
    if stages:
        PipelineModel([TableFunction(fn, name) for name, fn in stages.items()]).write().save(f"{path}/stages")
    for name, df in (extra or {}).items():
        df.coalesce(1).write.parquet(f"{path}/{name}")
    return saves.publish(path)


def load_model(spark: SparkSession, root: str, version: str) -> tuple[PipelineModel, dict]:
    """The latest complete save of a model version and its metadata. ``stages`` are the
    feature functions saved with it, by name."""
    path = model_path(spark, root, version)
    if path is None:
        raise FileNotFoundError(f"no complete model at {root}/{version}")
    model = PipelineModel.load(f"{path}/pipeline")
    row = spark.read.parquet(f"{path}/meta").first()
    own = PipelineModel.load(f"{path}/stages").stages if row["own_stages"] else []
    return model, {"split_time": row["split_time"], "labels": list(row["labels"]), "levels": list(row["levels"]),
                   "stages": {s.name: s.fn for s in own}}


# Changes whenever the layout of stored tables or models changes, so that a
# store written by an earlier layout is never read as the current one.
STORE_LAYOUT = "3"


def version_for(tables_dir: str, route: str = "wide") -> str:
    """A version tag tied to the input location and the store layout, so models
    of different inputs never overwrite each other."""
    return f"{route}-l{STORE_LAYOUT}-{hashlib.sha1(tables_dir.encode()).hexdigest()[:10]}"


# ------------------------------------------------------ train and evaluate job


def train_and_evaluate(spark: SparkSession, labelled: DataFrame, model_root: str, version: str,
                       label: str = WIDE_LABEL, ratio: float = 0.5, seed: int = 42,
                       evaluations: dict[str, Evaluation] | None = None, stages: dict[str, Callable] | None = None, **params) -> DataFrame:
    """Split chronologically, fit on the train part, score the test part, store
    the model with its vocabularies, split time, metrics and confusion counts,
    and return one row of hold-out metrics. The results of further ``evaluations``
    are stored beside the metrics, and the feature ``stages`` that made the rows
    beside the model."""
    split = labelled.select(split_time(labelled, ratio).alias("s")).first()["s"]
    train = labelled.where(F.col(TIME) < F.lit(split))
    test = labelled.where(F.col(TIME) >= F.lit(split))
    model = train_classifier(train, label, seed, **params)
    conf = _confusion(model, test, label)
    metrics = metrics_from_confusion(conf)
    n_train = train.select(F.count(F.lit(1))).scalar()
    result = metrics.select(
        F.lit(split).cast("timestamp_ntz").alias("split_time"), n_train.alias("n_train"),
        F.col("n").alias("n_test"), "accuracy", "precision", "recall", "f1",
    )
    extra = {"confusion": conf, "metrics": result}
    if evaluations:
        scored = checkpointed(with_predictions(model, test, label))  # each evaluation reads the rows, none scores them again
        extra["evaluations"] = evaluated(spark, scored, evaluations)
    path = save_model(spark, model, model_root, version, split, extra, stages)
    return spark.read.parquet(f"{path}/metrics")
