"""Saving and loading classifiers in Spark's standard ML format.

``write_linear_model`` turns a stored intercept and bucket weights into a
model folder that ``PipelineModel.load`` reads in any Spark program: the
usual JSON metadata per stage plus one Parquet row holding the
coefficients. The hashing stage carries the version stamp of the writer
that made the model, because the stamp is what selects the bucket function
when a ``HashingTF`` is loaded.

``load_pipeline`` and ``save_pipeline`` make that stamp harmless: a
``HashingTF`` stamped before 3.0 is replaced on load by the explicit legacy
stages (see ``stages``), so a later save keeps the legacy buckets instead
of silently switching them. Every write goes through Spark's writers, so
model folders can live on any file system the cluster uses.
"""

from __future__ import annotations

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import HashingTF, Tokenizer
from pyspark.ml.linalg import DenseMatrix, DenseVector, MatrixUDT, VectorUDT
from pyspark.ml.util import JavaMLReader
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from smsguard.modeling.stages import (THRESHOLD, hashing_stages, legacy_hashing_stages,
                                      variant_of_version)

_LR_DATA_SCHEMA = StructType([
    StructField("numClasses", IntegerType(), False),
    StructField("numFeatures", IntegerType(), False),
    StructField("interceptVector", VectorUDT(), True),
    StructField("coefficientMatrix", MatrixUDT(), True),
    StructField("isMultinomial", BooleanType(), False),
])


def _uid(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _write_json(spark: SparkSession, path: str, doc: dict) -> None:
    """Write one metadata document as ``path/part-00000``, as Spark's writer lays it out.

    The file is a single line, so it goes through the cluster file system
    API of the session rather than a Spark job per file.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(conf)
    stream = fs.create(jvm.org.apache.hadoop.fs.Path(folder, "part-00000"), True)
    try:
        stream.write(bytearray((json.dumps(doc, separators=(",", ":")) + "\n").encode("utf-8")))
    finally:
        stream.close()
    fs.create(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS"), True).close()


def _metadata(cls: str, uid: str, version: str, params: dict, defaults: dict) -> dict:
    return {"class": cls, "timestamp": int(time.time() * 1000), "sparkVersion": version,
            "uid": uid, "paramMap": params, "defaultParamMap": defaults}


def write_linear_model(spark: SparkSession, path: str, weights: list[float], intercept: float,
                       threshold: float = THRESHOLD, spark_version: str | None = None,
                       input_col: str = "message") -> None:
    """Write a tokenizer / hashed counts / logistic regression pipeline folder.

    ``weights`` holds one coefficient per bucket, in bucket order. The model
    is stamped with ``spark_version`` (this Spark's version by default), and
    a stamp before 3.0 makes the hashing stage use the legacy buckets.
    """
    version = spark_version or spark.version
    n = len(weights)
    tok, htf, lr = _uid("Tokenizer"), _uid("HashingTF"), _uid("LogisticRegressionModel")
    _write_json(spark, f"{path}/metadata", _metadata(
        "org.apache.spark.ml.PipelineModel", _uid("PipelineModel"), version,
        {"stageUids": [tok, htf, lr]}, {}))
    _write_json(spark, f"{path}/stages/0_{tok}/metadata", _metadata(
        "org.apache.spark.ml.feature.Tokenizer", tok, version,
        {"inputCol": input_col, "outputCol": "words"}, {"outputCol": f"{tok}__output"}))
    _write_json(spark, f"{path}/stages/1_{htf}/metadata", _metadata(
        "org.apache.spark.ml.feature.HashingTF", htf, version,
        {"inputCol": "words", "numFeatures": n, "outputCol": "features"},
        {"binary": False, "numFeatures": 262144, "outputCol": f"{htf}__output"}))
    _write_json(spark, f"{path}/stages/2_{lr}/metadata", _metadata(
        "org.apache.spark.ml.classification.LogisticRegressionModel", lr, version,
        {"threshold": float(threshold)},
        {"aggregationDepth": 2, "elasticNetParam": 0.0, "family": "auto",
         "featuresCol": "features", "fitIntercept": True, "labelCol": "label",
         "maxIter": 100, "predictionCol": "prediction", "probabilityCol": "probability",
         "rawPredictionCol": "rawPrediction", "regParam": 0.0, "standardization": True,
         "threshold": 0.5, "tol": 1e-6}))
    row = (2, n, DenseVector([float(intercept)]),
           DenseMatrix(1, n, [float(w) for w in weights], isTransposed=True), False)
    (spark.createDataFrame([row], _LR_DATA_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(f"{path}/stages/2_{lr}/data"))


def stage_stamps(spark: SparkSession, path: str) -> dict[str, tuple[str, str]]:
    """``uid -> (class, sparkVersion)`` of every stage of a saved pipeline."""
    meta = spark.read.json(f"{path}/stages/*/metadata").select("uid", "class", "sparkVersion")
    return {r.uid: (r["class"], r.sparkVersion) for r in meta.collect()}


def make_legacy_safe(model: PipelineModel, stamps: dict[str, tuple[str, str]]) -> PipelineModel:
    """Swap each pre-3.0 ``HashingTF`` for the explicit legacy stages."""
    stages = []
    for stage in model.stages:
        stamp = stamps.get(stage.uid)
        if isinstance(stage, HashingTF) and stamp and variant_of_version(stamp[1]) == "legacy":
            stages += legacy_hashing_stages(stage.getInputCol(), stage.getOutputCol(),
                                            stage.getNumFeatures())
        else:
            stages.append(stage)
    return PipelineModel(stages)


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load a saved classifier in session ``spark``, keeping the bucket variant
    its stamp selects."""
    loaded = JavaMLReader(PipelineModel).session(spark).load(path)
    return make_legacy_safe(loaded, stage_stamps(spark, path))


def save_pipeline(model: PipelineModel, path: str) -> None:
    """Save a classifier, replacing what is at ``path``. A failed save raises."""
    model.write().overwrite().save(path)


def hash_variant(model: PipelineModel) -> str:
    """``legacy`` if the model counts tokens with the explicit legacy stages."""
    from pyspark.ml.feature import CountVectorizerModel
    return "legacy" if any(isinstance(s, CountVectorizerModel) for s in model.stages) else "current"


def model_weights_by_id(spark: SparkSession, models, weights) -> list:
    """One row per model: its header columns and its weights in bucket order.

    A model's weights are bounded by its bucket count; they are gathered
    per model because a fitted ``LogisticRegressionModel`` is a driver-side
    object. Every model must have exactly one weight per bucket.
    """
    per_model = (weights.groupBy("model_id")
                 .agg(F.array_sort(F.collect_list(F.struct("bucket", "weight"))).alias("w"),
                      F.count(F.lit(1)).alias("n_weights")))
    rows = (models.join(per_model, on="model_id", how="left")
            .select("model_id", "spark_version", "num_features", "intercept", "threshold",
                    "n_weights", "w")
            .orderBy("model_id").collect())
    for r in rows:
        buckets = [e.bucket for e in (r.w or [])]
        if buckets != list(range(r.num_features)):
            raise ValueError(f"model {r.model_id} does not have one weight per bucket "
                             f"0..{r.num_features - 1}")
    return rows


def build_models(spark: SparkSession, models, weights) -> dict[int, PipelineModel]:
    """One classifier per row of ``models``, made in memory without a folder."""
    jvm = spark.sparkContext._jvm.org.apache.spark.ml.classification
    built = {}
    for r in model_weights_by_id(spark, models, weights):
        coefficients = _py2java(spark.sparkContext, DenseVector([e.weight for e in r.w]))
        linear = jvm.LogisticRegressionModel(_uid("LogisticRegressionModel"), coefficients,
                                             float(r.intercept))
        linear.setThreshold(float(r.threshold))
        built[r.model_id] = PipelineModel([
            Tokenizer(inputCol="message", outputCol="words"),
            *hashing_stages(variant_of_version(r.spark_version), "words", "features",
                            r.num_features),
            LogisticRegressionModel._from_java(linear)])
    return built


def import_models(spark: SparkSession, models, weights, root: str) -> dict[int, str]:
    """Write one model folder per row of ``models`` under ``root``; returns their paths.

    The folders are independent, so they are written by concurrent Spark
    jobs from a few driver threads.
    """
    rows = model_weights_by_id(spark, models, weights)

    def write(r) -> tuple[int, str]:
        path = f"{root}/model_{r.model_id}"
        write_linear_model(spark, path, [e.weight for e in r.w], r.intercept,
                           r.threshold, r.spark_version)
        return r.model_id, path

    with ThreadPoolExecutor(max_workers=max(1, min(8, len(rows)))) as pool:
        return dict(pool.map(write, rows))


def load_pipelines(spark: SparkSession, paths: dict) -> dict:
    """Load several saved classifiers concurrently (see ``load_pipeline``)."""
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(paths)))) as pool:
        loaded = pool.map(lambda item: (item[0], load_pipeline(spark, item[1])), paths.items())
        return dict(loaded)
