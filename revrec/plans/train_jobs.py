"""Training jobs: the neural model, its saved form, and the linear baseline."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revrec.model.linear import fit_linear_mf as fit_als, predict_linear
from revrec.model.train import NeuralMFEstimator, TrainParams
from revrec.operators import indexing, prepare
from revrec.plans import recommend, serve
from revrec.session import job_folder, materialize, release_unused
from revrec.sources import model_store, tables

# Settings of the submitted training job; the estimator defaults are TrainParams().
SUBMITTED_JOB = TrainParams(num_emb=512, lr=0.01, momentum=0.9, wd=0.0, epochs=15)
# Smaller starting weights, with which the model learns on small tables too, and steps few enough not to overfit.
TUNED_JOB = TrainParams(num_emb=512, lr=0.01, epochs=15, magnitude=3.0, batch_size=256)

_HISTORY_SCHEMA = T.StructType([T.StructField("epoch", T.IntegerType()),
                                T.StructField("train_mse", T.DoubleType()),
                                T.StructField("test_mse", T.DoubleType())])


def _prepared(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The prepared rating triples and both id dictionaries.

    Only these stay stored: raw ids and titles take several times the space, and training needs neither.
    """
    untitled = tables.reviews(spark, tables_dir).withColumn("product_title", F.lit(None).cast("string"))
    p = prepare.prepare_ratings(untitled)
    return materialize(p.triples()), p.customers, p.products


def _fit(triples: DataFrame, customers: DataFrame, products: DataFrame, params: TrainParams, with_history: bool = True):
    """Fit on the train rows and measure their error before and after; with ``with_history`` that of both splits in every epoch."""
    train = triples.where(F.col("split") == "train")
    return NeuralMFEstimator(params).fit(train, customers, products, evaluation=triples if with_history else train,
                                         every_epoch=with_history)


def _history(spark: SparkSession, history) -> DataFrame:
    return spark.createDataFrame(history, _HISTORY_SCHEMA)


def _test_predictions(model, triples: DataFrame) -> DataFrame:
    return model.score_indexed(triples.where(F.col("split") == "test")).select("seq", "prediction")


def _record_run(spark: SparkSession, result, params: TrainParams, folder: str) -> None:
    """Write a run's settings and its training errors before and after as one JSON row."""
    errors = [result.errors[at].get("train") for at in (0, -1)]
    settings = [F.lit(value).alias(name) for name, value in asdict(params).items()]
    (spark.range(1).select(*settings, F.lit(result.num_blocks).alias("cells"),
                           F.lit(errors[0]).cast("double").alias("start_train_mse"),
                           F.lit(errors[1]).cast("double").alias("train_mse"))
     .coalesce(1).write.json(folder))


def fit_neural_mf(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test-row predictions of the model fitted with the estimator defaults.

    Settings and training errors are written to ``<out_dir>/run``.
    """
    triples, *dictionaries = _prepared(spark, tables_dir)
    result = _fit(triples, *dictionaries, TrainParams(), with_history=False)
    _record_run(spark, result, TrainParams(), f"{out_dir or job_folder(spark, 'fit_neural_mf')}/run")
    return _test_predictions(result.model, triples)


def fit_neural_mf_stratified(spark: SparkSession, tables_dir: str, blocks: int = 8) -> DataFrame:
    """Train and test error per epoch when the defaults run on ``blocks`` cells in parallel."""
    result = _fit(*_prepared(spark, tables_dir), TrainParams(num_blocks=blocks))
    return _history(spark, result.history).withColumn("blocks", F.lit(result.num_blocks))


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _history(spark, _fit(*_prepared(spark, tables_dir), TrainParams()).history)


def _train_and_save(spark: SparkSession, tables_dir: str, params: TrainParams, out: str,
                    with_history: bool = True) -> DataFrame:
    """Write the model, the prepared ratings and a record of the run below ``out``; return the history."""
    p = prepare.prepare_ratings(tables.reviews(spark, tables_dir))
    result = _fit(p.triples(), p.customers, p.products, params, with_history)
    model_store.save_model(result.model, f"{out}/model")
    p.rows.write.partitionBy("split").parquet(f"{out}/ratings")
    _record_run(spark, result, params, f"{out}/run")
    return _history(spark, result.history)


def train_recommender(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train with the submitted job's settings, save the model folder, return the history."""
    return _train_and_save(spark, tables_dir, SUBMITTED_JOB, out_dir or job_folder(spark, "train_recommender"))


def train_recommender_tuned(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """As train_recommender, with settings under which the model beats the mean rating."""
    return _train_and_save(spark, tables_dir, TUNED_JOB, out_dir or job_folder(spark, "train_recommender_tuned"))


def tuned_run(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> str:
    """The folder of a finished tuned training run: ``run_dir``, or that of a new one."""
    if run_dir is None:
        run_dir = job_folder(spark, "tuned-run")
        _train_and_save(spark, tables_dir, TUNED_JOB, run_dir, with_history=False)
        release_unused(spark, wait=True)  # the folder holds all that is used from here on
    return run_dir


def recommend_for_targets_trained(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The ten products that a saved model rates highest for each requested customer.

    ``run_dir`` is the folder of a finished training run; without it one is trained first.
    """
    run_dir = tuned_run(spark, tables_dir, run_dir)
    titles = indexing.product_titles(spark.read.parquet(f"{run_dir}/ratings"))
    return recommend.recommend_for_targets(model_store.load_model(spark, f"{run_dir}/model"),
                                           tables.rec_targets(spark, tables_dir), titles, 10)


def evaluate_saved_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                         ratings_dir: str | None = None) -> DataFrame:
    """Score the test split through raw ids with a model loaded from its folder alone."""
    if model_dir is None:
        out = job_folder(spark, "evaluate_saved_model")
        train_recommender(spark, tables_dir, out)
        model_dir, ratings_dir = f"{out}/model", f"{out}/ratings"
    model = model_store.load_model(spark, model_dir)
    rows = spark.read.parquet(ratings_dir).where(F.col("star_rating").isNotNull())
    summary = serve.holdout_mse(model, rows)
    return summary.select("mse", "scored", "unscored")


def fit_linear_mf(spark: SparkSession, tables_dir: str) -> DataFrame:
    triples, *_ = _prepared(spark, tables_dir)
    model = fit_als(triples.where(F.col("split") == "train"))
    return predict_linear(model, triples.where(F.col("split") == "test")).select("seq", "prediction")


def compare_models_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neural and linear test MSE over the test rows both models can score."""
    triples, *dictionaries = _prepared(spark, tables_dir)
    test = triples.where(F.col("split") == "test")
    neural = materialize(_test_predictions(_fit(triples, *dictionaries, TrainParams(), with_history=False).model, triples)
                         .withColumnRenamed("prediction", "neural"))
    linear = predict_linear(fit_als(triples.where(F.col("split") == "train")), test) \
        .select("seq", F.col("prediction").alias("linear"))
    error = lambda name: F.avg((F.col(name) - F.col("star_rating")) ** 2)
    both = (test.join(neural, "seq").join(linear, "seq").where(F.col("neural").isNotNull() & F.col("linear").isNotNull())
            .agg(F.count("*").alias("rows"), error("neural").alias("neural"), error("linear").alias("linear")))
    models = F.array(*[F.struct(F.lit(name).alias("model"), "rows", F.col(name).alias("mse")) for name in ("neural", "linear")])
    return both.select(F.inline(models))
