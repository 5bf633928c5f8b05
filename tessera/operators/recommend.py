"""Matrix-factorization recommendations with MLlib ALS, and the shaping of
per-user recommendation lists for storage and serving.

Scale notes: ALS partitions ratings into user and item blocks; the block
counts follow the cluster's parallelism unless given. A
movie holding a tenth of all ratings is one item of one block, and its
normal equations are summed in one task per iteration; that is how MLlib
ALS works and cannot be split from outside. Long fits cut their lineage
through the session's checkpoint folder (``checkpointInterval``). Top-k
lists skip the movies whose factors are too short to reach a user's list
(:mod:`tessera.operators.top_lists`).
"""

from __future__ import annotations

from pyspark import SparkContext, StorageLevel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.top_lists import best_movies

DEFAULT_SEED = 1234


def training_rows(rated: DataFrame) -> DataFrame:
    """(user_id, movie_id, rating) rows with a rating; ALS fails on nulls."""
    return rated.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating")


def make_als(
    rank: int = 15,
    max_iter: int = 15,
    reg_param: float = 0.1,
    seed: int = DEFAULT_SEED,
    num_user_blocks: int | None = None,
    num_item_blocks: int | None = None,
    checkpoint_interval: int = 10,
) -> ALS:
    """Non-negative ALS on explicit ratings; predictions for a user or
    movie unseen in training are dropped. Block counts default to the
    cluster's parallelism (at least 10), so factor updates spread over all
    cores."""
    if num_user_blocks is None or num_item_blocks is None:
        sc = SparkContext.getOrCreate()
        blocks = max(10, sc.defaultParallelism)
        num_user_blocks = num_user_blocks or blocks
        num_item_blocks = num_item_blocks or blocks
    return ALS(
        userCol="user_id",
        itemCol="movie_id",
        ratingCol="rating",
        rank=rank,
        maxIter=max_iter,
        regParam=reg_param,
        nonnegative=True,
        implicitPrefs=False,
        coldStartStrategy="drop",
        seed=seed,
        numUserBlocks=num_user_blocks,
        numItemBlocks=num_item_blocks,
        checkpointInterval=checkpoint_interval,
        intermediateStorageLevel="MEMORY_AND_DISK",
        finalStorageLevel="MEMORY_AND_DISK",
    )


def label_split(rows: DataFrame, weights=(0.8, 0.2), seed: int = DEFAULT_SEED) -> DataFrame:
    """Every row once, with ``part`` train or test, not stratified.

    The part follows from a hash of the seed and the row, so it needs one pass
    and stays the same however Spark splits the rows. Rows that are equal in
    all columns go to the same part.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(1 << 30)) / (1 << 30)
    return rows.withColumn("part", F.when(draw < weights[0] / sum(weights), "train").otherwise("test"))


def split_ratings(rows: DataFrame, weights=(0.8, 0.2), seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """The two parts of :func:`label_split`."""
    labelled = label_split(rows, weights, seed)
    return tuple(labelled.where(F.col("part") == part).drop("part") for part in ("train", "test"))


def train_als(train: DataFrame, **params) -> ALSModel:
    return make_als(**params).fit(train)


def save_model(model: ALSModel, path: str) -> None:
    """Store a fitted model at a new path (an existing path is an error)."""
    model.write().save(path)


def load_model(path: str) -> ALSModel:
    """Load a stored model for scoring."""
    return ALSModel.load(path)


def predict(model: ALSModel, pairs: DataFrame, output_col: str = "prediction") -> DataFrame:
    """Score (user_id, movie_id) pairs; pairs with an unseen user or movie
    are dropped."""
    model = model.copy()
    model.setPredictionCol(output_col)
    model.setColdStartStrategy("drop")
    return model.transform(pairs)


def rmse(predictions: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row: ``n`` scored rows and their root mean squared error (null
    when there are none)."""
    err = (F.col(label) - F.col(prediction).cast("double"))
    return predictions.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def recommend_all(model: ALSModel, k: int = 10) -> DataFrame:
    """Top ``k`` movies by predicted score for every trained user, as
    (user_id, recommendations array<struct<movie_id, rating>>)."""
    return best_movies(model.userFactors, model.itemFactors, k)


def recommend_for_users(model: ALSModel, users: DataFrame, k: int = 10) -> DataFrame:
    """The same for a table of users; users unknown to the model give no
    row."""
    asked = users.select(F.col("user_id").alias("id")).distinct()
    return best_movies(model.userFactors.join(asked, "id", "left_semi"), model.itemFactors, k)


def flatten_recommendations(recs: DataFrame) -> DataFrame:
    """One row per list entry: (user_id, rank from 1, movie_id, score)."""
    return recs.select("user_id", F.posexplode("recommendations").alias("pos", "entry")).select(
        "user_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("entry.movie_id").cast("int").alias("movie_id"),
        F.col("entry.rating").cast("float").alias("score"),
    )


def stored_recommendations(recs: DataFrame, users: DataFrame) -> DataFrame:
    """Chosen users' lists out of the stored list table (a semi join, so a
    user chosen twice appears once)."""
    chosen = users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return recs.join(chosen, "user_id", "left_semi")


def best_recommendation(recs: DataFrame) -> DataFrame:
    """The first entry of each non-empty list."""
    first = F.get(F.col("recommendations"), 0)
    return recs.where(F.size("recommendations") > 0).select(
        "user_id",
        first.getField("movie_id").cast("int").alias("movie_id"),
        first.getField("rating").cast("float").alias("score"),
    )


def enrich_recommendations(flat: DataFrame, movies: DataFrame) -> DataFrame:
    """Flattened entries with title and genres; unknown movies keep their
    row with nulls. Tasks hold movies, not entries, of which there are more."""
    return flat.join(movies.select("movie_id", "title", "genres").hint("shuffle_hash"), "movie_id", "left").select(
        "user_id", "rank", "movie_id", "score", "title", "genres"
    )


def recommended_titles(flat: DataFrame, movies: DataFrame) -> DataFrame:
    """Serving form: titles and genres of known movies, without scores."""
    return flat.join(movies.select("movie_id", "title", "genres").hint("shuffle_hash"), "movie_id").select(
        "user_id", "rank", "movie_id", "title", "genres"
    )


def recommendation_frequency(flat: DataFrame, movies: DataFrame) -> DataFrame:
    """How many users have each movie in their list, with its title."""
    counts = flat.groupBy("movie_id").agg(F.count_distinct("user_id").alias("user_count"))
    return counts.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        "movie_id", "title", "user_count"
    )


def factor_table(model: ALSModel) -> DataFrame:
    """User and movie factors as (side, id, features array<float>)."""
    users = model.userFactors.select(F.lit("user").alias("side"), "id", "features")
    items = model.itemFactors.select(F.lit("item").alias("side"), "id", "features")
    return users.unionByName(items).select(
        "side", F.col("id").cast("int").alias("id"), F.col("features").cast("array<float>").alias("features")
    )


FULL_GRID = {"max_iter": (5, 10, 15), "reg_param": (0.01, 0.1, 1.0), "rank": (5, 10, 15)}


def tune_als(
    train: DataFrame,
    grid: dict = FULL_GRID,
    folds: int = 3,
    seed: int = DEFAULT_SEED,
    parallelism: int = 4,
):
    """Cross-validate ALS over ``grid`` by RMSE. Returns the fitted
    ``CrossValidatorModel`` (its ``bestModel`` is refit on all of
    ``train``) and one row per setting with its mean fold RMSE and a
    ``best`` flag (ties to smaller rank, then iterations, then
    regularization)."""
    als = make_als(seed=seed)
    builder = ParamGridBuilder()
    builder = builder.addGrid(als.maxIter, list(grid["max_iter"]))
    builder = builder.addGrid(als.regParam, list(grid["reg_param"]))
    builder = builder.addGrid(als.rank, list(grid["rank"]))
    maps = builder.build()
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction")
    cv = CrossValidator(
        estimator=als, estimatorParamMaps=maps, evaluator=evaluator,
        numFolds=folds, seed=seed, parallelism=parallelism,
    )
    model = cv.fit(train)
    rows = [
        (int(m[als.maxIter]), float(m[als.regParam]), int(m[als.rank]), float(score))
        for m, score in zip(maps, model.avgMetrics)
    ]
    best = min(rows, key=lambda r: (r[3], r[2], r[0], r[1]))
    scored = [r + (r == best,) for r in rows]
    table = train.sparkSession.createDataFrame(
        scored, "max_iter int, reg_param double, rank int, avg_rmse double, best boolean"
    )
    return model, table


def persisted(df: DataFrame) -> DataFrame:
    """Pin a model input: a reliable checkpoint in the session's shared
    checkpoint folder fixes its partitions (so a seeded split gives the same
    rows even when a lost executor forces recomputation), and the cache
    keeps it close for the repeated passes of split, fit and scoring."""
    return df.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
