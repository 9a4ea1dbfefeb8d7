"""Predict postcodes and detect likely postcode errors from neighbouring addresses.

Both models are fitted on integer counts, so their scores are deterministic.
"""

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domigrid.functions import double, named, text
from domigrid.operators import grid
from domigrid.operators.relational import mode_per_key
from domigrid.operators.skew import salted_join
from domigrid.plans.product.validation import located_addresses
from domigrid.runtime import checkpoint, checkpoint_with_metrics, run_in_parallel
from domigrid.sources.store import Warehouse
from domigrid.sources.tables import Inputs

LOG = logging.getLogger(__name__)

TRAIN_TEST_SPLIT = "IF(gid % 5 = 0, 'test', 'train')"

# A context groups addresses by name and grid cell: (optional name column, cell size in metres).
LOCATION_CONTEXTS = (
    ("neighbourhood", 16384),
    ("street", 256),
    (None, 128),
    (None, 1024),
    (None, 16384),
)
CONFLICT_CONTEXTS = (("neighbourhood", 16384), (None, 128))

# Each feature is a bucketed share of the other addresses in a context: 0 if there are none,
# otherwise 1 plus the number of these thresholds that the share exceeds.
SHARE_THRESHOLDS = (0.0, 0.2, 0.5, 0.8)
N_LEVELS = len(SHARE_THRESHOLDS) + 2
N_FEATURES = 2 * len(CONFLICT_CONTEXTS)
RIDGE_PENALTY = 1.0
NEWTON_STEPS = 25


def _with_contexts(addresses: DataFrame, contexts: tuple) -> DataFrame:
    """Add a ``contexts`` array with one key per context type, null if a required field is missing."""

    def context_key_sql(name_col: str | None, cell_size: int) -> str:
        cell = ", ".join(
            grid.cell_index_sql(f"geom.{axis}", cell_size) for axis in "xy"
        )
        has_fields = (
            f"geom IS NOT NULL AND {name_col} <> ''" if name_col else "geom IS NOT NULL"
        )
        return f"IF({has_fields}, xxhash64({cell_size}, {cell}, {name_col or 0}), NULL)"

    names = named(
        neighbourhood=text.normalise_text("nomasen"),
        street=text.normalise_text("nomvial"),
    )
    keys = f"array({', '.join(context_key_sql(*context) for context in contexts)}) AS contexts"
    return addresses.select("*", *names).selectExpr(*addresses.columns, keys)


def _explode_contexts(addresses: DataFrame, *keep_cols: str) -> DataFrame:
    exploded = addresses.selectExpr(
        *keep_cols, "posexplode(contexts) AS (scope, context)"
    )
    return exploded.filter("context IS NOT NULL")


def report_metric(
    warehouse: Warehouse, model: str, metric: str, value: float | None
) -> None:
    """Log a model's test set metric and append it to the ``model_metrics`` table."""
    LOG.info("%s: %s on the test rows is %s", model, metric, value)
    literals = [F.lit(model), F.lit(metric), F.lit(value).cast("double")]
    row = (
        warehouse.spark.range(0, 1, 1, 1)
        .select(*literals)
        .toDF("model", "metric", "value")
    )
    warehouse.table("model_metrics").append(row)


def fit_postcode_votes(train: DataFrame) -> DataFrame:
    """Return each context's most frequent postcode and its smoothed share, count / (total + 1)."""
    votes = _explode_contexts(train, "cp").groupBy("context", "cp").count()
    aggregates = named(
        winner="min(struct(-count, cp)).cp", confidence="max(count) / (sum(count) + 1)"
    )
    return votes.groupBy("context").agg(*aggregates)


def learn_postcode_from_location(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on addresses with a valid postcode and predict one for every address with coordinates.

    Postal polygons are not used, so this also works where there are none. The most frequent
    training postcode is found for an address's neighbourhood, street and enclosing grid cells, and
    the one with the highest confidence is chosen.
    """
    addresses = (
        Inputs(spark, data_dir).spread("address_points").filter("geom IS NOT NULL")
    )
    split = (
        f"IF({text.is_valid_postcode('cp')}, {TRAIN_TEST_SPLIT}, 'unlabelled') AS split"
    )
    dataset = checkpoint(
        _with_contexts(addresses, LOCATION_CONTEXTS).selectExpr(
            "gid", "cp", split, "contexts"
        )
    )
    train = dataset.filter("split = 'train'")
    votes, global_mode = run_in_parallel(
        spark,
        lambda: checkpoint(fit_postcode_votes(train)),
        mode_per_key(train, ["split"], "cp").first,
    )

    candidates = salted_join(
        _explode_contexts(dataset, "gid", "split", "cp"),
        votes,
        ["context"],
        "left",
        ["gid"],
    )
    best = candidates.groupBy("gid", "split", "cp").agg(
        *named(best="max(struct(confidence, winner))")
    )
    predictions = best.select(
        "*",
        F.coalesce("best.winner", F.lit(global_mode and global_mode["cp"])).alias(
            "predicted_postcode"
        ),
        *named(confidence="coalesce(best.confidence, 0D)"),
    )
    accuracy = "avg(IF(split = 'test', int(predicted_postcode <=> cp), NULL))"
    predictions, metrics = checkpoint_with_metrics(
        predictions.drop("best"), accuracy=accuracy
    )
    report_metric(
        Warehouse(spark, out_dir),
        "postcode_from_location",
        "accuracy",
        metrics["accuracy"],
    )
    return predictions.drop("cp")


def _share_bucket_sql(count: str, total: str) -> str:
    exceeded = (
        f"int({count} > {double(threshold)} * ({total}))"
        for threshold in SHARE_THRESHOLDS
    )
    return f"int({total} > 0) + {' + '.join(exceeded)}"


def build_conflict_features(addresses: DataFrame) -> DataFrame:
    """Compute each labelled address's bucketed postcode frequency and conflict rate per context.

    To avoid target leakage, conflict rates use only training labels and exclude the row's own.
    """
    members = _explode_contexts(
        addresses, "gid", "split", "is_conflict", "cp"
    ).selectExpr(
        "*",
        "int(split = 'train' AND is_conflict IS NOT NULL) AS taught",
        "int(split = 'train' AND is_conflict IS TRUE) AS wrong",
    )
    count_exprs = named(
        n_alike="count(*)", n_taught="sum(taught)", n_wrong="sum(wrong)"
    )
    postcode_counts = checkpoint(members.groupBy("context", "cp").agg(*count_exprs))
    stats = postcode_counts.join(
        postcode_counts.groupBy("context").agg(F.sum("n_alike").alias("n_all")),
        "context",
    )

    levels = (
        _share_bucket_sql("n_alike - 1", "n_all - 1"),
        _share_bucket_sql("n_wrong - wrong", "n_taught - taught"),
    )
    scopes = range(len(CONFLICT_CONTEXTS))
    features = (
        f"max(IF(scope = {scope}, {level}, 0))" for scope in scopes for level in levels
    )
    return (
        salted_join(
            members.filter("is_conflict IS NOT NULL"),
            stats,
            ["context", "cp"],
            "inner",
            ["gid"],
        )
        .groupBy("gid", "split", "is_conflict")
        .agg(*named(features=f"array({', '.join(features)})"))
    )


def fit_logistic(
    design: np.ndarray, positives: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Fit ridge logistic regression by Newton's method on label counts per distinct feature row."""
    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (positives - totals * probabilities) - RIDGE_PENALTY * weights
        )
        hessian = (design.T * totals * probabilities * (1 - probabilities)) @ design
        weights += np.linalg.solve(
            hessian + RIDGE_PENALTY * np.eye(len(weights)), gradient
        )
    return weights


def area_under_roc(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> float | None:
    """Compute ROC AUC from label counts per score, or return None if either class is empty."""
    n_pairs = positives.sum() * negatives.sum()
    concordance = (np.sign(scores[:, None] - scores[None, :]) + 1) / 2
    return float(positives @ concordance @ negatives / n_pairs) if n_pairs else None


def learn_postcode_conflicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on validated addresses to predict the ``risk`` that a well-formed postcode is wrong.

    The features are the share of neighbours with the same postcode and that postcode's conflict
    rate in nearby training rows. Polygons are used only to derive the label.
    """
    valid_addresses = located_addresses(Inputs(spark, data_dir)).filter(
        text.is_valid_postcode("cp")
    )
    labels = [f"{TRAIN_TEST_SPLIT} AS split", "cp <> polygon.cp AS is_conflict"]
    labelled = _with_contexts(valid_addresses, CONFLICT_CONTEXTS).selectExpr(
        "gid", "cp", *labels, "contexts"
    )
    dataset = checkpoint(build_conflict_features(checkpoint(labelled)))

    # Safe to collect: there is one row per combination of levels, at most N_LEVELS ** N_FEATURES.
    count_exprs = [
        f"count_if(split = '{split}' AND is_conflict = {label})"
        for split in ("train", "test")
        for label in (True, False)
    ]
    label_counts = (
        dataset.groupBy("features")
        .agg(*map(F.expr, count_exprs))
        .orderBy("features")
        .collect()
    )
    table = np.array([[*row[1:], *row[0]] for row in label_counts], int)
    table = table.reshape(-1, len(count_exprs) + N_FEATURES)
    train_positives, train_negatives, test_positives, test_negatives, *levels = table.T
    design = np.hstack([np.eye(N_LEVELS)[level] for level in levels])
    weights = fit_logistic(design, train_positives, train_positives + train_negatives)
    auc = area_under_roc(design @ weights, test_positives, test_negatives)
    report_metric(
        Warehouse(spark, out_dir), "postcode_conflicts", "area_under_roc", auc
    )

    terms = (
        f"array({', '.join(map(double, level_weights))})[features[{feature_index}]]"
        for feature_index, level_weights in enumerate(weights.reshape(-1, N_LEVELS))
    )
    risk = f"1 / (1 + exp(-({' + '.join(terms)}))) AS risk"
    return dataset.selectExpr("gid", "split", "is_conflict", risk)
