"""Classify grape varieties from 13 features, read from CSV or sparse LIBSVM lines."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from fitmill.frames import create_small_df
from fitmill.functions.sampling import (
    SEED,
    is_test_split,
    is_train_split,
    random_fold,
    train_test_split,
)
from fitmill.operators import metrics
from fitmill.operators.clustering import fit_kmeans
from fitmill.operators.components import Components
from fitmill.operators.encoding import Vocabulary
from fitmill.operators.parsing import (
    OK,
    parse_dense_lines,
    parse_sparse_lines,
    split_fields,
    explode_vector,
)
from fitmill.operators.trees import Node, Tree, TreeSettings, find_best_stumps, fit_tree
from fitmill.operators.tuning import N_FOLDS, GridScores, scores_by_fold
from fitmill.runtime import cached, run_concurrently, materialize
from fitmill.sources.catalog import WINE_LINES, WINE_SPARSE_LINES
from fitmill.sources.outputs import Outputs

__all__ = [
    "wine_line_fields",
    "wine_lines_parsed",
    "wine_sparse_elements",
    "wine_tree_from_text",
    "wine_tree_from_sparse_file",
    "wine_tree_indexed_labels",
    "wine_tree_rules",
    "wine_tree_depth_tuning",
    "wine_decision_stumps",
    "wine_confusion_matrix",
    "wine_class_report",
    "wine_component_clusters",
]

N_FEATURES = 13
CLASSES = range(4)
SHALLOW = TreeSettings(max_depth=3)
DEEP = TreeSettings(max_depth=5)
N_VARIETIES = 3

# Default model for the scoring jobs when no `tree_path` is given.
STANDARD_TREE = Tree(
    [
        Node(1, feature=7, threshold=1.9),
        Node(2, prediction=3),
        Node(3, feature=13, threshold=950.0),
        Node(6, prediction=2),
        Node(7, prediction=1),
    ]
)


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse CSV lines, adding a `status` to every row and `label` and `features` to valid rows."""
    return parse_dense_lines(lines_df, N_FEATURES, CLASSES)


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed samples."""
    return parsed_df.filter(F.col("status") == OK).select(
        "line_no", "label", "features"
    )


def filter_rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines, with the rejection reason in `status`."""
    return parsed_df.filter(F.col("status") != OK).select("line_no", "line", "status")


def load_tree(spark: SparkSession, tree_path: str | None) -> Tree:
    """Load the tree saved at `tree_path`, or return `STANDARD_TREE` if no path is given."""
    return Tree.load(spark, tree_path) if tree_path else STANDARD_TREE


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_accepted(parse_lines(WINE_LINES.read(spark, data_dir)))


def _load_sparse_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_sparse_lines(
        WINE_SPARSE_LINES.read(spark, data_dir), N_FEATURES, CLASSES
    ).drop("line")


def wine_line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode raw lines into one row per field, to inspect the input before parsing."""
    return split_fields(WINE_LINES.read(spark, data_dir))


def wine_lines_parsed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all lines, writing valid rows to `samples` and invalid rows, with their reason, to `quarantine`."""
    with cached(parse_lines(WINE_LINES.read(spark, data_dir))) as parsed_df:
        tables = Outputs(spark, output_dir).write_all(
            samples=filter_accepted(parsed_df), quarantine=filter_rejected(parsed_df)
        )
    samples = tables["samples"].select(
        "line_no", F.lit(OK).alias("status"), "label", "features"
    )
    return samples.unionByName(
        tables["quarantine"].drop("line"), allowMissingColumns=True
    )


def wine_sparse_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid sparse sample into its 13 feature values, including implicit zeros."""
    return explode_vector(_load_sparse_samples(spark, data_dir)).select(
        "line_no", "feature", "label", "value"
    )


def _classify(
    samples: DataFrame, settings: TreeSettings, outputs: Outputs
) -> DataFrame:
    with cached(samples.withColumn("split", train_test_split(["line_no"], 0.7))) as df:
        tree = fit_tree(
            df.filter(is_train_split()), "line_no", "label", len(CLASSES), settings
        )
        predictions = outputs.write("predictions", tree.transform(df).drop("features"))
    test_counts = materialize(
        metrics.confusion_counts(predictions.filter(is_test_split()))
    )
    outputs.write_all(
        rules=tree.table(samples.sparkSession),
        test_summary=metrics.classification_summary(test_counts),
        test_class_report=metrics.class_report(test_counts),
        test_confusion_matrix=metrics.confusion_matrix(test_counts),
    )
    return predictions.drop("probabilities")


def wine_tree_from_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a depth-3 decision tree on 70% of the CSV samples and classify all samples.

    Also writes the `predictions` with class probabilities, the tree's `rules`, and a summary, classification report
    and confusion matrix for the test split.
    """
    return _classify(_samples(spark, data_dir), SHALLOW, Outputs(spark, output_dir))


def wine_tree_from_sparse_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a depth-5 decision tree on 70% of the sparse samples and classify all samples.

    Also writes the `predictions` with class probabilities, the tree's `rules`, and a summary, classification report
    and confusion matrix for the test split.
    """
    return _classify(
        _load_sparse_samples(spark, data_dir), DEEP, Outputs(spark, output_dir)
    )


def wine_tree_indexed_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a depth-3 decision tree on 80% of the samples, with string labels indexed by frequency.

    The files have no header and are read by position: the raw first field is the label.
    Also writes the `labels` with their indices, the tree's `rules` and `tree_size`, and the test weighted F1.
    """
    outputs = Outputs(spark, output_dir)
    parsed_df = parse_lines(WINE_LINES.read(spark, data_dir))
    samples = filter_accepted(
        parsed_df.withColumn("label", F.substring_index("line", ",", 1))
    )
    with cached(samples):
        label_vocab = Vocabulary.learn(samples, ["label"])
        df = label_vocab.index(samples, ["label"]).withColumn(
            "split", train_test_split(["line_no"], 0.8)
        )
        tree = fit_tree(
            df.filter(is_train_split()),
            "line_no",
            "label_index",
            label_vocab.sizes["label"],
            SHALLOW,
        )
        predictions = outputs.write("predictions", tree.transform(df).drop("features"))
    test_counts = metrics.confusion_counts(
        predictions.filter(is_test_split()), "label_index"
    )
    outputs.write_all(
        labels=label_vocab.values("label").toDF("label", "label_index"),
        rules=tree.table(spark),
        tree_size=create_small_df(
            spark, [(tree.depth, len(tree.nodes))], "depth int, n_nodes int"
        ),
        test_summary=metrics.classification_summary(test_counts),
    )
    return predictions.drop("probabilities")


def wine_tree_rules(
    spark: SparkSession, data_dir: str, *, max_depth: int = SHALLOW.max_depth
) -> DataFrame:
    """Train a decision tree on all samples and return its rules in the format that the scoring jobs load."""
    with cached(_samples(spark, data_dir)) as samples:
        tree = fit_tree(
            samples, "line_no", "label", len(CLASSES), TreeSettings(max_depth)
        )
    return tree.table(spark).drop("class_counts")


def wine_tree_depth_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Choose between depths 3 and 5 by cross-validated accuracy, and return every out-of-fold prediction.

    Also writes each depth's mean accuracy as `grid_scores`, and the `rules` of the best model refitted on all samples.
    """
    outputs = Outputs(spark, output_dir)
    grid = [SHALLOW, DEEP]
    with cached(
        _samples(spark, data_dir).withColumn("fold", random_fold(["line_no"], N_FOLDS))
    ) as df:
        fold_predictions = run_concurrently(
            spark, lambda fold: _predict_fold(df, fold, grid), range(N_FOLDS)
        )
        predictions = materialize(reduce(DataFrame.union, fold_predictions))
        is_correct = (F.col("label") == F.col("prediction")).cast("double")
        accuracies = [
            F.avg(F.when(F.col("max_depth") == settings.max_depth, is_correct))
            for settings in grid
        ]
        scores = GridScores(
            grid,
            scores_by_fold(predictions, accuracies, N_FOLDS),
            "accuracy",
            higher_is_better=True,
        )
        best_tree = fit_tree(df, "line_no", "label", len(CLASSES), scores.best)
    return outputs.write_all(
        predictions=predictions.withColumn(
            "is_best", F.col("max_depth") == scores.best.max_depth
        ),
        grid_scores=scores.table(spark),
        rules=best_tree.table(spark),
    )["predictions"]


def _predict_fold(df: DataFrame, fold: int, grid: Sequence[TreeSettings]) -> DataFrame:
    """Train one tree on the other folds, then truncate it to each depth in `grid` and score the held-out fold."""
    depths = [settings.max_depth for settings in grid]
    tree = fit_tree(
        df.filter(F.col("fold") != fold),
        "line_no",
        "label",
        len(CLASSES),
        TreeSettings(max(depths)),
    )
    validation_df = df.filter(F.col("fold") == fold)
    scored_dfs = (
        tree.cut_to(depth)
        .transform(validation_df)
        .withColumn("max_depth", F.lit(depth))
        for depth in depths
    )
    return reduce(DataFrame.union, scored_dfs).select(
        "line_no", "max_depth", "label", "fold", "leaf", "prediction"
    )


def wine_decision_stumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best split threshold for each feature, to show which features separate the varieties."""
    return find_best_stumps(explode_vector(_samples(spark, data_dir)), CLASSES)


def _confusion_counts(
    spark: SparkSession, data_dir: str, tree_path: str | None
) -> DataFrame:
    return metrics.confusion_counts(
        load_tree(spark, tree_path).transform(_samples(spark, data_dir))
    )


def wine_confusion_matrix(
    spark: SparkSession, data_dir: str, *, tree_path: str | None = None
) -> DataFrame:
    """Compute a saved tree's confusion matrix, with zeros for label/prediction pairs that never occur."""
    return metrics.confusion_matrix(_confusion_counts(spark, data_dir, tree_path))


def wine_class_report(
    spark: SparkSession, data_dir: str, *, tree_path: str | None = None
) -> DataFrame:
    """Compute a saved tree's precision, recall and F1 for each variety."""
    return metrics.class_report(_confusion_counts(spark, data_dir, tree_path))


def wine_component_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the sparse samples' first two principal components, to see if the clusters match the varieties."""
    feature_cols = [f"feature_{i}" for i in range(1, N_FEATURES + 1)]
    samples = _load_sparse_samples(spark, data_dir).select(
        "line_no",
        "label",
        *(F.col("features")[i].alias(name) for i, name in enumerate(feature_cols)),
    )
    with cached(samples):
        pc1, pc2 = Components.fit(samples, feature_cols, k=2).scores()
        projected_df = materialize(
            samples.select("line_no", "label", pc1.alias("pc1"), pc2.alias("pc2"))
        )
    return (
        fit_kmeans(projected_df, ["pc1", "pc2"], N_VARIETIES, SEED)
        .assign(projected_df)
        .drop("cost")
    )
