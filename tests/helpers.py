"""Assertion helpers and simple, unoptimised reference implementations of the algorithms."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa


def frame(table) -> pd.DataFrame:
    """Convert a Spark DataFrame or DuckDB relation to pandas."""
    return (
        table.toArrow() if hasattr(table, "toArrow") else pa.table(table)
    ).to_pandas()


def read_output(output_dir: str, name: str) -> pd.DataFrame:
    """Read a table from a job's output directory."""
    return pd.read_parquet(f"{output_dir}/{name}")


def get_physical_plan(table) -> str:
    """Return a DataFrame's physical plan as a string."""
    return table._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(table) -> list[list[str]]:
    """Return the column names of each shuffle in a DataFrame's plan, using the final plan if it has been collected."""

    def iter_scala_seq(seq):
        return (seq.apply(index) for index in range(seq.size()))

    def find_shuffles(node):
        if node.nodeName() == "Exchange":
            yield [column.name() for column in iter_scala_seq(node.output())]
        elif node.nodeName() == "AdaptiveSparkPlan":
            yield from find_shuffles(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from find_shuffles(node.plan())
        for child in iter_scala_seq(node.children()):
            yield from find_shuffles(child)

    return list(find_shuffles(table._jdf.queryExecution().executedPlan()))


def lose_executor_state(spark) -> None:
    """Simulate the loss of every executor by dropping all shuffle outputs and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 2, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, float(f"{value:.6g}")
    return (0, 0) if value is None else (1, value)


def _close(left, right, tolerance) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(
            _close(a, b, tolerance) for a, b in zip(left, right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    assert len(actual) == len(expected)
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _close(left, right, tolerance), f"{tuple(left)} != {tuple(right)}"


def assert_matches_sql(result_df, duck, sql: str):
    """Assert that a job's result has the same columns and rows as the DuckDB query."""
    expected = duck.execute(sql)
    assert result_df.columns == [column[0] for column in expected.description]
    assert_same_rows(result_df.collect(), expected.fetchall())


def assert_share(flags, expected: float):
    """Assert that the fraction of true flags is close to `expected`, assuming independent samples."""
    assert abs(np.mean(flags) - expected) <= 2.5 / math.sqrt(len(flags))


def assert_ranked(matches: pd.DataFrame, key_col: str, item_col: str, expected_counts):
    """Assert that each key has the expected number of items, all distinct and ranked from 1 by descending score."""
    grouped = matches.sort_values([key_col, "rank"]).groupby(key_col)
    assert not matches.duplicated([key_col, item_col]).any()
    assert (grouped.cumcount() + 1).eq(matches["rank"]).all()
    assert not (grouped.score.diff() > 0).any()
    assert grouped.size().eq(expected_counts).all()


def rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def build_design_matrix(
    pdf: pd.DataFrame, train_pdf: pd.DataFrame, numeric_cols, categorical_cols
) -> pd.DataFrame:
    """Return the numeric features plus a one-hot column for each categorical value seen in `train_pdf`."""
    # Use `set` because pandas' `unique` ignores everything after a NUL character.
    vocabulary = [
        (name, value)
        for name in categorical_cols
        for value in sorted(set(train_pdf[name]))
    ]
    indicators = {f"{name}={value}": pdf[name] == value for name, value in vocabulary}
    return pd.concat(
        [pdf[list(numeric_cols)], pd.DataFrame(indicators)], axis=1
    ).astype(float)


def elastic_net_objective(
    features, labels, intercept, coefficients, strength=1.0, l1_ratio=0.8
) -> float:
    """Compute the elastic net objective directly from its definition."""
    features = np.asarray(features)
    labels = np.asarray(labels)
    scaled_coefficients = np.asarray(coefficients) * features.std(axis=0)
    ridge = (
        (scaled_coefficients**2).sum() / (2 * labels.std()) if np.ptp(labels) else 0.0
    )
    penalty = strength * (
        l1_ratio * np.abs(scaled_coefficients).sum() + (1 - l1_ratio) * ridge
    )
    return rmse(labels, intercept + features @ coefficients) ** 2 / 2 + penalty


def reference_elastic_net(features, labels, strength=1.0, l1_ratio=0.8):
    """Return the intercept and coefficients that minimise `elastic_net_objective`, using ADMM on row-level data."""
    features = np.asarray(features)
    labels = np.asarray(labels)
    coefficients = np.zeros(features.shape[1])
    non_constant = np.ptp(features, axis=0) > 0
    if np.ptp(labels) and non_constant.any():
        scale = features[:, non_constant].std(axis=0)
        standardised = (features - features.mean(axis=0))[:, non_constant] / scale
        rho = 0.01
        diagonal = (rho + strength * (1 - l1_ratio) / labels.std()) * np.eye(len(scale))
        inverse = np.linalg.inv(standardised.T @ standardised / len(labels) + diagonal)
        rhs = standardised.T @ labels / len(labels)
        sparse_coefficients = np.zeros(len(scale))
        dual = np.zeros(len(scale))
        for _ in range(20_000):
            prox_input = inverse @ (rhs + rho * (sparse_coefficients - dual)) + dual
            sparse_coefficients = np.sign(prox_input) * np.maximum(
                np.abs(prox_input) - strength * l1_ratio / rho, 0
            )
            dual = prox_input - sparse_coefficients
        coefficients[non_constant] = sparse_coefficients / scale
    return labels.mean() - features.mean(axis=0) @ coefficients, coefficients


def reference_pca(features, k: int):
    """Compute the top `k` principal components and their explained variance ratios using SVD."""
    features = np.asarray(features)
    _, singular_values, axes = np.linalg.svd(
        features - features.mean(axis=0), full_matrices=False
    )
    components = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:k]]
    )
    return components, singular_values[:k] ** 2 / (singular_values**2).sum()


def squared_distances(points, centers) -> np.ndarray:
    return (
        (np.asarray(points, float)[:, None, :] - np.asarray(centers, float)) ** 2
    ).sum(axis=2)


def reference_silhouettes(points, clusters) -> np.ndarray:
    """Compute each point's silhouette score from all pairwise squared distances."""
    points, (_, clusters) = np.asarray(points, float), np.unique(
        clusters, return_inverse=True
    )
    sizes = np.bincount(clusters)
    scores = np.zeros(len(points))
    for index, (point, cluster) in enumerate(zip(points, clusters)):
        sums = np.bincount(clusters, ((points - point) ** 2).sum(axis=1))
        if sizes[cluster] > 1:
            intra_dist = sums[cluster] / (sizes[cluster] - 1)
            nearest_dist = np.delete(sums / sizes, cluster).min()
            scores[index] = (nearest_dist - intra_dist) / (
                max(intra_dist, nearest_dist) or 1
            )
    return scores


def reference_als_step(
    ratings: pd.DataFrame,
    key_col: str,
    fixed_key_col: str,
    value: str,
    fixed_factors: pd.Series,
    implicit: bool,
) -> pd.Series:
    """Solve for each key's ALS factors while holding `fixed_factors` constant, with regularisation 0.1."""
    factor_matrix = np.stack(fixed_factors)

    def solve(group: pd.DataFrame) -> np.ndarray:
        factors = factor_matrix[fixed_factors.index.get_indexer(group[fixed_key_col])]
        values = group[value].to_numpy()
        identity = np.eye(factor_matrix.shape[1])
        if not implicit:
            return np.linalg.solve(
                factors.T @ factors + 0.1 * len(group) * identity, factors.T @ values
            )
        gram_matrix = (
            factor_matrix.T @ factor_matrix + (factors.T * np.abs(values)) @ factors
        )
        rhs = factors.T @ np.where(values > 0, 1 + values, 0)
        return np.linalg.lstsq(gram_matrix + 0.1 * (values > 0).sum() * identity, rhs)[
            0
        ]

    return pd.Series({key: solve(group) for key, group in ratings.groupby(key_col)})
