"""Brute-force reference implementations of the jobs, following their definitions on dense arrays."""

from __future__ import annotations

import csv
import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pyarrow.parquet as pq


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@dataclass
class DenseMatrix:
    """A dense matrix sorted by sample ID and feature. Missing labels are None."""

    ids: np.ndarray
    features: np.ndarray
    x: np.ndarray
    y: np.ndarray

    @classmethod
    def load(cls, data_dir: str) -> DenseMatrix:
        cells = pq.read_table(f"{data_dir}/matrix_cells.parquet").to_pandas()
        ids, row_indices = np.unique(cells.sample_id, return_inverse=True)
        features, column_indices = np.unique(cells.feature_id, return_inverse=True)
        x = np.zeros((len(ids), len(features)))
        x[row_indices, column_indices] = cells.abundance.fillna(0).clip(lower=0)
        labels = {
            row["sample_id"]: row["label"] for row in table(data_dir, "sample_labels")
        }
        return cls(
            ids,
            features,
            x,
            np.array([labels.get(sample_id) for sample_id in ids], object),
        )

    def rows(self, selector) -> DenseMatrix:
        return DenseMatrix(
            self.ids[selector], self.features, self.x[selector], self.y[selector]
        )

    def columns(self, selector) -> DenseMatrix:
        """Select a subset of features and drop samples whose remaining values are all zero."""
        subset = DenseMatrix(
            self.ids, self.features[selector], self.x[:, selector], self.y
        )
        return subset.rows(subset.x.any(axis=1))

    def labelled(self) -> DenseMatrix:
        return self.rows(np.not_equal(self.y, None))

    def prevalence(self) -> np.ndarray:
        class_prevalences = [
            (self.x[self.y == label] > 0).mean(axis=0) for label in set(self.y)
        ]
        return np.max([np.zeros(len(self.features)), *class_prevalences], axis=0)

    def filtered(self) -> DenseMatrix:
        labelled = self.labelled()
        return labelled.columns(labelled.prevalence() > 0.2)


def assign_folds(labels: np.ndarray, n_folds: int) -> np.ndarray:
    folds = np.zeros(len(labels), int)
    for label in set(labels):
        for fold, indices in enumerate(
            np.array_split(np.flatnonzero(labels == label), n_folds)
        ):
            folds[indices] = fold
    return folds


def majority_class_fraction(labels: np.ndarray) -> float:
    return max(Counter(labels).values()) / len(labels)


def entropy(*columns: np.ndarray) -> float:
    counts = Counter(zip(*(column.tolist() for column in columns)))
    probabilities = np.array(list(counts.values())) / len(columns[0])
    return -(probabilities * np.log2(probabilities)).sum()


def mutual_information(left: np.ndarray, right: np.ndarray) -> float:
    return entropy(left) + entropy(right) - entropy(left, right)


def mrmr(
    matrix: DenseMatrix, max_features: int | None
) -> list[tuple[int, float, float]]:
    """Return (column index, relevance, score) for each feature selected by mRMR."""
    columns = matrix.x.T
    relevance = [mutual_information(column, matrix.y) for column in columns]
    redundancy = dict.fromkeys(range(len(columns)), 0.0)
    selected = []
    has_limit = max_features is not None and len(columns) > max_features
    while redundancy:
        scores = {
            i: relevance[i] - redundancy[i] / max(len(selected), 1) for i in redundancy
        }
        max_score = max(scores.values())
        best = min(i for i, score in scores.items() if score >= max_score - 1e-9)
        selected.append((best, relevance[best], scores[best]))
        if len(selected) == max_features if has_limit else scores[best] < -1e-9:
            break
        del redundancy[best]
        for i in redundancy:
            redundancy[i] += mutual_information(columns[i], columns[best])
    return selected


def gaussian_nb(x: np.ndarray, y: np.ndarray, new: np.ndarray) -> np.ndarray:
    classes, scores = np.unique(y), []
    for label in classes:
        class_samples = x[y == label]
        variances = class_samples.var(axis=0) + 1e-9 * x.var(axis=0).max()
        distances = (
            np.log(variances) + (new - class_samples.mean(axis=0)) ** 2 / variances
        )
        scores.append(np.log(len(class_samples)) - distances.sum(axis=1) / 2)
    return classes[np.argmax(scores, axis=0)]


def euclidean_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.array([np.sqrt(((points - query) ** 2).sum(axis=1)) for query in queries])


def knn_predict(x: np.ndarray, y: np.ndarray, new: np.ndarray, k: int) -> np.ndarray:
    neighbour_labels = y[np.argsort(euclidean_distances(new, x), kind="stable")[:, :k]]
    classes = np.unique(y)
    return classes[
        np.argmax(
            [(neighbour_labels == label).sum(axis=1) for label in classes], axis=0
        )
    ]


def softmax(logits: np.ndarray) -> np.ndarray:
    if logits.shape[1] == 1:
        logits = np.hstack([np.zeros_like(logits), logits])
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_logistic_regression(
    x: np.ndarray, y: np.ndarray, c: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit elastic-net weights and intercepts to convergence with accelerated proximal gradient."""
    targets = (y[:, None] == np.unique(y)).astype(float)
    targets = targets[:, 1:] if targets.shape[1] == 2 else targets
    design = np.column_stack([x - x.mean(axis=0), np.ones(len(x))])
    step_size = 2 / (c * np.linalg.norm(design, 2) ** 2)
    coef = lookahead = np.zeros((design.shape[1], targets.shape[1]))
    momentum_steps = 0
    for _ in range(20_000):
        errors = softmax(design @ lookahead)[:, -targets.shape[1] :] - targets
        next_coef = lookahead - step_size * c * design.T @ errors
        weights = np.sign(next_coef[:-1]) * np.maximum(
            np.abs(next_coef[:-1]) - 0.15 * step_size, 0
        )
        next_coef[:-1] = weights / (1 + 0.85 * step_size)
        if np.abs(next_coef - lookahead).max() < 1e-4 * step_size:
            break
        momentum_steps = (
            0
            if np.vdot(lookahead - next_coef, next_coef - coef) > 0
            else momentum_steps + 1
        )
        coef, lookahead = next_coef, next_coef + momentum_steps / (
            momentum_steps + 3
        ) * (next_coef - coef)
    return coef[:-1], coef[-1] - x.mean(axis=0) @ coef[:-1]


def logistic_probabilities(
    x: np.ndarray, y: np.ndarray, new: np.ndarray, c: float = 1.0
):
    weights, intercepts = fit_logistic_regression(x, y, c)
    return softmax(new @ weights + intercepts)


def svm_margins(x: np.ndarray, y: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Return per-class squared-hinge SVM margins, using damped Newton steps on margin violators."""
    design = np.column_stack([x, np.ones(len(x))])
    class_coefs = []
    for label in np.unique(y):
        signs = np.where(y == label, 1.0, -1.0)
        coef = np.zeros(design.shape[1])
        for _ in range(60):
            active = signs * (design @ coef) < 1
            hessian = np.eye(len(coef)) + 2 * design[active].T @ design[active]
            coef = (
                coef + np.linalg.solve(hessian, 2 * design[active].T @ signs[active])
            ) / 2
        class_coefs.append(coef)
    return np.column_stack([new, np.ones(len(new))]) @ np.array(class_coefs).T


def landmarks(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    n_quantiles = min(1000, len(values))
    quantiles = []
    for i in range(n_quantiles):
        lower_index, fraction = divmod(
            Fraction(i * (len(values) - 1), max(n_quantiles - 1, 1)), 1
        )
        upper_value = sorted_values[min(lower_index + 1, len(values) - 1)]
        quantiles.append(
            sorted_values[lower_index]
            + float(fraction) * (upper_value - sorted_values[lower_index])
        )
    return np.array(quantiles)


def uniform_level(marks: np.ndarray, value: float) -> float:
    levels = np.linspace(0, 1, len(marks))
    if value <= marks[0] or value >= marks[-1]:
        return float(value > marks[0])
    return (
        levels[marks == value].mean()
        if value in marks
        else np.interp(value, marks, levels)
    )


def max_likelihood_power(log_values: np.ndarray) -> float:
    """Find the maximum-likelihood power parameter by ternary search between -40 and 40."""

    def log_likelihood(power: float) -> float:
        return -np.log(
            np.var(np.expm1(power * (log_values - log_values.mean())) / power)
        )

    if log_values.min() == log_values.max():
        return 1.0
    low, high = -40.0, 40.1
    while high - low > 1e-6:
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        low, high = (
            (left, high)
            if log_likelihood(left) < log_likelihood(right)
            else (low, right)
        )
    return low


def build_newick(nodes: dict[int, dict], taxa: set[int]) -> str:
    """Build the Newick string for the tree pruned to ``taxa``, recursing from the root."""
    observed, children = set(), defaultdict(set)
    for taxon in taxa & nodes.keys():
        path = [taxon]
        while (parent := nodes[path[0]]["parent_id"]) != path[0] and parent in nodes:
            path.insert(0, parent)
        ranks = [nodes[node_id]["taxon_rank"] for node_id in path]
        path = path[: ranks.index("species") + 1] if "species" in ranks else path
        observed.add(path[-1])
        for parent, child in zip([None, *path], path):
            children[parent].add(child)

    def render_subtree(node: int | None) -> tuple[int | None, str]:
        """Return the highest retained node at or below ``node`` and its Newick string."""
        subtrees = sorted(map(render_subtree, children[node]))
        name = str(node) if node in observed else ""
        if len(subtrees) == 1 and not name:
            return subtrees[0]
        return node, (
            f"({','.join(text for _, text in subtrees)}){name}" if subtrees else name
        )

    return render_subtree(None)[1] + ";"


@dataclass
class Study:
    header: list[str] = field(default_factory=list)
    samples: dict[str, list[float]] = field(default_factory=dict)
    labels: dict[str, str] = field(default_factory=dict)
    n_bad: int = 0
    n_repeated: int = 0

    def matrix(self) -> DenseMatrix:
        """Return a matrix of the labelled samples, using header positions as feature IDs."""
        ids = np.array(sorted(self.samples.keys() & self.labels.keys()), object)
        positions = np.arange(1, len(self.header))
        x = np.array([self.samples[sample_id] for sample_id in ids]).reshape(
            len(ids), len(positions)
        )
        return DenseMatrix(
            ids,
            positions,
            x,
            np.array([self.labels[sample_id] for sample_id in ids], object),
        )


def load_studies(data_dir: str) -> dict[str, Study]:
    value_pattern = re.compile(r"|NA|(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?", re.ASCII)
    rows = {
        (r["study"], r["file_role"], r["line_no"]): r
        for r in table(data_dir, "study_files")
    }
    studies = defaultdict(Study)
    labels_by_sample = defaultdict(set)
    for (name, role, line_no), row in sorted(rows.items()):
        study = studies[name]
        text = (row["line_text"] or "").removesuffix("\r")
        separator = "," if row["file_name"].endswith("csv") else "\t"
        try:
            fields = next(csv.reader([text], delimiter=separator, strict=True))
        except csv.Error:
            fields = []
        if role == "labels":
            if line_no and len(fields) > 1 and all(fields[:2]):
                labels_by_sample[name, fields[0]].add(fields[1])
        elif line_no == 0:
            study.header = fields
        elif not fields or not fields[0] or len(fields) != len(study.header):
            study.n_bad += bool(text)
        elif not all(map(value_pattern.fullmatch, fields[1:])):
            study.n_bad += 1
        elif fields[0] in study.samples:
            study.n_repeated += 1
        else:
            study.samples[fields[0]] = [
                float(value.strip("NA") or 0) for value in fields[1:]
            ]
    for (name, sample_id), labels in labels_by_sample.items():
        if len(labels) == 1:
            (studies[name].labels[sample_id],) = labels
    return dict(studies)
