"""Single-node reference k-means and assertions for validating clustering results."""

import numpy as np

MEASURES = ["populacao", "pib_mil_reais", "pib_per_capita"]


def z_scores(facts):
    """Standardize the three measures of a pandas DataFrame. Constant columns become 0."""
    values = facts[MEASURES].to_numpy(float)
    has_variance = values.min(axis=0) < values.max(axis=0)
    centred = np.where(has_variance, values - values.mean(axis=0), 0)
    return centred / np.where(has_variance, values.std(axis=0), 1)


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def run_lloyd(points, centroids, max_iterations=300):
    """Run Lloyd's algorithm and return the labels. Empty clusters keep their centroids."""
    centroids, labels = centroids.copy(), None
    for _ in range(max_iterations):
        previous_labels = labels
        labels = squared_distances(points, centroids).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        for cluster in np.unique(labels):
            members = points[labels == cluster]
            centroids[cluster] = members[0] + (members - members[0]).mean(axis=0)
    return labels


def compute_centroids(points, labels):
    return np.array(
        [points[labels == cluster].mean(axis=0) for cluster in np.unique(labels)]
    )


def cost(points, labels):
    return sum(
        points[labels == c].var(axis=0).sum() * (labels == c).sum() for c in set(labels)
    )


def best_cost(points, k, num_runs=10):
    """Return the lowest converged cost across runs with k-means++ initialization."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(num_runs):
        centroids = points[[rng.integers(len(points))]]
        while (
            len(centroids) < k
            and (min_sq_dists := squared_distances(points, centroids).min(axis=1)).any()
        ):
            centroids = np.vstack(
                [centroids, rng.choice(points, p=min_sq_dists / min_sq_dists.sum())]
            )
        costs.append(cost(points, run_lloyd(points, centroids)))
    return min(costs)


def assert_valid_clusters(complete_facts, group_columns, k=4):
    """Assert that each group's clusters are converged, low-cost and ordered by GDP per capita."""
    total_cost = 0.0
    reference_cost = 0.0
    num_misassigned = 0
    for _, group in complete_facts.groupby(group_columns):
        points = z_scores(group)
        labels = group["cluster"].to_numpy()
        assert sorted(set(labels)) == list(
            range(min(k, len(np.unique(points, axis=0))))
        )
        assert (np.diff(compute_centroids(points, labels)[:, 2]) >= -1e-9).all()
        num_misassigned += (
            squared_distances(points, compute_centroids(points, labels)).argmin(axis=1)
            != labels
        ).sum()
        total_cost += cost(points, labels)
        reference_cost += best_cost(points, k)
    assert num_misassigned <= 0.01 * len(complete_facts)
    assert total_cost <= 1.05 * reference_cost + 1e-9


def assert_valid_profiles(facts, group_columns):
    """Assert that clusters are valid, names match IDs and only ineligible facts get sentinels."""
    is_complete = facts["pib_per_capita"].notna()
    group_too_small = (
        is_complete.groupby([facts[name] for name in group_columns]).transform("sum")
        < 2
    )
    labels = facts["cluster"].astype(str) + " " + facts["perfil_cluster"]
    assert set(labels[group_too_small]) <= {"0 perfil_unico"}
    assert set(labels[~group_too_small & ~is_complete]) <= {"-1 sem_cluster"}
    valid_labels = {
        f"{cluster} perfil_{cluster + 1}_por_pib_per_capita" for cluster in range(4)
    }
    assert set(labels[~group_too_small & is_complete]) <= valid_labels
    assert_valid_clusters(facts[~group_too_small & is_complete], group_columns)
