"""Reference algorithms for the co-mention graph, using a dense adjacency matrix."""

import numpy as np


def _link_weights(name_sets):
    names = sorted(set().union(*name_sets))
    index_by_name = {name: i for i, name in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    for name_set in name_sets:
        indices = [index_by_name[name] for name in set(name_set)]
        weights[np.ix_(indices, indices)] += 1
    np.fill_diagonal(weights, 0)
    return names, weights


def compute_pagerank(name_sets):
    names, weights = _link_weights(name_sets)
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.full(len(names), 1 / len(names))
    for _ in range(20):
        scores = 0.15 / len(names) + 0.85 * scores @ transition_matrix
    return [
        {"name": name, "n_neighbors": np.count_nonzero(edge_weights), "score": score}
        for name, edge_weights, score in zip(names, weights, scores)
    ]


def groups(name_sets):
    names, weights = _link_weights(name_sets)
    components = np.arange(len(names))
    for src, dst in np.argwhere(weights >= 2):
        low, high = sorted(components[[src, dst]])
        components[components == high] = low
    return [
        {
            "name": name,
            "group_name": names[root],
            "group_size": int((components == root).sum()),
        }
        for name, root in zip(names, components)
    ]
