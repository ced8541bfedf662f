"""Expectation-maximisation (EM) of mixture proportions, vectorised across documents."""

from dataclasses import dataclass

import numpy as np

from placeloom.llm import arrays

# Few words have a high likelihood in several languages, so EM converges quickly. A fixed iteration
# count keeps a document's result independent of the others in its batch.
_EM_STEPS = 8


@dataclass(frozen=True)
class Observations:
    """Weighted observations stored contiguously by document. Each document must have at least one.

    `likelihoods` has a row per component and a column per observation. The last component is the
    background, which is included in every mixture.
    """

    likelihoods: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def fit(self) -> tuple[np.ndarray, np.ndarray]:
        """Run EM and return the proportions (components x documents) and per-document log-likelihoods."""
        starts = self.offsets[:-1]
        sizes = np.diff(self.offsets)
        total_weights = np.add.reduceat(self.weights, starts)
        joint = self.likelihoods
        for _ in range(_EM_STEPS):
            responsibilities = joint * (self.weights / joint.sum(axis=0))
            proportions = (
                np.add.reduceat(responsibilities, starts, axis=1) / total_weights
            )
            joint = self.likelihoods * np.repeat(proportions, sizes, axis=1)
        return proportions, np.add.reduceat(
            self.weights * np.log(joint.sum(axis=0)), starts
        )

    def restricted(self, doc_idx: np.ndarray, components: np.ndarray) -> "Observations":
        """Select the given documents, restricting each to the components in its column of `components`."""
        sizes = np.diff(self.offsets)[doc_idx]
        columns = arrays.ranges(self.offsets[doc_idx], sizes)
        likelihoods = self.likelihoods[np.repeat(components, sizes, axis=1), columns]
        return Observations(
            likelihoods, self.weights[columns], arrays.sizes_to_offsets(sizes)
        )


def select_mixtures(observations: Observations, penalty: float) -> np.ndarray:
    """Return each document's proportions after forward selection, with 0 for unselected components.

    Components are tried in descending order of their proportion in the full mixture. The first is
    always selected. Each additional one must improve the log-likelihood by `penalty` times the log
    of the document's weight, as in the Bayesian information criterion (BIC). The result excludes
    the background row.
    """
    full_proportions, _ = observations.fit()
    background_idx = len(full_proportions) - 1
    n_docs = full_proportions.shape[1]
    ranking = np.argsort(-full_proportions[:background_idx], axis=0, kind="stable")
    component_penalty = penalty * np.log(
        2 + np.add.reduceat(observations.weights, observations.offsets[:-1])
    )
    selected = np.zeros((background_idx, n_docs))
    best_scores = np.full(n_docs, -np.inf)
    active_docs = np.arange(n_docs)
    for n_components in range(1, background_idx + 1):
        components = np.vstack(
            [
                ranking[:n_components, active_docs],
                np.full(len(active_docs), background_idx),
            ]
        )
        proportions, log_likelihood = observations.restricted(
            active_docs, components
        ).fit()
        scores = log_likelihood - n_components * component_penalty[active_docs]
        improved = scores > best_scores[active_docs]
        active_docs = active_docs[improved]
        if not len(active_docs):
            break
        best_scores[active_docs] = scores[improved]
        selected[components[:n_components, improved], active_docs] = proportions[
            :n_components, improved
        ]
    return selected
