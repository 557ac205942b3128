"""A small bidirectional gated recurrent network with attention pooling, in NumPy.

Arrays of a batch are time first: (steps, windows, features).  ``mask`` is 1
where a window has a word; the state passes unchanged over the rest.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_parameters(inputs: int, hidden: int, seed: int) -> Parameters:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    both = {f"{name}_{way}": value for way in ("ahead", "back") for name, value in (("w", draw(inputs, 3 * hidden)), ("u", draw(hidden, 3 * hidden)), ("b", np.zeros(3 * hidden, np.float32)))}
    return {**both, "attend": draw(2 * hidden), "out": draw(2 * hidden), "bias": np.zeros(1, np.float32)}


def _run(p: Parameters, way: str, x: np.ndarray, mask: np.ndarray, keep: list | None) -> np.ndarray:
    """States of one direction, for each step.  ``keep`` collects what the gradient needs."""
    w, u, b = (p[f"{name}_{way}"] for name in "wub")
    hidden = u.shape[0]
    states = np.zeros((*x.shape[:2], hidden), dtype=np.float32)
    h = np.zeros((x.shape[1], hidden), dtype=np.float32)
    full = bool(mask.all())
    for t in range(len(x)) if way == "ahead" else reversed(range(len(x))):
        given, own = x[t] @ w + b, h @ u
        gates = _sigmoid(given[:, : 2 * hidden] + own[:, : 2 * hidden])
        z, r = gates[:, :hidden], gates[:, hidden:]
        fresh = np.tanh(given[:, 2 * hidden :] + r * own[:, 2 * hidden :])
        after = fresh + z * (h - fresh)
        if not full:
            after = h + mask[t][:, None] * (after - h)
        if keep is not None:
            keep.append((t, h, z, r, fresh, own[:, 2 * hidden :]))
        states[t] = h = after
    return states


def forward(p: Parameters, x: np.ndarray, mask: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """Logit of each window."""
    ways = {way: [] if keep is not None else None for way in ("ahead", "back")}
    states = np.concatenate([_run(p, way, x, mask, ways[way]) for way in ways], axis=2)
    energy = np.where(mask > 0, states @ p["attend"], -1e9)
    weight = np.exp(energy - energy.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    if keep is not None:
        keep.update(ways=ways, states=states, weight=weight, pooled=pooled)
    return pooled @ p["out"] + p["bias"][0]


def gradients(p: Parameters, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> Parameters:
    """Gradient of the mean log loss by back-propagation through time."""
    keep: dict = {}
    logit = forward(p, x, mask, keep)
    wrong = ((_sigmoid(logit) - label) / len(label)).astype(np.float32)
    states, weight = keep["states"], keep["weight"]
    to_pooled = wrong[:, None] * p["out"]
    to_weight = np.einsum("nh,tnh->tn", to_pooled, states)
    to_energy = weight * (to_weight - (weight * to_weight).sum(axis=0))
    to_states = weight[:, :, None] * to_pooled + to_energy[:, :, None] * p["attend"]
    out = {"out": keep["pooled"].T @ wrong, "bias": wrong.sum(keepdims=True), "attend": np.einsum("tn,tnh->h", to_energy, states)}
    hidden = p["u_ahead"].shape[0]
    for way, part in (("ahead", slice(0, hidden)), ("back", slice(hidden, None))):
        w, u = p[f"w_{way}"], p[f"u_{way}"]
        gw, gu, gb = np.zeros_like(w), np.zeros_like(u), np.zeros(3 * hidden, np.float32)
        later = np.zeros((x.shape[1], hidden), np.float32)
        for t, h, z, r, fresh, own in reversed(keep["ways"][way]):
            later = later + to_states[t][:, part]
            m = mask[t][:, None]
            change = later * m
            d_fresh = change * (1 - z) * (1 - fresh**2)
            d_gates = np.concatenate([change * (h - fresh) * z * (1 - z), d_fresh * own * r * (1 - r)], axis=1)
            d_given = np.concatenate([d_gates, d_fresh], axis=1)
            d_own = np.concatenate([d_gates, d_fresh * r], axis=1)
            gw += x[t].T @ d_given
            gu += h.T @ d_own
            gb += d_given.sum(axis=0)
            later = later * (1 - m) + change * z + d_own @ u.T
        out.update({f"w_{way}": gw, f"u_{way}": gu, f"b_{way}": gb})
    return out


def train(p: Parameters, x: np.ndarray, mask: np.ndarray, label: np.ndarray, epochs: int, seed: int, rate: float = 0.01) -> Parameters:
    """Adam steps over shuffled batches, which are smaller where there are few windows."""
    batch = min(256, max(16, len(label) // 24))
    rng, step = np.random.default_rng(seed), 0
    p = {k: v.copy() for k, v in p.items()}
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for _ in range(epochs):
        order = rng.permutation(len(label))
        for begin in range(0, len(order), batch):
            rows, step = order[begin : begin + batch], step + 1
            for k, g in gradients(p, x[:, rows], mask[:, rows], label[rows]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                p[k] = (p[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return p
