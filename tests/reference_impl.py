"""Brute-force NumPy versions of the attention model, used as test oracles.

They hold the whole graph in memory and loop over layers with dense arrays;
only suitable for the small graphs tests build.
"""

from __future__ import annotations

import numpy as np


def gat_forward(node_ids, feats, src, dst, params, n_layers, n_heads, widths, slope):
    """Full-graph forward pass; returns (log_probs, per-layer outputs).

    ``params[(layer, name)]`` are 2-D arrays; ``widths[l]`` is F of layer l.
    """
    idx = {int(n): i for i, n in enumerate(node_ids)}
    s = np.array([idx[int(x)] for x in src], dtype=np.int64)
    d = np.array([idx[int(x)] for x in dst], dtype=np.int64)
    n = len(node_ids)
    h = np.asarray(feats, dtype=np.float64)
    outs = []
    for layer in range(n_layers):
        f = widths[layer]
        p = {k: params[(layer, k)] for k in ("w_src", "w_dst", "w_res", "a_src", "a_dst", "bias")}
        zs = (h @ p["w_src"]).reshape(n, n_heads, f)
        zd = (h @ p["w_dst"]).reshape(n, n_heads, f)
        res = (h @ p["w_res"]).reshape(n, n_heads, f) + p["bias"][None]
        el = (zs * p["a_src"][None]).sum(-1)
        er = (zd * p["a_dst"][None]).sum(-1)
        t = el[s] + er[d]
        e = np.where(t > 0, t, slope * t)
        m = np.full((n, n_heads), -np.inf)
        np.maximum.at(m, d, e)
        w = np.exp(e - m[d])
        den = np.zeros((n, n_heads))
        np.add.at(den, d, w)
        alpha = w / den[d]
        msg = np.zeros((n, n_heads, f))
        np.add.at(msg, d, alpha[:, :, None] * zs[s])
        r = msg + res
        if layer < n_layers - 1:
            h = np.where(r > 0, r, np.expm1(r)).reshape(n, n_heads * f)
            outs.append(h)
        else:
            q = r.mean(1)
            q = q - q.max(1, keepdims=True)
            lp = q - np.log(np.exp(q).sum(1, keepdims=True))
            outs.append(lp)
            return lp, outs
    raise AssertionError
