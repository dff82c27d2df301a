"""One-layer recurrent forecasters in NumPy: LSTM or GRU (16 ReLU units) followed
by one linear output, trained with Adam on mean squared error.

These run inside grouped pandas functions, one series per call, so the only
requirement is NumPy. Conventions of the usual Keras layers are kept: gates
are sigmoid and ReLU replaces tanh; input kernels start Glorot-uniform,
recurrent kernels orthogonal, biases at zero except 1 for the LSTM forget gate;
the GRU applies its reset gate after the recurrent product and has separate
input and recurrent biases. Gate order is (input, forget, cell, output) for
the LSTM and (update, reset, candidate) for the GRU.

References: Hochreiter and Schmidhuber 1997; Gers et al. 2000; Cho et al. 2014;
Kingma and Ba 2015.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np

UNITS = 16
LEARNING_RATE = 0.001
BETA_1 = 0.9
BETA_2 = 0.999
EPSILON = 1e-7
MAX_EPOCHS = 100
PATIENCE = 10

LSTM = "LSTM"
GRU = "GRU"


def stable_seed(*parts) -> int:
    """A seed that depends only on the given values (nulls included), stable across runs and machines."""
    text = "\x1f".join("\x00" if p is None else str(p) for p in parts)
    return zlib.crc32(text.encode("utf-8"))


def _sigmoid(x):
    return 1.0 / (1.0 + np.exp(-x))


def _glorot(rng, fan_in, fan_out):
    limit = np.sqrt(6.0 / (fan_in + fan_out))
    return rng.uniform(-limit, limit, size=(fan_in, fan_out))


def _orthogonal(rng, rows, cols):
    a = rng.normal(size=(max(rows, cols), min(rows, cols)))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    return q if rows >= cols else q.T


def init_params(kind: str, n_inputs: int, seed: int, units: int = UNITS) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    gates = 4 if kind == LSTM else 3
    p = {
        "W": _glorot(rng, n_inputs, gates * units),
        "U": _orthogonal(rng, units, gates * units),
    }
    if kind == LSTM:
        b = np.zeros(gates * units)
        b[units : 2 * units] = 1.0
        p["b"] = b
    else:
        p["b_in"] = np.zeros(gates * units)
        p["b_rec"] = np.zeros(gates * units)
    p["Wd"] = _glorot(rng, units, 1)
    p["bd"] = np.zeros(1)
    return p


def param_names(kind: str) -> list[str]:
    return ["W", "U", "b", "Wd", "bd"] if kind == LSTM else ["W", "U", "b_in", "b_rec", "Wd", "bd"]


def param_count(kind: str, n_inputs: int, units: int = UNITS) -> int:
    gates = 4 if kind == LSTM else 3
    biases = gates * units if kind == LSTM else 2 * gates * units
    return n_inputs * gates * units + units * gates * units + biases + units + 1


def flatten(kind: str, p: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([p[n].ravel() for n in param_names(kind)])


def unflatten(kind: str, flat: np.ndarray, n_inputs: int, units: int = UNITS) -> dict[str, np.ndarray]:
    gates = 4 if kind == LSTM else 3
    shapes = {
        "W": (n_inputs, gates * units),
        "U": (units, gates * units),
        "b": (gates * units,),
        "b_in": (gates * units,),
        "b_rec": (gates * units,),
        "Wd": (units, 1),
        "bd": (1,),
    }
    out, at = {}, 0
    for n in param_names(kind):
        size = int(np.prod(shapes[n]))
        out[n] = np.asarray(flat[at : at + size], dtype=np.float64).reshape(shapes[n])
        at += size
    return out


# -- LSTM -----------------------------------------------------------------


def _lstm_forward(p, X, keep=False):
    n, steps, _ = X.shape
    u = p["U"].shape[0]
    h = np.zeros((n, u))
    c = np.zeros((n, u))
    cache = []
    for t in range(steps):
        x = X[:, t, :]
        a = x @ p["W"] + h @ p["U"] + p["b"]
        i = _sigmoid(a[:, :u])
        f = _sigmoid(a[:, u : 2 * u])
        a_g = a[:, 2 * u : 3 * u]
        g = np.maximum(a_g, 0.0)
        o = _sigmoid(a[:, 3 * u :])
        c_new = f * c + i * g
        h_new = o * np.maximum(c_new, 0.0)
        if keep:
            cache.append((x, h, c, i, f, a_g, g, o, c_new))
        h, c = h_new, c_new
    y = (h @ p["Wd"] + p["bd"])[:, 0]
    return y, h, cache


def _lstm_backward(p, cache, h_last, dy):
    u = p["U"].shape[0]
    grads = {k: np.zeros_like(v) for k, v in p.items()}
    grads["Wd"] = h_last.T @ dy[:, None]
    grads["bd"] = np.array([dy.sum()])
    dh = dy[:, None] @ p["Wd"].T
    dc = np.zeros_like(dh)
    for x, h_prev, c_prev, i, f, a_g, g, o, c in reversed(cache):
        relu_c = np.maximum(c, 0.0)
        do = dh * relu_c
        dc = dc + dh * o * (c > 0)
        di = dc * g
        dg = dc * i
        df = dc * c_prev
        da = np.concatenate(
            [di * i * (1 - i), df * f * (1 - f), dg * (a_g > 0), do * o * (1 - o)], axis=1
        )
        grads["W"] += x.T @ da
        grads["U"] += h_prev.T @ da
        grads["b"] += da.sum(axis=0)
        dh = da @ p["U"].T
        dc = dc * f
    return grads


# -- GRU ------------------------------------------------------------------


def _gru_forward(p, X, keep=False):
    n, steps, _ = X.shape
    u = p["U"].shape[0]
    h = np.zeros((n, u))
    cache = []
    for t in range(steps):
        x = X[:, t, :]
        xz = x @ p["W"] + p["b_in"]
        hz = h @ p["U"] + p["b_rec"]
        z = _sigmoid(xz[:, :u] + hz[:, :u])
        r = _sigmoid(xz[:, u : 2 * u] + hz[:, u : 2 * u])
        hz_h = hz[:, 2 * u :]
        a_h = xz[:, 2 * u :] + r * hz_h
        hh = np.maximum(a_h, 0.0)
        h_new = z * h + (1 - z) * hh
        if keep:
            cache.append((x, h, z, r, hz_h, a_h, hh))
        h = h_new
    y = (h @ p["Wd"] + p["bd"])[:, 0]
    return y, h, cache


def _gru_backward(p, cache, h_last, dy):
    grads = {k: np.zeros_like(v) for k, v in p.items()}
    grads["Wd"] = h_last.T @ dy[:, None]
    grads["bd"] = np.array([dy.sum()])
    dh = dy[:, None] @ p["Wd"].T
    for x, h_prev, z, r, hz_h, a_h, hh in reversed(cache):
        dz = dh * (h_prev - hh)
        da_h = dh * (1 - z) * (a_h > 0)
        dr = da_h * hz_h
        da_z = dz * z * (1 - z)
        da_r = dr * r * (1 - r)
        dxz = np.concatenate([da_z, da_r, da_h], axis=1)
        dhz = np.concatenate([da_z, da_r, da_h * r], axis=1)
        grads["W"] += x.T @ dxz
        grads["b_in"] += dxz.sum(axis=0)
        grads["U"] += h_prev.T @ dhz
        grads["b_rec"] += dhz.sum(axis=0)
        dh = dh * z + dhz @ p["U"].T
    return grads


_FORWARD = {LSTM: _lstm_forward, GRU: _gru_forward}
_BACKWARD = {LSTM: _lstm_backward, GRU: _gru_backward}


def predict(kind: str, p: dict[str, np.ndarray], X: np.ndarray) -> np.ndarray:
    y, _, _ = _FORWARD[kind](p, np.asarray(X, dtype=np.float64))
    return y


def loss_and_grads(kind: str, p: dict[str, np.ndarray], X: np.ndarray, y: np.ndarray):
    """Mean squared error over the batch and its gradient for every parameter."""
    X = np.asarray(X, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    pred, h_last, cache = _FORWARD[kind](p, X, keep=True)
    err = pred - y
    loss = float(np.mean(err * err))
    dy = 2.0 * err / len(y)
    return loss, _BACKWARD[kind](p, cache, h_last, dy)


def mse(kind: str, p, X, y) -> float:
    err = predict(kind, p, X) - np.asarray(y, dtype=np.float64)
    return float(np.mean(err * err))


@dataclass
class Adam:
    lr: float = LEARNING_RATE
    beta_1: float = BETA_1
    beta_2: float = BETA_2
    epsilon: float = EPSILON
    t: int = 0
    m: dict = field(default_factory=dict)
    v: dict = field(default_factory=dict)

    def step(self, p: dict[str, np.ndarray], grads: dict[str, np.ndarray]) -> None:
        self.t += 1
        alpha = self.lr * np.sqrt(1 - self.beta_2**self.t) / (1 - self.beta_1**self.t)
        for k, g in grads.items():
            m = self.m.setdefault(k, np.zeros_like(g))
            v = self.v.setdefault(k, np.zeros_like(g))
            m += (g - m) * (1 - self.beta_1)
            v += (g * g - v) * (1 - self.beta_2)
            p[k] -= alpha * m / (np.sqrt(v) + self.epsilon)


@dataclass
class FitResult:
    status: str
    params: dict[str, np.ndarray] | None
    history: list[tuple[int, float, float]]
    best_epoch: int | None
    best_val_loss: float | None


def fit(
    kind: str,
    X_train: np.ndarray,
    y_train: np.ndarray,
    X_valid: np.ndarray,
    y_valid: np.ndarray,
    batch_size: int,
    seed: int,
    max_epochs: int = MAX_EPOCHS,
    patience: int = PATIENCE,
) -> FitResult:
    """Train with shuffled mini-batches; stop after ``patience`` epochs without
    a lower validation loss and return the best weights.

    Status ``too_short`` when either split has no sample, ``diverged`` when a
    loss stops being finite.
    """
    if len(y_train) == 0 or len(y_valid) == 0:
        return FitResult("too_short", None, [], None, None)
    rng = np.random.default_rng(seed)
    params = init_params(kind, X_train.shape[2], seed)
    opt = Adam()
    history = []
    best, best_epoch, best_params, wait = np.inf, None, None, 0
    n = len(y_train)
    with np.errstate(over="ignore", invalid="ignore"):
        for epoch in range(1, max_epochs + 1):
            order = rng.permutation(n)
            total = 0.0
            for start in range(0, n, batch_size):
                idx = order[start : start + batch_size]
                loss, grads = loss_and_grads(kind, params, X_train[idx], y_train[idx])
                if not np.isfinite(loss) or not all(np.all(np.isfinite(g)) for g in grads.values()):
                    return FitResult("diverged", None, history, best_epoch, None if best_epoch is None else best)
                opt.step(params, grads)
                total += loss * len(idx)
            val = mse(kind, params, X_valid, y_valid)
            train_loss = total / n
            if not (np.isfinite(val) and np.isfinite(train_loss)):
                return FitResult("diverged", None, history, best_epoch, None if best_epoch is None else best)
            history.append((epoch, train_loss, val))
            if val < best:
                best, best_epoch, wait = val, epoch, 0
                best_params = {k: v.copy() for k, v in params.items()}
            else:
                wait += 1
                if wait >= patience:
                    break
    return FitResult("ok", best_params, history, best_epoch, best)
