"""Dense neural networks trained by distributed full-batch gradient steps.

The weights of every network are model-sized and live on the driver. One epoch is one
pass over the cached rows: each partition runs the forward and backward pass of every
network (a *replica*) on its stored matrices with NumPy and emits one vector of summed
gradients and loss sums; Spark adds the partition vectors and the driver takes one Adam
or gradient-descent step per replica. Many replicas (configs x folds x runs) share each
pass, so a whole grid costs one scan per epoch.

Each row carries ``features`` (array<double>), ``target`` (array<double>: one value for
a sigmoid or linear head, one-hot for softmax) and ``roles`` (array<int>, one entry per
replica: 0 unused, 1 train, 2 validation, 3 test). Only train rows drive the gradient;
validation loss steers early stopping; test loss is only recorded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.vector_packs import matrix
from kestrel.session import ship_package

UNUSED, TRAIN, VALIDATION, TEST = 0, 1, 2, 3
ROLE_NAMES = {TRAIN: "train", VALIDATION: "validation", TEST: "test"}
# Sums of a pass travel in slices of so many numbers; up to so many numbers in all are added on the driver.
SLICE_LENGTH = 1 << 18
COLLECTED_VALUES = 1 << 20
# In training, which takes many passes, so many numbers at most; with more, the driver gets one sum.
PASS_VALUES = 1 << 17
PARTIALS = "slice int, _g binary"
# Work of one task in an epoch, as rows times weights: less would be lost in the task's own cost.
TASK_WORK = 50_000_000
# With so much in a task, more tasks than cores are made.
MOST_TASK_WORK = 500_000_000
BLOCKS = "size int, features binary, target binary, roles binary"
# Rows of a block: its layers stay in a core's cache.
BLOCK_ROWS = 2048


# ---------------------------------------------------------------- activations

def _sigmoid(z):
    out = np.clip(z, -500, 500)
    np.negative(out, out=out)
    np.exp(out, out=out)
    out += 1.0
    return np.divide(1.0, out, out=out)


def _sigmoid_slope(z):
    s = _sigmoid(z)
    return s * (1.0 - s)


# Slopes that follow from a layer's output, which saves computing the activation again.
SLOPES_OF_OUTPUT: dict[str, Callable] = {
    "sigmoid": lambda a: a * (1.0 - a),
    "tanh": lambda a: 1.0 - a**2,
}

ACTIVATIONS: dict[str, tuple[Callable, Callable]] = {
    "sigmoid": (_sigmoid, _sigmoid_slope),
    "tanh": (np.tanh, lambda z: 1.0 - np.tanh(z) ** 2),
    "relu": (lambda z: np.maximum(z, 0.0), lambda z: (z > 0).astype(float)),
    "identity": (lambda z: z, lambda z: np.ones_like(z)),
}


@dataclass
class Activation:
    """A layer activation and its derivative with respect to the pre-activation."""

    name: str
    fn: Callable
    grad: Callable
    grad_of_output: Callable | None = None

    def slope(self, pre: np.ndarray, output: np.ndarray) -> np.ndarray:
        return self.grad(pre) if self.grad_of_output is None else self.grad_of_output(output)

    @staticmethod
    def of(spec) -> "Activation":
        if isinstance(spec, Activation):
            return spec
        if isinstance(spec, str):
            if spec not in ACTIVATIONS:
                raise ValueError(f"unknown activation {spec!r}")
            f, g = ACTIVATIONS[spec]
            return Activation(spec, f, g, SLOPES_OF_OUTPUT.get(spec))
        if isinstance(spec, tuple) and len(spec) == 2 and callable(spec[0]) and callable(spec[1]):
            return Activation(getattr(spec[0], "__name__", "custom"), spec[0], spec[1])
        if callable(spec):
            raise ValueError("a custom activation needs its derivative: pass (function, derivative)")
        raise ValueError(f"cannot use {spec!r} as an activation")


# ---------------------------------------------------------------- network maths

@dataclass
class Network:
    """Layer sizes, hidden activations and the output head ('sigmoid', 'softmax', 'identity')."""

    sizes: list[int]
    hidden: list[Activation]
    head: str
    weights: list[np.ndarray] = field(default_factory=list)
    biases: list[np.ndarray] = field(default_factory=list)

    @staticmethod
    def build(n_inputs: int, topology: list[int], n_outputs: int, activations=None, head=None, seed: int = 42) -> "Network":
        acts = activations or ["sigmoid"] * len(topology)
        if len(acts) != len(topology):
            raise ValueError("one activation per hidden layer")
        if head is None:
            head = "sigmoid" if n_outputs == 1 else "softmax"
        sizes = [n_inputs, *topology, n_outputs]
        rng = np.random.default_rng(seed)
        ws, bs = [], []
        for a, b in zip(sizes[:-1], sizes[1:]):
            s = np.sqrt(6.0 / (a + b))
            ws.append(rng.uniform(-s, s, size=(a, b)))
            bs.append(np.zeros(b))
        return Network(sizes, [Activation.of(x) for x in acts], head, ws, bs)

    def n_params(self) -> int:
        return sum(w.size + b.size for w, b in zip(self.weights, self.biases))

    def flat(self) -> np.ndarray:
        return np.concatenate([np.concatenate([w.ravel(), b]) for w, b in zip(self.weights, self.biases)])

    def set_flat(self, v: np.ndarray) -> None:
        i = 0
        for k, (w, b) in enumerate(zip(self.weights, self.biases)):
            self.weights[k] = v[i : i + w.size].reshape(w.shape)
            i += w.size
            self.biases[k] = v[i : i + b.size].copy()
            i += b.size

    def copy(self) -> "Network":
        return Network(list(self.sizes), list(self.hidden), self.head, [w.copy() for w in self.weights], [b.copy() for b in self.biases])

    def forward(self, x: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        acts, pres = [x], []
        a = x
        last = len(self.weights) - 1
        for k, (w, b) in enumerate(zip(self.weights, self.biases)):
            z = a @ w + b
            pres.append(z)
            if k < last:
                a = self.hidden[k].fn(z)
            elif self.head == "sigmoid":
                a = _sigmoid(z)
            elif self.head == "softmax":
                e = np.exp(z - z.max(axis=1, keepdims=True))
                a = e / e.sum(axis=1, keepdims=True)
            else:
                a = z
            acts.append(a)
        return acts, pres

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.forward(x)[0][-1]

    def row_losses(self, out: np.ndarray, y: np.ndarray) -> np.ndarray:
        if self.head == "sigmoid":
            p = np.clip(out[:, 0], 1e-12, 1 - 1e-12)
            t = y[:, 0]
            return -(t * np.log(p) + (1 - t) * np.log(1 - p))
        if self.head == "softmax":
            p = np.clip((out * y).sum(axis=1), 1e-12, None)
            return -np.log(p)
        return ((out - y) ** 2).mean(axis=1)

    def grad_sums(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Gradient of the summed (not mean) loss over the rows, flattened like ``flat``."""
        return self.backward(*self.forward(x), y)

    def backward(self, acts: list[np.ndarray], pres: list[np.ndarray], y: np.ndarray) -> np.ndarray:
        """The same from what ``forward`` gave for the rows."""
        out = acts[-1]
        delta = out - y if self.head != "identity" else 2.0 * (out - y) / y.shape[1]
        grads_w, grads_b = [None] * len(self.weights), [None] * len(self.weights)
        for k in range(len(self.weights) - 1, -1, -1):
            grads_w[k] = acts[k].T @ delta
            grads_b[k] = delta.sum(axis=0)
            if k > 0:
                delta = (delta @ self.weights[k].T) * self.hidden[k - 1].slope(pres[k - 1], acts[k])
        return np.concatenate([np.concatenate([gw.ravel(), gb]) for gw, gb in zip(grads_w, grads_b)])


# ---------------------------------------------------------------- optimisers

@dataclass
class Adam:
    lr: float = 0.01
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-8
    t: int = 0
    m: np.ndarray | None = None
    v: np.ndarray | None = None

    def step(self, params: np.ndarray, grad: np.ndarray) -> np.ndarray:
        if self.m is None:
            self.m = np.zeros_like(params)
            self.v = np.zeros_like(params)
        self.t += 1
        self.m = self.beta1 * self.m + (1 - self.beta1) * grad
        self.v = self.beta2 * self.v + (1 - self.beta2) * grad * grad
        mh = self.m / (1 - self.beta1**self.t)
        vh = self.v / (1 - self.beta2**self.t)
        return params - self.lr * mh / (np.sqrt(vh) + self.eps)


@dataclass
class GradientDescent:
    lr: float = 0.01

    def step(self, params: np.ndarray, grad: np.ndarray) -> np.ndarray:
        return params - self.lr * grad


def optimiser(name: str, lr: float):
    if name == "adam":
        return Adam(lr)
    if name == "gd":
        return GradientDescent(lr)
    raise ValueError(f"unknown optimiser {name!r}")


# ---------------------------------------------------------------- distributed passes

def _as_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows as matrices, made once, so that no epoch has to put them together again.

    Those of a single network are ordered by role, so that a pass takes the training rows as one slice.
    """
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            part = batch.slice(start, BLOCK_ROWS)
            x, y, roles = (matrix(part.column(name)) for name in ("features", "target", "roles"))
            if roles.shape[1] == 1:
                order = np.argsort(roles[:, 0], kind="stable")
                x, y, roles = x[order], y[order], roles[order]
            columns = [pa.array([len(part)], pa.int32()), *(pa.array([m.tobytes()]) for m in (x, y, roles.astype(np.int8)))]
            yield pa.RecordBatch.from_arrays(columns, ["size", "features", "target", "roles"])


def _matrices(block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, targets and roles of a block, a row for each of its rows."""
    x, y = (np.frombuffer(block[name]).reshape(block["size"], -1) for name in ("features", "target"))
    return x, y, np.frombuffer(block["roles"], np.int8).reshape(block["size"], -1)


def _rows_of(chosen: np.ndarray) -> slice | np.ndarray:
    """The chosen rows as a slice, which copies nothing, if they follow each other."""
    first, count = int(chosen.argmax()), int(chosen.sum())
    return slice(first, first + count) if chosen[first : first + count].all() else chosen


def _pass_fn(nets: list[Network], active: list[int]):
    """Loss sums and gradients of the active networks over a partition's blocks, in slices."""
    fitted = [nets[j] for j in active]

    def run(blocks):
        sizes = [net.n_params() + 6 for net in fitted]
        acc = np.zeros(sum(sizes))
        for x, y, roles in blocks:
            off = 0
            for j, net, size in zip(active, fitted, sizes):
                r = roles[:, j]
                used = r > 0
                if used.any():
                    own = _rows_of(used)
                    own_x, own_y, ru = x[own], y[own], r[own]
                    acts, pres = net.forward(own_x)
                    losses = net.row_losses(acts[-1], own_y)
                    base = off + (size - 6)
                    for slot, role in enumerate((TRAIN, VALIDATION, TEST)):
                        sel = ru == role
                        acc[base + 2 * slot] += losses[sel].sum()
                        acc[base + 2 * slot + 1] += sel.sum()
                    tr = ru == TRAIN
                    if tr.any():
                        tr = _rows_of(tr)
                        acc[off : off + size - 6] += net.backward([a[tr] for a in acts], [z[tr] for z in pres], own_y[tr])
                off += size
        for k in range(0, len(acc), SLICE_LENGTH):
            yield k // SLICE_LENGTH, acc[k : k + SLICE_LENGTH]

    return run


def _sum_slices(partials: RDD, length: int) -> np.ndarray:
    """Add the vectors of all partitions; those of many partitions are added by tasks."""
    if partials.getNumPartitions() * length > PASS_VALUES:
        partials = partials.reduceByKey(np.add, -(-length // SLICE_LENGTH))
    total = np.zeros(length)
    for k, values in partials.collect():
        total[k * SLICE_LENGTH : k * SLICE_LENGTH + len(values)] += values
    return total


def sum_partials(partials: DataFrame, partitions: int, length: int) -> np.ndarray:
    """Add the vectors of all partitions, which come in slices.

    Few small vectors are added on the driver. Otherwise each slice is added by a task of its own, so
    that the driver gets one vector however many partitions there are.
    """

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            for k, values in zip(b["slice"], b["_g"]):
                sums[k] = sums.get(k, 0) + np.frombuffer(values)
        if sums:
            yield pd.DataFrame({"slice": list(sums), "_g": [total.tobytes() for total in sums.values()]})

    if partitions * length > COLLECTED_VALUES:
        partials = partials.repartition(-(-length // SLICE_LENGTH), "slice").mapInPandas(add, PARTIALS)
    total = np.zeros(length)
    for k, values in partials.collect():
        values = np.frombuffer(values)
        total[k * SLICE_LENGTH : k * SLICE_LENGTH + len(values)] += values
    return total


@dataclass
class TrainResult:
    """Best networks per replica and the per-epoch loss history (NaN for an absent set)."""

    best: list[Network]
    history: list[list[tuple[int, float, float, float]]]
    best_epoch: list[int]


def train_replicas(
    data: DataFrame,
    nets: list[Network],
    lr: float = 0.01,
    max_epochs: int = 1000,
    patience: int | None = None,
    min_loss: float = 0.0,
    optimiser_name: str = "adam",
) -> TrainResult:
    """Train every replica by full-batch steps over the same cached rows.

    With ``patience`` a replica stops after that many epochs with no strictly lower
    validation loss and keeps the weights of its best validation epoch (epoch 0 counts);
    without it the final weights are kept. Test loss never steers.
    """
    spark = data.sparkSession
    ship_package(spark)
    rows = data.count()
    weights = sum(n.n_params() for n in nets)
    work = rows * weights
    most = max(spark.sparkContext.defaultParallelism, -(-work // MOST_TASK_WORK))
    parts = max(1, min(-(-work // TASK_WORK), most, -(-rows // 64)))
    dealt = data.select("features", "target", F.col("roles").cast("array<int>").alias("roles")).repartition(parts)
    # Stored as matrices, which a pass reads without planning a query or turning columns into rows.
    cached = dealt.mapInArrow(_as_blocks, BLOCKS).rdd.map(_matrices).persist(StorageLevel.MEMORY_AND_DISK)
    nets = [n.copy() for n in nets]
    opts = [optimiser(optimiser_name, lr) for _ in nets]
    history: list[list[tuple[int, float, float, float]]] = [[] for _ in nets]
    best = [n.copy() for n in nets]
    best_val = [np.inf] * len(nets)
    best_epoch = [0] * len(nets)
    since = [0] * len(nets)
    active = list(range(len(nets)))
    epoch = 0
    try:
        while active:
            length = sum(nets[j].n_params() + 6 for j in active)
            total = _sum_slices(cached.mapPartitions(_pass_fn(nets, active)), length)
            off = 0
            still = []
            for j in active:
                size = nets[j].n_params() + 6
                part = total[off : off + size]
                off += size
                grad, st = part[:-6], part[-6:]
                tr = st[0] / st[1] if st[1] else float("nan")
                va = st[2] / st[3] if st[3] else float("nan")
                te = st[4] / st[5] if st[5] else float("nan")
                history[j].append((epoch, tr, va, te))
                stop = epoch >= max_epochs or (st[1] and tr <= min_loss)
                if patience is not None and st[3]:
                    if va < best_val[j]:
                        best_val[j], best_epoch[j], since[j] = va, epoch, 0
                        best[j] = nets[j].copy()
                    else:
                        since[j] += 1
                        if since[j] >= patience:
                            stop = True
                else:
                    best[j], best_epoch[j] = nets[j].copy(), epoch
                if stop:
                    continue
                if st[1]:
                    nets[j].set_flat(opts[j].step(nets[j].flat(), grad / st[1]))
                still.append(j)
            active = still
            epoch += 1
    finally:
        cached.unpersist()
    return TrainResult(best, history, best_epoch)


def score_rows(df: DataFrame, net: Network, id_col: str, feature_col: str = "features") -> DataFrame:
    """Network outputs for every row: (id, outputs array<double>), one Arrow batch at a time."""
    ship_package(df.sparkSession)
    b = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(net))

    def run(batches):
        n = cloudpickle.loads(b.value)
        for part in batches:
            if part.empty:
                continue
            x = np.stack(part[feature_col].to_numpy()).astype(float)
            out = n.predict(x)
            yield pd.DataFrame({id_col: part[id_col].to_numpy(), "outputs": list(out)})

    field_type = dict(df.dtypes)[id_col]
    return df.select(id_col, feature_col).mapInPandas(run, f"{id_col} {field_type}, outputs array<double>")


def single_roles(role_col: str) -> F.Column:
    """A one-replica roles array from a role string column."""
    code = (
        F.when(F.col(role_col) == "train", TRAIN)
        .when(F.col(role_col) == "validation", VALIDATION)
        .when(F.col(role_col) == "test", TEST)
        .otherwise(UNUSED)
    )
    return F.array(code.cast("int"))
