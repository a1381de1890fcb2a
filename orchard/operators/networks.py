"""Networks that the user supplies, run over image tables up to the layer that the user names.

A network has ``layers``, the names of what it can return, and ``run(batch, layer)``, which takes prepared
images (n x 3 x 224 x 224 numbers) and returns one output for each. It is made by a function, once in each
task, so it may hold sessions or devices that can't be sent. ``model_file`` makes such a function from a file.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from orchard.operators.images import TENSOR_FIELDS, TENSOR_TYPE, held_rows, image_parts, model_input

#: Images that a network gets at once, and the largest model file that is sent to all workers.
BATCH_IMAGES, MODEL_BYTES = 16, 1 << 30


class Network(Protocol):
    layers: Sequence[str]

    def run(self, batch: np.ndarray, layer: str) -> np.ndarray: ...


class LayeredNetwork:
    """Named functions, each of which takes the output of the one before it."""

    def __init__(self, steps: dict[str, Callable[[np.ndarray], np.ndarray]]):
        self.steps, self.layers = steps, tuple(steps)

    def run(self, batch: np.ndarray, layer: str) -> np.ndarray:
        for name, step in self.steps.items():
            batch = step(batch)
            if name == layer:
                break
        return batch


class OnnxNetwork:
    """A model in the ONNX format (needs ``onnxruntime``). Its layers are the outputs that the file names."""

    def __init__(self, model: bytes):
        from onnxruntime import InferenceSession, SessionOptions

        options = SessionOptions()
        options.intra_op_num_threads = 1  # tasks already run side by side
        self.session = InferenceSession(model, options, providers=["CPUExecutionProvider"])
        self.layers = tuple(o.name for o in self.session.get_outputs())

    def run(self, batch: np.ndarray, layer: str) -> np.ndarray:
        return self.session.run([layer], {self.session.get_inputs()[0].name: batch})[0]


def model_file(spark: SparkSession, path: str, load: Callable[[bytes], Network] = OnnxNetwork) -> Callable[[], Network]:
    """Read a model file from any store that Spark reads and send it to the workers, each of which loads it."""
    file = spark.read.format("binaryFile").load(path)
    size = file.agg(F.sum("length")).first()[0]
    if size > MODEL_BYTES:
        raise ValueError(f"{path} has {size} bytes; models up to {MODEL_BYTES} are sent to the workers")
    model = spark.sparkContext.broadcast(bytes(file.select("content").first()[0]))
    return lambda: load(model.value)


def network_output(image: Column, network: Callable[[], Network], layer: str) -> Column:
    """``struct<shape, data>`` with the output of ``layer`` for every 3-channel image, row by row.

    Images are prepared as for ``preprocess_tensor``. A layer that the network lacks is an error. A
    missing image has no output.
    """
    layers = network().layers
    if layer not in layers:
        raise ValueError(f"the network has no layer {layer}; it has {', '.join(layers)}")

    def results(loaded: Network, images: pa.StructArray) -> Iterator[tuple]:
        for start in range(0, len(images), BATCH_IMAGES):
            part = [*image_parts(images.slice(start, BATCH_IMAGES), "height", "width", "data")]
            ready = {i: model_input(np.frombuffer(d, np.uint8).reshape(int(h), int(w), 3)) for i, (h, w, d) in enumerate(part) if d is not None}
            made = dict(zip(ready, loaded.run(np.stack([*ready.values()]).astype(np.float32), layer), strict=True)) if ready else {}
            for i in range(len(part)):
                yield (np.array(made[i].shape, np.int32), made[i].astype(np.float32).ravel()) if i in made else (None, None)

    @F.arrow_udf(TENSOR_TYPE)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        loaded = network()
        for images in batches:
            yield from held_rows(results(loaded, images), TENSOR_FIELDS)

    return run.asNondeterministic()(image)


def cell_means(cell: int = 32) -> LayeredNetwork:
    """A fixed network without weights: ``pool`` averages each channel over square cells, ``score`` over all."""

    def pool(x: np.ndarray) -> np.ndarray:
        n, c, h, w = x.shape
        return x.reshape(n, c, h // cell, cell, w // cell, cell).mean((3, 5))

    return LayeredNetwork({"pool": pool, "score": lambda x: x.mean((2, 3))})
