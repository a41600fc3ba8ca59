"""Table functions as pipeline stages, and a union of stages on shared keys.

A feature function ``DataFrame -> DataFrame`` can be used directly with
``df.transform(fn)``; ``TableFunction`` wraps one as an MLlib ``Transformer``
so it can sit in a ``Pipeline`` before the encoders and the classifier. It is
saved with the pipeline, the function included, and works in a session that never
saw the function's source. Loading runs stored code, so load only from trusted places.
``feature_union`` applies several functions to one input and puts their
columns side by side, matched on the key columns (never by position).
"""

from __future__ import annotations

import base64
import inspect
import pickle
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark import cloudpickle
from pyspark.ml import Transformer
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from fleetcast.sources.schemas import KEY, TIME

#: Packages that every session has, whose functions are stored by name only.
INSTALLED = {"fleetcast", "pyspark", "builtins"}


def packed(fn: Callable) -> str:
    """A function as text, with the code of the caller's own module where it comes from one."""
    module = inspect.getmodule(fn)
    own = module is not None and module.__name__ != "__main__" and module.__name__.partition(".")[0] not in INSTALLED
    if own:
        cloudpickle.register_pickle_by_value(module)
    try:
        return base64.b64encode(cloudpickle.dumps(fn)).decode()
    finally:
        if own:
            cloudpickle.unregister_pickle_by_value(module)


class TableFunction(Transformer, MLReadable, MLWritable):
    """A stateless pipeline stage applying ``fn`` to the whole table."""

    def __init__(self, fn: Callable[[DataFrame], DataFrame], name: str = ""):
        super().__init__()
        self.fn, self.name = fn, name

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fn(dataset)

    def write(self) -> MLWriter:
        return _FunctionWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _FunctionReader()


class _FunctionWriter(MLWriter):
    def __init__(self, stage: TableFunction):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession, {"function": packed(self.stage.fn), "name": self.stage.name})


class _FunctionReader(MLReader):
    def load(self, path: str) -> TableFunction:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = TableFunction(pickle.loads(base64.b64decode(metadata["function"])), metadata["name"])
        stage._resetUid(metadata["uid"])
        return stage


def feature_union(
    df: DataFrame,
    stages: Sequence[Callable[[DataFrame], DataFrame]],
    keys: Sequence[str] = (KEY, TIME),
    how: str = "full",
) -> DataFrame:
    """Apply each stage to ``df`` and join the results on ``keys``."""
    outputs = [stage(df) for stage in stages]
    return reduce(lambda a, b: a.join(b, list(keys), how), outputs)
