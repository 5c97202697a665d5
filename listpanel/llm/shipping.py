"""Broadcast models of bounded size to the executors."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Wrapper that serializes a value together with its class definition using cloudpickle."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model so that executors can use it without having the library installed."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
