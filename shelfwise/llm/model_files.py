"""Persist trained models as JSON so that later runs can reuse them without retraining.

Models are dataclasses of bounded size. A file stores only their values, and the caller supplies the
type to deserialize into, so loading never executes code from the file.
"""

from collections.abc import Callable
from dataclasses import fields, is_dataclass
from types import UnionType
from typing import Any, TypeVar, get_args, get_origin

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from shelfwise.sources import files
from shelfwise.sources.outputs import Workspace

Model = TypeVar("Model")

_MODEL_FILE = "model.json"


def save_model(spark: SparkSession, model: object, folder: str) -> None:
    """Write a language model, a toxicity model or a list of rules to a new folder."""
    files.write_json(spark, files.child(folder, _MODEL_FILE), _serialize(model))


def load_model(spark: SparkSession, model_type: type[Model], folder: str) -> Model:
    """Load a model written by ``save_model``, with no loss of numeric precision."""
    return _deserialize(
        model_type, files.read_json(spark, files.child(folder, _MODEL_FILE))
    )


def load_or_train(
    spark: SparkSession,
    model_dir: str | None,
    name: str,
    model_type: type[Model],
    train: Callable[[], Model],
) -> Model:
    """Load the named model from ``model_dir``, training and saving it first if it is missing.

    If ``model_dir`` is None, the model is trained but not saved.
    """
    if model_dir is None:
        return train()
    workspace = Workspace(spark, model_dir)
    folder = workspace.stage(name, [], lambda path: save_model(spark, train(), path))
    return load_model(spark, model_type, folder)


def _serialize(value: Any) -> Any:
    if is_dataclass(value):
        return {
            field.name: _serialize(getattr(value, field.name))
            for field in fields(value)
        }
    if isinstance(value, np.ndarray):
        return {"dtype": value.dtype.name, "values": value.tolist()}
    if isinstance(value, pa.StringArray):
        return value.to_pylist()
    if isinstance(value, dict):
        return _serialize(list(value.items()))
    if isinstance(value, list | tuple):
        return [_serialize(item) for item in value]
    return value


def _deserialize(cls: Any, value: Any) -> Any:
    origin, args = get_origin(cls), get_args(cls)
    if origin is UnionType:
        return None if value is None else _deserialize(args[0], value)
    if is_dataclass(cls):
        saved = [field for field in fields(cls) if field.name in value]
        return cls(
            **{
                field.name: _deserialize(field.type, value[field.name])
                for field in saved
            }
        )
    if cls is np.ndarray:
        return np.array(value["values"], value["dtype"])
    if cls is pa.StringArray:
        return pa.array(value, pa.string())
    if origin is dict:
        return {
            _deserialize(args[0], key): _deserialize(args[1], item)
            for key, item in value
        }
    if origin in (list, tuple):
        return origin(_deserialize(args[0], item) for item in value)
    return value
