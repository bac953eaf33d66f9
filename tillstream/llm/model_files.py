"""Save and load fitted models and vector indexes, so that later jobs can score or search without retraining.

Each model is stored as a single JSON file at full precision. Unlike a pickle, loading it runs no arbitrary code.
"""

from __future__ import annotations

import json
from typing import Any, get_args

import numpy as np
from pyspark.sql import SparkSession

from tillstream.llm.additive_model import AdditiveModel, Term
from tillstream.llm.gru import Network
from tillstream.llm.language_id import LanguageModel
from tillstream.llm.neighbours import Quantizer, VectorIndex
from tillstream.llm.toxicity import Ngrams, ToxicityModel
from tillstream.sources.folders import Folder

Model = AdditiveModel | LanguageModel | Quantizer | ToxicityModel

# Bump this version when features or hashes change, since previously saved models would give wrong scores.
FORMAT = 1

_MODEL_FILENAME = "model.json"
_CLASSES_BY_NAME = {
    cls.__name__: cls for cls in (*get_args(Model), Network, Ngrams, Term)
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Atomically write a model to a folder that does not already contain one."""
    Folder(spark, path).write_text(
        _MODEL_FILENAME, json.dumps({"format": FORMAT, "model": _plain(model)})
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by ``save_model``. It reproduces the original model's scores exactly."""
    payload = json.loads(Folder(spark, path).read_text(_MODEL_FILENAME))
    if payload["format"] != FORMAT:
        raise ValueError(
            f"the model in {path} has format {payload['format']}, not {FORMAT}; fit it again"
        )
    return _restored(payload["model"])


def save_index(index: VectorIndex, path: str) -> None:
    """Write an index to a new folder. The quantizer is written last, so a partial write cannot be loaded."""
    index.codes.write.parquet(f"{path}/codes")
    save_model(index.codes.sparkSession, index.quantizer, path)


def load_index(spark: SparkSession, path: str) -> VectorIndex:
    """Load an index written by ``save_index``."""
    return VectorIndex(load_model(spark, path), spark.read.parquet(f"{path}/codes"))


def _plain(value: Any) -> Any:
    if isinstance(value, np.ndarray):
        return {
            "dtype": value.dtype.name,
            "shape": value.shape,
            "values": value.ravel().tolist(),
        }
    if type(value) in _CLASSES_BY_NAME.values():
        fields = value._asdict() if isinstance(value, tuple) else vars(value)
        return {
            "kind": type(value).__name__,
            "fields": {name: _plain(field) for name, field in fields.items()},
        }
    return list(map(_plain, value)) if isinstance(value, tuple) else value


def _restored(value: Any) -> Any:
    if not isinstance(value, dict):
        return tuple(map(_restored, value)) if isinstance(value, list) else value
    if "kind" in value:
        return _CLASSES_BY_NAME[value["kind"]](
            **{name: _restored(field) for name, field in value["fields"].items()}
        )
    return np.array(value["values"], value["dtype"]).reshape(value["shape"])
