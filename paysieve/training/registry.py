"""Model registry. Each training run adds a version, and scoring uses the selected model from the latest version.

::

    v0001/<model name>/pipeline/    the MLlib pipeline, including preprocessing
    v0001/<model name>/card.json    the model card: features, hyperparameters and dataset metadata
    v0001/choice.json               the model selected for scoring and its decision threshold
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml import PipelineModel

from paysieve.storage import Folder, VersionedStore
from paysieve.training.metrics import ALERT_THRESHOLD
from paysieve.training.models import FraudModel


@dataclass(frozen=True)
class ModelSelection:
    model_name: str
    threshold: float = ALERT_THRESHOLD

    def save(self, version_dir: Folder) -> None:
        version_dir.write_json("choice", asdict(self))

    @classmethod
    def load(cls, version_dir: Folder) -> ModelSelection:
        return cls(**version_dir.read_json("choice"))


def save_model(
    model: FraudModel, version_dir: Folder, name: str, card: Mapping[str, Any]
) -> None:
    model.pipeline.save((version_dir / name / "pipeline").path)
    (version_dir / name).write_json("card", card)


def load_model(version_dir: Folder, name: str) -> FraudModel:
    return FraudModel(PipelineModel.load((version_dir / name / "pipeline").path))


def load_current_selection(registry: Folder) -> ModelSelection:
    return ModelSelection.load(VersionedStore(registry).latest())


def load_current_model(registry: Folder) -> FraudModel:
    """Load the selected model from the latest version. Raises ``FileNotFoundError`` if none has been saved."""
    version_dir = VersionedStore(registry).latest()
    return load_model(version_dir, ModelSelection.load(version_dir).model_name)
