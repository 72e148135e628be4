"""Job settings, loaded from a YAML or JSON config file."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, fields
from pathlib import Path
from typing import Any


@dataclass(frozen=True)
class PreprocessSettings:
    """Filter thresholds and split ratios for review preprocessing."""

    min_interactions_per_user: int = 5
    min_interactions_per_item: int = 5
    max_iterations: int = 10
    min_rating: float = 1.0
    max_rating: float = 5.0
    min_text_length: int = 10
    max_text_length: int = 2000
    train_split: float = 0.8
    val_split: float = 0.1
    time_unit: str = "s"

    @classmethod
    def from_mapping(cls, section: Mapping[str, Any]) -> "PreprocessSettings":
        """Parse a ``preprocessing`` section. Thresholds may also be nested under its ``filtering`` key.

        Both minimum interaction counts are required because they affect the whole dataset.
        """
        values = {**(section.get("filtering") or {}), **section}
        required_keys = ("min_interactions_per_user", "min_interactions_per_item")
        if missing_keys := [name for name in required_keys if values.get(name) is None]:
            raise ValueError(
                f"The preprocessing config lacks {' and '.join(missing_keys)}"
            )
        return _build_settings(cls, values)


@dataclass(frozen=True)
class ModelSettings:
    """Architecture, training and evaluation settings for the retrieval models."""

    embedding_dim: int = 128
    power_iterations: int = 4
    user_tower_dims: tuple[int, ...] = (512, 256, 128)
    item_tower_dims: tuple[int, ...] = (512, 256, 128)
    dropout_rate: float = 0.1
    l2_regularization: float = 1e-6
    batch_size: int = 1024
    learning_rate: float = 0.001
    epochs: int = 50
    patience: int = 5
    min_improvement: float = 0.0
    training_shards: int = 8
    steps_per_average: int = 32
    temperature: float = 0.1
    top_k_eval: tuple[int, ...] = (1, 5, 10, 20, 50, 100)

    @classmethod
    def from_mapping(cls, section: Mapping[str, Any]) -> "ModelSettings":
        """Parse a ``model`` section, including its ``training`` and ``retrieval`` subsections."""
        return _build_settings(
            cls,
            {
                **(section.get("training") or {}),
                **(section.get("retrieval") or {}),
                **section,
            },
        )


@dataclass(frozen=True)
class SearchSettings:
    """Settings for the top-k recommendation search.

    Every user is scored against the ``head_items`` item vectors with the largest norms, which are broadcast. A
    ``slack`` of 1 searches the remaining items exactly; lower values prune more cells at the risk of missing items.
    """

    head_items: int = 4096
    slack: float = 1.0

    def __post_init__(self) -> None:
        if not 0 < self.head_items <= 1 << 17 or not 0 <= self.slack <= 1:
            raise ValueError(
                "The head must have 1 to 131,072 items, and the slack must be between 0 and 1"
            )


@dataclass(frozen=True)
class JobConfig:
    """A dataset's export location, categories and processing settings.

    ``core_source`` and ``core_categories`` are the location and categories of its compact "5-core" files.
    """

    name: str = "reviews"
    source: str = ""
    categories: tuple[str, ...] = ()
    preprocessing: PreprocessSettings = PreprocessSettings()
    model: ModelSettings = ModelSettings()
    core_source: str = ""
    core_categories: tuple[str, ...] = ()

    @classmethod
    def from_mapping(cls, raw_config: Mapping[str, Any]) -> "JobConfig":
        """Parse the ``dataset``, ``preprocessing`` and ``model`` sections. Unknown keys are ignored."""
        dataset = raw_config.get("dataset") or {}
        return cls(
            name=dataset.get("name", cls.name),
            source=dataset.get("source", cls.source),
            categories=tuple(dataset.get("categories") or ()),
            preprocessing=PreprocessSettings.from_mapping(
                raw_config.get("preprocessing") or {}
            ),
            model=ModelSettings.from_mapping(raw_config.get("model") or {}),
            core_source=dataset.get("core_source", cls.core_source),
            core_categories=tuple(dataset.get("core_categories") or ()),
        )


def load_config(path: str | Path) -> JobConfig:
    """Load a config file, parsing ``.json`` files as JSON and all others as YAML."""
    text = Path(path).read_text(encoding="utf-8")
    if Path(path).suffix == ".json":
        return JobConfig.from_mapping(json.loads(text))
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "A YAML config needs the PyYAML package; a .json config does not"
        ) from error
    return JobConfig.from_mapping(yaml.safe_load(text) or {})


def _build_settings(settings_class: type, values: Mapping[str, Any]) -> Any:
    """Build the settings, casting each value to the type of its default because YAML parses ``1e-6`` as a string."""
    provided_fields = [
        field for field in fields(settings_class) if values.get(field.name) is not None
    ]
    return settings_class(
        **{
            field.name: type(field.default)(values[field.name])
            for field in provided_fields
        }
    )
