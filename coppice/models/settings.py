"""Hyperparameters and search grids for tree models."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for a decision tree or random forest. The defaults match MLlib's default decision tree.

    A single tree trains on all rows and features; setting ``forest`` treats it as a one-tree forest. Multiple trees
    always form a random forest, where each tree trains on a bootstrap sample and considers sqrt(feature count)
    features per node. Trees are trained in separately seeded batches of ``trees_per_fit``, which can run in parallel.

    ``max_memory_mb`` limits each task's histogram memory, which can't spill to disk. The default, an eighth of MLlib's,
    is safe with 128 MB of heap per running task; higher values mean fewer passes or less shuffle. Like all settings,
    it is never adjusted automatically. It also affects which features are sampled at the nodes of a shallow forest.
    """

    impurity: str = "gini"
    max_depth: int = 5
    max_bins: int = 32
    min_info_gain: float = 0.0
    num_trees: int = 1
    max_memory_mb: int = 32
    trees_per_fit: int = 2
    forest: bool = False

    def __post_init__(self) -> None:
        if self.impurity not in ("gini", "entropy"):
            raise ValueError(
                f"impurity must be 'gini' or 'entropy', not {self.impurity!r}."
            )
        if not 0 <= self.max_depth <= 30:
            raise ValueError(
                f"max_depth must be between 0 and 30, not {self.max_depth}."
            )
        if self.max_bins < 2 or self.num_trees < 1 or self.min_info_gain < 0:
            raise ValueError(
                "A model needs at least two bins, one tree, and a minimum gain of 0 or more."
            )
        if self.max_memory_mb < 1 or self.trees_per_fit < 1:
            raise ValueError("A fit needs at least one tree and 1 MB of memory.")

    @property
    def is_forest(self) -> bool:
        """Whether the model is a forest, including a one-tree forest."""
        return self.forest or self.num_trees > 1


def settings_grid(base: Settings, **param_grid: Sequence) -> tuple[Settings, ...]:
    """Return settings for every combination of values in ``param_grid``, taking other fields from ``base``."""
    return tuple(
        replace(base, **dict(zip(param_grid, values)))
        for values in product(*param_grid.values())
    )


# Default model settings and hyperparameter search grids.
DEFAULT_TREE = Settings()
DEFAULT_FOREST = Settings(
    impurity="entropy", max_depth=20, max_bins=300, num_trees=10, forest=True
)
TREE_GRID = settings_grid(
    DEFAULT_TREE,
    impurity=("gini", "entropy"),
    max_depth=(1, 20),
    max_bins=(40, 300),
    min_info_gain=(0.0, 0.05),
)
FOREST_GRID = settings_grid(
    DEFAULT_FOREST, min_info_gain=(0.0, 0.05), num_trees=(1, 10)
)
