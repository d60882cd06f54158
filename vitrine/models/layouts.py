"""Dense and sparse feature layouts, and the accessors that models use to read them."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.schemas import DEMOGRAPHIC_FEATURES, FEATURES


class FeatureLayout(Protocol):
    """Interface for reading a row's raw feature values."""

    columns: tuple[str, ...]

    def value(self, name: str) -> Column:
        """Return one feature as a column; null means missing."""

    def matrix(self, names: Sequence[str], arrays: Sequence[pa.Array]) -> np.ndarray:
        """Convert an Arrow batch of ``columns`` to one matrix row per name; NaN means missing."""


@dataclass(frozen=True)
class FeatureVector:
    """Dense features in a single ``features`` array column. Unlisted names are treated as missing.

    Compared with a column per feature, the array halves the shuffle size and keeps Spark's
    generated code small enough for the JVM to compile.
    """

    names: tuple[str, ...] = FEATURES
    columns = ("features",)

    def pack(self, df: DataFrame) -> DataFrame:
        """Replace the individual feature columns with the ``features`` array."""
        column_list = ", ".join(f"`{name}`" for name in self.names)
        return df.selectExpr(
            f"* EXCEPT ({column_list})", f"array({column_list}) AS features"
        )

    def unpack(self, *names: str) -> list[str]:
        """Return SQL expressions that extract the named features (all by default) as columns."""
        indices = {name: index for index, name in enumerate(self.names)}
        return [
            f"get(features, {indices[name]}) AS `{name}`"
            for name in names or self.names
        ]

    def value(self, name: str) -> Column:
        if name not in self.names:
            return F.lit(None).cast("int")
        return F.get("features", self.names.index(name))

    def matrix(self, names: Sequence[str], arrays: Sequence[pa.Array]) -> np.ndarray:
        (vectors,) = arrays
        values = (
            vectors.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, len(self.names))
        )
        values_by_name = dict(zip(self.names, values.T))
        matrix = np.empty((len(names), len(vectors)))
        for feature_row, name in zip(matrix, names):
            feature_row[:] = values_by_name.get(name, np.nan)
        return matrix


@dataclass(frozen=True)
class PairFeatures:
    """A pair's demographic columns and ``products`` map, which takes precedence on name conflicts.

    A feature that the pair lacks defaults to ``absent`` if set, and is otherwise missing.
    """

    absent: int | None = None
    columns = (*DEMOGRAPHIC_FEATURES, "products")

    def value(self, name: str) -> Column:
        fallback = F.col(name) if name in DEMOGRAPHIC_FEATURES else F.lit(self.absent)
        return F.coalesce(F.try_element_at("products", F.lit(name)), fallback)

    def matrix(self, names: Sequence[str], arrays: Sequence[pa.Array]) -> np.ndarray:
        *demographics, products = arrays
        # Products not in ``names`` are written to an extra last row, which is dropped on return.
        matrix = np.full((len(names) + 1, len(products)), self.absent, float)
        for name, values in zip(DEMOGRAPHIC_FEATURES, demographics):
            if name in names:
                matrix[names.index(name)] = values.to_numpy(zero_copy_only=False)
        offsets = products.offsets.to_numpy()
        entries = slice(offsets[0], offsets[-1])
        feature_indices = pc.index_in(
            products.keys[entries], pa.array(names, pa.string())
        ).fill_null(-1)
        pair_indices = np.repeat(np.arange(len(products)), np.diff(offsets))
        matrix[feature_indices.to_numpy(), pair_indices] = products.items[
            entries
        ].to_numpy(zero_copy_only=False)
        return matrix[:-1]


CUSTOMER_FEATURES = FeatureVector()
