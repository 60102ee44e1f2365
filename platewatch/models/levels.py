"""One-hot encoding of categorical columns into feature vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, lit, struct

from platewatch.models.blocks import LEVEL_COUNTS, LEVELS, get_categorical_levels
from platewatch.operators.rows import collect_bounded


@dataclass(frozen=True)
class OneHotLevelEncoder:
    """Pass through the numeric columns in `numbers` and one-hot encode each categorical column's `levels`.

    Levels are sorted by code point.
    """

    numbers: list[str]
    levels: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, feature_cols: Sequence[str]) -> OneHotLevelEncoder:
        """Collect the distinct levels of each string feature, with no minimum frequency."""
        dtypes = dict(df.dtypes)
        levels: dict[str, list[str]] = {
            name: [] for name in feature_cols if dtypes[name] == "string"
        }
        levels_df = df.unpivot([], list(levels), "name", "level").dropna().distinct()
        for name, level in sorted(collect_bounded(levels_df, "levels to encode")):
            levels[name].append(level)
        return cls([name for name in feature_cols if name not in levels], levels)

    def without_baselines(self) -> OneHotLevelEncoder:
        """Return a copy that drops the first (reference) level of each column."""
        return replace(
            self, levels={name: levels[1:] for name, levels in self.levels.items()}
        )

    def indicators(self) -> list[str]:
        """Return the names of the indicator features, which follow the numeric features in the vector."""
        return [
            f"{name}={level}"
            for name, levels in self.levels.items()
            for level in levels
        ]

    def transform(self, df: DataFrame, deferred: bool = False) -> DataFrame:
        """Add the sparse vector column `features`. Null and unseen levels are encoded as all zeros.

        If `deferred`, `features` is a struct of the raw values instead. This library's classifiers encode it in
        batches, which is much cheaper than building a vector for every row.
        """
        level_counts = {LEVEL_COUNTS: [len(levels) for levels in self.levels.values()]}
        if deferred:
            metadata = {
                LEVELS: [level for levels in self.levels.values() for level in levels],
                **level_counts,
            }
            return df.withColumn(
                "features", struct(*self.numbers, *self.levels)
            ).withMetadata("features", metadata)
        input_cols = list(self.numbers)
        indicators = self.indicators()
        if indicators:
            tokens_df = df.withColumn(
                "_levels",
                array(*(concat(lit(f"{name}="), name) for name in self.levels)),
            )
            df = CountVectorizerModel.from_vocabulary(
                indicators, "_levels", "_indicators"
            ).transform(tokens_df)
            input_cols.append("_indicators")
        # Mark indicators as binary so they need no thresholds. Trees derive numeric thresholds from a sample,
        # which may miss a rare level.
        slots = [{"idx": index} for index in range(len(self.numbers) + len(indicators))]
        slots_by_type = {
            "numeric": slots[: len(self.numbers)],
            "binary": slots[len(self.numbers) :],
        }
        ml_attr = {
            "attrs": {kind: attrs for kind, attrs in slots_by_type.items() if attrs},
            "num_attrs": len(slots),
        }
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(df)
        return assembled_df.drop("_levels", "_indicators").withMetadata(
            "features", {"ml_attr": ml_attr, **level_counts}
        )


def with_vectors(df: DataFrame) -> DataFrame:
    """Apply any deferred encoding so that `features` is a vector column, as MLlib requires."""
    levels = get_categorical_levels(df)
    if levels is None:
        return df
    fields = {
        f"_feature_{name}": col("features")[name]
        for name in df.schema["features"].dataType.names
    }
    names = list(fields)
    num_numeric = len(fields) - len(levels)
    encoder = OneHotLevelEncoder(
        names[:num_numeric], dict(zip(names[num_numeric:], levels))
    )
    return encoder.transform(df.withColumns(fields).drop("features")).select(df.columns)
