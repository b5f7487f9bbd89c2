"""Feature hashing for linear models, with a vector size independent of category cardinality."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearFeatures:
    """Feature specification for a linear model.

    `categories` maps each categorical column to its number of hash buckets. `numbers` lists the
    numeric columns, which must not be null.
    """

    categories: Mapping[str, int]
    numbers: Sequence[str]

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the `features` vector column used to fit a Spark ML model."""
        bucket_cols = {
            f"_{name}_slot": (
                self._slot(name),
                {"ml_attr": {"type": "nominal", "num_vals": size}},
            )
            for name, size in self.categories.items()
        }
        # With the category sizes in the column metadata, the encoder fits without a data scan.
        df = df.select(
            "*",
            *(
                bucket.alias(name, metadata=metadata)
                for name, (bucket, metadata) in bucket_cols.items()
            ),
        )
        one_hot_cols = [f"_{name}_flags" for name in self.categories]
        encoder = OneHotEncoder(
            inputCols=list(bucket_cols), outputCols=one_hot_cols, dropLast=False
        )
        assembler = VectorAssembler(
            inputCols=[*one_hot_cols, *self.numbers], outputCol="features"
        )
        return assembler.transform(encoder.fit(df).transform(df))

    def margin(self, model: LinearRegressionModel | LogisticRegressionModel) -> Column:
        """Return the model's linear predictor as an expression, so scoring builds no vectors."""
        weights = iter(model.coefficients.toArray().tolist())
        total = F.lit(model.intercept)
        for name, size in self.categories.items():
            bucket_weights = F.from_json(
                F.lit(json.dumps(list(islice(weights, size)))), "array<double>"
            )
            total += F.get(bucket_weights, self._slot(name))
        for name, weight in zip(self.numbers, weights, strict=True):
            total += F.col(name) * weight
        return total

    def _slot(self, name: str) -> Column:
        return F.pmod(F.hash(name), F.lit(self.categories[name]))
