import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm.quantiles import Quantile, exact_quantiles
from tests.compare import assert_rows

QUANTILES = {"least": 0, "third": 1 / 3, "usual": 0.95, "most": 1}


def reference_quantile(values, probability):
    sorted_values = sorted(float(np.float32(value)) for value in values)
    return next(
        (
            v
            for n, v in enumerate(sorted_values, start=1)
            if n / len(sorted_values) >= probability
        ),
        None,
    )


def test_quantiles_match_sorted_list_reference(spark, nothing_is_small):
    rng = random.Random(0)
    groups = {
        "wide": [rng.lognormvariate(5, 3) for _ in range(3000)],
        "tied": [7.0] * 900 + [7 + rng.random() / 1000 for _ in range(300)],
        "lone": [0.25],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    rows += [("wide", None), ("wide", 0.0), ("void", None), (None, 3.0)]
    specs = {
        name: Quantile(probability, F.lit(True))
        for name, probability in QUANTILES.items()
    }
    specs["large"] = Quantile(0.5, F.col("value") > 100)

    df = spark.createDataFrame(rows, "name string, value double")
    result_df = exact_quantiles(df, "name", F.col("value"), specs)
    assert {name: quantiles for name, *quantiles in result_df.collect()} == {
        name: [
            *(
                reference_quantile(values, probability)
                for probability in QUANTILES.values()
            ),
            reference_quantile([value for value in values if value > 100], 0.5),
        ]
        for name, values in groups.items()
    }
    assert_rows(exact_quantiles(df.limit(0), "name", F.col("value"), specs), [])


def test_rejects_probability_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(
            spark.range(1), "id", F.lit(1), {"cut": Quantile(95, F.lit(True))}
        )
