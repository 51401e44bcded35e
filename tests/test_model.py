"""ALS fitting, model selection and recommendation on planted low-rank ratings."""

from __future__ import annotations

import numpy as np
import pytest
from ratingkit.operators import splits

PLANTED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY u, i) AS BIGINT) AS index, u AS userid, i AS itemid,
       1 + (u % 3) * (i % 3) AS rating, 880000000L + u * 100 + i AS timestamp
FROM (SELECT CAST(id AS INT) AS u FROM range(1, 61))
CROSS JOIN (SELECT CAST(id AS INT) AS i FROM range(1, 41))
WHERE (u * 7 + i * 11) % 13 < 7
"""


@pytest.fixture(scope="module")
def planted(spark):
    return spark.sql(PLANTED_SQL).cache()


def test_planted_split_sizes(planted):
    c = splits.split_counts(planted).first()
    assert (c.total_rows, c.training_rows, c.validation_rows, c.test_rows) == (1293, 1033, 130, 130)
