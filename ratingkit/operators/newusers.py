"""Factor vectors for users that a model was not trained on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_user_vectors(observed: DataFrame, item_vectors: DataFrame, reg_param: float = 0.16) -> DataFrame:
    """(userid, features) fitted to each user's ratings with the item vectors held fixed.

    The vector minimises the squared error over the user's n observations plus
    ``reg_param`` * n times its squared length. ``observed`` has (userid,
    itemid, rating); rows of unknown items take no part, and a user without
    any other gets no vector.

    The sums that define the small linear system of a user are partial
    aggregates, so a user with very many ratings costs one row per task.
    """
    width = item_vectors.agg(F.max(F.size("features"))).first()[0] or 0
    known = observed.join(item_vectors.select("itemid", "features"), "itemid")
    v = [F.col("features")[i].cast("double") for i in range(width)]
    pairs = [(i, j) for i in range(width) for j in range(i + 1)]
    sums = known.groupBy("userid").agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(v[i] * v[j]) for i, j in pairs]).alias("products"),
        F.array(*[F.sum(v[i] * F.col("rating")) for i in range(width)]).alias("weighted"),
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, columns = np.array(pairs).T
        for batch in batches:
            if batch.empty:
                continue
            left = np.zeros((len(batch), width, width))
            left[:, rows, columns] = left[:, columns, rows] = np.stack(batch["products"])
            left += np.eye(width) * (reg_param * batch["n"].to_numpy())[:, None, None]
            vectors = np.linalg.solve(left, np.stack(batch["weighted"])[:, :, None])[:, :, 0]
            yield pd.DataFrame({"userid": batch["userid"], "features": list(vectors)})

    return sums.mapInPandas(solve, "userid int, features array<double>")
