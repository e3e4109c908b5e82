"""Connected components of links between integer ids, in few passes.

Links are dealt to tasks in chunks of bounded size. Each task joins its
links to trees, so every id points to the least id that it can reach there.
If there was more than one chunk, only the ids that others point to remain,
and their links go through the same step again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import gathered

#: Links joined in one task.
CHUNK = 1_000_000


def _least_reachable(table: pa.Table) -> pa.Table:
    a, b = table["src"].to_numpy(), table["dst"].to_numpy()
    ids, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b = np.split(place, 2)
    least = np.arange(len(ids))
    while True:
        low = np.minimum(least[a], least[b])
        after = least.copy()
        for side in (a, b, least[a], least[b]):
            np.minimum.at(after, side, low)
        after = after[after]
        if (after == least).all():
            return pa.table({"id": ids, "component": ids[least]})
        least = after


def link_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` of every id in ``links`` (columns ``src`` and ``dst``); a component is named by its least id."""
    spark, steps = links.sparkSession, []
    while True:
        links = gathered(spark, links.select("src", "dst"))
        chunks = max(1, -(-links.count() // CHUNK))
        chunk = F.pmod(F.xxhash64(F.least("src", "dst"), F.lit(len(steps))), F.lit(chunks))
        found = links.groupBy(chunk.alias("chunk")).applyInArrow(_least_reachable, "id long, component long")
        if chunks == 1:
            steps.append(found)
            break
        found = gathered(spark, found)
        least = gathered(spark, found.groupBy("id").agg(F.min("component").alias("component")))
        steps.append(least)
        roots = found.select(F.col("component").alias("id")).distinct()
        met = found.withColumnRenamed("component", "src").join(least, "id").select("src", F.col("component").alias("dst"))
        links = met.union(least.join(roots, "id").select(F.col("id").alias("src"), F.col("component").alias("dst"))).where("src != dst").distinct()
    result = steps[0]
    for step in steps[1:]:
        further = step.select(F.col("id").alias("component"), F.col("component").alias("further"))
        result = result.join(further, "component", "left").select("id", F.coalesce("further", "component").alias("component"))
    return gathered(spark, result)
