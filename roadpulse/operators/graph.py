"""Connected components of a graph held as DataFrames.

Min-label propagation with pointer jumping: each round every vertex takes
the smallest label among itself and its neighbours, hands it on to the
vertex that its old label names, and takes the label of its label. Handing
it on joins whole groups at once, so the number of rounds grows with the
logarithm of a component's extent, not with the extent. Rounds are joins and
aggregations; each round's labels are checkpointed to the shared checkpoint
folder, which cuts the lineage and lets a lost executor recompute only the
last round. The loop ends when a round changes no label, so the result is
exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.session import shared_dir

ROWS_PER_FILE = 1_000_000


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Labels every vertex with the smallest vertex id of its component.

    ``vertices`` has an orderable ``id`` column (a struct works); ``edges``
    has ``src`` and ``dst`` of the same type and is treated as undirected.
    Returns (id, component).
    """
    spark = vertices.sparkSession
    shared_dir(spark)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).dropDuplicates().checkpoint()
    labels = vertices.select("id").distinct().withColumn("label", F.col("id")).checkpoint()
    # Small graphs would otherwise leave a file for each shuffle partition, every round.
    files = 1 + (both.count() + labels.count()) // ROWS_PER_FILE
    both, labels = both.coalesce(files), labels.coalesce(files)
    while True:
        offered = both.join(labels.withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id"), "label", F.lit(None).alias("old"))
        spread = labels.select("id", "label", F.col("label").alias("old")).unionByName(offered)
        spread = spread.groupBy("id").agg(F.min("label").alias("label"), F.min("old").alias("old"))
        # Without this, a group would learn of a smaller label only step by step from its border.
        handed = spread.withColumn("to", F.explode(F.when(F.col("label") < F.col("old"), F.array("id", "old")).otherwise(F.array("id"))))
        spread = handed.groupBy(F.col("to").alias("id")).agg(F.min("label").alias("label"), F.min(F.when(F.col("to") == F.col("id"), F.col("old"))).alias("old"))
        via = labels.select(F.col("id").alias("via_id"), F.col("label").alias("via_label"))
        hop = spread.join(via, F.col("label") == F.col("via_id"))
        jumped = hop.select("id", F.least("label", "via_label").alias("label"), "old").coalesce(files).checkpoint()
        labels = jumped.select("id", "label")
        if jumped.where("label <> old").isEmpty():
            return labels.withColumnRenamed("label", "component")
