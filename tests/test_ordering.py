import pandas as pd
from pyspark.sql import functions as F

from vesta.operators.ordering import dense_rank_global, running_total


def test_running_total_matches_cumsum(spark):
    rows = [(i, (i * 7919) % 13 - 4) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(7)
    got = running_total(df, ["k"], F.col("v"), "cum", partitions=5).toPandas().sort_values("k")
    exp = pd.DataFrame(rows, columns=["k", "v"]).sort_values("k")
    assert got["cum"].tolist() == exp["v"].cumsum().tolist()


def test_dense_rank_global_numbers_from_one(spark):
    df = spark.createDataFrame([(x,) for x in [50, 3, 9, -2, 1000]], "x long")
    got = {r.x: r.n for r in dense_rank_global(df, "x", "n", partitions=3).collect()}
    assert got == {-2: 1, 3: 2, 9: 3, 50: 4, 1000: 5}
