import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from listinglens.operators.topk import top_k
from tests.compare import rows_equal


def test_top_k_equals_a_plain_window_on_a_hot_group(spark):
    # Made-up counts: one group holds most rows, with many ties on the count.
    rng = random.Random(11)
    rows = [("hot", f"k{i}", rng.randint(0, 50)) for i in range(5000)]
    rows += [(f"g{j}", f"k{i}", rng.randint(0, 5)) for j in range(20) for i in range(30)]
    df = spark.createDataFrame(rows, "grp string, key string, cnt long")
    order = [F.col("cnt").desc(), F.col("key").asc()]
    got = top_k(df, ["grp"], order, 10, ["key"]).select("grp", "key", "cnt", "rank")
    w = Window.partitionBy("grp").orderBy(*order)
    want = df.withColumn("rank", F.row_number().over(w).cast("int")).where("rank <= 10")
    assert rows_equal(got, want.select("grp", "key", "cnt", "rank"))
