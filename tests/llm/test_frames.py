import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tableferry.llm import frames
from tests.compare import row_multiset
from tests.helpers import session_settings

NO_AQE_OR_BROADCAST = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def max_partition_rows(df):
    return max(
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_join_skewed_matches_plain_join_without_partition_skew(spark, monkeypatch, how):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 100)
    monkeypatch.setattr(frames, "HOT_KEYS", 10)
    skewed_df = spark.range(3000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 2)) AS key"
    )
    counts_df = (
        skewed_df.filter("key % 2 = 0")
        .groupBy("key")
        .agg(count("*").alias("crowd"), F.max("id").alias("last"))
    )
    lookup_df = frames.materialize(counts_df)
    with session_settings(spark, NO_AQE_OR_BROADCAST):
        joined_df = frames.join_skewed(skewed_df, lookup_df, "key", "crowd", how)
        assert row_multiset(joined_df) == row_multiset(
            skewed_df.join(lookup_df.drop("crowd"), "key", how)
        )
        assert max_partition_rows(joined_df) < 400


def test_join_salted_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(frames, "SALT_ROWS", 20)
    lookup_df = spark.range(2500).selectExpr("id AS key", "string(id) AS salt")
    skewed_df = frames.materialize(
        spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS use")
    )
    with session_settings(spark, NO_AQE_OR_BROADCAST):
        joined_df = frames.join_salted(lookup_df, skewed_df, "key")
        assert row_multiset(joined_df) == row_multiset(lookup_df.join(skewed_df, "key"))
        assert max_partition_rows(joined_df) < 400


def test_number_duplicates_spreads_identical_rows_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(frames, "SALT_ROWS", 16)
    skewed_df = spark.range(3000).selectExpr("if(id % 3 = 0, NULL, id) AS value")
    with session_settings(spark, NO_AQE_OR_BROADCAST):
        numbered_df = frames.number_duplicates(skewed_df, "copy")
        assert row_multiset(numbered_df) == row_multiset(
            [(n, 0) if n % 3 else (None, n // 3) for n in range(3000)]
        )
        assert max_partition_rows(numbered_df) < 600
