"""Session settings and the shared working folder."""

from shelflake.session import (
    CLUSTER_SETTINGS, JOB_SETTINGS, new_run_dir, prepare_session, shared_dir, shuffle_partitions, table_path,
)


def test_run_folders_live_under_the_checkpoint_folder(spark):
    root = shared_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root + "/shelflake/job/")


def test_prepare_session_pins_utc_and_adaptive_execution(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    prepare_session(spark)
    for key, value in JOB_SETTINGS.items():
        assert spark.conf.get(key) == value


def test_table_path():
    assert table_path("/lake", "books") == "/lake/books.parquet"


def test_cluster_profile_sizes_partitions_and_broadcasts(spark):
    assert CLUSTER_SETTINGS["spark.sql.adaptive.advisoryPartitionSizeInBytes"] == "256m"
    assert [shuffle_partitions(gb) for gb in (0, 1000, 20_000)] == ["200", "4000", "80000"]
    for key in CLUSTER_SETTINGS:
        spark.conf.get(key)  # every key is a setting Spark knows
