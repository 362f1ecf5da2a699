from tourlens.session import new_location, shared_dir


def test_shared_dir_is_the_checkpoint_folder(spark):
    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = new_location(spark, "t"), new_location(spark, "t")
    assert a != b and a.startswith(base + "/t-") and b.startswith(base + "/t-")
