from tessera.session import checkpoint_root, work_path


def test_outputs_go_under_the_configured_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert configured
    first, second = work_path(spark, "job"), work_path(spark, "job")
    assert first != second
    assert first.startswith(configured.rstrip("/") + "/tessera-work/job-")
    assert work_path(spark, "store", fresh=False) == configured.rstrip("/") + "/tessera-work/store"


def test_checkpoints_land_in_the_configured_folder(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    root = checkpoint_root(spark)
    assert root.replace("file:", "").startswith(configured)
    df = spark.range(10).checkpoint(eager=True)
    assert df.count() == 10
