"""Session settings and the shared work folder."""

from ledgerline.settings import RECOMMENDED_CONF, apply_recommended_conf, checkpoint_root, run_folder


def test_recommended_settings_apply(spark):
    before = {k: spark.conf.get(k, None) for k in RECOMMENDED_CONF}
    try:
        apply_recommended_conf(spark)
        assert all(spark.conf.get(k) == v for k, v in RECOMMENDED_CONF.items())
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def test_run_folders_are_new_and_under_the_shared_folder(spark):
    root = checkpoint_root(spark)
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/ledgerline/job/") and second.startswith(root)
