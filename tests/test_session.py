"""The shared working folder and cluster settings."""

from __future__ import annotations

from trialspark.session import cluster_conf, ensure_checkpoint_dir, work_root


def test_work_root_reads_the_session_setting(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = work_root(spark)
    if configured:
        assert root == configured.rstrip("/")
    assert work_root(spark) == root
    assert ensure_checkpoint_dir(spark)


def test_cluster_conf_scales_shuffle_partitions_with_cores():
    conf = cluster_conf(executors=1000, cores_per_executor=8)
    assert conf["spark.sql.shuffle.partitions"] == "24000"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert cluster_conf(2, 2)["spark.sql.shuffle.partitions"] == "200"


def test_command_line_lists_every_job():
    from trialspark.__main__ import available_jobs

    jobs = available_jobs()
    for name in ("refresh_registry", "completed_by_collaborator_class", "curate_locations", "audit_orphans", "v_status"):
        assert name in jobs
    assert all(fn.__doc__ for fn in jobs.values())
