"""Jobs that publish tables write what they return, and leave earlier versions alone."""

from pyspark.sql import functions as F

from vigil.plans import log_jobs, stored_jobs
from vigil.sources.tables import Tables
from vigil.sources.versions import committed_versions, read_version_table


def test_published_tables(spark, data_dir, tmp_path):
    def table(name, version=1):
        return read_version_table(spark, str(root), version, name)

    root = tmp_path / "ingest"
    rows = log_jobs.ingest_snapshots(spark, data_dir, str(root))
    accepted = rows.select("seq").distinct()
    rejected = table("quarantine")
    assert rejected.count() > 0 and rejected.filter("reason is null").count() == 0
    landed = Tables(spark, data_dir).deliveries.filter(F.col("kind") == "snapshot").select("seq").distinct()
    assert accepted.count() + rejected.count() == landed.count()

    root = tmp_path / "receivers"
    removed = stored_jobs.prune_receivers(spark, data_dir, str(root))
    assert table("receivers").count() + removed.count() == Tables(spark, data_dir).receivers.count()
    assert table("routes").join(removed, "receiver_id").count() == 0

    root = tmp_path / "alerts"
    for _ in range(2):
        removed = stored_jobs.prune_alerts(spark, data_dir, str(root))
    assert committed_versions(spark, str(root)) == [1, 2]
    assert table("alerts").count() == table("alerts", 2).count()
    assert table("alerts").count() + removed.count() == Tables(spark, data_dir).alert_rows.count()

    root = tmp_path / "registered"
    checked = stored_jobs.register_receivers(spark, data_dir, str(root))
    assert table("receivers").count() == checked.filter("accepted").count()
    assert table("rejected").filter("reason is null").count() == 0
    exported = stored_jobs.export_alert_data(spark, data_dir, str(tmp_path / "export"))
    assert exported.count() == Tables(spark, data_dir).alert_rows.select("topic_id").distinct().count()
