"""Stored histories and routing maps that are not valid JSON give no rows."""

from vigil.operators import maintenance

# made-up texts: one valid value, then text after it, and single quotes
TEXTS = ['{"alerts":[{"id":"a"}]}', '{"alerts":[{"id":"b"}]} trailing', "{'alerts':[{'id':'c'}]}", None, ""]


def test_history_must_be_valid(spark):
    topics = spark.createDataFrame([(i, False, None) for i in range(5)], "topic_id long, closed boolean, deleted_at timestamp")
    fields = spark.createDataFrame([(i, maintenance.HISTORY_FIELD, t) for i, t in enumerate(TEXTS)],
                                   "topic_id long, name string, value string")
    got = maintenance.import_legacy_history(fields, topics).collect()
    assert [(r["topic_id"], r["identifier"]) for r in got] == [(0, "a")]


def test_routing_map_must_be_valid(spark):
    maps = ['{"a": 1}', '{"b": 2} trailing', "{'c': 3}", None, '{"d": "4"}']
    receivers = spark.createDataFrame(list(enumerate(maps)), "receiver_id long, topic_map string")
    assert [tuple(r) for r in maintenance.receiver_routes(receivers).collect()] == [(0, "a", 1)]
