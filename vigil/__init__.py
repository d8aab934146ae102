"""vigil: alert and incident analytics on Spark.

Turns landed monitoring notifications (webhooks and full-state snapshots)
into alert episodes and the incidents that group them, and serves the
reports, links and maintenance jobs around them, all as DataFrame and
Structured Streaming jobs.
"""

__all__ = ["session"]
