"""gapwise: event-time sessionization of user activity on Spark.

Activity records arrive as keyed topic records whose value is the text
``user_id,epoch_ms,url``.  The library decodes them (setting malformed records
aside with a reason), groups each user's events into sessions closed by an
inactivity gap, and writes per-session results to a console, a results table
or a JDBC database.  Every transform is a plain ``DataFrame -> DataFrame``
function, so the same code runs in batch and in Structured Streaming.
"""

from gapwise.config import SessionSettings

__all__ = ["SessionSettings"]
