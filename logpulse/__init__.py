"""logpulse: log-level counts over event-time windows, on Spark.

Log events arrive as JSON on a topic (or land as JSON-lines files).  The
library decodes them, counts DEBUG, INFO, WARN and ERROR events in sliding
event-time windows with a watermark, stores every revision of those counts
as a changelog, and serves timeline and level-distribution views over it.
The same DataFrame functions run in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
