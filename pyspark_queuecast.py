"""Data source entry point. Spark imports installed ``pyspark_*`` modules and registers their ``DefaultSource``.

Once the library is installed, ``df.write.format("sqs")`` works without an explicit import or registration.
"""

from queuecast.sink.format import QueueDataSource

DefaultSource = QueueDataSource
