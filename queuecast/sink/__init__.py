"""The ``sqs`` sink and its executor-side components."""
