"""Moving event lines through a topic with Structured Streaming.

``transport`` publishes and subscribes (Kafka, or a folder of record files
where no broker is available), ``feed`` decodes and validates event lines, and
``jobs`` runs the checkpointed stream jobs that land, count and merge them.
"""
