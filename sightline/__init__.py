"""Capture analytics on Spark.

Reads face-capture messages landed from a message topic, classifies and
flattens them into sightings (one row per virtual id seen on a face), and
counts them by id, camera, organisation and day, in batch and as streams.
"""
