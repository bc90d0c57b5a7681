"""Jobs for a medical supplier's data platform, built on the rest of the package.

Each job is a function that takes a Spark session and a source data directory and returns its result. Jobs that
write data also accept a lake, defaulting to a new scratch lake under the shared checkpoint directory.
"""
