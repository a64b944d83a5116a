"""A star-schema warehouse for a music service, loaded, validated and queried with Spark."""

__version__ = "0.1.0"
