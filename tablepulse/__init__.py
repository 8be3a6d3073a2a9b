"""Table anomaly detection and user-activity reporting on Spark."""

__version__ = "0.1.0"
