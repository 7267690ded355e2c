"""staysight: clinical cohort analytics on Spark.

Concept extraction from French clinical notes, stay screening features,
claims cohorts, follow-up and Kaplan-Meier survival, and preparation and
scoring of entity-tagging corpora, all as DataFrame operators.
"""

__version__ = "0.1.0"
