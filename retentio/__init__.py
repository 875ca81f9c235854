"""Student retention analytics on Spark.

Cleans raw student, enrollment, grade and attendance exports, rolls them up
into a per-student feature table with a dropout label, and provides seeded
splits, feature encoding, classifiers, clustering, anomaly detection,
reward-driven intervention policies and evaluation tables, all as DataFrame
operators and Spark ML stages.
"""

__version__ = "0.1.0"
