"""registrar: university course registration analytics on Spark.

Reports on course demand, instructor workload, grades, unmet prerequisites,
timetable clashes and seat capacity; the table changes that keep the data
current; and data-quality jobs that check the declared rules at scale.
"""

__version__ = "0.1.0"
