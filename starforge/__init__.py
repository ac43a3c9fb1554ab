"""starforge: a star-schema warehouse over ERP extracts, built as Spark jobs.

``starforge.jobs`` holds one function per job, each taking a SparkSession and
the folder of raw extracts; ``python -m starforge`` runs them from a shell.
"""

__version__ = "0.1.0"
