"""talentlens: workforce analytics on Spark.

Dashboard summaries, a searchable directory, data-quality checks and exploration tables
over an employee table; Spark ML models of performance rating; and batch or streaming
scoring of requests, employees and what-if scenarios against the whole workforce.
"""

__version__ = "0.1.0"
