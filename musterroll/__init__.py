"""HR data quality and workforce analytics on Apache Spark.

- ``functions``: column expressions for names, dates, identifiers and addresses.
- ``operators``: DataFrame transformations.
- ``scale``: skew-tolerant joins, row numbering and graph traversal.
- ``sources``: readers and writers for input tables, result tables, CSV files and databases.
- ``plans``: batch jobs and reports that read a directory of HR tables.
- ``streaming``: jobs that process files as they arrive.
- ``llm``: optional text preprocessing for language models.
"""

__version__ = "0.1.0"
