"""staylens: Spark DataFrame operators and jobs for hotel, weather, booking,
clickstream and wine-tasting data.

Layout:

* ``sources``   - readers and writers for files, folder trees and topic records
* ``functions`` - column expressions (dates, geohash, JSON fields, stay classes)
* ``operators`` - reusable DataFrame -> DataFrame building blocks
* ``plans``     - the business queries, written against DataFrames
* ``streaming`` - the same logic on Structured Streaming, with checkpoints
* ``models``    - distributed model training, tuning and scoring
* ``jobs``      - entry points that read a folder of tables and run a plan
"""

__version__ = "0.1.0"
