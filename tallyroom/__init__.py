"""tallyroom: election-results feed ingestion and reporting on Apache Spark.

Zipped XML snapshots of a running count are unzipped, validated, numbered,
flattened into electorates, polling places, candidates, parties and votes,
merged into a latest-count results table with an append-only ledger of the
snapshots loaded, and summarised by party, in batch or as a stream.
"""

__version__ = "0.1.0"
