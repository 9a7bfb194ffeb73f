"""chainlog: Spark jobs for preconfirmation event logs.

Decoded contract events land as Parquet batches; chainlog stores them once per
key in block-partitioned tables, reconciles the two versions of the opened
commitment event, looks up the L1 transactions the commitments promise, and
publishes a priced view of every processed commitment whose transaction
reached L1.  Every job is a DataFrame plan; nothing passes through the driver.
"""

__version__ = "0.1.0"
