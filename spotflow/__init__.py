"""spotflow: PySpark jobs for metering streams and the spot VMs that process them.

Three families of jobs, all written as plain DataFrame functions:

* meter ingestion: JSON meter messages -> typed readings -> a supplier-partitioned
  table, in batch or with checkpointed Structured Streaming;
* price lookups: spot and on-demand prices of VM sizes over a whole retail price
  catalog, per request, per region or per listing;
* eviction handling: scheduled-event polls of a fleet -> detections -> priced
  eviction notices -> handler acknowledgements and restart requests.

Importing the package starts nothing; every function takes a SparkSession or a
DataFrame and returns a DataFrame (or a StreamingQuery for streams).
"""

__version__ = "0.1.0"
