"""eventhouse: a Spark-native warehouse for online-shop behaviour events.

Raw landed CSV lines (behaviour events and product catalogue files) are
validated against typed contracts, loaded into period tables, consolidated,
deduplicated and joined to the catalogue to give a wide analysis table. On top
of the clean events the package offers reporting, session, catalogue-history,
graph, sketch, streaming and model jobs. Every job is a DataFrame plan that
Spark partitions and shuffles; nothing is gathered on the driver.
"""

__version__ = "0.1.0"
